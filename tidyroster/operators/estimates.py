"""Approximate statistics from mergeable sketches: one scan, with a shuffle bounded by sketch size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyroster.functions.labels import conditional_counts
from tidyroster.functions.rules import user_quality_checks
from tidyroster.functions.times import from_epoch_micros, to_epoch_micros
from tidyroster.model import AccountTables
from tidyroster.operators.frames import union_with_label
from tidyroster.operators.statistics import per_column

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

# A KLL sketch of this size has a rank error of about 0.04%.
_KLL_SIZE = 8192

# A frequent-items sketch of this size has a maximum error of 0.05% of the row count.
_MAX_TRACKED_VALUES = 8192
_FREQUENCY_THRESHOLD = 0.0045

# About the square root of the number of tasks in the largest scans.
_MERGE_GROUPS = 1024

# Key and label columns where a very frequent value indicates a hot key or a placeholder.
PROFILED_COLUMNS = {
    "auth": ("email",),
    "users": ("username", "phone_number"),
    "user_roles": ("role",),
    "user_divisions": ("division_name",),
    "user_logs": ("action", "user_id"),
}


def _pre_aggregate(rows: DataFrame, partial_aggs: Mapping[str, Column]) -> DataFrame:
    """Compute ``partial_aggs`` over groups of partitions, for the caller to merge.

    With single-level aggregation, one task would have to fetch the sketches from all other tasks.
    """
    grouped = rows.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
    return grouped.agg(
        *(partial.alias(name) for name, partial in partial_aggs.items())
    ).drop("_group")


def _sum_or_zero(counts: Column) -> Column:
    return F.coalesce(F.sum(counts), F.lit(0))


def approx_distinct_stats(tables: AccountTables) -> DataFrame:
    """Return the row count, null count and approximate distinct count for every column."""

    def build_partial_agg(column: str) -> Column:
        # Hash first so the sketch can handle dates, timestamps and empty strings.
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_BITS
        )
        return F.struct(
            F.count("*").alias("rows"),
            F.count(column).alias("filled"),
            sketch.alias("sketch"),
        )

    def build_final_aggs(column: str) -> dict[str, Column]:
        partial = F.col(column)
        row_count = _sum_or_zero(partial["rows"])
        non_null_count = _sum_or_zero(partial["filled"])
        estimate = F.least(
            F.hll_sketch_estimate(F.hll_union_agg(partial["sketch"])), non_null_count
        )
        return {
            "row_count": row_count,
            "null_count": row_count - non_null_count,
            "distinct_estimate": estimate,
        }

    def profile_table(rows: DataFrame) -> DataFrame:
        partial_stats = _pre_aggregate(
            rows, {column: build_partial_agg(column) for column in rows.columns}
        )
        return per_column(partial_stats, build_final_aggs)

    return union_with_label(
        {table: profile_table(rows) for table, rows in tables.by_name().items()}
    )


def approx_histogram_bounds(tables: AccountTables) -> DataFrame:
    """Return approximate percentiles 0 to 100 of each table's ``created_at``, without interpolation."""
    partial_aggs = {
        "value_count": F.count("*"),
        "earliest": F.min("created_at"),
        "latest": F.max("created_at"),
        "ranks": F.kll_sketch_agg_bigint(
            to_epoch_micros(F.col("created_at")), _KLL_SIZE
        ),
    }
    final_aggs = [
        F.sum("value_count").alias("value_count"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
        F.kll_merge_agg_bigint("ranks", _KLL_SIZE).alias("ranks"),
    ]
    probabilities = F.lit([percent / 100 for percent in range(1, 100)])
    inner_quantiles = F.transform(
        F.kll_sketch_get_quantile_bigint("ranks", probabilities), from_epoch_micros
    )
    quantiles = F.concat(F.array("earliest"), inner_quantiles, F.array("latest"))

    def compute_bounds(rows: DataFrame) -> DataFrame:
        return (
            _pre_aggregate(rows.filter("created_at IS NOT NULL"), partial_aggs)
            .agg(*final_aggs)
            .filter("value_count > 0")
            .select(
                "value_count",
                F.posexplode(quantiles).alias("percent_point", "bound_at"),
            )
            .select("percent_point", "value_count", "bound_at")
        )

    return union_with_label(
        {table: compute_bounds(rows) for table, rows in tables.by_name().items()}
    )


def approx_common_values(
    tables: AccountTables, columns: Mapping[str, Sequence[str]] = PROFILED_COLUMNS
) -> DataFrame:
    """Return every value found in at least 0.5% of a column's non-null rows, and none below 0.4%."""

    def build_partial_agg(column: str) -> Column:
        sketch = F.expr(
            f"approx_top_k_accumulate(string(`{column}`), {_MAX_TRACKED_VALUES})"
        )
        return F.struct(F.count(column).alias("filled"), sketch.alias("sketch"))

    def pre_aggregate_table(table: str) -> DataFrame:
        partial_aggs = {column: build_partial_agg(column) for column in columns[table]}
        return _pre_aggregate(tables[table], partial_aggs).unpivot(
            [], None, "column_name", "partial"
        )

    merged_sketch = f"approx_top_k_combine(partial.sketch, {_MAX_TRACKED_VALUES})"
    return (
        union_with_label({table: pre_aggregate_table(table) for table in columns})
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("partial.filled").alias("filled_count"),
            F.expr(
                f"approx_top_k_estimate({merged_sketch}, {_MAX_TRACKED_VALUES})"
            ).alias("tracked"),
        )
        .select("*", F.inline("tracked").alias("common_value", "count_estimate"))
        .filter(
            f"common_value IS NOT NULL AND count_estimate >= filled_count * {_FREQUENCY_THRESHOLD}"
        )
        .select(
            "table_name",
            "column_name",
            "common_value",
            "filled_count",
            "count_estimate",
        )
    )


def approx_active_users(
    logs: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct users over trailing windows of ``window_sizes`` days for each active date.

    Logs are aggregated to one sketch per day. Longer windows are unions of the daily sketches.
    """
    valid_logs = logs.filter("user_id IS NOT NULL AND created_at IS NOT NULL")
    daily_sketches = valid_logs.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count("*").alias("entries"),
        F.hll_sketch_agg("user_id", _HLL_BITS).alias("users"),
    )
    day_offset = F.col("age")

    def estimate_active_users(window_size: int) -> Column:
        window_sketch = F.hll_union_agg(
            F.when(day_offset < window_size, F.col("users"))
        )
        return F.hll_sketch_estimate(window_sketch).alias(f"users_{window_size}d")

    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes) - 1)))
        )
        .groupBy(F.date_add("day", day_offset).alias("log_date"))
        .agg(
            F.max(F.when(day_offset == 0, F.col("entries"))).alias("log_count"),
            *map(estimate_active_users, window_sizes),
        )
        .filter("log_count IS NOT NULL")
    )


def sampled_defect_rates(
    users: DataFrame, today: date, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the failure rate of each user quality check from a random ``fraction`` of users.

    Users are sampled by a hash of their id, so the sample is the same under any file layout. The
    checks are evaluated only for sampled rows.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) / float(
        2**53
    )
    is_sampled = F.col("drawn")
    defects = {
        name: is_sampled & condition
        for name, condition in user_quality_checks(today).items()
    }
    totals = users.withColumn("drawn", uniform_hash < fraction).agg(
        F.count("*").alias("total_rows"),
        *conditional_counts({"sample_size": is_sampled, **defects}),
    )
    defect_counts = totals.unpivot(
        ["total_rows", "sample_size"], list(defects), "defect", "found"
    )
    rate = F.try_divide("found", "sample_size")
    return defect_counts.select(
        "defect", "total_rows", "sample_size", rate.alias("estimated_rate")
    )
