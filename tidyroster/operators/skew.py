"""Joins and group aggregates that use salting to handle data skew.

A service account can own a third of the log, and a placeholder such as ``guest`` a third of the
usernames. Plain aggregations handle this through partial aggregation before the shuffle. Windows do
not, and adaptive query execution (AQE) splits a skewed join only in some plan shapes. These
operators detect such *hot keys* in a sample and salt them. The sample only affects partitioning:
every row is processed, and the result is the same whichever keys are detected.

Detection runs one narrow scan when the operator is called. It is skipped if a row count shows that
the input fits in one task. Joins that multiply rows never skip it, and count every key exactly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyroster.operators.frames import union_all
from tidyroster.session import HOT_KEY_ROWS, TASK_ROWS, shuffle_partitions
from tidyroster.sources.scratch import materialize
from tidyroster.sources.sizes import (
    fits_broadcast,
    input_bytes,
    estimate_max_input_rows,
)

# Any key outside the 1,000 most frequent has under 0.1% of the rows and needs no salting.
MAX_HOT_KEYS = 1_000

# Expected sampled rows and number of salt buckets for a key at the hot-key threshold.
_SAMPLED_ROWS = 50
_MIN_SALT_BUCKETS = 4

# Only count the rows of inputs smaller than HOT_KEY_ROWS times this many bytes: 4 MB by default.
_SMALL_INPUT_FACTOR = 200


def max_salt_buckets(spark: SparkSession) -> int:
    """Return the salt bucket limit, enough to spread a key evenly across all shuffle partitions."""
    return _MIN_SALT_BUCKETS * shuffle_partitions(spark)


def _fits_one_task(df: DataFrame) -> bool:
    spark = df.sparkSession
    is_small_input = input_bytes(df) < HOT_KEY_ROWS.of(spark) * _SMALL_INPUT_FACTOR
    return is_small_input and estimate_max_input_rows(df) <= TASK_ROWS.of(spark)


def _hash_sql(df: DataFrame, keys: Sequence[str]) -> str:
    dtypes = dict(df.dtypes)
    return f"xxhash64({', '.join(f'CAST(`{key}` AS {dtypes[key]})' for key in keys)})"


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of the key columns, and the number of salt buckets for each.

    Values are stored as 64-bit hashes, so long, composite and null keys all cost the same.
    ``hash_sql`` casts the keys to fixed types so both sides of a join produce the same hash.
    """

    hash_sql: str = ""
    slices_by_hash: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Sample ``df`` to detect keys with about ``HOT_KEY_ROWS`` rows or more."""
        if _fits_one_task(df):
            return cls()
        spark = df.sparkSession
        threshold = HOT_KEY_ROWS.of(spark)
        hash_sql = _hash_sql(df, keys)
        fraction = min(1.0, _SAMPLED_ROWS / threshold)
        sample = df.select(*keys).sample(fraction, seed=0)
        weight = F.count("*") / (fraction * threshold)
        weights = sample.groupBy(F.expr(hash_sql)).agg(weight.alias("weight"))
        top_keys = (
            weights.filter("weight > 1").orderBy(F.desc("weight")).take(MAX_HOT_KEYS)
        )
        max_buckets = max_salt_buckets(spark)
        buckets_by_hash = {
            key: min(max_buckets, math.ceil(_MIN_SALT_BUCKETS * weight))
            for key, weight in top_keys
        }
        return cls(hash_sql, buckets_by_hash)

    def __bool__(self) -> bool:
        return bool(self.slices_by_hash)

    @property
    def test(self) -> Column:
        """A predicate that is true for rows with a hot key; never null."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.slices_by_hash)
        return F.expr(f"{self.hash_sql} IN ({hashes})")

    def own_slice(self, row_key: Sequence[str]) -> Column:
        """Return the row's salt. It is deterministic, so a retried task assigns the same value."""
        return F.pmod(F.hash(*row_key), self._slice_count)

    def every_slice(self) -> Column:
        """Return a generator column that replicates a row for each salt value of its key."""
        return F.explode(F.sequence(F.lit(0), self._slice_count - 1))

    @property
    def _slice_count(self) -> Column:
        entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.slices_by_hash.items()
        )
        return F.when(self.test, F.expr(f"map({entries})[{self.hash_sql}]")).otherwise(
            1
        )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    row_key: Sequence[str] = ("id",),
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key, salting any hot keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Unless Spark broadcasts the
    lookup, the rows of a hot key are salted by their ``row_key`` columns and its lookup rows are
    replicated for each salt. ``sample_from`` is a cheaper DataFrame with the same hot keys.
    """
    sample_source = df if sample_from is None else sample_from
    if _fits_one_task(sample_source) or fits_broadcast(lookup):
        return df.join(lookup, list(keys), how)
    hot_keys = HotKeys.find(sample_source, keys)
    if not hot_keys:
        return df.join(lookup, list(keys), how)
    salted = df.withColumn("_slice", hot_keys.own_slice(row_key))
    replicated = lookup.withColumn("_slice", hot_keys.every_slice())
    return salted.join(replicated, [*keys, "_slice"], how).drop("_slice")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row as columns. Null keys are grouped like any other.

    Regular groups use a window. Hot groups are salted in that window and take their aggregates
    from a broadcast table with one row for each of at most ``MAX_HOT_KEYS`` keys.
    """

    def aggregate_over(*partition_cols: Column | str) -> dict[str, Column]:
        return {
            name: agg.over(Window.partitionBy(*partition_cols))
            for name, agg in aggregates.items()
        }

    hot_keys = HotKeys.find(df if sample_from is None else sample_from, keys)
    if not hot_keys:
        return df.withColumns(aggregate_over(*keys))
    # Materialize the aggregates; otherwise each chained call would double the number of scans.
    agg_struct = F.struct(*(agg.alias(name) for name, agg in aggregates.items())).alias(
        "_whole"
    )
    hot_aggregates = materialize(
        df.filter(hot_keys.test)
        .groupBy(F.struct(*keys).alias("_group"))
        .agg(agg_struct)
    )
    salt = hot_keys.own_slice(["id"] if "id" in df.columns else df.columns)
    result_columns = {
        name: F.expr(f"if(_whole IS NULL, `{name}`, _whole.`{name}`)")
        for name in aggregates
    }
    return (
        df.withColumns(aggregate_over(*keys, salt))
        .join(F.broadcast(hot_aggregates), F.struct(*keys) == F.col("_group"), "left")
        .withColumns(result_columns)
        .drop("_group", "_whole")
    )


def _find_product_hot_keys(
    tables: Sequence[DataFrame], keys: Sequence[str]
) -> list[HotKeys]:
    """Return each table's salt bucket counts for keys whose join output exceeds ``HOT_KEY_ROWS``."""
    spark = tables[0].sparkSession
    hash_sql = _hash_sql(tables[0], keys)
    threshold = HOT_KEY_ROWS.of(spark)
    max_buckets = max_salt_buckets(spark)
    tagged = union_all(
        table.dropna(subset=list(keys)).selectExpr(
            f"{hash_sql} AS key", f"{axis} AS axis"
        )
        for axis, table in enumerate(tables)
    )
    count_exprs = [
        f"greatest(count_if(axis = {axis}), 1)" for axis in range(len(tables))
    ]
    join_sizes = tagged.groupBy("key").agg(
        F.expr(f"1D * {' * '.join(count_exprs)} AS product"),
        F.expr(f"array({', '.join(count_exprs)})"),
    )
    top_keys = join_sizes.filter(F.col("product") > threshold).orderBy(
        F.desc("product")
    )

    buckets_by_table: list[dict[int, int]] = [{} for _ in tables]
    for key, join_size, row_counts in top_keys.take(MAX_HOT_KEYS):
        # Halving the longest side keeps grid cells roughly square, which minimizes replication.
        splits = [1] * len(tables)
        while math.prod(splits) < min(
            max_buckets, join_size, _MIN_SALT_BUCKETS * join_size / threshold
        ):
            axis = max(
                range(len(tables)), key=lambda axis: row_counts[axis] / splits[axis]
            )
            buckets_by_table[axis][key] = splits[axis] = 2 * splits[axis]
    return [HotKeys(hash_sql, buckets_by_hash) for buckets_by_hash in buckets_by_table]


class _SaltGrid:
    """Partitions each hot key's cross product over several tables into a grid of cells.

    Each table with a hot key is one axis. Its rows are salted along their own axis and replicated
    along the others, so each combination of rows is joined in exactly one cell.
    """

    def __init__(self, tables: Sequence[DataFrame], keys: Sequence[str]) -> None:
        spark = tables[0].sparkSession
        hot_keys_by_table = (
            _find_product_hot_keys(tables, keys)
            if tables[1:]
            else [HotKeys.find(tables[0], keys)]
        )
        self.axes = {
            axis: hot_keys
            for axis, hot_keys in enumerate(hot_keys_by_table)
            if hot_keys
        }
        self.columns = [f"_cell{axis}" for axis in self.axes]
        self.join_keys = [*keys, *self.columns]
        self._partitions = shuffle_partitions(spark)

    def place(self, df: DataFrame, salt_axis: int | None = None) -> DataFrame:
        """Salt rows along ``salt_axis``, if any, replicate them along other axes, and repartition."""
        if not self.axes:
            return df
        salted = df
        for column, (axis, hot_keys) in zip(self.columns, self.axes.items()):
            salt = (
                hot_keys.own_slice(df.columns)
                if axis == salt_axis
                else hot_keys.every_slice()
            )
            salted = salted.withColumn(column, salt)
        # An explicit count stops AQE from coalescing partitions that only become large in the join.
        return salted.repartition(self._partitions, *self.join_keys)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two tables that may both have many rows per key."""
    grid = _SaltGrid([left, right], keys)
    return (
        grid.place(left, 0)
        .join(grid.place(right, 1), grid.join_keys)
        .drop(*grid.columns)
    )


def fan_out_join(
    parents: DataFrame,
    children: Sequence[DataFrame],
    key: str,
    details: Sequence[DataFrame] = (),
) -> DataFrame:
    """Left-join ``parents`` to its ``details`` and ``children``, shuffling each table once.

    Parents and details have at most one row per ``key``. A parent gets a row for each combination
    of its child rows. Child rows are salted by a hash of all their columns, so include a column
    that distinguishes otherwise identical rows.
    """
    children = [child.filter(F.isnotnull(key)) for child in children]
    grid = _SaltGrid(children, [key])
    joined = grid.place(parents)
    for detail in details:
        joined = joined.join(grid.place(detail), grid.join_keys, "left")
    for axis, child in enumerate(children):
        salted = grid.place(child, axis)
        if axis not in grid.axes:
            joined = joined.join(salted, grid.join_keys, "left")
            continue
        # A hot key is known to have child rows, so drop the null-padded rows from empty cells.
        joined = joined.join(
            salted.withColumn("_matched", F.lit(True)), grid.join_keys, "left"
        )
        joined = joined.filter(F.col("_matched") | ~grid.axes[axis].test).drop(
            "_matched"
        )
    return joined.drop(*grid.columns)
