"""Skew-tolerant window functions that never require a whole group or table in one task.

Rows are range-partitioned into consecutive *slices*. Each slice is processed independently, and one
summary row per slice carries state across the boundaries. Range bounds come from a sample that
differs between executions, so the sliced rows are materialized before they are read twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidyroster.operators.skew import HotKeys, max_salt_buckets
from tidyroster.sources.scratch import materialize


@dataclass(frozen=True)
class Previous:
    """The last non-null value of ``column`` in the group's preceding rows."""

    column: str

    def within(self, window: WindowSpec) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(self.column, ignorenulls=True).over(preceding)

    def carry(self, sort_key: Column, summary_window: WindowSpec) -> Column:
        last_value = F.max_by(self.column, F.when(F.isnotnull(self.column), sort_key))
        preceding = summary_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(last_value, ignorenulls=True).over(preceding)

    def resume(self, window: WindowSpec, carry_value: Column) -> Column:
        return F.coalesce(self.within(window), carry_value)


@dataclass(frozen=True)
class Following:
    """The value of ``column`` in the group's next row; null in its last row."""

    column: str

    def within(self, window: WindowSpec) -> Column:
        return F.lead(self.column).over(window)

    def carry(self, sort_key: Column, summary_window: WindowSpec) -> Column:
        return F.lead(F.min_by(self.column, sort_key)).over(summary_window)

    def resume(self, window: WindowSpec, carry_value: Column) -> Column:
        is_last_in_slice = F.lead(F.lit(True)).over(window).isNull()
        return F.when(is_last_in_slice, carry_value).otherwise(self.within(window))


@dataclass(frozen=True)
class RunningCount:
    """The group's running count of rows where ``column`` is true, including the current row."""

    column: str

    def within(self, window: WindowSpec) -> Column:
        return F.count_if(self.column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def carry(self, sort_key: Column, summary_window: WindowSpec) -> Column:
        preceding = summary_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.sum(F.count_if(self.column)).over(preceding)

    def resume(self, window: WindowSpec, carry_value: Column) -> Column:
        return self.within(window) + F.coalesce(carry_value, F.lit(0))


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, Previous | Following | RunningCount],
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ``order``, ascending, nulls first.

    ``order`` must have no ties within a group. Non-skewed groups use a single window
    (``within``). Hot groups are sliced: ``carry`` computes each slice's boundary state from the
    slice summaries, and ``resume`` combines that state with a window over the slice alone.
    """
    group_window = Window.partitionBy(*keys).orderBy(*order)
    window_exprs = {
        name: column.within(group_window) for name, column in columns.items()
    }
    hot_keys = HotKeys.find(df if sample_from is None else sample_from, keys)
    if not hot_keys:
        return df.withColumns(window_exprs)

    slice_count = min(
        sum(hot_keys.slices_by_hash.values()), max_salt_buckets(df.sparkSession)
    )
    partitioned = df.filter(hot_keys.test).repartitionByRange(
        slice_count, *keys, *order
    )
    sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    sliced = sliced.withColumn("_group", F.struct(*keys))

    # Slices are consecutive, so the boundary state has at most one row per slice plus one per hot key.
    summary_window = Window.partitionBy("_group").orderBy("_slice")
    sort_key = F.struct(*order)
    boundary_state = sliced.groupBy("_group", "_slice").agg(
        *(
            column.carry(sort_key, summary_window).alias(name)
            for name, column in columns.items()
        )
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    hot_result = sliced.join(
        F.broadcast(boundary_state), ["_group", "_slice"]
    ).withColumns(
        {
            name: column.resume(slice_window, F.col(name))
            for name, column in columns.items()
        }
    )
    return (
        df.filter(~hot_keys.test)
        .withColumns(window_exprs)
        .unionByName(hot_result.drop("_group", "_slice"))
    )


def number_rows(df: DataFrame, order: str, alias: str) -> DataFrame:
    """Add a gapless, 1-based row number named ``alias``, sorted by the unique column ``order``."""
    partitioned = df.repartitionByRange(order).sortWithinPartitions(order)
    helper_columns = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sliced = materialize(partitioned.withColumns(helper_columns))

    # ``_serial`` is consecutive within a slice, so one offset per slice gives the row number.
    slice_stats = sliced.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    offsets = [0] * (max((stats[0] for stats in slice_stats), default=0) + 1)
    next_number = 1
    for slice_id, first_serial, row_count in sorted(slice_stats):
        offsets[slice_id] = next_number - first_serial
        next_number += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_slice]")
    return sliced.withColumn(alias, F.col("_serial") + offset).drop(*helper_columns)
