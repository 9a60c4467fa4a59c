"""Per-user row counts of the child tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyroster.model import COUNT_COLUMNS
from tidyroster.operators.frames import union_all


def child_counts(child_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(id, log_count, role_count, division_count)`` for each user id in ``child_tables``.

    The tables share a single aggregation, which combines each user's rows before the shuffle.
    """
    tagged_user_ids = union_all(
        child_tables[table].selectExpr("user_id AS id", f"{table_index} AS origin")
        for table_index, table in enumerate(COUNT_COLUMNS)
        if table in child_tables
    )
    count_exprs = [
        F.expr(f"count_if(origin = {table_index}) AS {column}")
        for table_index, column in enumerate(COUNT_COLUMNS.values())
    ]
    return tagged_user_ids.filter("id IS NOT NULL").groupBy("id").agg(*count_exprs)


def with_counts(users: DataFrame, counts: DataFrame) -> DataFrame:
    """Join ``users`` to their ``child_counts``, defaulting to 0 for users with no child rows."""
    return users.join(counts, "id", "left").fillna(0, list(COUNT_COLUMNS.values()))


def merge_counts(increments: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return updated totals for the keys in ``increments``. All non-key columns must be counts."""
    count_columns = [column for column in increments.columns if column != key]
    previous_counts = stored.select(key, F.struct(*count_columns).alias("earlier"))
    return increments.join(previous_counts, key, "left").selectExpr(
        key,
        *(
            f"{column} + coalesce(earlier.{column}, 0) AS {column}"
            for column in count_columns
        ),
    )
