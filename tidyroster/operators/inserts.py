"""Database-style defaults for inserted rows: auto-increment ids and timestamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyroster.functions.times import timestamp_literal
from tidyroster.operators.ordered import number_rows

# Columns that default to the insert timestamp when omitted.
TIME_COLUMNS = ("created_at", "updated_at")


def insert_time(now: datetime | None) -> Column:
    """Return ``now`` as a literal, or the current local timestamp if it is ``None``."""
    return F.localtimestamp() if now is None else timestamp_literal(now)


def max_id(df: DataFrame) -> Column:
    """Return the table's maximum id as a scalar subquery; 0 if the table is empty."""
    return df.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()


def fill_missing_columns(
    df: DataFrame, schema: StructType, now: datetime | None = None
) -> DataFrame:
    """Conform ``df`` to ``schema``, with defaults for missing columns. Explicit nulls are kept."""
    defaults = {
        field.name: insert_time(now) if field.name in TIME_COLUMNS else F.lit(None)
        for field in schema
        if field.name not in df.columns
    }
    return df.withColumns(defaults).to(schema)


def append_with_defaults(
    existing: DataFrame, batch: DataFrame, order: str, now: datetime | None = None
) -> DataFrame:
    """Append ``batch`` to ``existing``, assigning the next ids by its unique ``order`` column."""
    numbered = number_rows(batch, order, "_place")
    with_ids = numbered.withColumn("id", max_id(existing) + F.col("_place"))
    return existing.unionByName(fill_missing_columns(with_ids, existing.schema, now))
