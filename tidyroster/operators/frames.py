"""Small helpers for assembling reports from several DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(
    dfs: Mapping[str | int, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Union the DataFrames, adding each one's key as a leading column named ``label``."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()
    )


def count_rows(df: DataFrame, alias: str) -> DataFrame:
    """Return the row count as a lazily evaluated, single-row DataFrame."""
    return df.agg(F.count("*").alias(alias))


def count_by(df: DataFrame, key: str, alias: str) -> DataFrame:
    """Count the rows for each non-null value of ``key``."""
    return df.filter(F.isnotnull(key)).groupBy(key).agg(F.count("*").alias(alias))


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the columns of ``df``, which may be streaming."""
    columns = [f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in df.dtypes]
    return df.sparkSession.range(1).selectExpr(*columns).limit(0)
