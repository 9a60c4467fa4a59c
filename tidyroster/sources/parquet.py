"""Readers for Parquet exports, which have one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyroster.model import SCHEMAS, TABLE_NAMES, AccountTables
from tidyroster.sources.files import join_path
from tidyroster.threads import map_concurrently


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source or has a different type."""


def table_path(export_dir: str, name: str) -> str:
    return join_path(export_dir, f"{name}.parquet")


def read_table(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. No files are opened until an action runs."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(export_dir, name))


def read_tables(spark: SparkSession, export_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, export_dir, name) for name in names]


def load_tables(spark: SparkSession, export_dir: str) -> AccountTables:
    """Read the five account tables with their declared schemas."""
    return AccountTables(*read_tables(spark, export_dir, *TABLE_NAMES))


def load_checked_tables(spark: SparkSession, export_dir: str) -> AccountTables:
    """Validate the files against the declared schemas, then call ``load_tables``.

    Spark reads a missing column as nulls, which would cause cleaning to drop rows for having
    missing values. The commands and cleaning jobs therefore load their input through this function.
    """
    actual_dtypes = map_concurrently(
        spark,
        TABLE_NAMES,
        lambda name: dict(spark.read.parquet(table_path(export_dir, name)).dtypes),
    )
    errors = []
    for name in TABLE_NAMES:
        for field in SCHEMAS[name]:
            expected_type = field.dataType.simpleString()
            actual_type = actual_dtypes[name].get(field.name, "missing")
            if actual_type != expected_type:
                errors.append(
                    f"{name}.{field.name} should be {expected_type} but is {actual_type}"
                )
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    return load_tables(spark, export_dir)


def stream_table(
    spark: SparkSession, export_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    ``batch_bytes`` is a soft limit on micro-batch size. By default, each batch reads all new files.
    """
    # By default, Spark ignores late files that are over a week older than the newest file.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(join_path(export_dir, f"{{{name}.parquet}}"))
