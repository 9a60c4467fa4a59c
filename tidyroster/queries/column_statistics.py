"""Exact and approximate column statistics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidyroster.model import TABLE_NAMES, AccountTables
from tidyroster.operators import estimates, statistics
from tidyroster.operators.cleaning import clean_tables
from tidyroster.queries.defaults import (
    TODAY,
    resolve_database_name,
    resolve_output_folder,
    get_output_store,
)
from tidyroster.sources.catalog import read_column_statistics
from tidyroster.sources.keyed_layout import write_keyed_account_tables
from tidyroster.sources.parquet import load_tables, read_table
from tidyroster.threads import map_concurrently


def table_stats(
    spark: SparkSession, folder: str, output: str | None = None, today: date = TODAY
) -> DataFrame:
    """Publish the cleaned tables with exact row, null and distinct counts; return the counts."""
    store = get_output_store(spark, output)
    cleaned = clean_tables(load_tables(spark, folder), today)
    parts = map_concurrently(
        spark, TABLE_NAMES, lambda table: store.write(table, cleaned[table])
    )
    written_tables = AccountTables.from_reader(
        lambda table: store.read_parts(parts[table])
    )
    parts["table_stats"] = store.write(
        "table_stats", statistics.table_stats(written_tables)
    )
    store.commit(parts)
    return store.read("table_stats")


def record_planner_statistics(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = TODAY,
    database: str | None = None,
) -> DataFrame:
    """Write the cleaned tables to the catalog and return the optimizer's column statistics."""
    database = resolve_database_name(database)
    cleaned = clean_tables(load_tables(spark, folder), today)
    write_keyed_account_tables(cleaned, database, resolve_output_folder(spark, output))
    return read_column_statistics(spark, database, TABLE_NAMES)


def approx_distinct_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for every raw column."""
    return estimates.approx_distinct_stats(load_tables(spark, folder))


def approx_histogram_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate equi-height histograms of creation time per table, usable as load split points."""
    return estimates.approx_histogram_bounds(load_tables(spark, folder))


def approx_common_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent keys and labels to detect hot user keys and placeholder values."""
    return estimates.approx_common_values(load_tables(spark, folder))


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each date in the log."""
    return estimates.approx_active_users(read_table(spark, folder, "user_logs"))


def sampled_defect_rates(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Estimate the quality monitor's defect rates from a reproducible 10% sample of users."""
    return estimates.sampled_defect_rates(read_table(spark, folder, "users"), today)
