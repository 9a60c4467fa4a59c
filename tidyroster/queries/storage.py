"""Table loading, publishing, storage layout, archiving and export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidyroster.model import SCHEMAS
from tidyroster.operators.cleaning import clean_tables
from tidyroster.operators.profiles import key_lookups
from tidyroster.operators.statistics import table_totals
from tidyroster.plans import log_loads
from tidyroster.queries import defaults
from tidyroster.sources import parquet
from tidyroster.sources.csv import read_csv, write_csv
from tidyroster.sources.keyed_layout import write_keyed_account_tables


def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Validate an export against the declared schemas and return each table's control totals."""
    return table_totals(parquet.load_checked_tables(spark, folder))


def publish_tables(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Publish only the five cleaned tables, then read them back and return their control totals."""
    store = defaults.get_output_store(spark, output)
    store.publish(
        clean_tables(parquet.load_checked_tables(spark, folder), today).by_name()
    )
    return table_totals(store.read_accounts())


def keyed_table_layout(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = defaults.TODAY,
    database: str | None = None,
    user_id: int = defaults.USER_ID,
    division: str = defaults.DIVISION,
) -> DataFrame:
    """Write the cleaned tables in a lookup-optimized layout and query each of the seven keys."""
    cleaned = clean_tables(parquet.load_checked_tables(spark, folder), today)
    location = defaults.resolve_output_folder(spark, output)
    keyed_tables = write_keyed_account_tables(
        cleaned, defaults.resolve_database_name(database), location
    )
    return key_lookups(keyed_tables, user_id, division)


def archive_logs_by_month(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Add logs to an archive partitioned by month, then read back and summarize each partition."""
    archive_path = defaults.resolve_output_folder(spark, output)
    log_loads.archive_logs(parquet.read_table(spark, folder, "user_logs"), archive_path)
    return log_loads.summarize_archive(log_loads.read_archive(spark, archive_path))


def users_csv_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the users to a new folder of CSV files and read them back."""
    export_path = defaults.resolve_output_folder(spark, output)
    write_csv(parquet.read_table(spark, folder, "users"), export_path)
    return read_csv(spark, export_path, SCHEMAS["users"])
