"""Jobs for the CLI commands: set up, analyze, clean, validate and report."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tidyroster.operators import cleaning, profiling, validation
from tidyroster.operators.frames import union_with_label
from tidyroster.operators.statistics import column_inventory
from tidyroster.plans import stable_cleaning
from tidyroster.plans.cleaning_run import CleaningRun
from tidyroster.plans.conforming_tables import publish_conforming_tables
from tidyroster.plans.setup import create_tables
from tidyroster.queries.defaults import (
    NOW,
    TODAY,
    resolve_database_name,
    resolve_output_folder,
    get_output_store,
)
from tidyroster.sources.parquet import load_checked_tables, load_tables, read_tables


def setup_account_tables(
    spark: SparkSession,
    folder: str,
    database: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Create and load the account tables, then rerun setup and list the resulting columns."""
    database = resolve_database_name(database)
    create_tables(spark, folder, database, resolve_output_folder(spark, output))
    tables = create_tables(spark, folder, database)
    return union_with_label(
        {table: column_inventory(df) for table, df in tables.by_name().items()}
    )


def analyze_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count users, missing values and malformed emails, and list ten duplicate usernames."""
    return profiling.analyze_quality(*read_tables(spark, folder, "users", "auth"))


def run_full_clean(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = TODAY,
    database: str | None = None,
) -> DataFrame:
    """Back up, clean, publish and serve the five tables; report data quality before and after."""
    run = CleaningRun(
        load_checked_tables(spark, folder), get_output_store(spark, output), today
    )
    return run.clean_and_serve(resolve_database_name(database))


def run_cleaning_script(
    spark: SparkSession, folder: str, output: str | None = None, today: date = TODAY
) -> DataFrame:
    """Back up, clean and publish the five tables, and reconcile the result with the backups."""
    run = CleaningRun(
        load_checked_tables(spark, folder), get_output_store(spark, output), today
    )
    run.clean()
    return run.reconciliation()


def clean_until_stable(
    spark: SparkSession, folder: str, output: str | None = None, today: date = TODAY
) -> DataFrame:
    """Repeat cleaning until convergence, publish the tables and report the changes per pass."""
    raw_tables = load_checked_tables(spark, folder)
    return stable_cleaning.clean_until_stable(
        raw_tables, get_output_store(spark, output), today
    )


def enforce_declared_constraints(
    spark: SparkSession, folder: str, output: str | None = None, today: date = TODAY
) -> DataFrame:
    """Publish cleaned tables that satisfy all declared constraints and list the rejected rows."""
    cleaned = cleaning.clean_tables(load_checked_tables(spark, folder), today)
    return publish_conforming_tables(cleaned, get_output_store(spark, output))


def validate_patterns(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return the first five users failing each of the email, phone and birth date checks."""
    return validation.validate_patterns(
        *read_tables(spark, folder, "users", "auth"), today
    )


def cleaning_summary(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Return a single row with the row counts of the five tables after one cleaning pass."""
    return validation.cleaning_summary(
        cleaning.cleaned_row_counts(load_tables(spark, folder)), now
    )
