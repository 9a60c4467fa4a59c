"""Queries for the tables after a single cleaning pass, and reports on that pass's impact."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidyroster.operators import cleaning, removals, validation
from tidyroster.operators.frames import union_with_label
from tidyroster.operators.impact import DryRun
from tidyroster.operators.statistics import table_totals
from tidyroster.queries.defaults import TODAY, get_output_store
from tidyroster.sources.parquet import load_tables, read_table, read_tables


def clean_auth(spark: SparkSession, folder: str) -> DataFrame:
    """Return the oldest credential for each valid, normalized email."""
    return cleaning.clean_auth(read_table(spark, folder, "auth"))


def standardize_user_fields(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Standardize every user's phone number, username, name, birth date and bios."""
    return cleaning.standardize_user_fields(read_table(spark, folder, "users"), today)


def clean_users(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Return standardized users that have a valid credential, a full name and a username.

    Deduplicates by username, keeping the oldest row.
    """
    users, auth = read_tables(spark, folder, "users", "auth")
    return cleaning.clean_users(users, cleaning.find_survivors(users, auth), today)


def _clean_child(spark: SparkSession, folder: str, table: str) -> DataFrame:
    child_df, users, auth = read_tables(spark, folder, table, "users", "auth")
    return cleaning.clean_child(table, child_df, cleaning.find_survivors(users, auth))


def clean_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Drop blank or orphaned role grants, normalize, and keep the oldest per user and role."""
    return _clean_child(spark, folder, "user_roles")


def clean_divisions(spark: SparkSession, folder: str) -> DataFrame:
    """Drop blank or orphaned assignments, normalize, and keep the oldest per user and division."""
    return _clean_child(spark, folder, "user_divisions")


def clean_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Drop blank or orphaned log entries and normalize the actions."""
    return _clean_child(spark, folder, "user_logs")


def clean_tables(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Return control totals for all five tables after one pass, without publishing anything."""
    return table_totals(cleaning.clean_tables(load_tables(spark, folder), today))


def final_quality_report(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Report the defects that remain in ``users`` after cleaning."""
    return validation.final_quality_report(clean_users(spark, folder, today), today)


def remaining_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Count the usernames and emails that are still duplicated after cleaning."""
    users, auth = read_tables(spark, folder, "users", "auth")
    surviving_users = cleaning.surviving_users(users, auth)
    return validation.count_remaining_duplicates(
        surviving_users, cleaning.clean_auth(auth)
    )


def cleaning_step_impact(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Count the rows that each of the twenty cleaning steps would change or remove."""
    return DryRun(load_tables(spark, folder), today).by_step()


def quarantine_removed_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the raw rows that cleaning removes as ``quarantine/<table>``; return the reasons."""
    store = get_output_store(spark, output)
    removed = removals.removed_rows(load_tables(spark, folder))
    store.publish({f"quarantine/{table}": df for table, df in removed.items()})
    return union_with_label(
        {
            table: store.read(f"quarantine/{table}").select("id", "reason")
            for table in removed
        }
    )


def cleaning_change_log(
    spark: SparkSession, folder: str, output: str | None = None, today: date = TODAY
) -> DataFrame:
    """Publish the old and new values of every field that cleaning modifies as ``change_log``."""
    store = get_output_store(spark, output)
    store.publish(
        {"change_log": removals.change_log(load_tables(spark, folder), today)}
    )
    return store.read("change_log")
