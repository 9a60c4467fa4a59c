"""Workforce reports on users, division assignments and activity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidyroster.operators import activity, directory
from tidyroster.queries.defaults import NOW, get_output_store
from tidyroster.sources.parquet import load_tables, read_table, read_tables


def user_directory(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish one row per cleaned user, with email, roles, current division and activity."""
    store = get_output_store(spark, output)
    store.publish(
        {"user_directory": directory.user_directory(load_tables(spark, folder))}
    )
    return store.read("user_directory")


def division_role_headcounts(spark: SparkSession, folder: str) -> DataFrame:
    """Count cleaned users by division and role, with distinct user counts as subtotals."""
    tables = read_tables(spark, folder, "users", "auth", "user_roles", "user_divisions")
    return directory.division_role_headcounts(*tables)


def top_users_per_division(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most active cleaned users in each division."""
    tables = read_tables(spark, folder, "users", "auth", "user_divisions", "user_logs")
    return directory.top_users_per_division(*tables)


def division_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's division assignments with their validity periods."""
    return activity.division_history(read_table(spark, folder, "user_divisions"))


def activity_by_division_at_time(spark: SparkSession, folder: str) -> DataFrame:
    """Count monthly log entries and users by each user's division as of the event time."""
    return activity.activity_by_division(
        *read_tables(spark, folder, "user_logs", "user_divisions")
    )


def dormant_admins(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Return administrators with no activity in the last 90 days, for an access review."""
    tables = read_tables(spark, folder, "users", "user_roles", "user_logs")
    return activity.dormant_admins(*tables, now)


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's log entries, splitting on inactivity gaps longer than 30 minutes."""
    return activity.user_sessions(read_table(spark, folder, "user_logs"))
