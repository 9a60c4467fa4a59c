"""Ingestion jobs for the three feeds: signups, log files and profile updates.

The source export is never modified. Jobs that append to a table create a working copy in their
output and reuse it on later runs with the same output.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tidyroster.model import AccountTables
from tidyroster.operators import changes, cleaning
from tidyroster.operators.frames import union_with_label
from tidyroster.plans import log_loads, profile_changes, signup_loads
from tidyroster.plans.recurring_run import RecurringRun
from tidyroster.queries.defaults import NOW, TODAY, get_output_store
from tidyroster.sources.parquet import (
    load_checked_tables,
    load_tables,
    read_table,
    read_tables,
)


def admit_signups(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate signups against declared constraints; publish valid rows and quarantine the rest."""
    tables = read_tables(spark, folder, "signups", "auth", "users")
    return signup_loads.validate_signups(get_output_store(spark, output), *tables)


def append_signups_with_defaults(
    spark: SparkSession, folder: str, output: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Append signups to auth and users with new IDs and default timestamps; return loaded rows."""
    batch, auth, users = read_tables(spark, folder, "signups", "auth", "users")
    store = get_output_store(spark, output)
    store.create_missing({"auth": auth, "users": users})
    signup_loads.append_signups(store, batch, now)
    return signup_loads.read_loaded_accounts(store)


def ingest_log_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest exported CSV log lines and return each line's load status and parsed values."""
    lines, logs = read_tables(spark, folder, "log_lines", "user_logs")
    store = get_output_store(spark, output)
    store.create_missing({"user_logs": logs})
    return log_loads.ingest_log_lines(store, lines)


def merge_profile_updates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge each user's latest change from the change feed and publish the users table."""
    users, batch = read_tables(spark, folder, "users", "profile_updates")
    store = get_output_store(spark, output)
    return profile_changes.merge_updates(store, store.read_or("users", users), batch)


def cascade_user_deletes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cascade user deletes across the five tables, publish them and list the deleted rows."""
    store = get_output_store(spark, output)
    raw_tables = load_tables(spark, folder)
    tables = AccountTables.from_reader(
        lambda table: store.read_or(table, raw_tables[table])
    )
    batch = read_table(spark, folder, "profile_updates")
    return profile_changes.erase_deleted_users(store, tables, batch)


def profile_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish every profile version with its validity period (SCD Type 2)."""
    history = changes.profile_history(
        *read_tables(spark, folder, "users", "profile_updates")
    )
    store = get_output_store(spark, output)
    store.publish({"profile_history": history})
    return store.read("profile_history")


def reclean_after_updates(
    spark: SparkSession, folder: str, output: str | None = None, today: date = TODAY
) -> DataFrame:
    """Refresh the published cleaned users from the change feed and list the users that changed."""
    users, auth, batch = read_tables(spark, folder, "users", "auth", "profile_updates")
    store = get_output_store(spark, output)
    if "users" not in store:
        retained_users = cleaning.find_survivors(users, auth)
        store.publish({"users": cleaning.clean_users(users, retained_users, today)})
    store.create_missing({profile_changes.RAW_USERS: users})
    return profile_changes.reclean_users(store, auth, batch, today)


def load_feeds_and_reclean(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = TODAY,
    now: datetime = NOW,
    feeds: str | None = None,
) -> DataFrame:
    """Clean the stored tables, load all three feeds and clean again; return both runs' totals."""
    run = RecurringRun(
        get_output_store(spark, output), load_checked_tables(spark, folder)
    )
    initial_totals = run.clean(today)
    run.load(feeds or folder, now)
    return union_with_label({1: initial_totals, 2: run.clean(today)}, "run_number")
