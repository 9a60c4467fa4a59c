"""Streaming jobs that process export files as they arrive.

Each job processes all available files, stops and returns its output table. Rerunning with the same
``output`` processes only new files. With a trigger ``interval`` such as ``"1 minute"``, the job
keeps running. Backlogs are processed in micro-batches of about ``batch_bytes`` per table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidyroster.queries.defaults import BATCH_BYTES, TODAY, get_output_store
from tidyroster.sources.parquet import read_table, read_tables, stream_table
from tidyroster.streaming import accounts, logs, reconciliation


def stream_clean_logs(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Clean incoming log entries and quarantine those that fail the cleaning rules."""
    store = get_output_store(spark, output)
    log_stream = stream_table(spark, folder, "user_logs", batch_bytes)
    users, auth = read_tables(spark, folder, "users", "auth")
    logs.clean_logs(log_stream, users, auth, store, interval).awaitTermination()
    return store.read(logs.CLEAN_LOGS)


def stream_user_log_counts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update each user's log count, first and last timestamps and latest action."""
    store = get_output_store(spark, output)
    log_stream = stream_table(spark, folder, "user_logs", batch_bytes)
    logs.count_user_logs(log_stream, store, interval).awaitTermination()
    return store.read(logs.LOG_COUNTS)


def stream_hourly_log_quality(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count blank actions and missing or unknown users per hour in the log stream."""
    store = get_output_store(spark, output)
    log_stream = stream_table(spark, folder, "user_logs", batch_bytes)
    users = read_table(spark, folder, "users")
    logs.monitor_hourly_quality(log_stream, users, store, interval).awaitTermination()
    return store.read(logs.HOURLY_QUALITY)


def stream_quality_monitor(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
    today: date = TODAY,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update the quality monitor's counters from incoming user records."""
    store = get_output_store(spark, output)
    users = stream_table(spark, folder, "users", batch_bytes)
    accounts.monitor_user_quality(users, store, today, interval).awaitTermination()
    return store.read(accounts.QUALITY_COUNTERS)


def stream_oldest_credentials(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Clean and deduplicate credentials by email, keeping the oldest even if it arrives late."""
    store = get_output_store(spark, output)
    auth = stream_table(spark, folder, "auth", batch_bytes)
    accounts.dedupe_credentials(auth, store, interval).awaitTermination()
    return store.read("auth").select("id", "email", "created_at")


def stream_profile_upserts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert profile changes into users, handling late, duplicate and out-of-order events."""
    store = get_output_store(spark, output)
    update_stream = stream_table(spark, folder, "profile_updates", batch_bytes)
    users = read_table(spark, folder, "users")
    accounts.upsert_profiles(update_stream, users, store, interval).awaitTermination()
    return store.read("users")


def stream_unlogged_updates(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Flag profile updates with no matching entry in the log stream."""
    store = get_output_store(spark, output)
    update_stream = stream_table(spark, folder, "profile_updates", batch_bytes)
    log_stream = stream_table(spark, folder, "user_logs", batch_bytes)
    reconciliation.flag_unlogged_updates(
        update_stream, log_stream, store, interval
    ).awaitTermination()
    return store.read(reconciliation.UNLOGGED_UPDATES)
