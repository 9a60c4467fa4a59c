"""Streaming jobs for log entries. See ``start_stream`` for ``interval``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyroster.functions.text import is_blank
from tidyroster.functions.times import time_bucket_start
from tidyroster.operators import cleaning, removals
from tidyroster.operators.counts import merge_counts
from tidyroster.operators.frames import empty_like
from tidyroster.sources.store import Changes, TableStore
from tidyroster.streaming.batches import Publish, start_stream

CLEAN_LOGS = "user_logs"
REJECTED_LOGS = "quarantine/user_logs"
LOG_COUNTS = "user_log_counts"
HOURLY_QUALITY = "hourly_log_quality"


def clean_logs(
    logs_df: DataFrame,
    users_df: DataFrame,
    auth_df: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Append cleaned entries to the log table and quarantine rejected entries with a reason.

    The raw ``users_df`` and ``auth_df`` tables are validated once, when the stream starts.
    """
    user_ids = removals.build_user_id_set(removals.classify_users(users_df, auth_df))

    def split_by_validity(df: DataFrame) -> dict[str, DataFrame]:
        classified_df = removals.classify_child_rows("user_logs", df, user_ids)
        valid_df = cleaning.normalize_child(
            "user_logs", removals.retained_rows(classified_df)
        )
        return {CLEAN_LOGS: valid_df, REJECTED_LOGS: removals.removed(classified_df)}

    def process_batch(batch_df: DataFrame, publish: Publish) -> None:
        publish(append=split_by_validity(batch_df))

    store.create_missing(split_by_validity(empty_like(logs_df)))
    return start_stream(logs_df, store, CLEAN_LOGS, process_batch, interval=interval)


def count_user_logs(
    logs_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of each user's log count, first and last timestamps, and last action.

    The streaming state is one small row per user, and each batch upserts only the users it contains.
    """
    recency_key = F.when(F.isnotnull("created_at"), F.struct("created_at", "id"))
    user_stats_df = (
        logs_df.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("log_count"),
            F.min("created_at").alias("first_log_at"),
            F.max("created_at").alias("last_log_at"),
            F.max_by("action", recency_key).alias("last_action"),
        )
    )

    def process_batch(batch_df: DataFrame, publish: Publish) -> None:
        publish(upsert={LOG_COUNTS: Changes("user_id", batch_df)})

    store.create_missing({LOG_COUNTS: empty_like(user_stats_df)})
    return start_stream(
        user_stats_df,
        store,
        LOG_COUNTS,
        process_batch,
        output_mode="update",
        interval=interval,
    )


def hourly_quality(logs_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Count total, blank-action, null-user and unknown-user log entries per clock hour.

    Pre-aggregating by hour and user avoids join skew by reducing a hot user to one row per hour.
    """
    hourly_df = logs_df.withColumn(
        "hour_start", time_bucket_start("created_at", timedelta(hours=1))
    )
    user_counts_df = hourly_df.groupBy("hour_start", "user_id").agg(
        F.count("*").alias("entries"), F.count_if(is_blank("action")).alias("blanks")
    )
    known_users_df = users_df.selectExpr("id AS user_id", "true AS is_known")
    return (
        user_counts_df.join(known_users_df, "user_id", "left")
        .groupBy("hour_start")
        .agg(
            F.expr("sum(entries) AS total_rows"),
            F.expr("sum(blanks) AS blank_action"),
            F.expr("sum(if(user_id IS NULL, entries, 0)) AS null_user"),
            F.expr("sum(if(user_id IS NULL OR is_known, 0, entries)) AS unknown_user"),
        )
    )


def monitor_hourly_quality(
    logs_df: DataFrame,
    users_df: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of ``hourly_quality`` metrics. Late entries update their event-time hour."""

    def process_batch(batch_df: DataFrame, publish: Publish) -> None:
        totals_df = merge_counts(
            hourly_quality(batch_df, users_df), store.read(HOURLY_QUALITY), "hour_start"
        )
        publish(upsert={HOURLY_QUALITY: Changes("hour_start", totals_df)})

    store.create_missing(
        {HOURLY_QUALITY: hourly_quality(empty_like(logs_df), users_df)}
    )
    return start_stream(
        logs_df, store, HOURLY_QUALITY, process_batch, interval=interval
    )
