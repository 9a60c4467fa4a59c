"""Streaming reconciliation of the profile change feed against the activity log.

Either side can arrive arbitrarily late, which rules out a watermarked stream-stream join. An update
with no matching log entry is flagged immediately, and cleared when a match arrives.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyroster.functions.times import interval_literal, time_bucket_start
from tidyroster.operators.cleaning import normalize_label
from tidyroster.operators.frames import empty_like
from tidyroster.sources.store import Changes, TableStore
from tidyroster.streaming.batches import Publish, cached, start_stream

UNLOGGED_UPDATES = "unlogged_updates"

UPDATE_ACTION = "profile_updated"
TOLERANCE = timedelta(minutes=5)


def flag_unlogged_updates(
    feed_df: DataFrame,
    logs_df: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of updates that have no matching log entry within ``TOLERANCE``.

    The streaming state has one row per user and time bucket of width ``TOLERANCE``, holding the
    bucket's updates and the time bounds covered by log entries. Each batch updates only the buckets
    it has rows for.
    """
    updates_df = feed_df.filter("change_type = 'update'").select(
        "change_id", "user_id", "updated_at"
    )
    update_logs_df = logs_df.filter(
        normalize_label("user_logs") == UPDATE_ACTION
    ).select("user_id", "created_at")

    # A log entry covers the end of the previous bucket, all of its own, and the start of the next.
    logged_at = F.col("created_at")
    tolerance = interval_literal(TOLERANCE)
    coverage_points = F.posexplode(
        F.array(logged_at - tolerance, logged_at, logged_at + tolerance)
    ).alias("side", "moment")
    coverage_df = update_logs_df.dropna().select(
        "user_id", "created_at", coverage_points
    )
    update_events_df = updates_df.dropna().selectExpr(
        "user_id", "updated_at AS moment", "struct(change_id, updated_at) AS claim"
    )
    buckets_df = (
        update_events_df.unionByName(coverage_df, allowMissingColumns=True)
        .withColumn("slot", time_bucket_start("moment", TOLERANCE))
        .groupBy("user_id", "slot")
        .agg(
            F.collect_set("claim").alias("claims"),
            F.min(F.when(F.col("side") == 0, logged_at - tolerance)).alias(
                "covered_from"
            ),
            F.max(F.when(F.col("side") > 0, logged_at + tolerance)).alias(
                "covered_until"
            ),
        )
    )

    def process_batch(batch_df: DataFrame, publish: Publish) -> None:
        with cached(
            batch_df.select("*", F.inline("claims")).drop("claims")
        ) as affected_df:
            is_matched = "coalesce(updated_at >= covered_from OR updated_at <= covered_until, false)"
            unmatched_df = affected_df.filter(f"NOT {is_matched}").select(
                updates_df.columns
            )
            changes = Changes(
                "change_id", unmatched_df, deleted=affected_df.filter(is_matched)
            )
            publish(upsert={UNLOGGED_UPDATES: changes})

    store.create_missing({UNLOGGED_UPDATES: empty_like(updates_df)})
    return start_stream(
        buckets_df,
        store,
        UNLOGGED_UPDATES,
        process_batch,
        output_mode="update",
        interval=interval,
    )
