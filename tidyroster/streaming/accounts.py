"""Streaming jobs for users, credentials and profiles. See ``start_stream`` for ``interval``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyroster.operators import changes, cleaning
from tidyroster.operators.frames import empty_like
from tidyroster.operators.skew import salted_join
from tidyroster.operators.validation import count_user_defects
from tidyroster.sources.store import Changes, Part, TableStore
from tidyroster.streaming.batches import Publish, cached, has_published, start_stream
from tidyroster.threads import map_concurrently

QUALITY_COUNTERS = "quality_counters"
INVALID_CHANGES = "quarantine/streamed_profile_updates"


def monitor_user_quality(
    users_df: DataFrame, store: TableStore, today: date, interval: str | None = None
) -> StreamingQuery:
    """Publish cumulative user defect counts after each batch. Counts are initialized to zero."""

    def process_batch(counts_df: DataFrame, publish: Publish) -> None:
        publish({QUALITY_COUNTERS: counts_df})

    store.create_missing(
        {QUALITY_COUNTERS: count_user_defects(empty_like(users_df), today)}
    )
    running_counts_df = count_user_defects(users_df, today)
    return start_stream(
        running_counts_df,
        store,
        QUALITY_COUNTERS,
        process_batch,
        output_mode="complete",
        interval=interval,
    )


def dedupe_credentials(
    auth_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Incrementally clean and deduplicate credentials into the store's ``auth`` table.

    A late-arriving credential with an earlier timestamp supersedes those already stored. Any number
    of rows can tie for an email, so they are deleted by email, and the streaming state holds only
    timestamps and counts. Batches never read the stored table, so it must start empty.
    """
    valid_df = cleaning.valid_credentials(auth_df)
    # Aggregate per email and timestamp, plus a rollup row per email where "moment" is null.
    counts_df = (
        valid_df.filter("created_at IS NOT NULL")
        .selectExpr("email", "created_at", "explode(array(NULL, created_at)) AS moment")
        .groupBy("email", "moment")
        .agg(F.min("created_at").alias("earliest"), F.count("*").alias("seen"))
    )

    def process_batch(batch_df: DataFrame, publish: Publish) -> None:
        with cached(batch_df) as df:
            incoming_df = df.filter("seen IS NULL")
            state_df = df.filter("seen IS NOT NULL")
            email_stats_df = state_df.groupBy("email").agg(
                F.min("earliest").alias("earliest"),
                F.min_by("seen", "moment").alias("seen"),
            )
            joined_df = salted_join(
                incoming_df.select(auth_df.columns), email_stats_df, ["email"], "left"
            )
            earliest_df = joined_df.filter("created_at = earliest")
            # The earliest timestamp is new if this batch accounts for its entire cumulative count.
            superseded_df = (
                earliest_df.groupBy("email", "created_at", "seen")
                .count()
                .filter("count = seen")
            )
            deduped_df = joined_df.filter(
                "created_at IS NULL OR created_at = earliest"
            ).select(auth_df.columns)
            deletes = Changes(
                "if(created_at IS NULL, NULL, email)",
                empty_like(deduped_df),
                superseded_df,
            )
            publish(upsert={"auth": deletes}, append={"auth": deduped_df})

    created_tables = store.create_missing({"auth": empty_like(auth_df)})
    if not (
        created_tables or has_published(store, "auth") or store.read("auth").isEmpty()
    ):
        raise ValueError(f"{store.folder.location} has credentials from another job")
    combined_df = valid_df.unionByName(counts_df, allowMissingColumns=True)
    return start_stream(
        combined_df,
        store,
        "auth",
        process_batch,
        output_mode="update",
        interval=interval,
    )


def _stream_user_update_times(store: TableStore) -> DataFrame:
    """Stream ``(id, updated_at)`` from the store's ``users`` table, emitting each part once."""
    staging_dir = "_checkpoints/stored_users"
    schema = "id bigint, updated_at timestamp_ntz"

    def stage_part(part: Part) -> None:
        if not store.folder.exists(f"{staging_dir}/{part.folder}/_SUCCESS"):
            timestamps_df = store.spark.read.schema(schema).parquet(
                store.folder.path(part.folder)
            )
            timestamps_df.dropna().write.parquet(
                store.folder.path(f"{staging_dir}/{part.folder}"), "append"
            )

    map_concurrently(store.spark, store.parts("users"), stage_part)
    return store.spark.readStream.schema(schema).parquet(
        store.folder.path(f"{staging_dir}/users/*")
    )


def upsert_profiles(
    feed_df: DataFrame,
    users_df: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply the change feed to the store's ``users`` table, initialized from ``users_df``.

    The streaming state tracks the highest precedence per user across the stored row and all changes.
    Batches therefore never read the stored table, and an older change that arrives late cannot
    restore a deleted user or win a tie.
    """
    store.create_missing({"users": users_df})
    change_versions_df = changes.valid_changes(feed_df).select(
        "id", "updated_at", "change_id"
    )
    # Stored rows have a null change_id, so they rank below changes with the same timestamp.
    versions_df = change_versions_df.unionByName(
        _stream_user_update_times(store), allowMissingColumns=True
    )
    latest_versions_df = versions_df.groupBy(F.col("id").alias("user_id")).agg(
        F.max(changes.change_precedence()).alias("leader")
    )

    def process_batch(batch_df: DataFrame, publish: Publish) -> None:
        with cached(batch_df) as df:
            incoming_df = df.filter("leader IS NULL").drop("leader")
            latest_ids_df = df.filter("leader.change_id IS NOT NULL").select(
                "leader.change_id"
            )
            deduped_df = changes.valid_changes(incoming_df).dropDuplicates(
                ["change_id"]
            )
            latest_df = deduped_df.join(latest_ids_df, "change_id", "left_semi")
            upserts_df = changes.upserted_users(latest_df)
            deletes_df = changes.deleted_users(latest_df)
            upsert = {"users": Changes("id", upserts_df, deletes_df)}
            publish(
                append={INVALID_CHANGES: changes.invalid_changes(incoming_df)},
                upsert=upsert,
            )

    # The streaming state also deduplicates invalid changes across batches.
    changes_df = feed_df.filter(changes.is_valid_change()).union(
        changes.invalid_changes(feed_df)
    )
    combined_df = changes_df.unionByName(latest_versions_df, allowMissingColumns=True)
    return start_stream(
        combined_df,
        store,
        "users",
        process_batch,
        output_mode="update",
        interval=interval,
    )
