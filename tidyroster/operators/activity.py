"""User activity and division history, derived from raw logs and division assignments."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyroster.functions.labels import is_distinct_from
from tidyroster.functions.times import (
    interval_literal,
    month_label,
    time_bucket_start,
    timestamp_literal,
)
from tidyroster.operators.cleaning import normalize_child, normalize_label
from tidyroster.operators.ordered import Following, Previous, with_window_columns

SESSION_GAP = timedelta(minutes=30)
REVIEW_PERIOD = timedelta(days=90)


def _drop_missing_user_or_time(df: DataFrame) -> DataFrame:
    return df.filter("user_id IS NOT NULL AND created_at IS NOT NULL")


def activity_slots(logs: DataFrame, bucket_size: timedelta) -> DataFrame:
    """Aggregate logs into fixed time buckets as ``(user_id, slot, first_at, last_at, entries)``.

    The result has at most one row per user and bucket, regardless of log volume.
    """
    bucketed_logs = _drop_missing_user_or_time(logs).withColumn(
        "slot", time_bucket_start("created_at", bucket_size)
    )
    return bucketed_logs.groupBy("user_id", "slot").agg(
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.count("*").alias("entries"),
    )


def user_sessions(logs: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each user's logs, starting a new session after inactivity longer than ``gap``.

    Entries in a time bucket of size ``gap`` always share a session, so the window runs over
    pre-aggregated buckets: at most 48 per user per day with the default gap.
    """
    user_window = Window.partitionBy("user_id").orderBy("slot")
    idle_time = F.col("first_at") - F.lag("last_at").over(user_window)
    return (
        activity_slots(logs, gap)
        .withColumn("resumes", idle_time > interval_literal(gap))
        .withColumn("session", F.count_if("resumes").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("entries").alias("log_count"),
        )
        .drop("session")
    )


def dormant_admins(
    users: DataFrame,
    roles: DataFrame,
    logs: DataFrame,
    now: datetime,
    period: timedelta = REVIEW_PERIOD,
) -> DataFrame:
    """Return administrators with no log entries in the ``period`` before ``now``."""
    user_key = F.col("user_id").alias("id")
    admin_grants = roles.filter(normalize_label("user_roles") == "admin")
    admins = admin_grants.groupBy(user_key).agg(
        F.min("created_at").alias("admin_since")
    )
    past_logs = logs.filter(F.col("created_at") < timestamp_literal(now))
    last_seen = past_logs.groupBy(user_key).agg(
        F.max("created_at").alias("last_log_at")
    )
    return (
        users.select("id", "username")
        .join(admins, "id")
        .join(last_seen, "id", "left")
        .filter(
            F.isnull("last_log_at")
            | (F.col("last_log_at") < timestamp_literal(now - period))
        )
    )


def _division_changes(divisions: DataFrame) -> DataFrame:
    """Return ``(user_id, created_at, division_name)``, breaking timestamp ties by highest id."""
    assignments = normalize_child(
        "user_divisions", _drop_missing_user_or_time(divisions)
    ).filter("division_name != ''")
    by_user_and_time = assignments.groupBy("user_id", "created_at")
    return by_user_and_time.agg(F.max_by("division_name", "id").alias("division_name"))


def division_history(divisions: DataFrame) -> DataFrame:
    """Build each user's contiguous SCD Type 2 division history; ``valid_to`` is null if current."""
    window_kwargs = {
        "keys": ["user_id"],
        "order": ["created_at"],
        "sample_from": _drop_missing_user_or_time(divisions),
    }
    changes = with_window_columns(
        _division_changes(divisions),
        columns={"before": Previous("division_name")},
        **window_kwargs,
    )
    transfers = changes.filter(
        is_distinct_from(F.col("division_name"), F.col("before"))
    )
    periods = with_window_columns(
        transfers, columns={"valid_to": Following("created_at")}, **window_kwargs
    )
    return periods.selectExpr(
        "user_id", "created_at AS valid_from", "valid_to", "division_name"
    )


def activity_by_division(logs: DataFrame, divisions: DataFrame) -> DataFrame:
    """Count log entries and users by month and by each user's division at event time.

    The as-of lookup unions logs and division changes into one timeline, then forward-fills the
    division. A join would pair each of a user's log entries with all of their division changes.
    """
    entries = logs.filter("created_at IS NOT NULL").select(
        "user_id", "created_at", "id"
    )
    # Division changes have a null id, so they sort before log entries with the same timestamp.
    timeline = entries.unionByName(
        _division_changes(divisions), allowMissingColumns=True
    )
    enriched_timeline = with_window_columns(
        timeline,
        ["user_id"],
        ["created_at", "id"],
        {"division_then": Previous("division_name")},
        sample_from=logs.select("user_id").union(divisions.select("user_id")),
    )
    return (
        enriched_timeline.filter("id IS NOT NULL")
        .groupBy(
            F.trunc(F.to_date("created_at"), "month").alias("month"),
            F.coalesce("division_then", F.lit("")).alias("division_name"),
            "user_id",
        )
        .count()
        .groupBy(month_label("month").alias("log_month"), "division_name")
        .agg(F.sum("count").alias("log_count"), F.count("user_id").alias("user_count"))
    )
