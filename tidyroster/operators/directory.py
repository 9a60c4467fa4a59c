"""Directory, headcount and activity reports for cleaned users.

Each report takes the raw tables and returns the same result as it would on the cleaned ones. Child
rows are aggregated to one row per user before the join to the surviving users, which avoids
cleaning or shuffling individual log entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyroster.functions.labels import first_matching_label
from tidyroster.model import LABEL_COLUMNS, AccountTables
from tidyroster.operators import cleaning
from tidyroster.operators.profiles import latest_divisions, user_emails
from tidyroster.operators.skew import many_to_many_join
from tidyroster.sources.scratch import materialize

SUBTOTAL = "ALL"


def _current_divisions(divisions: DataFrame) -> DataFrame:
    normalized = cleaning.normalize_labelled_rows(
        "user_divisions", divisions.filter("user_id IS NOT NULL")
    )
    return latest_divisions(cleaning.dedupe_child("user_divisions", normalized))


def _aggregate_activity(logs: DataFrame) -> DataFrame:
    by_user = cleaning.normalize_labelled_rows("user_logs", logs).groupBy(
        F.col("user_id").alias("id")
    )
    return by_user.agg(
        F.count("*").alias("log_count"), F.max("created_at").alias("last_log_at")
    )


def _distinct_labels(table: str, rows: DataFrame) -> DataFrame:
    return (
        cleaning.normalize_labelled_rows(table, rows)
        .selectExpr("user_id AS id", LABEL_COLUMNS[table])
        .distinct()
    )


def user_directory(raw: AccountTables) -> DataFrame:
    """Return one row per cleaned user, with email, roles, current division and activity."""
    role_lists = (
        cleaning.normalize_labelled_rows("user_roles", raw.user_roles)
        .groupBy(F.col("user_id").alias("id"))
        .agg(F.sort_array(F.collect_set("role")).alias("roles"))
    )
    return (
        cleaning.surviving_users(raw.users, raw.auth)
        .join(user_emails(raw.users, cleaning.clean_auth(raw.auth)), "id", "left")
        .join(role_lists, "id", "left")
        .join(_current_divisions(raw.user_divisions), "id", "left")
        .join(_aggregate_activity(raw.user_logs), "id", "left")
        .select(
            "id",
            "username",
            "full_name",
            "email",
            F.coalesce("roles", F.array()).alias("roles"),
            "division_name",
            F.coalesce("log_count", F.lit(0)).alias("log_count"),
            "last_log_at",
        )
    )


def division_role_headcounts(
    users: DataFrame, auth: DataFrame, roles: DataFrame, divisions: DataFrame
) -> DataFrame:
    """Count cleaned users by division and role, with subtotals that count each user once.

    Every user gets an extra null label that represents the subtotal. A single join then produces
    all grouping levels and avoids distinct counts.
    """
    survivor_ids = materialize(cleaning.surviving_users(users, auth).select("id"))

    def build_memberships(table: str, rows: DataFrame) -> DataFrame:
        user_labels = survivor_ids.join(
            _distinct_labels(table, rows), "id", "left"
        ).fillna("")
        return user_labels.unionByName(survivor_ids, allowMissingColumns=True)

    pairs = many_to_many_join(
        build_memberships("user_divisions", divisions),
        build_memberships("user_roles", roles),
        ["id"],
    )
    by_division = F.isnotnull("division_name")
    by_role = F.isnotnull("role")
    grouping_levels = {
        "division_role": by_division & by_role,
        "division": by_division,
        "role": by_role,
    }
    return (
        pairs.groupBy("division_name", "role")
        .agg(F.count("*").alias("user_count"))
        .select(
            first_matching_label(grouping_levels, "total").alias("grouping_level"), "*"
        )
        .fillna(SUBTOTAL)
    )


def top_users_per_division(
    users: DataFrame,
    auth: DataFrame,
    divisions: DataFrame,
    logs: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` most active cleaned users per division, breaking ties by lowest id.

    Spark applies the limit on ``place`` in each task before the shuffle, so even the largest
    division shuffles few rows.
    """
    members = (
        cleaning.surviving_users(users, auth)
        .join(_current_divisions(divisions), "id")
        .join(_aggregate_activity(logs), "id", "left")
        .fillna(0, ["log_count"])
    )
    activity_window = Window.partitionBy("division_name").orderBy(
        F.desc("log_count"), "id"
    )
    return (
        members.withColumn("place", F.row_number().over(activity_window))
        .filter(F.col("place") <= top_n)
        .select("division_name", "place", "id", "username", "log_count")
    )
