"""Repairs that preserve rows cleaning would orphan or delete, and backfill missing data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyroster.functions.text import fold, is_blank
from tidyroster.operators import cleaning
from tidyroster.operators.inserts import append_with_defaults
from tidyroster.operators.skew import with_group_aggregates, salted_join

# A merged account takes each of these fields from the oldest duplicate with a non-blank value.
MERGED_FIELDS = ("full_name", "birth_date", "address", "phone_number")

DEFAULT_ROLE = "user"


def _oldest_first_key() -> Column:
    """Return a sort key for ascending ``created_at``, with nulls last and ties broken by id."""
    return F.struct(F.isnull("created_at"), "created_at", "id")


def find_users_to_relink(cleaned_users: DataFrame, auth: DataFrame) -> DataFrame:
    """Return ``(id, old_auth_id, new_auth_id, email)`` for users orphaned by auth deduplication.

    ``auth`` is the raw table. The new credential is the oldest with the same email.
    """
    aggregates = {
        "earliest": F.min("created_at"),
        "new_auth_id": F.min_by("id", _oldest_first_key()),
    }
    credentials = with_group_aggregates(
        cleaning.valid_credentials(auth), ["email"], aggregates
    )
    duplicates = credentials.filter("created_at > earliest")
    auth_id_map = duplicates.selectExpr("id AS old_auth_id", "new_auth_id", "email")
    user_auth_ids = cleaned_users.selectExpr("id", "auth_id AS old_auth_id")
    orphaned_users = salted_join(user_auth_ids, auth_id_map, ["old_auth_id"], "inner")
    return orphaned_users.select("id", "old_auth_id", "new_auth_id", "email")


def relink_credentials(users: DataFrame, orphaned_users: DataFrame) -> DataFrame:
    """Return ``users`` with ``auth_id`` updated for those found by ``find_users_to_relink``."""
    joined = users.join(orphaned_users.select("id", "new_auth_id"), "id", "left")
    return joined.withColumn("auth_id", F.coalesce("new_auth_id", "auth_id")).drop(
        "new_auth_id"
    )


def build_merge_map(users: DataFrame) -> DataFrame:
    """Return ``(id, survivor_id)``, mapping all users who share a username to the oldest one."""
    candidates = users.filter(~is_blank("username"))
    candidates = candidates.select(
        "id", fold("username").alias("username"), "created_at"
    )
    aggregates = {
        "survivor_id": F.min_by("id", _oldest_first_key()),
        "members": F.count("*"),
    }
    return (
        with_group_aggregates(candidates, ["username"], aggregates)
        .filter("members > 1")
        .select("id", "survivor_id")
    )


def merged_accounts(users: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Return one row per duplicate group in ``merge_map``, with its merged field values."""

    def first_non_blank(field: str) -> Column:
        has_value = ~is_blank(F.col(field).cast("string"))
        return F.min_by(field, F.when(has_value, _oldest_first_key())).alias(field)

    members = users.join(merge_map, "id")
    groups = members.groupBy("survivor_id", fold("username").alias("username"))
    return groups.agg(
        F.count("*").alias("member_count"), *map(first_non_blank, MERGED_FIELDS)
    )


def merge_duplicate_users(
    users: DataFrame, merge_map: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Replace each duplicate group in ``users`` with its survivor and apply the merged values."""
    fields = ("username", *MERGED_FIELDS)
    merged_values = accounts.select(
        F.col("survivor_id").alias("id"), F.struct(*fields).alias("merged")
    )
    deduplicated = users.join(merge_map.filter("id != survivor_id"), "id", "left_anti")
    updates = {
        field: F.when(F.isnull("merged"), F.col(field)).otherwise(
            F.col("merged")[field]
        )
        for field in fields
    }
    return (
        deduplicated.join(merged_values, "id", "left")
        .withColumns(updates)
        .drop("merged")
    )


def reassign_child_rows(df: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Remap ``user_id`` in a child table from each merged user to its survivor."""
    joined = salted_join(
        df, merge_map.withColumnRenamed("id", "user_id"), ["user_id"], "left"
    )
    return joined.withColumn("user_id", F.coalesce("survivor_id", "user_id")).select(
        df.columns
    )


def grant_default_roles(
    users: DataFrame, roles: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Append a ``DEFAULT_ROLE`` grant to ``roles`` for each user without a valid role."""
    users_with_role = (
        cleaning.normalize_labelled_rows("user_roles", roles)
        .select("user_id")
        .distinct()
    )
    users_without_role = users.selectExpr("id AS user_id").join(
        users_with_role, "user_id", "left_anti"
    )
    grants = users_without_role.withColumn("role", F.lit(DEFAULT_ROLE))
    return append_with_defaults(roles, grants, "user_id", now)
