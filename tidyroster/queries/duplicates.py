"""Duplicate account detection and account repairs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tidyroster.model import CHILD_TABLES
from tidyroster.operators import identity, repairs
from tidyroster.plans import account_repairs
from tidyroster.queries.defaults import NOW, TODAY, get_output_store
from tidyroster.sources.parquet import read_table, read_tables


def relink_stranded_users(
    spark: SparkSession, folder: str, output: str | None = None, today: date = TODAY
) -> DataFrame:
    """Relink cleaned users orphaned by credential deduplication to the retained credential."""
    users, auth = read_tables(spark, folder, "users", "auth")
    return account_repairs.relink_orphaned_users(
        get_output_store(spark, output), users, auth, today
    )


def grant_default_roles(
    spark: SparkSession, folder: str, output: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Publish role grants, adding a default with a new ID and timestamp for users who have none."""
    users, roles = read_tables(spark, folder, "users", "user_roles")
    store = get_output_store(spark, output)
    updated_roles = repairs.grant_default_roles(
        users, store.read_or("user_roles", roles), now
    )
    store.publish({"user_roles": updated_roles})
    return store.read("user_roles")


def merge_duplicate_accounts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge users sharing a username into the oldest account, preserving details and activity."""
    users = read_table(spark, folder, "users")
    child_tables = {table: read_table(spark, folder, table) for table in CHILD_TABLES}
    return account_repairs.merge_duplicate_accounts(
        get_output_store(spark, output), users, child_tables
    )


def near_duplicate_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return all user pairs with the same birth date and names within an edit distance of two."""
    return identity.near_duplicate_users(read_table(spark, folder, "users"))


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into connected components by shared usernames, emails and phone numbers."""
    return identity.identity_clusters(*read_tables(spark, folder, "users", "auth"))
