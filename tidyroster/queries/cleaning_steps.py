"""Intermediate output of each cleaning step, for tracing where a row was modified or dropped."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidyroster.operators import cleaning
from tidyroster.operators.id_sets import IdSet
from tidyroster.queries.defaults import TODAY
from tidyroster.sources.parquet import read_table


def normalize_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Step 1: Trim and lowercase credential emails."""
    return cleaning.normalize_emails(read_table(spark, folder, "auth"))


def drop_invalid_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Step 2: Drop credentials with a missing or malformed email."""
    return cleaning.drop_invalid_emails(normalize_emails(spark, folder))


def strip_phone_chars(spark: SparkSession, folder: str) -> DataFrame:
    """Step 3: Strip everything except digits and plus signs from phone numbers."""
    return cleaning.strip_phone_chars(read_table(spark, folder, "users"))


def null_short_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Step 4: Set phone numbers with fewer than ten digits to null."""
    return cleaning.null_short_phones(strip_phone_chars(spark, folder))


def normalize_usernames(spark: SparkSession, folder: str) -> DataFrame:
    """Step 5: Trim and lowercase usernames."""
    return cleaning.normalize_usernames(null_short_phones(spark, folder))


def normalize_full_names(spark: SparkSession, folder: str) -> DataFrame:
    """Step 6: Normalize whitespace in full names."""
    return cleaning.normalize_full_names(normalize_usernames(spark, folder))


def null_invalid_birth_dates(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Step 7: Set invalid birth dates to null."""
    return cleaning.null_invalid_birth_dates(normalize_full_names(spark, folder), today)


def clean_bios(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Step 8: Trim both bio columns and set blank values to null."""
    return cleaning.clean_bios(null_invalid_birth_dates(spark, folder, today))


def drop_orphan_users(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Step 9: Drop users with no matching credential after step 2."""
    users = clean_bios(spark, folder, today)
    return cleaning.drop_orphan_users(users, drop_invalid_emails(spark, folder))


def dedupe_usernames(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Step 10: Deduplicate users by username, keeping the oldest."""
    return cleaning.dedupe_usernames(drop_orphan_users(spark, folder, today))


def dedupe_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Step 11: Deduplicate credentials by email, keeping the oldest."""
    return cleaning.dedupe_emails(drop_invalid_emails(spark, folder))


def drop_incomplete_users(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Step 12: Drop users with a missing name or username."""
    return cleaning.drop_incomplete_users(dedupe_usernames(spark, folder, today))


def _prune_child_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    valid_user_ids = IdSet(drop_incomplete_users(spark, folder))
    return cleaning.prune_child(table, read_table(spark, folder, table), valid_user_ids)


def prune_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Step 13: Drop blank and orphaned role grants."""
    return _prune_child_table(spark, folder, "user_roles")


def normalize_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Step 14: Trim and lowercase role names."""
    return cleaning.normalize_child("user_roles", prune_roles(spark, folder))


def dedupe_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Step 15: Deduplicate role grants, keeping the oldest."""
    return cleaning.dedupe_child("user_roles", normalize_roles(spark, folder))


def prune_divisions(spark: SparkSession, folder: str) -> DataFrame:
    """Step 16: Drop blank and orphaned division assignments."""
    return _prune_child_table(spark, folder, "user_divisions")


def normalize_divisions(spark: SparkSession, folder: str) -> DataFrame:
    """Step 17: Normalize whitespace in division names."""
    return cleaning.normalize_child("user_divisions", prune_divisions(spark, folder))


def dedupe_divisions(spark: SparkSession, folder: str) -> DataFrame:
    """Step 18: Deduplicate division assignments, keeping the oldest."""
    return cleaning.dedupe_child("user_divisions", normalize_divisions(spark, folder))


def prune_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Step 19: Drop blank and orphaned log entries."""
    return _prune_child_table(spark, folder, "user_logs")


def normalize_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Step 20: Trim and lowercase log actions."""
    return cleaning.normalize_child("user_logs", prune_logs(spark, folder))
