"""Profile lookups on the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyroster.model import TABLE_NAMES
from tidyroster.operators import profiles
from tidyroster.plans import profile_serving
from tidyroster.queries.defaults import DIVISION, USER_ID, resolve_output_folder
from tidyroster.sources.files import compute_files_fingerprint
from tidyroster.sources.parquet import load_tables, read_tables, table_path


def user_profile_lookup(
    spark: SparkSession, folder: str, user_id: int = USER_ID
) -> DataFrame:
    """Return a user's profile with email and counts, one row per role and division pair."""
    return profiles.user_profile(load_tables(spark, folder), user_id)


def user_profile_lookup_correlated(
    spark: SparkSession, folder: str, user_id: int = USER_ID
) -> DataFrame:
    """Return a user's profile, computing the counts with correlated subqueries."""
    return profiles.user_profile_correlated(load_tables(spark, folder), user_id)


def stored_profile_lookup(
    spark: SparkSession,
    folder: str,
    user_id: int = USER_ID,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Look up a user by key in the materialized profiles, rebuilding them if the export changed."""
    version = compute_files_fingerprint(
        spark, [table_path(folder, table) for table in TABLE_NAMES]
    )
    database = database or f"profiles_{version}"
    if profile_serving.get_profiles_version(spark, database) != version:
        tables = load_tables(spark, folder)
        location = resolve_output_folder(spark, output)
        profile_serving.write_profiles(tables, database, location, version)
    return profile_serving.read_stored_profile(spark, database, user_id)


def user_profiles_all(spark: SparkSession, folder: str) -> DataFrame:
    """Return every user's profile with email and counts, one row per role and division pair."""
    return profiles.user_profiles(load_tables(spark, folder))


def user_profile_correlated(spark: SparkSession, folder: str) -> DataFrame:
    """Return every user's profile, computing the counts with correlated subqueries."""
    return profiles.user_profiles_correlated(load_tables(spark, folder))


def user_profile_page(
    spark: SparkSession, folder: str, user_id: int = USER_ID
) -> DataFrame:
    """Return a user's profile page: one row per role, with the most recently added division."""
    return profiles.user_page(load_tables(spark, folder), user_id)


def user_latest_division(
    spark: SparkSession, folder: str, user_id: int | None = None
) -> DataFrame:
    """Return the profile page for ``user_id``, or for all users if it is omitted."""
    if user_id is not None:
        return user_profile_page(spark, folder, user_id)
    tables = read_tables(spark, folder, "users", "auth", "user_roles", "user_divisions")
    return profiles.user_latest_division(*tables)


def users_in_division(
    spark: SparkSession, folder: str, division: str = DIVISION
) -> DataFrame:
    """Return user contact details for each assignment to the given division."""
    users, divisions = read_tables(spark, folder, "users", "user_divisions")
    return profiles.users_in_division(users, divisions, division)
