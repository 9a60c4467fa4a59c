"""Serve profile lookups from precomputed keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyroster.model import CHILD_TABLES, AccountTables
from tidyroster.operators import profiles
from tidyroster.sources.catalog import quote_identifier
from tidyroster.sources.keyed_layout import KeyedTables, Layout, write_keyed_tables

PROFILES = "user_profiles"

# Table property that records the input version the profiles were built from.
_INPUT_VERSION_PROPERTY = "tidyroster.input"


def write_profiles(
    tables: AccountTables, database: str, location: str, version: str = ""
) -> None:
    """Write all profiles to the keyed table ``user_profiles`` and record the input ``version``."""
    outputs = {PROFILES: profiles.user_profiles(tables)}
    write_keyed_tables(outputs, {PROFILES: Layout("id")}, database, location)
    table = quote_identifier(database, PROFILES)
    set_version_sql = f"ALTER TABLE {table} SET TBLPROPERTIES ('{_INPUT_VERSION_PROPERTY}' = :version)"
    tables.users.sparkSession.sql(set_version_sql, args={"version": version})


def get_profiles_version(spark: SparkSession, database: str) -> str | None:
    """Return the version recorded by ``write_profiles``, or ``None`` if the table is missing."""
    table = quote_identifier(database, PROFILES)
    if not spark.catalog.tableExists(table):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect()).get(
        _INPUT_VERSION_PROPERTY
    )


def read_stored_profile(spark: SparkSession, database: str, user_id: int) -> DataFrame:
    """Look up a user in the ``write_profiles`` table: a range scan of one bucket, with no joins."""
    return spark.sql(
        f"SELECT * FROM {quote_identifier(database, PROFILES)} WHERE id = {user_id:d}"
    )


def read_profile_from_keyed_tables(
    spark: SparkSession, location: str, user_id: int
) -> DataFrame:
    """Build a user's profile from one bucket of each of the five keyed tables in ``location``."""
    keyed_tables = KeyedTables(spark, location)
    user_tables = {
        table: keyed_tables.rows_with(table, user_id)
        for table in ("users", *CHILD_TABLES)
    }
    auth_id_rows = user_tables["users"].select("auth_id").collect()
    auth = keyed_tables.rows_with(
        "auth", auth_id_rows[0].auth_id if auth_id_rows else None
    )
    return profiles.single_user_profile(AccountTables(auth, **user_tables))
