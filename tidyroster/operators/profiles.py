"""Profile queries of the account application, for a single user or for all users."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyroster.model import CHILD_TABLES, COUNT_COLUMNS, LABEL_COLUMNS, AccountTables
from tidyroster.operators.counts import child_counts
from tidyroster.operators.frames import count_rows, empty_like, union_all
from tidyroster.operators.profiling import credential_emails
from tidyroster.operators.skew import fan_out_join, max_salt_buckets, salted_join
from tidyroster.session import shuffle_partitions

_PAIRED_TABLES = ("user_roles", "user_divisions")
_CONTACT_COLUMNS = (
    "id",
    "username",
    "full_name",
    "birth_date",
    "bio",
    "address",
    "phone_number",
)
_PAGE_COLUMNS = (
    "id",
    "username",
    "full_name",
    "birth_date",
    "bio",
    "long_bio",
    "profile_json",
    "address",
    "phone_number",
    "created_at",
    "updated_at",
    "email",
    "role",
    "division_name",
)


def user_emails(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Return ``(id, email)`` for users who have a credential.

    Like the other details, this joins back on id, so wide user rows shuffle once, not per join key.
    """
    user_keys = users.select("id", "auth_id")
    return salted_join(user_keys, credential_emails(auth), ["auth_id"], "inner").drop(
        "auth_id"
    )


def latest_divisions(divisions: DataFrame) -> DataFrame:
    """Return ``(id, division_name)`` for each user's latest assignment (the highest id)."""
    by_user = divisions.filter("user_id IS NOT NULL").groupBy(
        F.col("user_id").alias("id")
    )
    return by_user.agg(F.max_by("division_name", "id").alias("division_name"))


def _select_assignments(table: str, df: DataFrame) -> DataFrame:
    return df.selectExpr("user_id AS id", f"id AS {table}_id", LABEL_COLUMNS[table])


def filter_by_user(tables: AccountTables, user_id: int) -> AccountTables:
    """Filter all five tables to one user, with predicates that push down to the Parquet scans.

    Pushdown also applies to ``auth``, whose scan waits for the subquery that resolves ``auth_id``.
    """
    user = tables.users.filter(F.col("id") == user_id)
    credential = tables.auth.filter(F.col("id") == user.select("auth_id").scalar())
    matches_user = F.col("user_id") == user_id
    return AccountTables(
        credential,
        user,
        *(tables[table].filter(matches_user) for table in CHILD_TABLES),
    )


def _build_profiles(tables: AccountTables, *details: DataFrame) -> DataFrame:
    """Build the profile rows for all users, taking emails and counts from ``details``."""
    children = [_select_assignments(table, tables[table]) for table in _PAIRED_TABLES]
    counts = (f"coalesce({column}, 0) AS {column}" for column in COUNT_COLUMNS.values())
    profiles = fan_out_join(tables.users, children, "id", details)
    return profiles.selectExpr(
        *tables.users.columns, "email", "role", "division_name", *counts
    )


def _aggregate_single_user(
    user_tables: AccountTables, count_columns: Mapping[str, str]
) -> DataFrame:
    """Return at most one row: the user with their email, ``count_columns`` and label counts.

    Each table is scanned once, with no joins. The data in the final task grows only with the user's
    distinct labels. Label counts are ``(label, slice, count)`` arrays, with one null label if empty.
    """
    slice_expr = f"pmod(hash(id), {math.isqrt(max_salt_buckets(user_tables.spark))})"
    projections = {
        "users": ("'' AS label", "0 AS slice", "struct(*) AS profile"),
        "auth": ("email", "0", "NULL"),
        **{table: ("''", "0", "NULL") for table in count_columns},
        **{
            table: (LABEL_COLUMNS[table], slice_expr, "NULL")
            for table in _PAIRED_TABLES
        },
    }

    def collect_label_counts(table: str) -> str:
        collected = f"collect_list(struct(label, slice, count)) FILTER (WHERE source = '{table}')"
        fallback = "array(struct(string(NULL) AS label, 0 AS slice, 1L AS count))"
        return f"if(size({collected}) > 0, {collected}, {fallback}) AS {table}"

    source_dfs = (
        user_tables[table].selectExpr(f"'{table}' AS source", *projections[table])
        for table in projections
    )
    user_fields = [
        "first(profile, true) AS profile",
        "max(if(source = 'auth', label, NULL)) AS email",
    ]
    counts = [
        f"sum(if(source = '{table}', count, 0)) AS {name}"
        for table, name in count_columns.items()
    ]
    return (
        reduce(lambda acc, df: acc.union(df), source_dfs)
        .groupBy("source", "label", "slice", "profile")
        .count()
        .coalesce(1)
        .selectExpr(*user_fields, *counts, *map(collect_label_counts, _PAIRED_TABLES))
        .filter("profile IS NOT NULL")
        .selectExpr("profile.*", "* EXCEPT (profile)")
    )


def _explode_profile_rows(aggregated: DataFrame) -> DataFrame:
    """Explode ``_aggregate_single_user`` output, distributing slice pairs across all tasks."""

    def explode_slices(table: str) -> str:
        slice_filter = f"one -> filter({table}, tally -> tally.slice = one)"
        return f"explode(transform(array_distinct({table}.slice), {slice_filter})) AS some_{table}"

    def explode_labels(table: str) -> str:
        repeat_label = "tally -> array_repeat(tally.label, int(tally.count))"
        return f"explode(flatten(transform(some_{table}, {repeat_label}))) AS {LABEL_COLUMNS[table]}"

    counts = COUNT_COLUMNS.values()
    array_columns = ", ".join(_PAIRED_TABLES)
    trailing_columns = ", ".join(
        [*counts, *(f"some_{table}" for table in _PAIRED_TABLES)]
    )
    return (
        aggregated.selectExpr(
            f"* EXCEPT ({array_columns})", *map(explode_slices, _PAIRED_TABLES)
        )
        .repartition(shuffle_partitions(aggregated.sparkSession))
        .selectExpr(
            f"* EXCEPT ({trailing_columns})",
            *map(explode_labels, _PAIRED_TABLES),
            *counts,
        )
    )


def single_user_profile(user_tables: AccountTables) -> DataFrame:
    """Return the ``user_profiles`` rows for tables already filtered to one user."""
    return _explode_profile_rows(_aggregate_single_user(user_tables, COUNT_COLUMNS))


def user_profile(tables: AccountTables, user_id: int) -> DataFrame:
    """Return the ``user_profiles`` rows for one user."""
    return single_user_profile(filter_by_user(tables, user_id))


def user_page(tables: AccountTables, user_id: int) -> DataFrame:
    """Return the ``user_latest_division`` rows for one user."""
    user_tables = filter_by_user(tables, user_id)
    latest = user_tables.user_divisions.orderBy(F.desc("id")).limit(1)
    page_tables = replace(
        user_tables, user_divisions=latest, user_logs=empty_like(user_tables.user_logs)
    )
    return single_user_profile(page_tables).select(*_PAGE_COLUMNS)


def user_profile_correlated(tables: AccountTables, user_id: int) -> DataFrame:
    """Return the ``user_profiles_correlated`` rows for one user."""
    user_tables = filter_by_user(tables, user_id)
    return _explode_profile_rows(
        _with_correlated_counts(_aggregate_single_user(user_tables, {}), user_tables)
    )


def user_profiles(tables: AccountTables) -> DataFrame:
    """Return each user with their email and row counts, one row per (role, division) pair.

    Counts are aggregated before any join, so individual log rows are never shuffled.
    """
    emails = user_emails(tables.users, tables.auth)
    return _build_profiles(tables, emails, child_counts(tables.by_name()))


def _with_correlated_counts(users: DataFrame, tables: AccountTables) -> DataFrame:
    # An unqualified ``id`` would resolve to the child table's own id.
    matches_user = F.col("user_id") == F.col("owner.id").outer()
    counts = {
        column: tables[table].filter(matches_user).select(F.count("*")).scalar()
        for table, column in COUNT_COLUMNS.items()
    }
    return users.alias("owner").withColumns(counts)


def user_profiles_correlated(tables: AccountTables) -> DataFrame:
    """Return ``user_profiles`` with the counts computed by correlated subqueries.

    This pattern is slow in a row-at-a-time database. Spark decorrelates each subquery into an
    aggregate and a join, so such queries can be migrated unchanged.
    """
    counts = _with_correlated_counts(tables.users.select("id"), tables)
    return _build_profiles(tables, user_emails(tables.users, tables.auth), counts)


def user_latest_division(
    users: DataFrame, auth: DataFrame, roles: DataFrame, divisions: DataFrame
) -> DataFrame:
    """Return each user's profile page: one row per role, with only the latest division."""
    details = [user_emails(users, auth), latest_divisions(divisions)]
    return fan_out_join(
        users, [_select_assignments("user_roles", roles)], "id", details
    ).select(*_PAGE_COLUMNS)


def users_in_division(
    users: DataFrame, divisions: DataFrame, division: str
) -> DataFrame:
    """Return contact details for each past or present assignment matching ``division`` exactly."""
    members = _select_assignments(
        "user_divisions", divisions.filter(F.col("division_name") == division)
    )
    contacts = users.select(*_CONTACT_COLUMNS)
    joined = salted_join(
        members, contacts, ["id"], "inner", row_key=["user_divisions_id"]
    )
    return joined.select(*_CONTACT_COLUMNS, "division_name")


def key_lookups(tables: AccountTables, user_id: int, division: str) -> DataFrame:
    """Return the table row count and the match count of one lookup for each secondary key.

    The lookup values come from the given user and division. They are collected first because Spark
    only applies bucket pruning to literals.
    """

    def fetch_by_id(df: DataFrame, row_id: int | None, *columns: str) -> tuple:
        return df.filter(F.col("id") == row_id).select(*columns).first() or (
            None,
        ) * len(columns)

    auth_id, username = fetch_by_id(tables.users, user_id, "auth_id", "username")
    [email] = fetch_by_id(tables.auth, auth_id, "email")
    lookup_values = {
        ("auth", "email"): email,
        ("users", "auth_id"): auth_id,
        ("users", "username"): username,
        **{(table, "user_id"): user_id for table in CHILD_TABLES},
        ("user_divisions", "division_name"): division,
    }

    def count_matches(table: str, column: str, value: object) -> DataFrame:
        match_count = count_rows(
            tables[table].filter(F.col(column) == value), "matches"
        )
        return count_rows(tables[table], "row_count").select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            "row_count",
            match_count.scalar().alias("match_count"),
        )

    return union_all(count_matches(*key, value) for key, value in lookup_values.items())
