"""Change data capture (CDC) for user profiles: validate changes and apply them to the tables.

Changes can be late, duplicated or out of order. For each user, the *latest* change is the valid one
with the greatest ``updated_at``, with ties broken by the highest ``change_id``. It is applied unless
the stored row is strictly newer. Arrival order therefore never matters, and replays are idempotent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyroster.functions.text import fold
from tidyroster.model import CHILD_TABLES, SCHEMAS, AccountTables
from tidyroster.operators import cleaning
from tidyroster.operators.id_sets import MEMBER_COLUMN, IdSet, anti_join
from tidyroster.operators.ordered import Following, RunningCount, with_window_columns
from tidyroster.operators.skew import salted_join
from tidyroster.operators.statistics import compare_by_id
from tidyroster.sources.scratch import materialize

CHANGE_TYPES = ("insert", "update", "delete")

_HISTORY_FIELDS = ("username", "full_name", "phone_number", "address")


def is_valid_change() -> Column:
    """Check that a change has a user id, a timestamp and a known type. Never evaluates to null."""
    has_required_fields = (
        F.isnotnull("change_type") & F.isnotnull("user_id") & F.isnotnull("updated_at")
    )
    return has_required_fields & F.col("change_type").isin(*CHANGE_TYPES)


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return the valid changes, with ``user_id`` renamed to ``id``."""
    return changes.filter(is_valid_change()).withColumnRenamed("user_id", "id")


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return changes lacking a user id, timestamp or known type, deduplicated by ``change_id``."""
    return changes.filter(~is_valid_change()).dropDuplicates(["change_id"])


def change_precedence() -> Column:
    """Return the sort key for a user's changes; the highest value takes precedence."""
    return F.struct("updated_at", "change_id")


def _stored_timestamps(users: DataFrame) -> DataFrame:
    return users.selectExpr("id", "updated_at AS stored_at")


def _drop_stale_changes(changes: DataFrame) -> DataFrame:
    return changes.filter("stored_at IS NULL OR stored_at <= updated_at").drop(
        "stored_at"
    )


def effective_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each user, unless the stored row is newer."""
    valid = valid_changes(changes)
    change = F.struct(*(column for column in valid.columns if column != "id"))
    latest = valid.groupBy("id").agg(
        F.max_by(change, change_precedence()).alias("change")
    )
    return _drop_stale_changes(
        latest.select("id", "change.*").join(_stored_timestamps(users), "id", "left")
    )


def upserted_users(effective: DataFrame) -> DataFrame:
    """Return the effective inserts and updates as ``users`` rows."""
    return effective.filter("change_type != 'delete'").select(SCHEMAS["users"].names)


def deleted_users(effective: DataFrame) -> DataFrame:
    """Return the user ids of the effective deletes, whether or not those users exist."""
    return effective.filter("change_type = 'delete'").select("id")


def apply_changes(users: DataFrame, effective: DataFrame) -> DataFrame:
    """Merge the output of ``effective_changes`` into ``users``. ``effective`` is read twice."""
    return anti_join(users, effective).unionByName(upserted_users(effective))


def profile_history(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 profile history: one row per version, with its validity period.

    The stored row is version 1. A delete closes the current version without opening a new one.
    """
    fields = ("id", *_HISTORY_FIELDS, "updated_at")
    change_events = valid_changes(changes).selectExpr(
        *fields, "change_id", "change_type != 'delete' AS is_version"
    )
    with_stored_at = salted_join(
        change_events, _stored_timestamps(users), ["id"], "left", row_key=["change_id"]
    )
    # The stored row has a null change_id, so it sorts before changes with the same timestamp.
    stored = users.selectExpr(*fields, "true AS is_version")
    events = with_window_columns(
        stored.unionByName(
            _drop_stale_changes(with_stored_at).distinct(), allowMissingColumns=True
        ),
        ["id"],
        ["updated_at", "change_id"],
        {"version": RunningCount("is_version"), "valid_to": Following("updated_at")},
        sample_from=change_events,
    )
    return events.filter("is_version").selectExpr(
        "id AS user_id",
        "version",
        *_HISTORY_FIELDS,
        "updated_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def cascade_deletes(
    tables: AccountTables, effective: DataFrame
) -> tuple[AccountTables, AccountTables]:
    """Cascade user deletes to all tables and return the remaining rows and the deleted rows.

    A credential is deleted along with its last user. Inserts and updates are not applied.
    """
    deleted_user_ids = IdSet(
        deleted_users(effective).join(tables.users, "id", "left_semi")
    )
    users_by_auth = deleted_user_ids.mark(tables.users, "id").groupBy(
        F.col("auth_id").alias("id")
    )
    deleted_auth_ids = IdSet(
        users_by_auth.agg(F.bool_and(MEMBER_COLUMN).alias("is_freed")).filter(
            "is_freed"
        )
    )

    delete_keys = {"auth": (deleted_auth_ids, "id"), "users": (deleted_user_ids, "id")}
    delete_keys |= dict.fromkeys(CHILD_TABLES, (deleted_user_ids, "user_id"))
    remaining = {
        name: ids.exclude(tables[name], column)
        for name, (ids, column) in delete_keys.items()
    }
    deleted = {
        name: ids.keep(tables[name], column)
        for name, (ids, column) in delete_keys.items()
    }
    return AccountTables(**remaining), AccountTables(**deleted)


def diff_cleaned_users(
    users: DataFrame,
    auth: DataFrame,
    cleaned: DataFrame,
    effective: DataFrame,
    today: date,
) -> DataFrame:
    """Return the ``compare_by_id`` diff of ``cleaned`` after applying ``effective`` to raw ``users``.

    Users affect one another only through a shared username, so cleaning is rerun only for the
    changed users and for those who share a changed user's old or new username.
    """
    upserts = upserted_users(effective)
    usernames = users.select("id", fold("username").alias("username"))
    old_usernames = usernames.join(effective, "id", "left_semi").select("username")
    affected_usernames = old_usernames.union(
        upserts.select(fold("username"))
    ).distinct()
    matching_users = salted_join(
        usernames, affected_usernames, ["username"], "left_semi"
    )
    affected_ids = IdSet(matching_users.select("id").union(effective.select("id")))

    merged = materialize(apply_changes(affected_ids.keep(users), effective))
    recleaned = cleaning.clean_users(
        merged, cleaning.find_survivors(merged, auth), today
    )
    return compare_by_id(affected_ids.keep(cleaned), recleaned).filter(
        "change_kind IS NOT NULL"
    )
