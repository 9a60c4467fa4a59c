"""Cleaning steps, and the pass that applies them to all five tables.

Each step preserves its input schema. Order matters, and a pass is not idempotent: users are checked
against credentials *before* credentials are deduplicated, so a pass can leave orphaned users.
``plans.stable_cleaning`` and ``operators.repairs`` handle those.

    auth      normalize > drop malformed > keep oldest
                                         |
    users     standardize > drop orphans > keep oldest > drop incomplete
                                                                       |
    children                                      drop blank or orphaned > normalize > keep oldest
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyroster.functions import rules
from tidyroster.functions.text import empty_to_null, fold, is_blank, squeeze
from tidyroster.model import LABEL_COLUMNS, AccountTables
from tidyroster.operators.frames import count_rows, union_with_label
from tidyroster.operators.id_sets import (
    MEMBER_COLUMN,
    WORD_INDEX_COLUMN,
    IdSet,
    semi_join,
    with_word_index,
)
from tidyroster.operators.skew import with_group_aggregates

# Division names keep their case; roles and actions are lowercased.
_LABEL_NORMALIZERS = {"user_roles": fold, "user_divisions": squeeze, "user_logs": fold}

# Repeated role or division assignments are redundant, but repeated log actions are separate events.
DEDUPLICATED_CHILDREN = ("user_roles", "user_divisions")


def mark_newer_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    among: Column | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``is_newer``, true if another row with the same keys was created strictly earlier.

    Rows tied for earliest and rows with a null key or timestamp are not flagged. If ``among`` is
    given, only rows matching that condition count towards the earliest timestamp.
    """
    created_at = F.col("created_at")
    eligible_created_at = created_at if among is None else F.when(among, created_at)
    with_earliest = with_group_aggregates(
        rows, keys, {"_earliest": F.min(eligible_created_at)}, sample_from=sample_from
    )
    is_newer = created_at > F.col("_earliest")
    for key in keys:
        is_newer &= F.isnotnull(key)
    return with_earliest.withColumn(
        "is_newer", F.coalesce(is_newer, F.lit(False))
    ).drop("_earliest")


def keep_oldest(
    rows: DataFrame, keys: Sequence[str], *, sample_from: DataFrame | None = None
) -> DataFrame:
    """Drop newer duplicates. Unlike ``dropDuplicates``, this keeps all rows tied for oldest."""
    marked = mark_newer_duplicates(rows, keys, sample_from=sample_from)
    return marked.filter("NOT is_newer").drop("is_newer")


# Credentials


def normalize_emails(auth: DataFrame) -> DataFrame:
    """Trim and lowercase emails."""
    return auth.withColumn("email", fold("email"))


def drop_invalid_emails(auth: DataFrame) -> DataFrame:
    """Drop credentials whose email is null or malformed."""
    return auth.filter(rules.is_email("email"))


def dedupe_emails(
    auth: DataFrame, *, sample_from: DataFrame | None = None
) -> DataFrame:
    """Keep the oldest credential per email. References to dropped credentials are not remapped."""
    return keep_oldest(auth, ["email"], sample_from=sample_from)


def valid_credentials(auth: DataFrame) -> DataFrame:
    """Return credentials whose normalized email is well-formed, including duplicates."""
    return drop_invalid_emails(normalize_emails(auth))


def clean_auth(auth: DataFrame) -> DataFrame:
    """Return the oldest valid credential per email, whether or not a user references it."""
    return dedupe_emails(valid_credentials(auth), sample_from=normalize_emails(auth))


# Users


def strip_phone_chars(users: DataFrame) -> DataFrame:
    """Strip everything except digits and plus signs from phone numbers."""
    return users.withColumn(
        "phone_number", rules.extract_phone_characters("phone_number")
    )


def null_short_phones(users: DataFrame) -> DataFrame:
    """Null out phone numbers with too few digits. Overlong ones remain and still fail validation."""
    phone = F.col("phone_number")
    return users.withColumn(
        "phone_number", F.when(rules.has_enough_digits(phone), phone)
    )


def normalize_usernames(users: DataFrame) -> DataFrame:
    """Trim and lowercase usernames, preserving internal spaces."""
    return users.withColumn("username", fold("username"))


def normalize_full_names(users: DataFrame) -> DataFrame:
    """Normalize whitespace in full names, preserving case."""
    return users.withColumn("full_name", squeeze("full_name"))


def null_invalid_birth_dates(users: DataFrame, today: date) -> DataFrame:
    """Null out birth dates after ``today`` or before 1900, keeping the row."""
    is_valid = ~rules.is_invalid_birth_date("birth_date", today)
    return users.withColumn("birth_date", F.when(is_valid, F.col("birth_date")))


def clean_bios(users: DataFrame) -> DataFrame:
    """Trim both bio columns and convert blank values to null."""
    return users.withColumns(
        {bio: empty_to_null(F.trim(bio)) for bio in ("bio", "long_bio")}
    )


def drop_orphan_users(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Drop users whose ``auth_id`` is null or has no match in ``auth``."""
    return semi_join(users, auth, "auth_id")


def dedupe_usernames(
    users: DataFrame, *, sample_from: DataFrame | None = None
) -> DataFrame:
    """Keep the oldest user record per username."""
    return keep_oldest(users, ["username"], sample_from=sample_from)


def is_incomplete_user() -> Column:
    return is_blank("full_name") | is_blank("username")


def drop_incomplete_users(users: DataFrame) -> DataFrame:
    """Drop users whose name or username is blank."""
    return users.filter(~is_incomplete_user())


def standardize_user_fields(users: DataFrame, today: date) -> DataFrame:
    """Apply all field-level user cleaning steps in a single scan, without dropping rows."""
    return (
        users.transform(strip_phone_chars)
        .transform(null_short_phones)
        .transform(normalize_usernames)
        .transform(normalize_full_names)
        .transform(null_invalid_birth_dates, today)
        .transform(clean_bios)
    )


def select_filter_fields(users: DataFrame) -> DataFrame:
    """Select and normalize only the columns needed to filter and deduplicate users."""
    projected = users.select("id", "auth_id", "full_name", "username", "created_at")
    return normalize_full_names(normalize_usernames(projected))


def surviving_users(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Return the ``select_filter_fields`` columns of retained users. Bios and JSON are not read."""
    candidates = select_filter_fields(users)
    with_valid_auth = drop_orphan_users(candidates, valid_credentials(auth))
    return drop_incomplete_users(
        dedupe_usernames(with_valid_auth, sample_from=candidates)
    )


def find_survivors(users: DataFrame, auth: DataFrame) -> IdSet:
    """Return the ids of ``surviving_users``, which are used to filter four of the five tables."""
    return IdSet(surviving_users(users, auth))


def clean_users(users: DataFrame, survivor_ids: IdSet, today: date) -> DataFrame:
    """Filter users to ``survivor_ids`` and standardize their fields."""
    return standardize_user_fields(survivor_ids.keep(users), today)


# Roles, divisions and logs


def normalize_label(table: str) -> Column:
    """Return an expression that normalizes a child table's label column."""
    return _LABEL_NORMALIZERS[table](LABEL_COLUMNS[table])


def _drop_orphans(
    rows: DataFrame, survivor_ids: IdSet, sample_from: DataFrame
) -> DataFrame:
    # A row with a null user_id could belong to any user, so keep it unless no users remain.
    is_allowed_null = F.isnull("user_id") & survivor_ids.has_any()
    marked = survivor_ids.mark(rows, "user_id", sample_from=sample_from)
    return marked.filter(F.col(MEMBER_COLUMN) | is_allowed_null).drop(MEMBER_COLUMN)


def prune_child(table: str, rows: DataFrame, survivor_ids: IdSet) -> DataFrame:
    """Drop rows that have a blank label or reference a user not in ``survivor_ids``."""
    return _drop_orphans(
        rows.filter(~is_blank(LABEL_COLUMNS[table])), survivor_ids, sample_from=rows
    )


def normalize_child(table: str, rows: DataFrame) -> DataFrame:
    """Apply ``normalize_label`` to a child table's label column."""
    return rows.withColumn(LABEL_COLUMNS[table], normalize_label(table))


def dedupe_child(
    table: str, rows: DataFrame, *, sample_from: DataFrame | None = None
) -> DataFrame:
    """Keep the oldest row for each user and label."""
    return keep_oldest(rows, ["user_id", LABEL_COLUMNS[table]], sample_from=sample_from)


def normalize_labelled_rows(table: str, rows: DataFrame) -> DataFrame:
    """Drop rows with a blank label and normalize the rest, without filtering by user.

    Orphan removal drops either all of a user's rows or none. Per-user reports can therefore
    aggregate these rows first and join the much smaller result to the surviving users.
    """
    return normalize_child(table, rows.filter(~is_blank(LABEL_COLUMNS[table])))


def clean_child(table: str, rows: DataFrame, survivor_ids: IdSet) -> DataFrame:
    """Filter, normalize and deduplicate a child table. Logs are not deduplicated."""
    if table not in DEDUPLICATED_CHILDREN:
        return normalize_child(table, prune_child(table, rows, survivor_ids))
    # The word index is derived from user_id. Adding it as a key lets both steps share one shuffle.
    indexed = with_word_index(rows, "user_id")
    normalized = normalize_child(table, prune_child(table, indexed, survivor_ids))
    keys = [WORD_INDEX_COLUMN, "user_id", LABEL_COLUMNS[table]]
    return keep_oldest(
        normalized, keys, sample_from=normalize_child(table, indexed)
    ).drop(WORD_INDEX_COLUMN)


# Full cleaning pass


def clean_table(
    table: str, rows: DataFrame, survivor_ids: IdSet, today: date
) -> DataFrame:
    """Clean one of the five tables, dispatching on its name."""
    if table == "auth":
        return clean_auth(rows)
    if table == "users":
        return clean_users(rows, survivor_ids, today)
    return clean_child(table, rows, survivor_ids)


def clean_tables(raw: AccountTables, today: date) -> AccountTables:
    """Run one cleaning pass. Surviving user ids are computed eagerly; the tables remain lazy."""
    survivor_ids = find_survivors(raw.users, raw.auth)
    return AccountTables.from_reader(
        lambda table: clean_table(table, raw[table], survivor_ids, today)
    )


def cleaned_row_counts(raw: AccountTables) -> DataFrame:
    """Return ``(table_name, row_count)`` for the cleaned tables without materializing them."""
    survivor_ids = find_survivors(raw.users, raw.auth)
    cleaned = {"auth": clean_auth(raw.auth)}
    cleaned |= {
        table: clean_child(table, raw[table], survivor_ids)
        for table in DEDUPLICATED_CHILDREN
    }
    row_counts = {
        table: count_rows(rows, "row_count") for table, rows in cleaned.items()
    }
    row_counts["users"] = survivor_ids.size("row_count")

    log_counts = (
        normalize_labelled_rows("user_logs", raw.user_logs).groupBy("user_id").count()
    )
    valid_log_counts = _drop_orphans(
        log_counts.withColumn("id", F.col("user_id")), survivor_ids, raw.user_logs
    )
    row_counts["user_logs"] = valid_log_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("row_count")
    )
    return union_with_label(row_counts)
