"""Row-level audit of a cleaning run: removed rows with their reasons, and changed field values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyroster.functions.labels import is_distinct_from, first_matching_label
from tidyroster.functions.rules import is_email
from tidyroster.functions.text import fold, is_blank
from tidyroster.model import CHILD_TABLES, LABEL_COLUMNS, AccountTables
from tidyroster.operators import cleaning
from tidyroster.operators.frames import union_with_label
from tidyroster.operators.id_sets import MEMBER_COLUMN, IdSet
from tidyroster.operators.skew import salted_join
from tidyroster.sources.scratch import materialize

_STANDARDIZED_FIELDS = (
    "full_name",
    "username",
    "birth_date",
    "bio",
    "long_bio",
    "phone_number",
)


def _is_valid_email(email: Column | str) -> Column:
    return F.coalesce(is_email(email), F.lit(False))


def classify_credentials(auth: DataFrame) -> DataFrame:
    """Add a removal ``reason`` to the raw ``auth`` rows; it is null for retained rows."""
    normalized = auth.withColumn("_email", fold("email"))
    flagged = cleaning.mark_newer_duplicates(normalized, ["_email"])
    reason = first_matching_label(
        {"invalid_email": ~_is_valid_email("_email"), "duplicate": F.col("is_newer")}
    )
    return flagged.select(*auth.columns, reason.alias("reason"))


def classify_users(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Return ``(id, reason)`` for every user; the removal reason is null for retained users."""
    candidates = cleaning.select_filter_fields(users)
    has_valid_email = _is_valid_email(fold("email"))
    credentials = auth.select(
        F.col("id").alias("auth_id"), has_valid_email.alias("is_usable")
    )
    joined = salted_join(candidates, credentials, ["auth_id"], "left")
    flagged = cleaning.mark_newer_duplicates(
        joined, ["username"], among=F.col("is_usable"), sample_from=candidates
    )
    reasons = {
        "no_credential": F.isnull("is_usable"),
        "invalid_email": ~F.col("is_usable"),
        "duplicate": F.col("is_newer"),
        "incomplete": cleaning.is_incomplete_user(),
    }
    return flagged.select("id", first_matching_label(reasons).alias("reason"))


def retained_rows(classified: DataFrame) -> DataFrame:
    """Return the classified rows that cleaning keeps."""
    return classified.filter("reason IS NULL").drop("reason")


def removed(classified: DataFrame) -> DataFrame:
    """Return the classified rows that cleaning removes, with their reason."""
    return classified.filter("reason IS NOT NULL")


def build_user_id_set(classified_users: DataFrame) -> IdSet:
    """Build the set of all user ids, with retained users in the ``owner_stays`` subset."""
    return IdSet(classified_users, owner_stays=F.isnull("reason"))


def classify_child_rows(
    table: str, df: DataFrame, user_ids: IdSet, *, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add a removal ``reason`` to raw child rows, given ``user_ids`` from ``build_user_id_set``."""
    is_anonymous = F.isnull("user_id") & user_ids.has_any("owner_stays")
    normalized = df.withColumn("_label", cleaning.normalize_label(table))
    flagged = user_ids.mark(normalized, "user_id", sample_from=sample_from)
    reasons = {
        "blank_label": is_blank(LABEL_COLUMNS[table]),
        "user_removed": F.col(MEMBER_COLUMN) & ~F.col("owner_stays"),
        "unknown_user": ~F.col(MEMBER_COLUMN) & ~is_anonymous,
    }
    if table in cleaning.DEDUPLICATED_CHILDREN:
        flagged = cleaning.mark_newer_duplicates(
            flagged,
            ["user_id", "_label"],
            among=~reasons["blank_label"],
            sample_from=normalized,
        )
        reasons["duplicate"] = F.col("is_newer")
    return flagged.select(*df.columns, first_matching_label(reasons).alias("reason"))


def removed_rows(raw: AccountTables) -> dict[str, DataFrame]:
    """Return the rows that cleaning removes from each table, with their raw values and reason."""
    classified_users = materialize(classify_users(raw.users, raw.auth))
    user_ids = build_user_id_set(classified_users)
    classified = {
        "auth": classify_credentials(raw.auth),
        "users": raw.users.join(removed(classified_users), "id"),
        **{
            table: classify_child_rows(table, raw[table], user_ids)
            for table in CHILD_TABLES
        },
    }
    return {table: removed(df) for table, df in classified.items()}


def _with_old_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr("*", *(f"{column} AS old_{column}" for column in columns))


def _explode_changed_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row for each value in ``columns`` that differs from its ``old_`` column."""
    fields = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.col(f"old_{column}").cast("string").alias("old_value"),
            F.col(column).cast("string").alias("new_value"),
        )
        for column in columns
    ]
    # Skip the explode for a single field so the filter can be pushed below joins and shuffles.
    field = fields[0] if len(fields) == 1 else F.explode(F.array(*fields))
    unpivoted = df.select("id", field.alias("field")).select("id", "field.*")
    return unpivoted.filter(is_distinct_from(F.col("old_value"), F.col("new_value")))


def change_log(raw: AccountTables, today: date) -> DataFrame:
    """Return the old and new value of every field that cleaning changes in a retained row.

    Old values pass through cleaning as extra columns, which avoids joining back to the raw tables.
    """
    columns = {"auth": ["email"], "users": _STANDARDIZED_FIELDS}
    columns |= {table: [label] for table, label in LABEL_COLUMNS.items()}
    with_originals = AccountTables.from_reader(
        lambda table: _with_old_values(raw[table], columns[table])
    )
    cleaned = cleaning.clean_tables(with_originals, today)
    return union_with_label(
        {
            table: _explode_changed_fields(cleaned[table], columns[table])
            for table in columns
        }
    )
