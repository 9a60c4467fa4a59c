"""Data profiling: find missing, duplicate, malformed and orphaned values, checked as stored."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyroster.functions import rules
from tidyroster.functions.labels import conditional_counts
from tidyroster.functions.text import is_blank
from tidyroster.operators.frames import (
    count_by,
    count_rows,
    union_with_label,
    union_all,
)
from tidyroster.operators.id_sets import anti_join
from tidyroster.operators.skew import salted_join


def credential_emails(auth: DataFrame) -> DataFrame:
    """Select ``(auth_id, email)``. Reports use this projection so they never read passwords."""
    return auth.selectExpr("id AS auth_id", "email")


def emails_with_user_counts(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Return ``(auth_id, email, holders)`` for credentials referenced by at least one user."""
    return credential_emails(auth).join(
        count_by(users, "auth_id", "holders"), "auth_id"
    )


def _sum_user_counts(emails: DataFrame, alias: str) -> DataFrame:
    return emails.agg(F.coalesce(F.sum("holders"), F.lit(0)).alias(alias))


def user_row_count(users: DataFrame) -> DataFrame:
    """Return ``(table_name, total_rows)`` for ``users``."""
    return union_with_label({"users": count_rows(users, "total_rows")})


def _count_missing_values(users: DataFrame) -> DataFrame:
    checks = {
        "null_auth_id": F.isnull("auth_id"),
        "null_full_name": is_blank("full_name"),
        "null_username": is_blank("username"),
        "null_birth_date": F.isnull("birth_date"),
        "null_phone": is_blank("phone_number"),
    }
    return users.agg(F.count("*").alias("total_rows"), *conditional_counts(checks))


def null_profile(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Count users missing each important field. A missing credential counts as a missing email."""
    with_email_count = _sum_user_counts(
        emails_with_user_counts(users, auth).filter(~is_blank("email")), "reachable"
    )
    profile = union_with_label({"users": _count_missing_values(users)})
    return profile.withColumn(
        "null_email", F.col("total_rows") - with_email_count.scalar()
    )


def null_profile_users(users: DataFrame) -> DataFrame:
    """Return a subset of ``null_profile`` that requires no join."""
    return _count_missing_values(users).drop("total_rows", "null_birth_date")


def duplicate_usernames(users: DataFrame) -> DataFrame:
    """Find usernames shared by multiple users, including blanks but excluding nulls."""
    return count_by(users, "username", "duplicate_count").filter("duplicate_count > 1")


def duplicate_usernames_sample(users: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` duplicate usernames in code point order."""
    return duplicate_usernames(users).orderBy("username").limit(limit)


def duplicate_emails(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Find emails shared by multiple users, through the same credential or different ones."""
    emails = emails_with_user_counts(users, auth).filter("email IS NOT NULL")
    counts = emails.groupBy("email").agg(F.sum("holders").alias("duplicate_count"))
    return counts.filter("duplicate_count > 1")


def invalid_emails(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Return ``(id, username, email)`` for users whose credential has a malformed email."""
    malformed = credential_emails(auth).filter(rules.is_bad_email("email"))
    user_keys = users.select("id", "username", "auth_id")
    return salted_join(user_keys, malformed, ["auth_id"], "inner").drop("auth_id")


def invalid_email_count(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Return the row count of ``invalid_emails`` without building the per-user list."""
    malformed = emails_with_user_counts(users, auth).filter(rules.is_bad_email("email"))
    return _sum_user_counts(malformed, "invalid_emails")


def invalid_phones(users: DataFrame) -> DataFrame:
    """Return ``(id, username, phone_number)`` for users with a malformed or empty phone number."""
    return users.filter(rules.is_bad_phone("phone_number")).select(
        "id", "username", "phone_number"
    )


def invalid_birth_dates(users: DataFrame, today: date) -> DataFrame:
    """Return ``(id, username, birth_date)`` for users born after ``today`` or before 1900."""
    is_invalid = rules.is_invalid_birth_date("birth_date", today)
    return users.filter(is_invalid).select("id", "username", "birth_date")


def orphan_users(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Find users whose ``auth_id`` is null or has no matching credential."""
    return anti_join(users.select("id", "username", "auth_id"), auth, "auth_id")


def defect_reports(
    users: DataFrame, auth: DataFrame, today: date
) -> dict[str, DataFrame]:
    """Return the detailed data quality reports to save before a cleaning run, keyed by name."""
    return {
        "null_profile": null_profile(users, auth),
        "duplicate_usernames": duplicate_usernames(users),
        "duplicate_emails": duplicate_emails(users, auth),
        "invalid_emails": invalid_emails(users, auth),
        "invalid_phones": invalid_phones(users),
        "invalid_birth_dates": invalid_birth_dates(users, today),
        "orphan_users": orphan_users(users, auth),
    }


def analyze_quality(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Summarize quality as ``(section, item, amount)``: six counters and sample duplicates."""
    totals = [
        _count_missing_values(users).drop("null_birth_date"),
        invalid_email_count(users, auth),
    ]
    sections = {
        "counter": union_all(df.unpivot([], None, "item", "amount") for df in totals),
        "duplicate_username": duplicate_usernames_sample(users).toDF("item", "amount"),
    }
    return union_with_label(sections, "section")
