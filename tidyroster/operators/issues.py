"""Per-user data quality issues, and a scorecard that summarizes them for data owners."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyroster.functions import rules
from tidyroster.functions.labels import all_matching_labels
from tidyroster.functions.text import fold
from tidyroster.functions.times import month_label
from tidyroster.operators import cleaning, profiling
from tidyroster.operators.frames import union_all
from tidyroster.operators.profiles import latest_divisions
from tidyroster.operators.skew import with_group_aggregates, salted_join
from tidyroster.sources.scratch import materialize


def _explode_issues(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    return df.select("id", F.explode(all_matching_labels(checks)).alias("issue"))


def _field_issues(today: date) -> dict[str, Column]:
    checks = rules.user_quality_checks(today)
    return {
        "missing_full_name": checks["null_full_name"],
        "missing_username": checks["null_username"],
        "invalid_phone": checks["invalid_phone"],
        "invalid_birth_date": checks["invalid_birth_date"],
    }


def _username_issues(users: DataFrame) -> DataFrame:
    duplicates = profiling.duplicate_usernames(users)
    affected_users = salted_join(
        users.select("id", "username"), duplicates, ["username"], "left_semi"
    )
    return affected_users.select("id", F.lit("duplicate_username").alias("issue"))


def _with_credential_flags(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Add the flags for ``_credential_issues``, and whether the normalized email is valid."""
    emails = profiling.emails_with_user_counts(users, auth)
    with_totals = with_group_aggregates(
        emails, ["email"], {"all_holders": F.sum("holders")}, sample_from=auth
    )
    flags = with_totals.select(
        "auth_id",
        F.expr("email IS NOT NULL AND all_holders > 1").alias("is_shared"),
        rules.is_bad_email("email").alias("is_malformed"),
        rules.is_email(fold("email")).alias("is_usable"),
    )
    return salted_join(users, flags, ["auth_id"], "left")


def _credential_issues() -> dict[str, Column]:
    return {
        "orphan": F.isnull("is_shared"),
        "duplicate_email": F.col("is_shared"),
        "invalid_email": F.col("is_malformed"),
    }


def user_issue_list(users: DataFrame, auth: DataFrame, today: date) -> DataFrame:
    """Return ``(id, issue)`` for every check that a user fails. Values are checked as stored."""
    credential_issues = _explode_issues(
        _with_credential_flags(users, auth), _credential_issues()
    )
    return union_all(
        [
            _explode_issues(users, _field_issues(today)),
            _username_issues(users),
            credential_issues,
        ]
    )


def quality_scorecard(
    users: DataFrame, auth: DataFrame, divisions: DataFrame, today: date
) -> DataFrame:
    """Count users, users with issues and users cleaning removes, by division and sign-up month."""
    # Evaluate everything except duplicate usernames first, and materialize one narrow table.
    issues = all_matching_labels(_field_issues(today) | _credential_issues())
    flagged = _with_credential_flags(users, auth).withColumn(
        "is_flawed", F.size(issues) > 0
    )
    classified = materialize(
        cleaning.normalize_full_names(flagged).select(
            *("id", "username", "created_at", "is_usable", "is_flawed"),
            fold("username").alias("folded"),
            cleaning.is_incomplete_user().alias("is_incomplete"),
        )
    )
    ranked = cleaning.mark_newer_duplicates(
        classified, ["folded"], among=F.col("is_usable")
    )
    duplicates = profiling.duplicate_usernames(classified)
    facts = (
        salted_join(ranked, duplicates, ["username"], "left", sample_from=classified)
        .join(latest_divisions(divisions), "id", "left")
        .withColumn("has_issue", F.expr("is_flawed OR duplicate_count IS NOT NULL"))
        .withColumn(
            "is_removed", F.expr("is_usable IS NOT TRUE OR is_newer OR is_incomplete")
        )
    )
    dimensions = {
        "division": F.coalesce(cleaning.normalize_label("user_divisions"), F.lit("")),
        "signup_month": F.coalesce(month_label("created_at"), F.lit("")),
    }
    return (
        facts.withColumns(dimensions)
        .unpivot(
            ["has_issue", "is_removed"], list(dimensions), "dimension", "group_name"
        )
        .groupBy("dimension", "group_name")
        .agg(
            F.count("*").alias("user_count"),
            F.count_if("has_issue").alias("users_with_issues"),
            F.count_if("is_removed").alias("users_removed"),
        )
        .withColumn("issue_rate", F.col("users_with_issues") / F.col("user_count"))
    )
