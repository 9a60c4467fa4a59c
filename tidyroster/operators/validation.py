"""Data quality checks and summary reports, typically run after cleaning."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyroster.functions.labels import conditional_counts
from tidyroster.functions.rules import user_quality_checks
from tidyroster.functions.times import timestamp_literal
from tidyroster.model import AccountTables
from tidyroster.operators import profiling
from tidyroster.operators.frames import count_rows, union_with_label

SAMPLE_SIZE = 5

# Maps each table to its row count column in the summary.
_SUMMARY_COLUMNS = {
    "users": "total_users",
    "auth": "total_auth_records",
    "user_roles": "total_roles",
    "user_divisions": "total_divisions",
    "user_logs": "total_logs",
}


def count_user_defects(users: DataFrame, today: date) -> DataFrame:
    """Return one row with the user count and failures per check. ``users`` may be a stream."""
    counts = users.agg(
        F.count("*").alias("total_rows"),
        *conditional_counts(user_quality_checks(today)),
    )
    return union_with_label({"users": counts})


def final_quality_report(cleaned_users: DataFrame, today: date) -> DataFrame:
    """Count the data quality defects that remain after cleaning."""
    column_mapping = {
        "total_rows": "total_clean_rows",
        "null_auth_id": "remaining_null_auth_id",
        "null_full_name": "remaining_null_full_name",
        "null_username": "remaining_null_username",
        "invalid_phone": "invalid_phone_numbers",
        "invalid_birth_date": "invalid_birth_dates",
    }
    defect_counts = count_user_defects(cleaned_users, today).withColumnsRenamed(
        column_mapping
    )
    return union_with_label({"FINAL REPORT": defect_counts}, "report_type")


def count_remaining_duplicates(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Count duplicated usernames and emails, which can remain when timestamps are tied or null."""

    def count_duplicate_values(df: DataFrame, column: str) -> DataFrame:
        return count_rows(df.groupBy(column).count().filter("count > 1"), "count")

    checks = {
        "Duplicate usernames remaining": count_duplicate_values(users, "username"),
        "Duplicate emails remaining": count_duplicate_values(auth, "email"),
    }
    return union_with_label(checks, "check_type")


def email_status_sample(
    users: DataFrame, auth: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first ``sample_size`` users, by id, with an invalid email."""
    invalid_users = profiling.invalid_emails(users, auth)
    return (
        invalid_users.withColumn("email_status", F.lit("Invalid"))
        .orderBy("id")
        .limit(sample_size)
    )


def phone_status_sample(users: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Return the first ``sample_size`` users, by id, with an invalid phone number."""
    invalid_users = profiling.invalid_phones(users)
    return (
        invalid_users.withColumn("phone_status", F.lit("Invalid"))
        .orderBy("id")
        .limit(sample_size)
    )


def birth_date_status_sample(
    users: DataFrame, today: date, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first users, by id, with an invalid birth date, labelled as future or too old."""
    status = F.when(F.col("birth_date") > today, "Future Date").otherwise("Too Old")
    invalid_users = profiling.invalid_birth_dates(users, today)
    return (
        invalid_users.withColumn("date_status", status).orderBy("id").limit(sample_size)
    )


def validate_patterns(
    users: DataFrame, auth: DataFrame, today: date, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first users, by id, that fail each of the email, phone and birth date checks."""
    birth_dates = birth_date_status_sample(users, today, sample_size)
    samples = {
        "email": email_status_sample(users, auth, sample_size),
        "phone": phone_status_sample(users, sample_size),
        "birth_date": birth_dates.withColumn(
            "birth_date", F.col("birth_date").cast("string")
        ),
    }
    columns = ("id", "username", "bad_value", "status")
    return union_with_label(
        {check: df.toDF(*columns) for check, df in samples.items()}, "check_name"
    )


def count_table_rows(tables: AccountTables) -> DataFrame:
    """Return ``(table_name, row_count)`` for the five account tables."""
    return union_with_label(
        {name: count_rows(df, "row_count") for name, df in tables.by_name().items()}
    )


def cleaning_summary(row_counts: DataFrame, now: datetime) -> DataFrame:
    """Pivot the five ``(table_name, row_count)`` rows into one row with a title and timestamp."""
    totals = [
        F.max(F.when(F.col("table_name") == table, F.col("row_count"))).alias(column)
        for table, column in _SUMMARY_COLUMNS.items()
    ]
    summary = row_counts.agg(
        *totals, timestamp_literal(now).alias("report_generated_at")
    )
    return union_with_label({"Data Cleaning Summary": summary}, "report_title")
