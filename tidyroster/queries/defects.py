"""Data quality checks on the raw users and credentials."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tidyroster.operators import issues, profiling, validation
from tidyroster.plans import monitoring
from tidyroster.queries.defaults import NOW, TODAY
from tidyroster.sources.catalog import parquet_relation
from tidyroster.sources.parquet import read_table, read_tables, table_path


def user_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in the users table."""
    return profiling.user_row_count(read_table(spark, folder, "users"))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count users missing a credential reference, name, username, birth date, phone or email."""
    return profiling.null_profile(*read_tables(spark, folder, "users", "auth"))


def null_profile_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count users missing a credential reference, name, username or phone."""
    return profiling.null_profile_users(read_table(spark, folder, "users"))


def duplicate_usernames(spark: SparkSession, folder: str) -> DataFrame:
    """Return all usernames shared by multiple users."""
    return profiling.duplicate_usernames(read_table(spark, folder, "users"))


def duplicate_usernames_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten usernames shared by multiple users."""
    return profiling.duplicate_usernames_sample(read_table(spark, folder, "users"))


def duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Return all emails used by multiple users, including through a shared credential."""
    return profiling.duplicate_emails(*read_tables(spark, folder, "users", "auth"))


def invalid_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Return all users with a malformed email."""
    return profiling.invalid_emails(*read_tables(spark, folder, "users", "auth"))


def invalid_email_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count users with a malformed email."""
    return profiling.invalid_email_count(*read_tables(spark, folder, "users", "auth"))


def invalid_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Return all users with a malformed phone number."""
    return profiling.invalid_phones(read_table(spark, folder, "users"))


def invalid_birth_dates(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return all users with a birth date in the future or before 1900."""
    return profiling.invalid_birth_dates(read_table(spark, folder, "users"), today)


def orphan_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return all users with no matching credential."""
    return profiling.orphan_users(*read_tables(spark, folder, "users", "auth"))


def email_status_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five users with a malformed email."""
    return validation.email_status_sample(*read_tables(spark, folder, "users", "auth"))


def phone_status_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five users with a malformed phone number."""
    return validation.phone_status_sample(read_table(spark, folder, "users"))


def birth_date_status_sample(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return the first five users with an invalid birth date, along with the failure reason."""
    return validation.birth_date_status_sample(
        read_table(spark, folder, "users"), today
    )


def quality_monitor(
    spark: SparkSession, folder: str, now: datetime | None = NOW
) -> DataFrame:
    """Register the view ``data_quality_monitor`` over the export's users, and read it once."""
    users = parquet_relation(table_path(folder, "users"))
    monitoring.register_quality_monitor(spark, users, now=now)
    return spark.table(monitoring.MONITOR_VIEW)


def validate_user_data(
    spark: SparkSession, folder: str, today: date | None = TODAY
) -> DataFrame:
    """Register the ``validate_user_data`` SQL function over the export and call it."""
    users, auth = (
        parquet_relation(table_path(folder, name)) for name in ("users", "auth")
    )
    monitoring.register_validation_check(spark, users, auth, today=today)
    return spark.sql(f"SELECT * FROM {monitoring.VALIDATION_FUNCTION}()")


def user_issue_list(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Return one row per user and failed check."""
    return issues.user_issue_list(*read_tables(spark, folder, "users", "auth"), today)


def quality_scorecard(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Count users with defects and users dropped by cleaning, by division and by signup month."""
    tables = read_tables(spark, folder, "users", "auth", "user_divisions")
    return issues.quality_scorecard(*tables, today)
