"""Data quality checks for SQL users: a monitoring view and a validation function.

Both are registered as SQL text over *relations*, so Spark resolves the tables on every query. A
relation is the SQL name of a catalog table or a ``parquet_relation``. A path picks up new files
immediately. A catalog table needs ``REFRESH TABLE`` after writes from another session.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import SparkSession

from tidyroster.functions.rules import EARLIEST_BIRTH_DATE, EMAIL_PATTERN, PHONE_PATTERN
from tidyroster.functions.times import timestamp_sql
from tidyroster.sources.catalog import quote_identifier

MONITOR_VIEW = "data_quality_monitor"
VALIDATION_FUNCTION = "validate_user_data"

_INVALID_PHONE_PREDICATE = f"phone_number NOT RLIKE r'{PHONE_PATTERN}'"
_INVALID_EMAIL_PREDICATE = f"email NOT RLIKE r'{EMAIL_PATTERN}'"
_VALUE_LIST = "listagg(value, ', ') WITHIN GROUP (ORDER BY value)"


def _build_create_clause(object_type: str, name: str, database: str | None) -> str:
    if database is None:
        return f"CREATE OR REPLACE TEMPORARY {object_type} {name}"
    return f"CREATE OR REPLACE {object_type} {quote_identifier(database, name)}"


def register_quality_monitor(
    spark: SparkSession,
    users_relation: str,
    *,
    now: datetime | None = None,
    database: str | None = None,
) -> None:
    """Register the view ``data_quality_monitor``, which counts the defects of ``users``.

    It reads the live clock unless ``now`` is given. It is kept in ``database``, or else lasts for
    the session.
    """
    now_sql = "localtimestamp()" if now is None else timestamp_sql(now)
    spark.sql(f"""
        {_build_create_clause("VIEW", MONITOR_VIEW, database)} AS
        SELECT
            'users' AS table_name,
            count(*) AS total_rows,
            count(*) - count(auth_id) AS null_auth_id,
            count(*) - count_if(trim(full_name) != '') AS null_full_name,
            count(*) - count_if(trim(username) != '') AS null_username,
            count_if({_INVALID_PHONE_PREDICATE}) AS invalid_phone,
            count_if(birth_date NOT BETWEEN DATE '{EARLIEST_BIRTH_DATE}' AND date({now_sql}))
                AS invalid_birth_date,
            {now_sql} AS last_checked
        FROM {users_relation}
    """)


def register_validation_check(
    spark: SparkSession,
    users_relation: str,
    auth_relation: str,
    *,
    today: date | None = None,
    database: str | None = None,
) -> None:
    """Register the table function ``validate_user_data()``, in ``database`` or for the session.

    It gives one row for each of three format issues, with the number of offending users and their
    distinct values in one sorted text. That text grows with the data; ``operators.profiling``
    lists the same offenders as rows.
    """
    today_sql = "current_date()" if today is None else f"DATE '{today}'"
    queries_by_issue = {
        "Invalid Email Format": f"""
            SELECT email AS value, sum(holders) AS holders
            FROM {auth_relation} JOIN (SELECT auth_id AS id, count(*) AS holders FROM profiles GROUP BY 1)
                USING (id)
            WHERE {_INVALID_EMAIL_PREDICATE} GROUP BY 1""",
        "Invalid Phone Number": f"""
            SELECT phone_number AS value, count(*) AS holders
            FROM profiles WHERE {_INVALID_PHONE_PREDICATE} GROUP BY 1""",
        "Future Birth Date": f"""
            SELECT string(birth_date) AS value, count(*) AS holders
            FROM profiles WHERE birth_date > {today_sql} GROUP BY 1""",
    }

    def build_summary_sql(issue: str, subquery: str) -> str:
        return f"SELECT '{issue}', coalesce(sum(holders), 0), {_VALUE_LIST} FROM ({subquery})"

    spark.sql(f"""
        {_build_create_clause("FUNCTION", VALIDATION_FUNCTION, database)}()
        RETURNS TABLE (issue_type STRING, issue_count BIGINT, sample_records STRING)
        RETURN WITH profiles AS (SELECT auth_id, phone_number, birth_date FROM {users_relation})
        {" UNION ALL ".join(build_summary_sql(*check) for check in queries_by_issue.items())}
    """)
