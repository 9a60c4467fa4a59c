"""Tests for physical plan properties that matter on a cluster but go unnoticed on small data."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from tests.support import create_session
from tidyroster.queries.registry import QUERIES

# Maximum number of shuffles per query when no table is small enough to broadcast.
SHUFFLE_COUNTS = {
    "standardize_user_fields": 0,
    "flatten_profile_json": 0,
    "invalid_phones": 0,
    "clean_auth": 1,
    "profile_json_census": 1,
    "user_sessions": 2,
    "division_history": 2,
    "clean_users": 2,
    "clean_logs": 2,
    "clean_roles": 2,
    "approx_active_users": 2,
    "activity_by_division_at_time": 3,
    "user_profiles_all": 7,
}


@pytest.fixture(scope="module")
def plan_of(spark, sample_export):
    no_broadcast_session = create_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )

    def explain_query(name, session=no_broadcast_session):
        with redirect_stdout(StringIO()) as stdout:
            QUERIES[name](session, sample_export).explain("formatted")
        return stdout.getvalue()

    return explain_query


def find_table_scans(plan, table):
    """Return the details of each plan node that scans ``table``."""
    return [node for node in plan.split("\n\n") if f"/{table}.parquet]" in node]


@pytest.mark.parametrize("query", SHUFFLE_COUNTS)
def test_plans_avoid_python_udfs_and_extra_shuffles(plan_of, query):
    plan = plan_of(query)
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|NestedLoop|BroadcastExchange", plan
    )
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        <= SHUFFLE_COUNTS[query]
    )


def test_lookup_pushes_filters_down_to_every_scan(plan_of):
    plan = plan_of("user_profile_lookup")
    assert all("EqualTo(id,1001)" in scan for scan in find_table_scans(plan, "users"))
    assert all(
        re.search("PushedFilters.*EqualTo.id,", scan)
        for scan in find_table_scans(plan, "auth")
    )
    for table in ("user_roles", "user_divisions", "user_logs"):
        [scan] = find_table_scans(plan, table)
        assert "EqualTo(user_id,1001)" in scan


def test_building_lookup_triggers_no_jobs(spread_spark, sample_export):
    get_job_count = spread_spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    initial_job_count = get_job_count()
    QUERIES["user_profile_lookup"](spread_spark, sample_export)
    assert get_job_count() == initial_job_count


@pytest.mark.parametrize(
    ("query", "table", "most"),
    [("clean_auth", "auth", 1), ("quality_scorecard", "users", 0)],
)
def test_hot_keys_do_not_cause_extra_scans(plan_of, spread_spark, query, table, most):
    assert len(find_table_scans(plan_of(query, spread_spark), table)) <= most


def test_profiles_prune_log_scan_to_one_column(plan_of):
    [scan] = find_table_scans(plan_of("user_profiles_all"), "user_logs")
    assert "ReadSchema: struct<user_id:bigint>" in scan


def test_clean_users_shuffles_long_text_once(plan_of):
    exchanges = [
        node for node in plan_of("clean_users").split("\n\n") if ") Exchange" in node
    ]
    assert sum("long_bio" in exchange for exchange in exchanges) == 1


def test_top_users_are_limited_before_the_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_users_per_division"))


@pytest.mark.parametrize(
    "query", ["analyze_quality", "user_issue_list", "user_profiles_all"]
)
def test_reports_never_read_passwords(plan_of, query):
    assert "password" not in plan_of(query)
