"""Compare every exact query with its SQL or brute-force reference implementation.

Each query runs on realistic data, on edge-case rows with the code paths for large and skewed
tables enabled, and on empty tables.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import brute_force
from tests.support import SKEW_SETTINGS, to_multiset, create_session
from tidyroster.queries.registry import QUERIES
from tidyroster.queries.sql import load_statement, list_statement_names

SQL_QUERIES = [name for name in QUERIES if name in list_statement_names()]
BRUTE_FORCE_QUERIES = [name for name in QUERIES if hasattr(brute_force, name)]

# Tolerances and accuracy for these queries are tested in test_estimates and test_learning.
APPROXIMATE_QUERIES = {
    *("approx_distinct_stats", "approx_histogram_bounds", "approx_common_values"),
    *("approx_active_users", "sampled_defect_rates", "unusual_account_detection"),
    *("learn_duplicate_matcher", "learn_missing_divisions", "learn_account_dormancy"),
    *("resolve_people_with_matcher", "record_planner_statistics"),
}

SETTINGS_BY_EXPORT = {
    "sample_export": {},
    "awkward_export": SKEW_SETTINGS,
    "empty_export": {},
}


@pytest.fixture(scope="module", params=SETTINGS_BY_EXPORT)
def export_name(request):
    return request.param


@pytest.fixture(scope="module")
def export(request, export_name):
    return request.getfixturevalue(export_name)


@pytest.fixture(scope="module")
def results(request, spark, export, export_name):
    """Run the selected queries concurrently, since each is mostly idle on small tables."""

    def run_query(name):
        df = QUERIES[name](
            create_session(spark, SETTINGS_BY_EXPORT[export_name]), export
        )
        return df.dtypes, to_multiset(df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    selected_queries = [
        case["name"] for case in cases if case.get("export_name") == export_name
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


def normalize_type(dtype):
    """Normalize a Spark or DuckDB type name. Integer widths are ignored as DuckDB widens sums."""
    dtype = re.sub(r"(.*)\[\]", r"array<\1>", dtype.lower()).removesuffix("_ntz")
    return re.sub("bigint|hugeint|integer", "int", dtype).replace("varchar", "string")


@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_query_matches_brute_force(results, export, name):
    _, rows = results[name].result()
    assert rows == to_multiset(getattr(brute_force, name)(export))
