"""Tests that approximate statistics match exact values within their stated tolerances."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import to_multiset, get_expected_rows, create_session
from tidyroster.model import TABLE_NAMES
from tidyroster.operators import estimates
from tidyroster.queries import column_statistics
from tidyroster.sources.parquet import read_table


@pytest.fixture(params=["large_export", "awkward_export", "empty_export"])
def export(request):
    return request.getfixturevalue(request.param)


def read_column(export, table, column):
    return pq.read_table(f"{export}/{table}.parquet", columns=[column])[column]


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_distinct_counts(spark, export):
    rows = to_multiset(column_statistics.approx_distinct_stats(spark, export))
    assert len({row[:2] for row in rows}) == rows.total() == 29
    for table, column, row_count, null_count, estimate in rows:
        values = read_column(export, table, column)
        assert (row_count, null_count) == (len(values), values.null_count)
        assert is_close_count(estimate, len(values.drop_null().unique()))
        assert estimate <= row_count - null_count


def test_histogram_bounds(spark, export):
    rows = sorted(
        to_multiset(column_statistics.approx_histogram_bounds(spark, export)).elements()
    )
    for table in TABLE_NAMES:
        timestamps = sorted(
            read_column(export, table, "created_at").drop_null().to_pylist()
        )
        percentile_rows = [row[1:] for row in rows if row[0] == table]
        assert [row[:2] for row in percentile_rows] == [
            (percentile, len(timestamps)) for percentile in range(101) if timestamps
        ]
        bounds = [bound for _, _, bound in percentile_rows]
        assert bounds == sorted(bounds)
        assert (bounds[:1], bounds[-1:]) == (timestamps[:1], timestamps[-1:])
        for percentile, bound in enumerate(bounds):
            lower_rank = bisect_left(timestamps, bound)
            upper_rank = bisect_right(timestamps, bound)
            assert lower_rank < upper_rank
            assert lower_rank <= (percentile / 100 + 0.002) * len(timestamps) + 1
            assert upper_rank >= (percentile / 100 - 0.002) * len(timestamps) - 1


def test_common_values(spark, export):
    rows = to_multiset(column_statistics.approx_common_values(spark, export))
    for table, columns in estimates.PROFILED_COLUMNS.items():
        for column in columns:
            exact_counts = Counter(
                map(str, read_column(export, table, column).drop_null().to_pylist())
            )
            non_null_count = exact_counts.total()
            reported = {row[2]: row[3:] for row in rows if row[:2] == (table, column)}
            assert {
                value
                for value in exact_counts
                if exact_counts[value] >= 0.005 * non_null_count
            } <= reported.keys()
            for value, (reported_non_null_count, estimate) in reported.items():
                assert (
                    reported_non_null_count == non_null_count
                    and exact_counts[value] >= 0.004 * non_null_count
                )
                assert abs(estimate - exact_counts[value]) <= 0.001 * non_null_count


def test_active_users(spark, export):
    users_by_day = defaultdict(list)
    columns = (
        read_column(export, "user_logs", name).to_pylist()
        for name in ("user_id", "created_at")
    )
    for user_id, created_at in zip(*columns):
        if user_id is not None and created_at is not None:
            users_by_day[created_at.date()].append(user_id)

    rows = to_multiset(column_statistics.approx_active_users(spark, export))
    assert sorted(row[:2] for row in rows) == sorted(
        (day, len(users_by_day[day])) for day in users_by_day
    )
    for day, _, *active_counts in rows:
        for window_days, estimate in zip((1, 7, 30), active_counts, strict=True):
            active_users = {
                user_id
                for offset in range(window_days)
                for user_id in users_by_day.get(day - timedelta(offset), ())
            }
            assert is_close_count(estimate, len(active_users))


def test_sampled_defect_rates(spark, export):
    [exact_counts] = get_expected_rows(export, "quality_monitor")
    user_count = exact_counts["total_rows"]
    rows = to_multiset(column_statistics.sampled_defect_rates(spark, export))
    assert len(rows) == 5 and len({row[1:3] for row in rows}) == 1
    for defect, total_rows, sample_size, rate in rows:
        assert (
            total_rows == user_count
            and abs(sample_size - user_count / 10) <= 1.5 * math.sqrt(user_count) + 1
        )
        if sample_size:
            exact_rate = exact_counts[defect] / user_count
            assert (
                abs(rate - exact_rate)
                <= 5 * math.sqrt(exact_rate * (1 - exact_rate) / sample_size)
                + 3 / sample_size
            )
        else:
            assert rate is None


@pytest.mark.parametrize("query", ["approx_common_values", "approx_histogram_bounds"])
def test_sketches_merge_when_most_partitions_are_empty(spark, awkward_export, query):
    small_partition_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "2000",
    }
    run_query = getattr(column_statistics, query)
    actual_df = run_query(create_session(spark, small_partition_conf), awkward_export)
    assert to_multiset(actual_df) == to_multiset(run_query(spark, awkward_export))


def test_sampling_is_independent_of_partitioning(spark, sample_export):
    users = read_table(spark, sample_export, "users")
    today = date(2025, 1, 1)
    repartitioned_rates = estimates.sampled_defect_rates(users.repartition(5), today)
    assert to_multiset(repartitioned_rates) == to_multiset(
        estimates.sampled_defect_rates(users, today)
    )
