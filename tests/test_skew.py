"""Tests that skew handling changes how rows are partitioned without changing the result."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import SKEW_SETTINGS, to_multiset, create_session
from tidyroster.operators.id_sets import IdSet
from tidyroster.operators.ordered import (
    Following,
    Previous,
    RunningCount,
    with_window_columns,
    number_rows,
)
from tidyroster.operators.skew import (
    HotKeys,
    fan_out_join,
    with_group_aggregates,
    many_to_many_join,
    salted_join,
)
from tidyroster.queries import duplicates, lookups
from tidyroster.sources.scratch import materialize

NUM_ROWS = 12_000
NUM_TASKS = 16

# The hot key has a third of the rows, so a partition holding all of them would far exceed this.
MAX_PARTITION_SHARE = 0.15


@pytest.fixture(scope="module")
def session(spark):
    settings = {
        "spark.tidyroster.hotKeyRows": "100",
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
        "spark.sql.adaptive.enabled": "false",
    }
    return create_session(spark, SKEW_SETTINGS | settings)


@pytest.fixture(scope="module")
def facts(session):
    return materialize(
        session.range(NUM_ROWS, numPartitions=NUM_TASKS).selectExpr(
            "xxhash64(id) AS id",
            "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 4 = 0 THEN NULL ELSE id % 1000 END AS key",
            "if(id % 11 = 0, NULL, id % 5) AS moment",
            "if(id % 997 < 3, id, NULL) AS sparse",
            "id % 2 = 0 AS flag",
        )
    )


@pytest.fixture(scope="module")
def lookup(session):
    return materialize(
        session.range(1, 1200, 2).selectExpr("id AS key", "-id AS detail")
    )


def largest_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def largest_window_partition_share(df, column):
    """Like ``largest_partition_share``, but aggregate ``column`` so its window is not pruned."""
    partition_stats = (
        df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max(column)).collect()
    )
    return max(row[1] for row in partition_stats) / NUM_ROWS


def test_detects_hot_keys_including_null(facts):
    hot_keys = HotKeys.find(facts, ["key"])
    assert to_multiset(facts.filter(hot_keys.test).select("key").distinct()) == {
        (7,): 1,
        (None,): 1,
    }


def test_hot_key_detection_does_not_scan_small_input(spark):
    unreadable_df = spark.range(10).select(
        F.raise_error("scanned").cast("int").alias("key")
    )
    assert not HotKeys.find(unreadable_df, ["key"])


def test_detects_hot_key_in_highly_compressed_input(spark):
    assert HotKeys.find(
        materialize(spark.range(1_000_000).selectExpr("7 AS key")), ["key"]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_is_balanced(facts, lookup, how):
    expected_df = facts.join(lookup, "key", how)
    actual_df = salted_join(facts, lookup, ["key"], how)
    assert to_multiset(actual_df) == to_multiset(expected_df)
    assert (
        largest_partition_share(actual_df)
        < MAX_PARTITION_SHARE
        < largest_partition_share(expected_df)
    )


def test_salted_join_matches_int_and_bigint_keys(facts, lookup):
    int_key_df = lookup.withColumn("key", F.col("key").cast("int"))
    assert to_multiset(salted_join(facts, int_key_df, ["key"], "inner")) == to_multiset(
        facts.join(lookup, "key")
    )


def test_id_set_matches_semi_join_and_is_balanced(facts, lookup):
    actual_df = IdSet(lookup.selectExpr("key AS id")).keep(facts, "key")
    assert to_multiset(actual_df) == to_multiset(
        facts.join(lookup, "key", "left_semi").select(facts.columns)
    )
    assert largest_partition_share(actual_df) < MAX_PARTITION_SHARE


@pytest.mark.parametrize("keys", [["key"], ["key", "flag"]])
def test_with_group_aggregates_matches_window_and_is_balanced(facts, keys):
    aggregates = {"lowest": F.min("id"), "size": F.count("*")}
    window = Window.partitionBy(*keys)
    expected_df = facts.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    actual_df = with_group_aggregates(facts, keys, aggregates)
    assert to_multiset(actual_df) == to_multiset(expected_df)
    assert (
        largest_window_partition_share(actual_df, "size")
        < MAX_PARTITION_SHARE
        < largest_window_partition_share(expected_df, "size")
    )


def test_with_window_columns_carries_state_across_partitions(facts):
    window = Window.partitionBy("key").orderBy("moment", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = facts.select(
        "*",
        F.last("sparse", ignorenulls=True).over(preceding_window),
        F.lead("moment").over(window),
        F.count_if("flag").over(window),
    )
    columns = {
        "last": Previous("sparse"),
        "next": Following("moment"),
        "seen": RunningCount("flag"),
    }
    actual_df = with_window_columns(facts, ["key"], ["moment", "id"], columns)
    assert to_multiset(actual_df) == to_multiset(expected_df)
    assert largest_window_partition_share(actual_df, "seen") < MAX_PARTITION_SHARE


def test_number_rows_assigns_consecutive_numbers(facts):
    sorted_ids = sorted(row_id for (row_id,) in to_multiset(facts.select("id")))
    numbered_df = number_rows(facts, "id", "place").select("place", "id")
    assert to_multiset(numbered_df) == to_multiset(enumerate(sorted_ids, 1))


@pytest.fixture(scope="module")
def two_children(facts):
    """Return two child tables. Key 7 is hot in both; keys 1 and 3 are each hot in one."""

    def build_child_df(id_alias, remainder, extra_hot_key):
        df = facts.filter(f"pmod(id, 20) = {remainder}")
        return materialize(
            df.selectExpr(f"coalesce(key, {extra_hot_key}) AS key", f"id AS {id_alias}")
        )

    return [build_child_df("one", 0, 1), build_child_df("other", 1, 3)]


def test_many_to_many_join_matches_plain_join_and_is_balanced(two_children):
    left_df, right_df = two_children
    actual_df = many_to_many_join(left_df, right_df, ["key"])
    assert to_multiset(actual_df) == to_multiset(left_df.join(right_df, "key"))
    assert largest_partition_share(actual_df) < MAX_PARTITION_SHARE


def test_fan_out_join_matches_left_joins_and_is_balanced(lookup, two_children):
    left_df, right_df = two_children
    actual_df = fan_out_join(lookup.select("key"), two_children, "key", [lookup])
    assert to_multiset(actual_df) == to_multiset(
        lookup.join(left_df, "key", "left").join(right_df, "key", "left")
    )
    assert largest_partition_share(actual_df) < MAX_PARTITION_SHARE


@pytest.fixture(scope="module")
def crowded_export(make_export):
    """Build a small export of 2,000 same-named users, one with 4,000 roles and 4,000 divisions."""
    shared_fields = {"full_name": "Same Name", "birth_date": date(1970, 1, 1)}
    return make_export(
        users=[{"id": n, **shared_fields} for n in range(2_000)],
        user_roles=[{"id": n, "user_id": 1001, "role": "user"} for n in range(4_000)],
        user_divisions=[
            {"id": n, "user_id": 1001, "division_name": str(n)} for n in range(4_000)
        ],
    )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (lookups.user_profiles_all, 16_001_999),
        (lookups.user_profile_correlated, 16_001_999),
        (lookups.user_profile_lookup, 16_000_000),
        (lookups.user_profile_lookup_correlated, 16_000_000),
        (duplicates.near_duplicate_users, 1_999_000),
    ],
)
def test_exploding_join_of_small_tables_is_balanced_by_default(
    spark, crowded_export, query, rows
):
    partition_sizes = dict(
        query(spark, crowded_export).groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(partition_sizes.values()) == rows
    assert max(partition_sizes.values()) < rows / 3
