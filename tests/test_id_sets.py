"""Tests that bit-packed ID sets have set semantics and avoid shuffling large tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.support import to_multiset, create_df, create_session
from tidyroster.operators.id_sets import IdSet

MEMBERS = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**40, 2**63 - 1]
NON_MEMBERS = [None, -(2**63) + 1, -63, 1, 62, 65, 127, 2**40 + 64, 2**63 - 2]


def test_membership_at_bitmap_word_boundaries(either_spark):
    members_df = create_df(either_spark, "id bigint", zip([*MEMBERS, *MEMBERS, None]))
    id_set = IdSet(members_df, is_negative=F.col("id") < 0, is_seven=F.col("id") == 7)
    df = create_df(
        either_spark, "id bigint, link bigint", enumerate(MEMBERS + NON_MEMBERS)
    )

    expected_flags = [
        (key, key in MEMBERS, key in MEMBERS and key < 0)
        for key in MEMBERS + NON_MEMBERS
    ]
    assert to_multiset(
        id_set.mark(df, "link").select("link", "is_member", "is_negative")
    ) == to_multiset(expected_flags)
    assert to_multiset(id_set.keep(df, "link")) == to_multiset(enumerate(MEMBERS))
    assert to_multiset(id_set.exclude(df, "link")) == to_multiset(
        enumerate(NON_MEMBERS, len(MEMBERS))
    )
    summary = id_set.size("ids").select(
        "ids", id_set.has_any(), id_set.has_any("is_seven")
    )
    assert to_multiset(summary) == {(len(MEMBERS), True, False): 1}


def test_million_dense_ids_fit_under_small_broadcast_threshold(spark):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "500k"})
    id_set = IdSet(session.range(1_200_000).filter("hash(id) % 6 != 0"))
    plan = str(id_set.keep(session.range(10**9))._jdf.queryExecution().executedPlan())
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
