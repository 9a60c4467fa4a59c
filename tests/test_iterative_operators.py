"""Worst-case tests for connected components, similarity joins and ordered conflict resolution."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest

from tests import brute_force
from tests.support import to_multiset, create_file_backed_df
from tidyroster.operators.components import connected_components
from tidyroster.operators.first_come import resolve_claims_in_order
from tidyroster.operators.similarity import candidate_buckets, find_close_pairs


def test_connected_components_on_long_chains_and_large_star(either_spark):
    rng = random.Random(1)
    nodes = [2**62 + node for node in range(1500)]
    shuffled_nodes = rng.sample(nodes[400:800], 400)
    edges = [
        *pairwise(nodes[:400]),
        *pairwise(shuffled_nodes),
        *((nodes[1299], leaf) for leaf in nodes[800:1300]),
        *(rng.choices(nodes[1300:], k=2) for _ in range(80)),
    ]
    components_df = connected_components(
        create_file_backed_df(either_spark, "id bigint", zip(nodes)),
        create_file_backed_df(either_spark, "a bigint, b bigint", edges + edges[:50]),
    )
    assert to_multiset(components_df) == to_multiset(
        brute_force.components(nodes, edges)
    )


@pytest.mark.parametrize(("max_edits", "crowd"), [(1, 64), (2, 64), (2, 2), (3, 8)])
def test_close_pairs_match_brute_force(spark, max_edits, crowd):
    rng = random.Random(max_edits)
    words = {"".join(rng.choices("aé😀", k=rng.randint(1, 9))) for _ in range(260)}
    rows = [(index, index % 2, word) for index, word in enumerate(sorted(words))]
    distances = [
        (left_id, right_id, brute_force.edit_distance(left_text, right_text))
        for (left_id, left_block, left_text), (
            right_id,
            right_block,
            right_text,
        ) in combinations(rows, 2)
        if left_block == right_block
    ]
    expected_pairs = [pair for pair in distances if pair[2] <= max_edits]
    df = create_file_backed_df(spark, "id bigint, block int, text string", rows)
    assert to_multiset(find_close_pairs(df, max_edits, crowd)) == to_multiset(
        expected_pairs
    )


def test_shared_prefix_does_not_cause_all_pairs_comparison(spark):
    rng, row_count = random.Random(2), 4000
    rows = [
        (n, 0, "test user " + "".join(rng.choices("abcdefghijkl", k=8)))
        for n in range(row_count)
    ]
    buckets_df = candidate_buckets(
        create_file_backed_df(spark, "id bigint, block int, text string", rows), 2
    )
    comparison_count = (
        buckets_df.filter("is_anchor")
        .select("bucket")
        .join(buckets_df, "bucket")
        .count()
    )
    assert comparison_count < row_count * row_count / 10


def test_chained_claim_conflicts_are_resolved_in_order(either_spark):
    rng = random.Random(3)
    chained_claims = [
        (f"chain{(index + 1) // 2}", f"chain{index // 2}") for index in range(50)
    ]
    random_claims = [
        (rng.choice(["hot", f"e{rng.randrange(25)}"]), f"u{rng.randrange(25)}")
        for _ in chained_claims
    ]
    interleaved_claims = [
        claim for pair in zip(chained_claims, random_claims) for claim in pair
    ]
    claims = [(2**60 + index, *claim) for index, claim in enumerate(interleaved_claims)]

    accepted_claims = []
    for claim in claims:
        if all(
            claim[1] != email and claim[2] != username
            for _, email, username in accepted_claims
        ):
            accepted_claims.append(claim)

    claims_df = create_file_backed_df(
        either_spark, "id bigint, email string, username string", claims
    )
    assert to_multiset(
        resolve_claims_in_order(claims_df, ["email", "username"])
    ) == to_multiset(accepted_claims)
