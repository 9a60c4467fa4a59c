"""Tests for nearest-neighbour search, checked against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.support import to_multiset, create_df, read_rows
from tidyroster.llm.kmeans_tree import KMeansTree
from tidyroster.llm.neighbours import (
    build_index,
    calibrate_visits,
    nearest_neighbours,
    search,
)
from tidyroster.llm.queries import embedding_neighbours


def create_embeddings_df(spark, rows):
    df = create_df(spark, "vec_id bigint, embedding array<double>", rows)
    return df.selectExpr("*", "'x' AS leaf", "'y' AS score")


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            i: float(np.dot(vectors[query_id], vectors[i]))
            for i in vectors
            if i != query_id
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda i: (-scores[i], i))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


def compute_recall(actual, expected):
    expected_pairs = {(row[0], row[2]) for row in expected}
    return len(expected_pairs & {(row[0], row[2]) for row in actual}) / len(
        expected_pairs
    )


def test_traversal_visits_every_leaf_once():
    points = np.random.default_rng(0).normal(size=(500, 6))
    tree = KMeansTree(np.vstack([points, np.ones((300, 6))]), branching=4, leaf_rows=10)
    assert sorted(tree.best_bins_first(points[0])) == list(range(tree.leaf_count))
    assert len(set(tree.leaves_of(points))) > 40


def test_clustered_vectors_with_varying_norms_need_few_leaf_visits(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 16)) * rng.uniform(0.5, 2, (60, 1))
    vectors = dict(
        enumerate(rng.choice(centroids, 3000) + 0.1 * rng.normal(size=(3000, 16)))
    )
    df = create_embeddings_df(spark, vectors.items())
    queries_df = df.filter("vec_id % 20 = 0")

    index = build_index(df, sample_rows=1000)
    assert index.leaf_sizes.sum() == len(vectors)
    visits = calibrate_visits(index, queries_df, 10, 0.95, trial_queries=60)
    assert visits < index.tree.leaf_count / 5
    actual = search(index, queries_df, 10, visits, block_rows=200).collect()
    assert (
        compute_recall(actual, brute_force_neighbours(vectors, range(0, 3000, 20), 10))
        >= 0.9
    )


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    rng = np.random.default_rng(1)
    duplicate_vector = rng.normal(size=33)
    vectors = {
        i: rng.normal(size=33) if i % 3 else duplicate_vector for i in range(400)
    }
    df = create_embeddings_df(spark, vectors.items())
    actual_df = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), 5, recall=1.0, block_rows=30
    )
    assert to_multiset(actual_df) == to_multiset(
        brute_force_neighbours(vectors, range(0, 400, 20), 5)
    )


@pytest.mark.parametrize(
    "repeated_ids", [range(1), range(40)], ids=["one row", "every row"]
)
def test_duplicate_rows_do_not_affect_sampling(spark, repeated_ids):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(40, 4)).tolist()))

    def get_leaf_and_visit_counts(rows):
        df = create_embeddings_df(spark, rows)
        index = build_index(df, sample_rows=30, leaf_rows=3)
        return index.tree.leaf_count, calibrate_visits(
            index, df, 5, 0.95, trial_queries=20
        )

    duplicates = [rows[vec_id] for vec_id in repeated_ids] * 200
    assert get_leaf_and_visit_counts(rows + duplicates) == get_leaf_and_visit_counts(
        rows
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    vectors = {0: [1.0, 0.0], 1: [-2.0, 1.0], 2: [0.5, 3.0], 3: [0.5, -3.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    rows = [
        *vectors.items(),
        *vectors.items(),
        *enumerate(invalid, 10),
        (None, [9.0, 9.0]),
    ]
    df = create_embeddings_df(spark, rows)
    assert to_multiset(nearest_neighbours(df, df, 20)) == to_multiset(
        brute_force_neighbours(vectors, vectors, 20)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    actual_df = nearest_neighbours(
        create_embeddings_df(spark, rows), create_embeddings_df(spark, rows), 3
    )
    assert (actual_df.columns, actual_df.count()) == (
        ["query_id", "rank", "vec_id", "score"],
        0,
    )


def test_query_meets_recall_target_with_exact_scores(spark, large_export):
    embedding_rows = read_rows(large_export, "embeddings")
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in embedding_rows}
    expected = list(
        brute_force_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
    )
    actual = embedding_neighbours(spark, large_export).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        row[:2] for row in expected
    )
    assert compute_recall(actual, expected) >= 0.95
    dot_products = [vectors[row.query_id] @ vectors[row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(dot_products, abs=1e-12)
