"""Tests for the quality classifier's numerical correctness and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from tests.support import create_df, read_rows
from tidyroster.llm.quality import (
    FourierFeatures,
    isotonic_fit,
    train_quality_model,
    score_quality,
)
from tidyroster.llm.queries import quality_scores
from tidyroster.llm.text_statistics import NUM_STATISTICS, text_statistics
from tidyroster.sources.scratch import materialize


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id bigint, quality int", rows)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(scales, 20_000)(pa.array(list(points)))[:, :-1]
    squared_distances = (((points[:, None] - points) / scales) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_isotonic_regression_pools_adjacent_violators():
    xs, ys = isotonic_fit(
        [(0, 0.0, 1), (1, 0.8, 1), (2, 0.6, 1), (3, 0.1, 2), (4, 1.0, 5)]
    )
    assert (xs, ys) == (pytest.approx([0, 2.25, 4]), pytest.approx([0, 0.4, 1]))


def test_distributed_ridge_fit_matches_closed_form_and_learns_nonlinear_boundary(spark):
    # Only medium-length texts are labeled positive, so the classes are not linearly separable.
    lengths = {doc_id: round(1.02**doc_id * 3) for doc_id in range(300)}
    labels = {doc_id: int(20 <= length <= 200) for doc_id, length in lengths.items()}
    rows = [
        (doc_id, generate_text(doc_id, length)) for doc_id, length in lengths.items()
    ]
    stats_df = materialize(text_statistics(create_documents_df(spark, rows)))
    train_labels = [(doc_id, label) for doc_id, label in labels.items() if doc_id % 3]
    edge_case_labels = [train_labels[0], (0, None), (None, 1), (999, 0)]
    model = train_quality_model(
        stats_df, create_labels_df(spark, train_labels + edge_case_labels)
    )

    stats_by_doc = dict(stats_df.collect())
    design = model.features(
        pa.array([stats_by_doc[doc_id] for doc_id, _ in train_labels])
    )
    gram = design.T @ design + 0.1 * np.eye(design.shape[1])
    targets = [label for _, label in train_labels]
    assert model.weights == pytest.approx(
        np.linalg.solve(gram, design.T @ targets), abs=1e-6
    )
    scores = dict(score_quality(stats_df, model).collect())
    assert (
        np.mean(
            [(scores[doc_id] >= 0.5) == labels[doc_id] for doc_id in range(0, 300, 3)]
        )
        > 0.88
    )


def test_edge_case_rows_get_valid_and_consistent_scores(spark):
    stats_df = materialize(
        text_statistics(create_documents_df(spark, make_edge_case_rows()))
    )
    stats_rows = stats_df.collect()
    assert np.isfinite([row.statistics for row in stats_rows]).all()
    assert dict(stats_rows)[9001] == dict(stats_rows)[9002] == [0.0] * NUM_STATISTICS

    model = train_quality_model(
        stats_df, create_labels_df(spark, [(9001, 0), (9002, 0), (9006, 1), (9007, 1)])
    )
    scores = score_quality(stats_df, model).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert dict(scores)[9001] == dict(scores)[9002] < dict(scores)[9006]


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    stats_df = text_statistics(create_documents_df(spark, rows))
    scores_df = score_quality(
        stats_df, train_quality_model(stats_df, create_labels_df(spark, []))
    )
    assert scores_df.collect() == [(doc_id, 0.5) for doc_id, _ in rows]


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark, large_export):
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(large_export, "labels")
    }
    scored_rows = quality_scores(spark, large_export).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )
    assert (
        abs(np.mean([row.score - labels[row.doc_id] for row in held_out_rows])) < 0.02
    )
