"""Calibrated quality scoring using kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed number
of features, so training only needs the normal equations, which are accumulated per partition.
Isotonic regression then maps scores to probabilities. It is fitted on leave-one-out scores, which
have a closed form for ridge regression, so no separate calibration set is needed. All labelled rows
are used, and only fixed-size aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyroster.llm.arrays import split_batches_by_rows
from tidyroster.llm.text_statistics import NUM_STATISTICS
from tidyroster.sources.scratch import materialize

# Number of bins per unit of score. Scores outside [-1, 2] are clipped into the outermost bins.
_CALIBRATION_BINS = 500

# Maximum number of rows per batch when computing features.
_FEATURE_BATCH_ROWS = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map approximating a Gaussian kernel, with a trailing bias term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, num_features: int, seed: int = 0
    ) -> FourierFeatures:
        """Sample random features for the kernel ``exp(-|(x - y) / length_scales|^2 / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), num_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, statistics: pa.ListArray) -> np.ndarray:
        inputs = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        features = np.sqrt(2 / len(self.phases)) * np.cos(
            inputs @ self.frequencies + self.phases
        )
        return np.column_stack([features, np.ones(len(inputs))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and the knots of the isotonic calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: Sequence[float]
    probabilities: Sequence[float]
    label_count: int

    def probability(self, statistics: pa.ListArray) -> np.ndarray:
        """Return calibrated scores. The ridge score, weighted as one label, breaks ties."""
        raw_scores = self.features(statistics) @ self.weights
        calibrated = np.interp(raw_scores, self.ridge_scores, self.probabilities)
        return (self.label_count * calibrated + 0.5 + 0.5 * np.tanh(raw_scores)) / (
            self.label_count + 1
        )


def train_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    *,
    feature_count: int = 384,
    bandwidth: float = 1.0,
    penalty: float = 0.1,
) -> QualityModel:
    """Train a quality model on ``text_statistics`` output and ``labels (doc_id, quality)``.

    For best performance, materialize ``statistics`` first. Labels are 1 for good and 0 for bad, and
    multiple labels for a document are averaged. Null labels, null ids and labels with no matching
    document are ignored. If no labels remain, every score is 0.5. A ``bandwidth`` of 1 sets the
    kernel width to the typical distance between a document and the corpus mean.
    """
    stddevs = statistics.select(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(NUM_STATISTICS))
    ).first()
    scales = np.array([max(stddev or 0.0, 0.01) for stddev in stddevs])
    features = FourierFeatures.draw(
        scales * bandwidth * np.sqrt(NUM_STATISTICS), feature_count
    )

    targets = labels.groupBy("doc_id").agg(F.avg("quality").alias("target")).dropna()
    examples = materialize(
        statistics.join(targets, "doc_id").select("statistics", "target")
    )
    gram, moments = _compute_normal_equations(examples, features)
    gram_inv = np.linalg.inv(gram + penalty * np.eye(len(gram)))
    weights = gram_inv @ moments
    bins = _bin_leave_one_out_scores(examples, features, weights, gram_inv)
    knots = isotonic_fit(bins or [(0.0, 0.5, 1)])
    return QualityModel(features, weights, *knots, sum(count for _, _, count in bins))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, where ``score`` is the probability of good quality.

    Identical texts receive identical scores.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches, _FEATURE_BATCH_ROWS):
            scores = model.probability(batch["statistics"]).round(9)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return statistics.mapInArrow(score_batches, "doc_id bigint, score double")


def isotonic_fit(
    points: Iterable[tuple[float, float, float]],
) -> tuple[list[float], list[float]]:
    """Fit an isotonic regression using the pool adjacent violators algorithm (PAVA).

    Takes ``(x, y, weight)`` points sorted by x and returns each pool's weighted mean x and y.
    """
    pools: list[np.ndarray] = []
    for x, y, weight in points:
        pool = np.array([x * weight, y * weight, weight])
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    return [x / weight for x, _, weight in pools], [
        y / weight for _, y, weight in pools
    ]


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, ...]:
    """Compute ``Z^T Z`` and ``Z^T y`` from per-partition partial sums, reduced by matrix row."""
    dim = len(features.phases) + 1

    def to_record_batch(matrix: np.ndarray) -> pa.RecordBatch:
        nonzero_rows = np.flatnonzero(matrix.any(axis=1))
        sums = pa.array(list(matrix[nonzero_rows]), pa.list_(pa.float64()))
        return pa.record_batch({"row": nonzero_rows, "sums": sums})

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim + 1))
        for batch in split_batches_by_rows(batches, _FEATURE_BATCH_ROWS):
            design = features(batch["statistics"])
            total += design.T @ np.column_stack([design, batch["target"].to_numpy()])
        yield to_record_batch(total)

    def merge_sums(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((dim, dim + 1))
        for batch in batches:
            sums = batch["sums"].flatten().to_numpy().reshape(-1, dim + 1)
            np.add.at(total, batch["row"].to_numpy(), sums)
        return total

    schema = "row bigint, sums array<double>"
    partial_sums = examples.mapInArrow(compute_partial_sums, schema).repartition("row")
    merged_sums = partial_sums.mapInArrow(
        lambda batches: iter([to_record_batch(merge_sums(batches))]), schema
    )
    total = merge_sums(merged_sums.toArrow().to_batches())
    return total[:, :-1], total[:, -1]


def _bin_leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inv: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Return the mean leave-one-out score, mean label and row count for each score bin."""

    def score_leave_one_out(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches, _FEATURE_BATCH_ROWS):
            design = features(batch["statistics"])
            target = batch["target"].to_numpy()
            leverage = ((design @ gram_inv) * design).sum(axis=1)
            score = (design @ weights - leverage * target) / (1 - leverage)
            yield pa.record_batch({"score": np.clip(score, -1, 2), "target": target})

    bins = (
        examples.mapInArrow(score_leave_one_out, "score double, target double")
        .groupBy(F.floor(F.col("score") * _CALIBRATION_BINS))
        .agg(F.avg("score"), F.avg("target"), F.count("*"))
    )
    return [row[1:] for row in sorted(bins.collect())]
