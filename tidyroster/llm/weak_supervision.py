"""Train a classifier from the votes of noisy labelers, without ground-truth labels.

Spark counts the rows for each combination of votes and features. These counts are sufficient
statistics for both the label model and the classifier, and their size is bounded by the number of
distinct combinations rather than the number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prior on labeler accuracy, as pseudocounts: 17 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 17, 20

# Assume every labeler is better than chance, but not perfect.
_RELIABILITY_RANGE = (0.55, 0.99)

_L2_PENALTY = 0.01
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class WeakClassifier:
    """Estimated labeler accuracies and the logistic regression trained from them."""

    reliabilities: Mapping[str, float]
    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the vote and feature columns."""
        terms = (
            F.col(name).cast("double") * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def fit_weak_classifier(
    df: DataFrame, vote_columns: Sequence[str], feature_columns: Sequence[str]
) -> WeakClassifier:
    """Fit the label model and classifier on votes (1, -1, or 0 to abstain) and boolean features.

    Rows on which all labelers abstain are treated as negative.
    """
    columns = [*vote_columns, *feature_columns]
    combinations = sorted(df.groupBy(*columns).count().collect())
    matrix = np.array(combinations, float).reshape(-1, len(columns) + 1)
    features = matrix[:, :-1]
    counts = matrix[:, -1]
    votes = matrix[:, : len(vote_columns)]
    reliabilities = estimate_reliabilities(votes, counts)
    targets = np.where(votes.any(axis=1), _posterior(votes, reliabilities), 0.0)
    intercept, *weights = _fit_logistic(features, targets, counts).tolist()
    return WeakClassifier(
        dict(zip(vote_columns, reliabilities.tolist())),
        intercept,
        dict(zip(columns, weights)),
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation (Dawid and Skene, 1979).

    Labeler errors are assumed independent. Only rows with at least two votes are informative.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_MAX_ITERATIONS):
        p_positive = _posterior(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * p_positive + (votes < 0) * (1 - p_positive)
        )
        accuracy = (expected_correct + _PRIOR_RIGHT) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(accuracy, *_RELIABILITY_RANGE)
        if np.allclose(previous, reliabilities, rtol=0, atol=1e-9):
            break
    return reliabilities


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit the intercept and weights to soft ``targets`` using damped Newton steps.

    Combinations are weighted by log count so that boilerplate does not dominate rare cases.
    """
    design = np.column_stack([np.ones(len(features)), features])
    sample_weights = np.log1p(counts)
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(design @ weights)
        gradient = (
            design.T @ (sample_weights * (predicted - targets)) + _L2_PENALTY * weights
        )
        hessian = (design.T * (sample_weights * predicted * (1 - predicted))) @ design
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= step / max(1.0, np.abs(design @ step).max(initial=0))
        if np.abs(step).max() < 1e-9:
            break
    return weights
