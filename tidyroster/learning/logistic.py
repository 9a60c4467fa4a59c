"""Logistic regression, trained with MLlib and scored as a native column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REGULARIZATION = 0.001

# Task results are summed in completion order. Rounding the weights to this many decimals removes
# the resulting floating-point noise, so the same training data produces the same scores.
_DECIMALS = 4

_SCORE_BINS = 10_000


class LogisticModel(NamedTuple):
    """A fitted logistic regression model: an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        *,
        non_negative: bool = False,
    ) -> LogisticModel:
        """Fit a model to the boolean ``label`` column, using ``weight`` as the sample weight.

        If either class is missing, return an intercept-only model with the smoothed base rate.
        """
        class_counts = dict(train_df.groupBy("label").agg(F.sum("weight")).collect())
        if len(class_counts) < 2:
            odds = (class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1)
            return cls(math.log(odds), dict.fromkeys(feature_cols, 0.0))

        estimator = LogisticRegression(weightCol="weight", regParam=_REGULARIZATION)
        if non_negative:
            lower_bounds = Matrices.dense(
                1, len(feature_cols), [0.0] * len(feature_cols)
            )
            estimator.setLowerBoundsOnCoefficients(lower_bounds)
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        numeric_df = train_df.withColumn("label", F.col("label").cast("double"))
        model = estimator.fit(assembler.transform(numeric_df))
        weights = (
            round(float(weight), _DECIMALS) for weight in model.coefficients.toArray()
        )
        return cls(round(model.intercept, _DECIMALS), dict(zip(feature_cols, weights)))

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the feature columns."""
        terms = (
            F.col(name).cast("double") * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def compute_roc_metrics(
    scored_df: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return one row with ``positives``, ``negatives`` and ``area_under_roc``.

    The AUC is null if either class is missing. Probabilities are bucketed into 10,000 bins to
    bound the size of the curve.
    """
    bins_df = scored_df.groupBy(
        F.floor(F.col(probability_col) * _SCORE_BINS).alias("step")
    ).agg(
        F.count_if(label_col).alias("hits"),
        F.count_if(~F.col(label_col)).alias("misses"),
    )
    curve_df = bins_df.agg(
        F.coalesce(F.sum("hits"), F.lit(0)).alias("positives"),
        F.coalesce(F.sum("misses"), F.lit(0)).alias("negatives"),
        F.sort_array(F.collect_list(F.struct("step", "hits", "misses"))).alias("steps"),
    )

    def make_state(concordant_pairs: Column, cumulative_negatives: Column) -> Column:
        return F.struct(
            concordant_pairs.alias("outranked"), cumulative_negatives.alias("lower")
        )

    def accumulate_bin(acc: Column, score_bin: Column) -> Column:
        new_pairs = score_bin["hits"] * (acc["lower"] + score_bin["misses"] / 2)
        return make_state(
            acc["outranked"] + new_pairs, acc["lower"] + score_bin["misses"]
        )

    concordant_pairs = F.aggregate(
        "steps", make_state(F.lit(0.0), F.lit(0.0)), accumulate_bin
    )["outranked"]
    auc = F.try_divide(F.try_divide(concordant_pairs, "positives"), "negatives")
    return curve_df.select("positives", "negatives", auc.alias("area_under_roc"))
