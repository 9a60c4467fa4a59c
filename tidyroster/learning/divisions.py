"""Predict a user's division from their activity using multinomial naive Bayes.

Training takes two aggregations, and prediction takes a join and a sum. The action vocabulary stays
in a DataFrame throughout, so it can be arbitrarily large.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyroster.functions.labels import first_matching_label
from tidyroster.functions.text import fold
from tidyroster.model import SUPPORTED_DIVISIONS
from tidyroster.operators.cleaning import normalize_label
from tidyroster.operators.profiles import latest_divisions
from tidyroster.operators.skew import salted_join
from tidyroster.sources.scratch import materialize
from tidyroster.sources.store import TableStore

SUGGESTIONS_TABLE = "division_suggestions"
QUALITY_REPORT = "reports/division_suggestion_quality"

# Users whose id is divisible by this value form the holdout set.
HOLDOUT_MODULUS = 5


def get_latest_divisions(divisions_df: DataFrame) -> DataFrame:
    """Return ``(id, known_division)``: each user's latest supported division, normalized."""
    canonical_name = first_matching_label(
        {name: fold("division_name") == name.lower() for name in SUPPORTED_DIVISIONS}
    )
    supported_df = divisions_df.withColumn("division_name", canonical_name).filter(
        "division_name IS NOT NULL"
    )
    return latest_divisions(supported_df).withColumnRenamed(
        "division_name", "known_division"
    )


def _count_user_actions(
    users_df: DataFrame, divisions_df: DataFrame, logs_df: DataFrame
) -> DataFrame:
    """Count log entries per user and action as ``times``, adding the division and holdout flag."""
    action = F.coalesce(normalize_label("user_logs"), F.lit("")).alias("action")
    counts_df = logs_df.groupBy(F.col("user_id").alias("id"), action).agg(
        F.count("*").alias("times")
    )
    split_df = users_df.select(
        "id", (F.col("id") % HOLDOUT_MODULUS == 0).alias("held_out")
    )
    return counts_df.join(
        split_df.join(get_latest_divisions(divisions_df), "id", "left"), "id"
    )


def _aggregate_per_division(agg_sql: str) -> list[Column]:
    return [
        F.expr(
            f"coalesce({agg_sql} FILTER (WHERE known_division = '{name}'), 0) AS {name}"
        )
        for name in SUPPORTED_DIVISIONS
    ]


def _predict(
    counts_df: DataFrame, frequencies_df: DataFrame, class_counts: dict[str, int]
) -> DataFrame:
    """Predict each user's most likely division from the per-division action frequencies."""
    totals = frequencies_df.agg(F.count("*"), *map(F.sum, SUPPORTED_DIVISIONS)).first()
    vocab_size, *division_totals = (total or 0 for total in totals)

    def score_division(division: str, division_total: int) -> Column:
        # Laplace smoothing. Actions unseen in training are null here and do not affect the score.
        likelihood = (F.col(division) + 1) / max(1, division_total + vocab_size)
        log_likelihood = F.coalesce(
            F.sum(F.col("times") * F.log(likelihood)), F.lit(0.0)
        )
        score = log_likelihood + math.log(class_counts[division] + 1)
        return F.struct(score.alias("score"), F.lit(division).alias("division"))

    prediction = F.greatest(*map(score_division, SUPPORTED_DIVISIONS, division_totals))
    return (
        salted_join(counts_df, frequencies_df, ["action"], "left")
        .groupBy("id", "known_division", "held_out")
        .agg(prediction["division"].alias("predicted_division"))
    )


def suggest_divisions(
    store: TableStore, users_df: DataFrame, divisions_df: DataFrame, logs_df: DataFrame
) -> DataFrame:
    """Return ``(id, known_division, held_out, predicted_division)`` for users with log entries.

    Publishes suggestions for users without a known division, along with the holdout accuracy and
    a majority-class baseline. Existing assignments are not modified.
    """
    counts_df = materialize(_count_user_actions(users_df, divisions_df, logs_df))
    train_df = counts_df.filter("NOT held_out AND known_division IS NOT NULL")
    frequencies_df = materialize(
        train_df.groupBy("action").agg(*_aggregate_per_division("sum(times)"))
    )
    train_users_df = train_df.select("id", "known_division").distinct()
    class_counts = (
        train_users_df.agg(*_aggregate_per_division("count(*)")).first().asDict()
    )
    predictions_df = materialize(_predict(counts_df, frequencies_df, class_counts))

    def compute_accuracy(prediction: Column) -> Column:
        return F.avg((F.col("known_division") == prediction).cast("int"))

    metrics_df = predictions_df.filter("held_out AND known_division IS NOT NULL").agg(
        F.count("*").alias("held_out_users"),
        compute_accuracy(F.col("predicted_division")).alias("accuracy"),
        compute_accuracy(F.lit(max(class_counts, key=class_counts.get))).alias(
            "baseline_accuracy"
        ),
    )
    suggestions_df = predictions_df.filter("known_division IS NULL").select(
        "id", "predicted_division"
    )
    store.publish({SUGGESTIONS_TABLE: suggestions_df, QUALITY_REPORT: metrics_df})
    return predictions_df
