"""Predict which accounts will be inactive for a quarter.

The model is trained on the previous quarter, using only features available at its start. It then
scores accounts using features as of the start of the target quarter.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyroster.functions.times import timestamp_literal
from tidyroster.learning.logistic import LogisticModel, compute_roc_metrics
from tidyroster.sources.scratch import materialize
from tidyroster.sources.store import TableStore
from tidyroster.threads import map_concurrently

MODEL_PATH = "models/account_dormancy"
QUALITY_REPORT = "reports/account_dormancy_quality"

_LOOKBACK_DAYS = (30, 90, 180)
FEATURES = (
    "age",
    "silence",
    "entries",
    *(f"entries_{days}d" for days in _LOOKBACK_DAYS),
)


def quarter_start(day: date, offset: int = 0) -> date:
    """Return the first day of the quarter ``offset`` quarters after the one containing ``day``."""
    year, quarter = divmod(day.year * 4 + (day.month - 1) // 3 + offset, 4)
    return date(year, quarter * 3 + 1, 1)


def _before(cutoff_date: date) -> Column:
    return F.col("created_at") < timestamp_literal(
        datetime.combine(cutoff_date, time.min)
    )


def build_quarter_examples(
    users_df: DataFrame, logs_df: DataFrame, start: date
) -> DataFrame:
    """Compute ``FEATURES`` as of ``start`` for users created before that date. ``label`` is true
    if the user has no log entries in the quarter beginning on ``start``.
    """
    is_historical = _before(start)
    lookback_conditions = {
        f"entries_{days}d": is_historical & ~_before(start - timedelta(days))
        for days in _LOOKBACK_DAYS
    }
    count_conditions = {
        "entries": is_historical,
        **lookback_conditions,
        "entries_in_quarter": ~is_historical,
    }
    activity_df = (
        logs_df.filter(_before(quarter_start(start, 1)))
        .groupBy(F.col("user_id").alias("id"))
        .agg(
            F.max(F.when(is_historical, F.col("created_at"))).alias("last_seen"),
            *(F.count_if(cond).alias(name) for name, cond in count_conditions.items()),
        )
    )
    cohort_df = (
        users_df.filter(_before(start))
        .join(activity_df, "id", "left")
        .fillna(0, list(count_conditions))
    )
    days_since = {
        "age": F.datediff(F.lit(start), F.to_date("created_at")),
        "silence": F.datediff(
            F.lit(start), F.to_date(F.coalesce("last_seen", "created_at"))
        ),
    }
    return cohort_df.withColumns(days_since).select(
        "id",
        *(F.log1p(name).alias(name) for name in FEATURES),
        F.expr("entries_in_quarter = 0 AS label"),
    )


def predict_dormancy(
    store: TableStore, users_df: DataFrame, logs_df: DataFrame, target_date: date
) -> DataFrame:
    """Return ``(id, dormant_probability, was_dormant)`` for the quarter containing ``target_date``.

    ``was_dormant`` is the outcome observed in that quarter's logs so far. The model is saved along
    with its evaluation metrics against that outcome.
    """
    train_start = quarter_start(target_date, -1)
    target_start = quarter_start(target_date)
    examples_by_quarter = map_concurrently(
        store.spark,
        (train_start, target_start),
        lambda start: materialize(build_quarter_examples(users_df, logs_df, start)),
    )
    model = LogisticModel.fit(
        examples_by_quarter[train_start].withColumn("weight", F.lit(1)), FEATURES
    )
    scored_df = examples_by_quarter[target_start].select(
        "id",
        model.probability().alias("dormant_probability"),
        F.col("label").alias("was_dormant"),
    )
    metrics_df = compute_roc_metrics(scored_df, "dormant_probability", "was_dormant")
    store.publish({QUALITY_REPORT: metrics_df}, notes={MODEL_PATH: model._asdict()})
    return scored_df
