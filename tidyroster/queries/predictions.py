"""ML predictions and statistical scoring. Models and evaluation reports are saved to ``output``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidyroster.learning import divisions, dormancy, matcher, outliers, people
from tidyroster.model import CHILD_TABLES
from tidyroster.queries.defaults import TODAY, get_output_store
from tidyroster.sources.parquet import read_tables
from tidyroster.sources.scratch import materialize


def learn_duplicate_matcher(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a duplicate account classifier on review labels and score every reviewed pair."""
    reviews, users, auth = read_tables(spark, folder, "match_reviews", "users", "auth")
    profiles = materialize(matcher.build_match_profiles(users, auth))
    return matcher.train_matcher(get_output_store(spark, output), reviews, profiles)


def resolve_people_with_matcher(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train the matcher, run entity resolution on all users and publish each one's person ID."""
    reviews, users, auth = read_tables(spark, folder, "match_reviews", "users", "auth")
    store = get_output_store(spark, output)
    profiles = materialize(matcher.build_match_profiles(users, auth))
    matcher.train_matcher(store, reviews, profiles)
    store.publish(
        {"people": people.resolve_people(matcher.load_matcher(store), profiles)}
    )
    return store.read("people")


def learn_missing_divisions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict each active user's division from their actions; suggest one where it is missing."""
    tables = read_tables(spark, folder, "users", "user_divisions", "user_logs")
    return divisions.suggest_divisions(get_output_store(spark, output), *tables)


def learn_account_dormancy(
    spark: SparkSession, folder: str, output: str | None = None, today: date = TODAY
) -> DataFrame:
    """Predict dormancy in the last full quarter from prior data; return predictions and actuals."""
    users, logs = read_tables(spark, folder, "users", "user_logs")
    last_quarter = dormancy.quarter_start(today, -1)
    return dormancy.predict_dormancy(
        get_output_store(spark, output), users, logs, last_quarter
    )


def unusual_account_detection(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Compute an anomaly score per account to detect bots, test accounts and faulty imports."""
    tables = read_tables(spark, folder, "users", *CHILD_TABLES)
    return outliers.score_accounts(outliers.compute_account_signals(*tables, today))
