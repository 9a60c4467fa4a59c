"""Integrity audits and value format profiling for the raw tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidyroster.model import CHILD_TABLES
from tidyroster.operators import census, constraints
from tidyroster.queries.defaults import NOW
from tidyroster.sources.parquet import load_tables, read_table, read_tables


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that violate each of the 28 declared constraints."""
    return constraints.constraint_audit(load_tables(spark, folder))


def referential_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return all orphaned rows and all unused or shared credentials."""
    return constraints.broken_references(load_tables(spark, folder))


def timestamp_consistency_audit(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Return all missing or invalid timestamps."""
    return constraints.timestamp_audit(load_tables(spark, folder), now)


def normalization_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find distinct emails and usernames that would collide after normalization."""
    return census.normalization_collisions(*read_tables(spark, folder, "auth", "users"))


def phone_format_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of phone number formats and the cleaning outcome for each."""
    return census.phone_format_census(read_table(spark, folder, "users"))


def label_variant_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return every spelling variant of a role, division or action, with its cleaned value."""
    return census.label_spelling_census(*read_tables(spark, folder, *CHILD_TABLES))


def profile_json_census(spark: SparkSession, folder: str) -> DataFrame:
    """List the paths and value types found in the JSON profiles, to detect schema drift."""
    return census.profile_json_census(read_table(spark, folder, "users"))


def flatten_profile_json(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the documented fields of each user's JSON profile into top-level columns."""
    return census.flatten_profile_json(read_table(spark, folder, "users"))
