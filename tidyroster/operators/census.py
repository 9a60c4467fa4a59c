"""Data profiling of raw values and formats, used to inform cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyroster.functions import json_values, rules
from tidyroster.functions.labels import first_matching_label
from tidyroster.functions.text import fold, is_blank, shape
from tidyroster.model import LABEL_COLUMNS, SUPPORTED_DIVISIONS
from tidyroster.operators.cleaning import normalize_label
from tidyroster.operators.frames import count_by, union_with_label


def normalization_collisions(auth: DataFrame, users: DataFrame) -> DataFrame:
    """Find emails and usernames whose distinct raw values collide after normalization."""

    def find_collisions(df: DataFrame, column: str) -> DataFrame:
        by_raw_value = df.filter(F.isnotnull(column)).groupBy(column)
        return (
            by_raw_value.agg(F.count("*").alias("holders"), F.min("id").alias("id"))
            .groupBy(fold(column).alias("normalized_value"))
            .agg(
                F.count("*").alias("spelling_count"),
                F.sum("holders").alias("row_count"),
                F.min("id").alias("lowest_id"),
            )
            .filter("spelling_count > 1")
        )

    collisions = {
        "email": find_collisions(auth, "email"),
        "username": find_collisions(users, "username"),
    }
    return union_with_label(collisions, "column_name")


def phone_format_census(users: DataFrame) -> DataFrame:
    """Count users by phone number format and report the cleaning outcome for each format.

    The phone rules treat all digits alike, so they are evaluated once per format.
    """
    format_counts = count_by(
        users.select(shape("phone_number").alias("shape")), "shape", "user_count"
    )
    outcome_conditions = {
        "valid": rules.is_phone("shape"),
        "repairable": rules.is_phone(rules.extract_phone_characters("shape")),
        "nulled": ~rules.has_enough_digits("shape"),
    }
    return format_counts.withColumn(
        "verdict", first_matching_label(outcome_conditions, "still_invalid")
    )


def label_spelling_census(
    roles: DataFrame, divisions: DataFrame, logs: DataFrame
) -> DataFrame:
    """Count each raw variant of a role, division or action, alongside its normalized value."""

    def count_variants(table: str, df: DataFrame) -> DataFrame:
        label_column = LABEL_COLUMNS[table]
        clean_value = F.when(~is_blank(label_column), normalize_label(table))
        is_supported = F.lit(None).cast("boolean")
        if table == "user_divisions":
            is_supported = normalize_label(table).isin(*SUPPORTED_DIVISIONS)
        return count_by(df, label_column, "row_count").select(
            F.col(label_column).alias("raw_value"),
            clean_value.alias("clean_value"),
            "row_count",
            is_supported.alias("is_supported"),
        )

    tables = {"user_roles": roles, "user_divisions": divisions, "user_logs": logs}
    return union_with_label(
        {LABEL_COLUMNS[name]: count_variants(name, df) for name, df in tables.items()},
        "column_name",
    )


def _parse_profile_json(users: DataFrame) -> DataFrame:
    return users.withColumn("document", json_values.parse_value("profile_json"))


def profile_json_census(users: DataFrame) -> DataFrame:
    """Count users by each path and value type found in their JSON profiles."""
    typed_paths = _parse_profile_json(users).select(
        F.inline(json_values.extract_typed_paths(F.col("document")))
    )
    return typed_paths.groupBy("json_path", "json_type").agg(
        F.count("*").alias("user_count")
    )


def flatten_profile_json(users: DataFrame) -> DataFrame:
    """Flatten the documented fields of each JSON profile into columns, with a parse status."""

    def extract_nested_field(section: str, key: str) -> Column:
        section_members = json_values.parse_members(
            json_values.get_member("sections", section)
        )
        return json_values.get_member(section_members, key).alias(key)

    status_conditions = {
        "missing": F.isnull("profile_json"),
        "invalid": F.isnull("document"),
        "not_object": F.isnull("sections"),
    }
    parsed_profiles = _parse_profile_json(users).withColumn(
        "sections", json_values.parse_members(F.col("document"))
    )
    flattened_profiles = parsed_profiles.select(
        "id",
        first_matching_label(status_conditions, "ok").alias("json_status"),
        extract_nested_field("social_media", "instagram"),
        extract_nested_field("preferences", "theme"),
    )
    return flattened_profiles.withColumns(
        {field: json_values.as_string(F.col(field)) for field in ("instagram", "theme")}
    )
