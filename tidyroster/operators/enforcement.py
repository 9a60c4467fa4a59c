"""Enforce declared table constraints by dropping invalid rows and nulling out invalid fields."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyroster import model
from tidyroster.functions.json_values import parse_value
from tidyroster.functions.labels import first_matching_label
from tidyroster.operators.id_sets import MEMBER_COLUMN, IdSet, anti_join
from tidyroster.operators.skew import with_group_aggregates

FIELD_CLEARED = "field_cleared"

_UNIQUENESS_CONSTRAINTS = {
    "unique": model.UNIQUE_COLUMNS,
    "one_to_one": model.ONE_TO_ONE_COLUMNS,
}


def _invalid_field_conditions(table: str) -> dict[str, Column]:
    """Map each constrained optional column to the condition under which it is set to null."""
    required = model.REQUIRED_COLUMNS[table]
    max_lengths = model.MAX_LENGTHS[table]
    conditions = {
        name: F.length(name) > max_lengths[name]
        for name in max_lengths
        if name not in required
    }
    if column := model.JSON_COLUMNS.get(table):
        conditions[column] = F.isnotnull(column) & parse_value(column).isNull()
    return conditions


def _flag_duplicates(flagged: DataFrame, column: str, rule: str) -> DataFrame:
    """Among unrejected rows sharing a ``column`` value, flag all but the oldest with ``rule``."""
    sort_key = F.struct(F.isnull("created_at").alias("undated"), "created_at", "id")
    with_oldest = with_group_aggregates(
        flagged, [column], {"first": F.min(F.when(F.isnull("outcome"), sort_key))}
    )
    is_duplicate = F.isnotnull(column) & (F.col("id") != F.col("first.id"))
    return with_oldest.withColumn(
        "outcome", F.coalesce("outcome", F.when(is_duplicate, rule))
    ).drop("first")


def find_violations(table: str, rows: DataFrame, parent_ids: IdSet | None) -> DataFrame:
    """Return ``(id, outcome)`` for each row that violates a constraint.

    ``outcome`` is the first rule that rejects the row, or ``FIELD_CLEARED`` if it only needs a field
    set to null. ``parent_ids`` holds the valid values of the table's foreign key, if it has one.
    """
    required = model.REQUIRED_COLUMNS[table]
    max_lengths = model.MAX_LENGTHS[table]
    reject_conditions = {
        "not_null": reduce(or_, map(F.isnull, required)),
        "max_length": reduce(
            or_, (F.length(name) > max_lengths[name] for name in required)
        ),
    }
    if parent_ids is not None:
        foreign_key = model.FOREIGN_KEYS[table].column
        rows = parent_ids.mark(rows, foreign_key)
        reject_conditions["foreign_key"] = F.isnotnull(foreign_key) & ~F.col(
            MEMBER_COLUMN
        )

    has_invalid_field = reduce(
        or_, _invalid_field_conditions(table).values(), F.lit(False)
    )
    flagged = rows.withColumns(
        {
            "outcome": first_matching_label(reject_conditions),
            "is_altered": has_invalid_field,
        }
    )
    for rule, columns in _UNIQUENESS_CONSTRAINTS.items():
        if table in columns:
            flagged = _flag_duplicates(flagged, columns[table], rule)
    outcome = F.coalesce("outcome", F.when(F.col("is_altered"), FIELD_CLEARED))
    return flagged.select("id", outcome.alias("outcome")).filter("outcome IS NOT NULL")


def enforce_constraints(
    table: str, rows: DataFrame, violations: DataFrame
) -> DataFrame:
    """Drop the rows rejected by ``find_violations`` and null out invalid optional fields."""
    retained = anti_join(rows, violations.filter(F.col("outcome") != FIELD_CLEARED))
    invalid_conditions = _invalid_field_conditions(table)
    return retained.withColumns(
        {
            name: F.when(~invalid_conditions[name], F.col(name))
            for name in invalid_conditions
        }
    )
