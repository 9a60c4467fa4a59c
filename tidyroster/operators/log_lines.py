"""Parse the lines of exported CSV log files and decide which to load."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyroster.functions.labels import first_matching_label
from tidyroster.functions.strict import parse_csv_line, strict_cast
from tidyroster.model import SCHEMAS
from tidyroster.operators.id_sets import semi_join
from tidyroster.operators.skew import salted_join

_SCHEMA = SCHEMAS["user_logs"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line and add the ``user_logs`` columns, which are all null if it is malformed."""
    split = lines.withColumn("fields", parse_csv_line(F.col("line_text"), len(_SCHEMA)))
    raw_values = {
        field.name: F.get("fields", index) for index, field in enumerate(_SCHEMA)
    }
    typed = split.withColumns(
        {
            field.name: strict_cast(
                raw_values[field.name], field.dataType, fractions=True
            )
            for field in _SCHEMA
        }
    )
    cast_checks = (
        F.isnotnull(name) | raw_value.isNull() for name, raw_value in raw_values.items()
    )
    is_valid = reduce(and_, cast_checks, F.isnotnull("id"))
    return typed.select(
        *lines.columns,
        *(F.when(is_valid, F.col(name)).alias(name) for name in raw_values),
    )


def classify_lines(parsed: DataFrame, logs: DataFrame) -> DataFrame:
    """Add ``outcome`` to parsed lines. Only the first line for each new id is marked inserted."""
    valid_lines = parsed.filter("id IS NOT NULL")
    first_lines = valid_lines.groupBy("id").agg(F.min("line_id").alias("first_line"))
    # Filter the log to the batch's ids first to avoid joining against the full table.
    new_ids = first_lines.join(semi_join(logs, valid_lines), "id", "left_anti")
    outcomes = {
        "already_loaded": F.isnull("first_line"),
        "repeated": F.col("line_id") > F.col("first_line"),
    }
    classified = salted_join(valid_lines, new_ids, ["id"], "left", row_key=["line_id"])
    classified = classified.select(
        *parsed.columns, first_matching_label(outcomes, "inserted").alias("outcome")
    )
    return classified.unionByName(
        parsed.filter("id IS NULL").withColumn("outcome", F.lit("malformed"))
    )
