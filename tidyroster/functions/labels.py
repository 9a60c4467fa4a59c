"""Build labels and counts from named conditions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first true condition, or ``default`` if none matches."""
    fallback = F.lit(default).cast("string")
    return F.coalesce(
        *(F.when(cond, name) for name, cond in conditions.items()), fallback
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of all true conditions."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def conditional_counts(conditions: Mapping[str, Column]) -> list[Column]:
    """Return one ``count_if`` aggregate per condition, aliased to the condition's name."""
    return [F.count_if(cond).alias(name) for name, cond in conditions.items()]


def is_distinct_from(left: Column, right: Column) -> Column:
    """Check null-safe inequality, equivalent to SQL ``IS DISTINCT FROM``."""
    return ~left.eqNullSafe(right)
