"""String normalization helpers.

Trimming strips only the space character (U+0020). Tabs, line breaks and non-breaking spaces are
preserved, so a value containing them is not considered blank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or space-only strings. The result is never null."""
    return F.isnull(text) | (F.trim(text) == "")


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def fold(text: Column | str) -> Column:
    """Trim and lowercase text to normalize identifiers and labels for comparison."""
    return F.lower(F.trim(text))


def squeeze(text: Column | str) -> Column:
    """Collapse consecutive ASCII whitespace into a single space, then trim."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]", "")


def shape(text: Column | str) -> Column:
    """Build a format mask by replacing ASCII digits with ``9`` and ASCII letters with ``a``."""
    return F.regexp_replace(F.regexp_replace(text, "[0-9]", "9"), "[A-Za-z]", "a")
