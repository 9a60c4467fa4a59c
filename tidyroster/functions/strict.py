"""Strict parsers for text from external sources.

Spark's casts and CSV reader are permissive: they trim whitespace, accept ``2024-1-5`` and repair
stray quotes. Loaders must reject such input, so these expressions validate the format first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, LongType, StringType, TimestampNTZType

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    LongType(): r"-?\d+",
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): _DATE_PATTERN + r" \d\d:\d\d:\d\d",
}
_FRACTION_PATTERN = r"(\.\d{1,6})?"

# Possessive quantifiers keep the regex engine from recursing on long fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'


def strict_cast(
    text: Column, data_type: DataType, *, fractions: bool = False
) -> Column:
    """Cast ``text`` to ``data_type``, returning null unless it matches that type's exact format.

    ``fractions`` allows up to six fractional-second digits in timestamps.
    """
    if data_type == StringType():
        return text
    pattern = _TYPE_PATTERNS[data_type]
    if fractions and data_type == TimestampNTZType():
        pattern += _FRACTION_PATTERN
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_csv_line(line: Column, num_fields: int) -> Column:
    """Parse a CSV line into an array, or null unless it has ``num_fields`` well-formed fields.

    An unquoted empty field becomes null, and a quoted empty field becomes the empty string.
    """

    def unquote(field: Column) -> Column:
        unquoted = F.substr(field, F.lit(2), F.length(field) - 2)
        unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).when(field != "", field)

    terminated_line = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated_line, F.lit(f"{_CSV_FIELD_PATTERN},"), 1)
    return F.when(
        terminated_line.rlike(rf"\A(?:{_CSV_FIELD_PATTERN},){{{num_fields}}}\z"),
        F.transform(fields, unquote),
    )
