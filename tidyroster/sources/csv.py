r"""Lossless CSV export and import.

Files are UTF-8 with a header row and RFC 4180 quoting. Null is written as ``\N``. In string values,
backslash, line feed, carriage return and NUL are escaped as ``\\``, ``\n``, ``\r`` and ``\0``.
This keeps strings distinct from the null marker and puts each record on a single line, so Spark
can split large files across tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_DIALECT = {
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_CONTROL_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}


def _escape(column: str) -> Column:
    text = F.replace(column, F.lit("\\"), F.lit(r"\\"))
    for character, escape in _CONTROL_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _unescape(column: str) -> Column:
    # Use "\b" as a placeholder for escaped backslashes so they cannot start another escape sequence.
    text = F.replace(column, F.lit(r"\\"), F.lit(r"\b"))
    for character, escape in _CONTROL_ESCAPES.items():
        text = F.replace(text, F.lit(escape), F.lit(character))
    return F.replace(text, F.lit(r"\b"), F.lit("\\"))


def _transform_string_columns(
    df: DataFrame, transform: Callable[[str], Column]
) -> DataFrame:
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: transform(name) for name in string_columns})


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files to a new directory."""
    _transform_string_columns(df, _escape).write.options(**_DIALECT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output, failing if a header or record does not match the schema."""
    # Column pruning would hide records with the wrong field count when few columns are selected.
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "columnPruning": "false",
    }
    return _transform_string_columns(
        spark.read.options(**_DIALECT, **strict_options).csv(path, schema), _unescape
    )
