"""Helpers for ``timestamp_ntz`` values that do not depend on the session time zone.

``date_format``, ``date_trunc`` and ``unix_micros`` first interpret the timestamp in that zone,
which shifts values that fall in a daylight saving time gap.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)
_MICROS_PER_SECOND = 1_000_000


def timestamp_sql(timestamp: datetime) -> str:
    """Format ``timestamp`` as a ``TIMESTAMP_NTZ`` SQL literal, dropping any time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(sep=' ')}'"


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, avoiding the time zone that ``lit`` would apply."""
    return F.expr(timestamp_sql(timestamp))


def interval_literal(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def time_bucket_start(time_col: str, duration: timedelta) -> Column:
    """Return the start of each row's tumbling window. Rows with a null timestamp are dropped."""
    return F.window(time_col, f"{duration // timedelta(microseconds=1)} microseconds")[
        "start"
    ]


def month_label(timestamp: Column | str) -> Column:
    """Format the calendar month as ``yyyy-MM``."""
    return F.date_format(F.to_date(timestamp), "yyyy-MM")


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01, with no time zone offset."""
    seconds = (timestamp - timestamp_literal(_EPOCH)).cast("decimal(19, 6)")
    return (seconds * _MICROS_PER_SECOND).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``; the inverse of ``to_epoch_micros``."""
    return (
        timestamp_literal(_EPOCH) + interval_literal(timedelta(microseconds=1)) * micros
    )
