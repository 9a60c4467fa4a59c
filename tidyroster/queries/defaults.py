"""Default parameters for the built-in queries."""

from __future__ import annotations

from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from tidyroster.sources.scratch import scratch_folder
from tidyroster.sources.store import TableStore

# A fixed date and time keep query results reproducible. CLI commands use the system clock.
TODAY = date(2025, 1, 1)
NOW = datetime(2025, 1, 1)

# Default keys for the lookup queries.
USER_ID = 1001
DIVISION = "Tech"

# Approximate input size per micro-batch when a stream processes a backlog.
BATCH_BYTES = 8 * 2**30


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new folder in the shared scratch space."""
    return output or scratch_folder(spark, "output")


def get_output_store(spark: SparkSession, output: str | None) -> TableStore:
    return TableStore(spark, resolve_output_folder(spark, output))


def resolve_database_name(database: str | None) -> str:
    """Return ``database`` if set, otherwise a unique catalog database name."""
    return database or f"accounts_{uuid4().hex}"
