"""Ingest log entries from exported files and archive them in monthly partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidyroster.functions.times import month_label
from tidyroster.model import SCHEMAS
from tidyroster.operators.log_lines import classify_lines, parse_lines
from tidyroster.operators.ordered import number_rows
from tidyroster.operators.skew import salted_join
from tidyroster.sources.files import Folder
from tidyroster.sources.scratch import materialize
from tidyroster.sources.store import TableStore

MALFORMED_LINES = "quarantine/log_lines"
UNKNOWN_MONTH = "unknown"

_LOG_COLUMNS = SCHEMAS["user_logs"].names
_ARCHIVE_SCHEMA = StructType(
    [*SCHEMAS["user_logs"], StructField("log_month", StringType())]
)


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder or glob of files as ``log_lines``, numbered by path and position.

    ``file_name`` is the full path. An extra ``line_number`` column numbers the lines of each file.
    """
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("serial"),
    )
    lines = spark.read.text(path).select(position.alias("position"), "value")
    numbered = number_rows(lines, "position", "line_id").selectExpr(
        "line_id", "position.file_path AS file_name", "value AS line_text"
    )
    file_offsets = numbered.groupBy("file_name").agg(
        F.min("line_id").alias("first_line")
    )
    with_offsets = salted_join(
        numbered, materialize(file_offsets), ["file_name"], "inner", row_key=["line_id"]
    )
    return with_offsets.selectExpr(
        *numbered.columns, "line_id - first_line + 1 AS line_number"
    )


def ingest_log_lines(store: TableStore, lines: DataFrame) -> DataFrame:
    """Append new, valid lines to the store's ``user_logs`` and quarantine malformed ones.

    Returns each line's outcome and parsed values. The load is idempotent. Quarantined lines are
    keyed by file name, text and ``line_number`` (or ``line_id`` if that column is absent).
    """
    parsed = materialize(parse_lines(lines))
    entries = parsed.select("line_id", *_LOG_COLUMNS)
    classified = materialize(classify_lines(entries, store.read("user_logs")))
    position_column = "line_number" if "line_number" in lines.columns else "line_id"
    malformed = parsed.filter("id IS NULL").withColumn(
        "line_id", F.col(position_column)
    )
    malformed = malformed.select(SCHEMAS["log_lines"].names)
    store.publish(
        append={
            "user_logs": classified.filter("outcome = 'inserted'").select(_LOG_COLUMNS),
            MALFORMED_LINES: store.unseen(
                MALFORMED_LINES, malformed, *malformed.columns
            ),
        }
    )
    return classified.select("line_id", "outcome", *_LOG_COLUMNS)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived entries. Filtering on ``log_month`` enables partition pruning."""
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(folder)


def archive_logs(entries: DataFrame, folder: str) -> None:
    """Append entries that are not yet archived to their monthly partitions.

    Only partitions for months present in ``entries`` are read, and existing files are not rewritten.
    Logs are roughly ordered by time, so the initial load needs no shuffle: each task spans few months.
    """
    spark = entries.sparkSession
    month = F.coalesce(month_label("created_at"), F.lit(UNKNOWN_MONTH))
    new_entries = entries.withColumn("log_month", month)
    if Folder(spark, folder).exists("."):
        months = [
            row.log_month
            for row in new_entries.select("log_month").distinct().collect()
        ]
        archived = read_archive(spark, folder).filter(F.col("log_month").isin(months))
        new_entries = new_entries.join(archived, ["log_month", "id"], "left_anti")
        # The join spreads each month across tasks. Rebalance to regroup them and split skewed months.
        new_entries = new_entries.hint("rebalance", "log_month")
    new_entries.write.mode("append").partitionBy("log_month").parquet(folder)


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Return the row count, distinct user count and id range for each archived month."""
    return archive.groupBy("log_month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
