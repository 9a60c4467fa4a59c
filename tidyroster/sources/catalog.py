"""Helpers for building SQL identifiers and registering Parquet folders in the Spark catalog.

All tables are external, so dropping or replacing one never deletes its data files.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidyroster.sources.files import Folder
from tidyroster.threads import map_concurrently

_STATISTIC_COLUMNS = (
    "row_count",
    "null_count",
    "distinct_estimate",
    "min_value",
    "max_value",
)
_STATISTICS_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "column_name": pa.string(),
        **dict.fromkeys(_STATISTIC_COLUMNS, pa.int64()),
    }
)


def quote_identifier(*parts: str) -> str:
    """Build a qualified SQL identifier, escaping and backtick-quoting each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def parquet_relation(path: str) -> str:
    """Return the SQL identifier for a Parquet path. Spark re-lists its files on every query."""
    return quote_identifier("parquet", path)


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> str:
    """Create the database if it does not exist and return its actual location URI."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(
            f"{statement} LOCATION :path",
            args={"path": Folder(spark, location).location},
        )
    return spark.catalog.getDatabase(quote_identifier(database)).locationUri


def register_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Register an existing Parquet folder as an external table."""
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def replace_table(spark: SparkSession, name: str, replacement: str) -> None:
    """Rename ``replacement`` to ``name``, first dropping any external table with that name."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; dropping it could delete its data"
            )
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"ALTER TABLE {replacement} RENAME TO {name}")


def read_column_statistics(
    spark: SparkSession, database: str, tables: Iterable[str]
) -> DataFrame:
    """Read the optimizer's column statistics from the catalog for previously analyzed tables.

    Minimum and maximum values are returned for ``bigint`` columns only.
    """

    def describe_table(table: str) -> list[dict]:
        name, rows = quote_identifier(database, table), []
        table_info = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0]
        )
        for column in (field["name"] for field in table_info["columns"]):
            column_info = dict(
                spark.sql(
                    f"DESCRIBE EXTENDED {name} {quote_identifier(column)}"
                ).collect()
            )
            stat_keys = ["num_nulls", "distinct_count"]
            if column_info["data_type"] == "bigint" and column_info["min"] != "NULL":
                stat_keys += ["min", "max"]
            stats = [
                table_info["statistics"]["num_rows"],
                *(int(column_info[key]) for key in stat_keys),
            ]
            rows.append(dict(zip(_STATISTICS_SCHEMA.names, [table, column, *stats])))
        return rows

    stat_rows = [
        row
        for rows in map_concurrently(spark, tables, describe_table).values()
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(stat_rows, _STATISTICS_SCHEMA))
