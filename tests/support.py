"""Test helpers for writing small exports and comparing results regardless of row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidyroster.model import SCHEMAS
from tidyroster.queries.sql import load_statement
from tidyroster.sources.scratch import materialize

# Treat nearly every repeated key as a hot key, disable broadcast joins, and use a DST time zone.
SKEW_SETTINGS = {
    "spark.tidyroster.hotKeyRows": "2",
    "spark.tidyroster.taskRows": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}

# Maps each table to the name of the SQL statement that returns its cleaned rows.
CLEANING_STATEMENTS = {
    "auth": "clean_auth",
    "users": "clean_users",
    "user_roles": "clean_roles",
    "user_divisions": "clean_divisions",
    "user_logs": "clean_logs",
}


def create_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file using the table's schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), path
    )


def write_export(export_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    for table in SCHEMAS:
        write_rows(export_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(export_dir)


def read_rows(export_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{export_dir}/{table}.parquet").to_pylist()


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_file_backed_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame like ``create_df``, but backed by multiple files."""
    return materialize(create_df(spark, schema_ddl, rows).repartition(3))


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))

    def normalize(value):
        if isinstance(value, float):
            return round(value, 9)
        if isinstance(value, dict):
            return tuple(value.values())
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize, row)) for row in rows)


def run_sql(export_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against an export and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{export_dir}/{table}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def get_sql_types(export_dir: str, sql: str) -> list[str]:
    return [column[1] for column in run_sql(export_dir, f"DESCRIBE {sql}")[1]]


def get_expected_multiset(export_dir: str, statement_name: str) -> Counter:
    """Run one of the library's SQL statements and return its rows as a multiset."""
    return to_multiset(run_sql(export_dir, load_statement(statement_name))[1])


def get_expected_rows(export_dir: str, statement_name: str) -> list[dict]:
    columns, rows = run_sql(export_dir, load_statement(statement_name))
    return [dict(zip(columns, row)) for row in rows]


def to_local_path(location: str | Path) -> Path:
    return Path(str(location).removeprefix("file:"))


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return each file's modification time, so tests can assert that nothing was modified."""
    files = [path for path in to_local_path(directory).rglob("*") if path.is_file()]
    assert files, f"nothing to compare in {directory}"
    return {path: path.stat().st_mtime_ns for path in files}
