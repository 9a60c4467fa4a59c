"""Set up a catalog database with the five account tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidyroster.model import SCHEMAS, TABLE_NAMES, AccountTables
from tidyroster.sources.catalog import create_database, register_table, quote_identifier
from tidyroster.sources.files import join_path
from tidyroster.sources.parquet import load_checked_tables
from tidyroster.sources.store import TableStore


def create_tables(
    spark: SparkSession, source: str, database: str, location: str | None = None
) -> AccountTables:
    """Create any tables missing from ``database`` and load them from the export in ``source``.

    Rows are loaded unchanged, including invalid ones. A table is registered only after its files
    are fully written. Files from an earlier session are re-registered without being reloaded.
    """
    store = TableStore(
        spark, join_path(create_database(spark, database, location), "loaded")
    )
    qualified_names = {
        table: quote_identifier(database, table) for table in TABLE_NAMES
    }
    missing_tables = [
        table
        for table, name in qualified_names.items()
        if not spark.catalog.tableExists(name)
    ]
    if missing_tables:
        raw = load_checked_tables(spark, source)
        store.create_missing({table: raw[table] for table in missing_tables})
    for table in missing_tables:
        [part] = store.parts(table)
        register_table(
            spark,
            qualified_names[table],
            store.folder.path(part.folder),
            SCHEMAS[table],
        )
    return AccountTables.from_reader(lambda table: spark.table(qualified_names[table]))
