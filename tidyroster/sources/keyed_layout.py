"""A bucketed file layout for point lookups, used in place of database indexes.

Each table is bucketed and sorted by its most common lookup key, so a lookup reads a single range
from one bucket's files. Secondary keys get Parquet bloom filters, which let a scan skip row groups
that do not contain the value.

Use this layout for lookups and run full-table jobs on the published tables. Spark reads each bucket
in a single task when grouping or joining on the bucket key, so a hot user causes skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyroster.model import AccountTables
from tidyroster.sources.catalog import create_database, replace_table, quote_identifier
from tidyroster.sources.files import Folder
from tidyroster.sources.sizes import input_bytes
from tidyroster.sources.store import TableNotFoundError, TableStore
from tidyroster.threads import map_concurrently


class Layout(NamedTuple):
    """A table's bucket column (``key``) and bloom filter columns (``filtered``)."""

    key: str
    filtered: Sequence[str] = ()


class _TableMetadata(NamedTuple):
    folder: str
    schema: str
    key: str
    buckets: int


_METADATA_NAME = "keyed_tables"

ACCOUNT_LAYOUTS = {
    "auth": Layout("id", ["email"]),
    "users": Layout("id", ["auth_id", "username"]),
    "user_roles": Layout("user_id"),
    "user_divisions": Layout("user_id", ["division_name"]),
    "user_logs": Layout("user_id"),
}

_BUCKET_BYTES = 2**30
_FEWEST_BUCKETS, _MOST_BUCKETS = 4, 2**16

# Bloom filters grow with the row group, up to about 12 bits per row for a full row group.
_BLOOM_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(4 * 2**20),
}


def _bucket_count(tables: Iterable[DataFrame]) -> int:
    """Return a power-of-two bucket count targeting about 1 GiB per bucket of the largest table."""
    max_table_bytes = max(map(input_bytes, tables))
    target_buckets = min(
        _MOST_BUCKETS, max(_FEWEST_BUCKETS, max_table_bytes / _BUCKET_BYTES)
    )
    return 2 ** math.ceil(math.log2(target_buckets))


def _write_bucketed_table(
    df: DataFrame, layout: Layout, name: str, path: str, buckets: int
) -> None:
    # Range partitioning gives each task a few whole buckets, or part of a skewed bucket.
    # The source partition ID acts as a salt that splits a hot key's rows across tasks.
    bucket_id = F.pmod(F.hash(layout.key), F.lit(buckets))
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(
        bucket_id, layout.key, "_origin"
    ).drop("_origin")
    column_options = {
        f"parquet.bloom.filter.enabled#{column}": "true" for column in layout.filtered
    }
    writer = partitioned_df.write.options(**_BLOOM_OPTIONS, **column_options)
    writer.bucketBy(buckets, layout.key).sortBy(layout.key).saveAsTable(
        name, "parquet", path=path
    )


def write_keyed_tables(
    tables: Mapping[str, DataFrame],
    layouts: Mapping[str, Layout],
    database: str,
    location: str,
    buckets: int | None = None,
) -> dict[str, DataFrame]:
    """Write bucketed tables under ``location`` and register them in ``database``.

    Table and column statistics are computed for query planning. Table metadata is also saved under
    ``location`` for ``KeyedTables``. The previous version keeps serving reads until all new tables
    are written.
    """
    spark = next(iter(tables.values())).sparkSession
    create_database(spark, database, location)
    buckets = buckets or _bucket_count(tables.values())
    folder = Folder(spark, location)
    version = uuid4().hex

    def write_staging_table(table: str) -> str:
        staging_table = quote_identifier(database, f"{table}_{version}")
        _write_bucketed_table(
            tables[table],
            layouts[table],
            staging_table,
            folder.path(f"{table}/{version}"),
            buckets,
        )
        spark.sql(f"ANALYZE TABLE {staging_table} COMPUTE STATISTICS FOR ALL COLUMNS")
        return staging_table

    for table, staging_table in map_concurrently(
        spark, tables, write_staging_table
    ).items():
        replace_table(spark, quote_identifier(database, table), staging_table)

    def build_metadata(table: str) -> _TableMetadata:
        schema = tables[table].schema.toNullable().toDDL()
        return _TableMetadata(f"{table}/{version}", schema, layouts[table].key, buckets)

    store = TableStore(spark, location)
    metadata = store.note(_METADATA_NAME, {}) | {
        table: build_metadata(table) for table in tables
    }
    store.commit(notes={_METADATA_NAME: metadata})
    return {table: spark.table(quote_identifier(database, table)) for table in tables}


def write_keyed_account_tables(
    tables: AccountTables, database: str, location: str, buckets: int | None = None
) -> AccountTables:
    """Write the five account tables with ``write_keyed_tables``."""
    keyed_tables = write_keyed_tables(
        tables.by_name(), ACCOUNT_LAYOUTS, database, location, buckets
    )
    return AccountTables(**keyed_tables)


class KeyedTables:
    """A reader for ``write_keyed_tables`` output that works in any session, without a catalog."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._store = TableStore(spark, location)
        self._listings = self._store.note(_METADATA_NAME, {})

    def rows_with(self, table: str, value: int | None) -> DataFrame:
        """Return the rows whose key equals ``value``, scanning only the matching bucket."""
        spark = self._store.spark
        root_dir = self._store.folder
        if table not in self._listings:
            raise TableNotFoundError(
                f"no keyed table {table} is in {root_dir.location}"
            )
        table_dir, schema, key, buckets = self._listings[table]
        literal = "NULL" if value is None else f"{value:d}L"
        [(bucket_id,)] = spark.sql(f"VALUES pmod(hash({literal}), {buckets})").collect()
        reader = spark.read.schema(schema).option(
            "pathGlobFilter", f"*_{bucket_id:05d}.*"
        )
        return reader.parquet(root_dir.path(table_dir)).filter(f"{key} = {literal}")
