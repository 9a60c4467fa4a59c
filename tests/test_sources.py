"""Tests for Parquet exports, CSV files, the catalog and the bucketed table layout."""

from __future__ import annotations

from datetime import date, datetime
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import to_multiset, get_file_mtimes, create_df
from tidyroster import load_tables
from tidyroster.model import SCHEMAS, TABLE_NAMES
from tidyroster.plans.setup import create_tables
from tidyroster.sources.csv import read_csv, write_csv
from tidyroster.sources.keyed_layout import write_keyed_account_tables
from tidyroster.sources.parquet import SchemaMismatchError, load_checked_tables

ADVERSARIAL_TEXT = (
    st.none() | st.text('\\nrb0N",# \t\n\r\0\x01﻿ é😀', max_size=6) | st.text()
)


def test_missing_and_mistyped_columns_raise_schema_mismatch(spark, make_export):
    export = make_export()
    pq.write_table(
        pa.table({"id": ["1"], "role": ["user"]}), f"{export}/user_roles.parquet"
    )
    with pytest.raises(
        SchemaMismatchError, match="bigint but is string.*user_id.*missing"
    ):
        load_checked_tables(spark, export)


@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT, st.dates(), st.datetimes(), ADVERSARIAL_TEXT),
        min_size=30,
    )
)
def test_csv_round_trip_is_lossless(spread_spark, tmp_path, rows):
    rows = [
        *rows,
        ("\\N", date(1582, 10, 10), datetime(2024, 3, 10, 2, 30), "y" * 2_000_000),
    ]
    rows += [(None, None, None, None), ("", None, None, '""')]
    df = create_df(
        spread_spark, "first string, day date, time timestamp_ntz, last string", rows
    )
    output_dir = str(tmp_path / uuid4().hex)
    write_csv(df, output_dir)
    assert to_multiset(read_csv(spread_spark, output_dir, df.schema)) == to_multiset(
        rows
    )


# These files are intentionally malformed.
@pytest.mark.parametrize(
    "content",
    [
        "id,user_id,role,created_at\n1,x,user,\\N\n",
        "id,user_id,role,created_at\n1,2,user\n",
        "id,user_id,role,created_at\n1,2,user,\\N,extra\n",
        "user_id,id,role,created_at\n1,2,user,\\N\n",
    ],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "roles.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), SCHEMAS["user_roles"]).select(
            "user_id"
        ).collect()


def test_setup_preserves_existing_tables(
    spark, awkward_export, empty_export, catalog_db, tmp_path
):
    create_tables(spark, awkward_export, catalog_db, str(tmp_path))
    initial_mtimes = get_file_mtimes(tmp_path)
    # A table dropped from the catalog is re-registered from its existing data files.
    spark.sql(f"DROP TABLE {catalog_db}.users")
    tables = create_tables(spark, empty_export, catalog_db)
    raw_tables = load_tables(spark, awkward_export)
    assert get_file_mtimes(tmp_path) == initial_mtimes
    assert all(
        to_multiset(tables[table]) == to_multiset(raw_tables[table])
        for table in TABLE_NAMES
    )


def test_keyed_tables_preserve_rows_and_prune_buckets(
    spark, awkward_export, empty_export, catalog_db, tmp_path
):
    write_keyed_account_tables(
        load_tables(spark, empty_export), catalog_db, str(tmp_path)
    )
    initial_mtimes = get_file_mtimes(tmp_path)
    raw_tables = load_tables(spark, awkward_export)
    keyed_tables = write_keyed_account_tables(
        raw_tables, catalog_db, str(tmp_path), buckets=8
    )

    assert all(
        to_multiset(keyed_tables[table]) == to_multiset(raw_tables[table])
        for table in TABLE_NAMES
    )
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    details_df = spark.sql(f"DESCRIBE EXTENDED {catalog_db}.user_logs")
    assert "900 rows" in details_df.filter("col_name = 'Statistics'").first().data_type
    partitions = (
        keyed_tables.user_logs.filter("user_id = 1001")
        ._jdf.queryExecution()
        .toRdd()
        .partitions()
    )
    num_files_scanned = sum(len(partition.files()) for partition in partitions)
    assert 0 < num_files_scanned <= len(keyed_tables.user_logs.inputFiles()) - 7


def test_managed_table_is_never_overwritten(spark, empty_export, catalog_db, tmp_path):
    spark.sql(f"CREATE DATABASE {catalog_db}")
    spark.range(3).write.saveAsTable(f"{catalog_db}.auth")
    with pytest.raises(ValueError, match="not an external table"):
        write_keyed_account_tables(
            load_tables(spark, empty_export), catalog_db, str(tmp_path)
        )
    assert spark.table(f"{catalog_db}.auth").count() == 3
