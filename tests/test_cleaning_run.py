"""End-to-end tests for the cleaning job: failure, resume, rerun and restore."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    CLEANING_STATEMENTS,
    to_multiset,
    get_expected_multiset,
    get_expected_rows,
    get_file_mtimes,
    to_local_path,
    write_rows,
)
from tidyroster import TableStore, load_tables
from tidyroster.model import TABLE_NAMES
from tidyroster.operators.cleaning import clean_tables
from tidyroster.operators.constraints import broken_references
from tidyroster.plans import backups
from tidyroster.plans.cleaning_run import CleaningRun
from tidyroster.plans.conforming_tables import (
    ConstraintViolationError,
    publish_conforming_tables,
)
from tidyroster.plans.stable_cleaning import clean_until_stable
from tidyroster.queries import commands
from tidyroster.queries.column_statistics import record_planner_statistics

TODAY = date(2025, 1, 1)


@pytest.fixture(scope="module")
def raw(spark, awkward_export):
    return load_tables(spark, awkward_export)


def assert_same_rows(actual, expected):
    for table in TABLE_NAMES:
        assert to_multiset(actual[table]) == to_multiset(expected[table]), table


def test_failed_run_publishes_nothing_and_can_resume(
    spark, raw, store, awkward_export, catalog_db
):
    backups.backup_tables(raw, store)
    backup_mtimes = get_file_mtimes(store.folder.location)
    failing_action = F.when(
        F.col("id") > 900, F.raise_error("made-up failure")
    ).otherwise(F.col("action"))
    failing_tables = replace(
        raw, user_logs=raw.user_logs.withColumn("action", failing_action)
    )
    with pytest.raises(Exception, match="made-up failure"):
        CleaningRun(failing_tables, store, TODAY).clean()
    assert not set(TABLE_NAMES) & set(store.names())

    resumed_run = CleaningRun(raw, TableStore(spark, store.folder.location), TODAY)
    analysis = to_multiset(resumed_run.clean_and_serve(catalog_db))
    assert [resumed_run.written_in_attempt(table) for table in TABLE_NAMES] == [
        1,
        1,
        1,
        1,
        2,
    ]
    assert backup_mtimes.items() <= get_file_mtimes(store.folder.location).items()
    for table, statement in CLEANING_STATEMENTS.items():
        assert to_multiset(store.read(table)) == get_expected_multiset(
            awkward_export, statement
        )
        assert to_multiset(
            spark.table(f"{catalog_db}.{table}")
        ) == get_expected_multiset(awkward_export, statement)
    for stage, report in [
        ("before", "orphan_users"),
        ("after", "final_quality_report"),
    ]:
        assert to_multiset(resumed_run.report(stage, report)) == get_expected_multiset(
            awkward_export, report
        )
    assert store.read("statistics/columns").count() == 29
    column_stats = dict(
        spark.sql(f"DESCRIBE EXTENDED {catalog_db}.user_logs user_id").collect()
    )
    assert int(column_stats["distinct_count"]) > 0
    for monitor in ("data_quality_monitor", f"{catalog_db}.data_quality_monitor"):
        assert spark.table(monitor).first().total_rows == store.read("users").count()
    assert spark.sql("SELECT * FROM validate_user_data()").count() == 3

    final_mtimes = get_file_mtimes(store.folder.location)
    assert (
        to_multiset(CleaningRun(raw, store, TODAY).clean_and_serve(catalog_db))
        == analysis
    )
    assert get_file_mtimes(store.folder.location) == final_mtimes


def test_later_run_overwrites_tables_but_not_backups(spark, raw, store, empty_export):
    CleaningRun(raw, store, TODAY).clean()
    CleaningRun(load_tables(spark, empty_export), store, date(2025, 1, 2)).clean()
    assert store.read("users").isEmpty()
    assert_same_rows(backups.read_backups(store), raw)


def test_cleaning_reruns_after_export_change_or_restore(spark, store, make_export):
    # Synthetic test credential.
    export = make_export(auth=[{"id": 1, "email": "a@x.example"}])

    def run_cleaning(user_rows=None):
        if user_rows:
            users = [
                {"id": user_id, "auth_id": 1, "full_name": "N", "username": username}
                for user_id, username in user_rows
            ]
            write_rows(to_local_path(export) / "users.parquet", "users", users)
        metrics = commands.run_cleaning_script(spark, export, store.folder.location)
        return (
            metrics.filter("table_name = 'users'").first()[1:],
            store.read("users").count(),
        )

    assert run_cleaning([(1, "a"), (2, "")]) == ((2, 1, 0, 1), 1)
    backups.restore_tables(store)
    assert run_cleaning() == ((2, 1, 0, 1), 1)
    assert run_cleaning([(1, "a"), (2, "B"), (3, "c")]) == ((3, 0, 1, 3), 3)


def test_publish_fails_before_tables_are_cleaned(raw, store):
    with pytest.raises(RuntimeError, match="has not cleaned auth"):
        CleaningRun(raw, store, TODAY).publish()


def test_incomplete_backup_is_rewritten(raw, store):
    store.write("users_backup", raw.users.limit(3))
    assert "users_backup" in backups.backup_tables(raw, store)
    assert backups.backup_tables(raw, store) == []
    assert_same_rows(backups.read_backups(store), raw)


def test_restore_reverts_cleaning_and_later_appends(raw, store):
    backups.backup_tables(raw, store)
    backup_mtimes = get_file_mtimes(store.folder.location)
    store.publish(clean_tables(raw, TODAY).by_name())
    store.publish(
        append={"auth": raw.auth.limit(1).withColumn("id", F.lit(-9).cast("bigint"))}
    )

    assert to_multiset(backups.restore_tables(store))["auth", -9, "deleted"] == 1
    assert_same_rows(store.read_accounts(), raw)
    assert backups.restore_tables(store).isEmpty()
    assert backup_mtimes.items() <= get_file_mtimes(store.folder.location).items()


def test_restore_rejects_missing_and_corrupt_backups(raw, store):
    with pytest.raises(backups.RestoreError, match="auth_backup is missing"):
        backups.restore_tables(store)
    backups.backup_tables(raw, store)
    next(
        to_local_path(store.folder.path("user_logs_backup")).rglob("part-*")
    ).write_bytes(b"cut")
    with pytest.raises(backups.RestoreError, match="user_logs_backup is incomplete"):
        backups.restore_tables(store)


def test_stable_tables_have_no_dangling_references_and_converge_in_one_pass(
    spark, raw, store, tmp_path
):
    clean_until_stable(raw, store, TODAY)
    stable_tables = store.read_accounts()
    assert (
        broken_references(stable_tables)
        .filter("problem = 'dangling_reference'")
        .isEmpty()
    )

    second_store = TableStore(spark, str(tmp_path / "second"))
    pass_metrics = clean_until_stable(stable_tables, second_store, TODAY)
    assert to_multiset(
        pass_metrics.select("pass_number", "rows_removed", "rows_changed")
    ) == {(1, 0, 0): 5}
    assert_same_rows(second_store.read_accounts(), stable_tables)


def test_tables_with_constraint_violations_are_not_published(spark, store, make_export):
    # No repair step fixes a duplicate primary key. The credentials are synthetic.
    duplicate_id_rows = [
        {"id": 1, "email": f"{name}@x.example", "password": "p"} for name in "ab"
    ]
    with pytest.raises(ConstraintViolationError, match="auth.id breaks primary_key"):
        publish_conforming_tables(
            load_tables(spark, make_export(auth=duplicate_id_rows)), store
        )
    assert store.names() == []


def test_planner_statistics_match_current_tables(
    spark, awkward_export, empty_export, tmp_path, catalog_db
):
    for export in (awkward_export, empty_export):
        stats_df = record_planner_statistics(
            spark, export, str(tmp_path), database=catalog_db
        )
        expected_rows = {
            table: get_expected_rows(export, statement)
            for table, statement in CLEANING_STATEMENTS.items()
        }
        assert stats_df.count() == 29
        for (
            table,
            column,
            row_count,
            null_count,
            distinct_count,
            min_value,
            max_value,
        ) in stats_df.collect():
            values = [
                row[column] for row in expected_rows[table] if row[column] is not None
            ]
            int_values = [value for value in values if isinstance(value, int)]
            assert (row_count, row_count - null_count) == (
                len(expected_rows[table]),
                len(values),
            )
            assert distinct_count == pytest.approx(len(set(values)), rel=0.2, abs=2)
            assert (min_value, max_value) == (
                min(int_values, default=None),
                max(int_values, default=None),
            )
