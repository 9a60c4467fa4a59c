"""Tests for the output and idempotency of the load and repair jobs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tests import brute_force
from tests.support import (
    CLEANING_STATEMENTS,
    to_multiset,
    get_expected_multiset,
    get_file_mtimes,
    create_session,
    write_rows,
)
from tidyroster import load_tables
from tidyroster.model import CHILD_TABLES, SCHEMAS, TABLE_NAMES
from tidyroster.operators import changes, cleaning, profiling
from tidyroster.operators.constraints import broken_references
from tidyroster.plans import (
    log_loads,
    monitoring,
    profile_changes,
    signup_loads,
    user_counts,
)
from tidyroster.queries import cleaned_tables, duplicates, feeds
from tidyroster.queries.defaults import TODAY
from tidyroster.sources.catalog import parquet_relation
from tidyroster.sources.parquet import read_table, table_path


@pytest.fixture(scope="module")
def raw(spark, awkward_export):
    return load_tables(spark, awkward_export)


@pytest.fixture
def run(spark, awkward_export, store):
    """Return a function that runs a built-in query on the edge-case export, writing to `store`."""
    return lambda query: query(spark, awkward_export, store.folder.location)


def read_all_tables(store):
    return {name: to_multiset(store.read(name)) for name in store.names()}


def test_signup_append_is_idempotent(run, raw, store):
    loaded_count = run(feeds.append_signups_with_defaults).count()
    snapshot = read_all_tables(store)
    for table in ("auth", "users"):
        assert store.read(table).schema == SCHEMAS[table]
        assert to_multiset(raw[table]) <= snapshot[table]
        assert (
            store.read(table).select("id").distinct().count()
            == raw[table].count() + loaded_count
        )
    assert loaded_count + snapshot[signup_loads.UNLOADABLE].total() == 140

    run(feeds.append_signups_with_defaults)
    assert read_all_tables(store) == snapshot


def test_accepted_signups_load_without_new_duplicates(run, raw, store):
    outcomes = run(feeds.admit_signups)
    rejected_df = store.read(signup_loads.REJECTED).select("request_id", "outcome")
    assert to_multiset(rejected_df) == to_multiset(
        outcomes.filter("outcome != 'accepted'")
    )

    store.publish({"auth": raw.auth, "users": raw.users})
    signup_loads.append_signups(store, store.read(signup_loads.ACCEPTED))
    users = store.read("users")
    auth = store.read("auth")
    assert users.count() > raw.users.count()
    before = profiling.defect_reports(raw.users, raw.auth, TODAY)
    after = profiling.defect_reports(users, auth, TODAY)
    for report in ("duplicate_usernames", "duplicate_emails"):
        assert to_multiset(after[report]) == to_multiset(before[report])


def test_log_ingestion_is_idempotent(run, raw, store):
    outcomes = run(feeds.ingest_log_files)
    snapshot = read_all_tables(store)
    inserted_df = outcomes.filter("outcome = 'inserted'").select(raw.user_logs.columns)
    assert snapshot["user_logs"] == to_multiset(raw.user_logs) + to_multiset(
        inserted_df
    )
    quarantined_df = store.read(log_loads.MALFORMED_LINES)
    assert quarantined_df.columns == ["line_id", "file_name", "line_text"]
    assert quarantined_df.count() == outcomes.filter("outcome = 'malformed'").count()

    rerun_outcomes = to_multiset(run(feeds.ingest_log_files).select("outcome"))
    assert set(rerun_outcomes) == {("malformed",), ("already_loaded",)}
    assert read_all_tables(store) == snapshot


def test_lines_are_numbered_in_order_across_file_splits(spark, tmp_path):
    lines = [
        (f"logs_{n // 200}.csv", f"{n},1,résumé," if n % 7 else "") for n in range(600)
    ]
    for file_name, text in lines:
        with (tmp_path / file_name).open("a", encoding="utf-8") as file:
            print(text, file=file)
    small_split_session = create_session(
        spark, {"spark.sql.files.maxPartitionBytes": "700"}
    )
    expected_rows = [
        (index + 1, f"file:{tmp_path}/{file_name}", text, index % 200 + 1)
        for index, (file_name, text) in enumerate(lines)
    ]
    assert to_multiset(
        log_loads.read_log_files(small_split_session, str(tmp_path))
    ) == to_multiset(expected_rows)


def test_profile_update_merge_is_idempotent(run, store):
    run(feeds.merge_profile_updates)
    snapshot = read_all_tables(store)
    assert set(snapshot[profile_changes.INVALID_CHANGES].values()) == {1}
    run(feeds.merge_profile_updates)
    assert read_all_tables(store) == snapshot


def test_cascade_delete_preserves_other_rows_and_adds_no_dangling_references(
    run, raw, store
):
    deleted_keys = to_multiset(run(feeds.cascade_user_deletes))
    for table in TABLE_NAMES:
        remaining_rows = (
            row
            for row in to_multiset(raw[table])
            if (table, row[0]) not in deleted_keys
        )
        assert to_multiset(store.read(table)) == to_multiset(remaining_rows)

    def find_dangling_references(tables):
        return to_multiset(
            broken_references(tables).filter("problem = 'dangling_reference'")
        )

    assert find_dangling_references(store.read_accounts()) <= find_dangling_references(
        raw
    )
    assert run(feeds.cascade_user_deletes).isEmpty()


def test_recleaning_matches_full_clean_of_merged_users(
    spark, run, raw, store, awkward_export
):
    run(feeds.reclean_after_updates)
    updates_df = read_table(spark, awkward_export, "profile_updates")
    merged_df = changes.apply_changes(
        raw.users, changes.effective_changes(raw.users, updates_df)
    )
    expected_df = cleaning.clean_users(
        merged_df, cleaning.find_survivors(merged_df, raw.auth), TODAY
    )
    assert to_multiset(store.read("users")) == to_multiset(expected_df)
    assert run(feeds.reclean_after_updates).isEmpty()


def test_recleaning_updates_affected_users_outside_the_batch(spark, make_export):
    def make_user(username, year):
        created_at = datetime(year, 1, 1)
        fields = {
            "auth_id": 1,
            "full_name": "N",
            "created_at": created_at,
            "updated_at": created_at,
        }
        return {"username": username, **fields}

    # Synthetic test credential.
    export = make_export(
        auth=[{"id": 1, "email": "a@x.example"}],
        users=[
            {"id": n, **make_user(name, 2020 + n)}
            for n, name in enumerate(["ann", "Ann", "bo"])
        ],
        profile_updates=[
            {
                "change_id": 1,
                "change_type": "update",
                "user_id": 0,
                **make_user("BO", 2020),
            }
        ],
    )
    expected_diff = [
        (0, "changed", "ann", "bo"),
        (1, "added", None, "ann"),
        (2, "removed", "bo", None),
    ]
    assert to_multiset(feeds.reclean_after_updates(spark, export)) == to_multiset(
        expected_diff
    )
    assert to_multiset(brute_force.reclean_after_updates(export)) == to_multiset(
        expected_diff
    )


def test_quarantine_matches_rows_removed_by_cleaning(run, raw, store, awkward_export):
    run(cleaned_tables.quarantine_removed_rows)
    for table, statement in CLEANING_STATEMENTS.items():
        retained_ids = {
            row[0] for row in get_expected_multiset(awkward_export, statement)
        }
        removed_rows = (
            row for row in to_multiset(raw[table]) if row[0] not in retained_ids
        )
        assert to_multiset(
            store.read(f"quarantine/{table}").drop("reason")
        ) == to_multiset(removed_rows)


def test_relinking_leaves_no_orphaned_users(run, raw, store, awkward_export):
    run(duplicates.relink_stranded_users)
    assert (
        store.read("users").count()
        == get_expected_multiset(awkward_export, "clean_users").total()
    )
    assert profiling.orphan_users(
        store.read("users"), cleaning.clean_auth(raw.auth)
    ).isEmpty()


def test_granting_default_roles_is_idempotent(run):
    granted_roles = to_multiset(run(duplicates.grant_default_roles))
    assert to_multiset(run(duplicates.grant_default_roles)) == granted_roles


def test_merging_accounts_preserves_all_child_rows(run, raw, store):
    accounts = run(duplicates.merge_duplicate_accounts)
    survivor_id_map = dict(to_multiset(store.read("merged_ids")).keys())
    users = store.read("users")
    assert users.schema == SCHEMAS["users"]
    assert users.count() == raw.users.count() - len(survivor_id_map)
    profile_columns = ("username", "full_name", "birth_date", "address", "phone_number")
    assert to_multiset(accounts.select("survivor_id", *profile_columns)) <= to_multiset(
        users.select("id", *profile_columns)
    )
    for table in CHILD_TABLES:
        remapped_rows = (
            (row_id, survivor_id_map.get(user_id, user_id), *rest)
            for row_id, user_id, *rest in to_multiset(raw[table])
        )
        assert to_multiset(store.read(table)) == to_multiset(remapped_rows)


def test_incremental_counts_match_full_recount(raw, store, awkward_export):
    def filter_child_tables(condition):
        return {table: raw[table].filter(condition) for table in CHILD_TABLES}

    assert user_counts.increment_user_counts(
        store, "first", filter_child_tables("id < 100")
    )
    assert user_counts.increment_user_counts(
        store, "second", filter_child_tables("id >= 100 AND id < 300")
    )
    assert user_counts.increment_user_counts(
        store, "logs", {"user_logs": raw.user_logs.filter("id >= 300")}
    )
    assert not user_counts.increment_user_counts(
        store, "second", filter_child_tables("id >= 100 AND id < 300")
    )
    assert to_multiset(
        user_counts.read_counts(store, raw.users)
    ) == get_expected_multiset(awkward_export, "user_counts")


def test_late_arriving_logs_update_only_affected_partitions(spark, raw, tmp_path):
    archive = tmp_path / "archive"
    late_condition = "id > 900 AND coalesce(year(created_at), 1970) = 1970"
    log_loads.archive_logs(
        raw.user_logs.filter(f"NOT ({late_condition})"), str(archive)
    )
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(archive).items()
        if "part-" in path.name
    }

    log_loads.archive_logs(raw.user_logs.filter(late_condition), str(archive))
    updated_partitions = {
        path.parent.name
        for path in archive.rglob("part-*")
        if path not in mtimes_before
    }
    assert updated_partitions == {"log_month=1970-01", "log_month=unknown"}
    assert mtimes_before.items() <= get_file_mtimes(archive).items()

    log_loads.archive_logs(raw.user_logs, str(archive))
    assert to_multiset(
        log_loads.read_archive(spark, str(archive)).drop("log_month")
    ) == to_multiset(raw.user_logs)


def test_registered_quality_checks_reflect_new_rows_and_current_time(
    spark, tmp_path, empty_export
):
    users_dir = tmp_path / "users"
    write_rows(users_dir / "first.parquet", "users", [{"id": 1}])
    users = parquet_relation(str(users_dir))
    auth = parquet_relation(table_path(empty_export, "auth"))
    monitoring.register_quality_monitor(spark, users, now=datetime(2000, 1, 1))
    monitoring.register_quality_monitor(spark, users)
    monitoring.register_validation_check(spark, users, auth)
    before = spark.table("data_quality_monitor").first()

    future_birth_date = date.today() + timedelta(days=2)
    new_rows = [
        {"id": 2 + n, "phone_number": "cba"[n], "birth_date": future_birth_date}
        for n in range(3)
    ]
    write_rows(users_dir / "second.parquet", "users", new_rows)
    after = spark.table("data_quality_monitor").first()
    assert (before.total_rows, after.total_rows, after.invalid_birth_date) == (1, 4, 3)
    assert after.last_checked > before.last_checked > datetime(2000, 1, 1)
    assert set(to_multiset(spark.sql("SELECT * FROM validate_user_data()"))) == {
        ("Invalid Email Format", 0, None),
        ("Invalid Phone Number", 3, "a, b, c"),
        ("Future Birth Date", 3, str(future_birth_date)),
    }
