"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import os
import random
from datetime import date, datetime
from pathlib import Path
from threading import current_thread, main_thread

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_rows import generate_edge_case_tables
from tests.support import to_multiset, get_expected_multiset, write_rows
from tidyroster import TableStore
from tidyroster.queries import streams
from tidyroster.sources.files import Folder
from tidyroster.sources.parquet import stream_table
from tidyroster.streaming import accounts, logs

STREAMED_TABLES = {
    "stream_clean_logs": ["user_logs"],
    "stream_user_log_counts": ["user_logs"],
    "stream_hourly_log_quality": ["user_logs"],
    "stream_quality_monitor": ["users"],
    "stream_oldest_credentials": ["auth"],
    "stream_profile_upserts": ["profile_updates"],
    "stream_unlogged_updates": ["profile_updates", "user_logs"],
}
NUM_BATCHES = 3


def write_input_batch(
    export: Path, table: str, batch_name: object, rows: list[dict]
) -> None:
    write_rows(export / f"{table}.parquet" / f"{batch_name}.parquet", table, rows)


def crash_at_commit(monkeypatch, *, committed: bool) -> None:
    """Inject a failure just before or after creating the release file, which commits a batch."""
    original_create_text = Folder.create_text

    def crash(*args, **kwargs):
        if committed:
            original_create_text(*args, **kwargs)
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(Folder, "create_text", crash)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_despite_out_of_order_data_and_crashes(
    spark, store, tmp_path, monkeypatch, awkward_export, name
):
    export = tmp_path / "export"
    tables = generate_edge_case_tables()
    for table, rows in tables.items():
        random.Random(5).shuffle(rows)
        if table not in STREAMED_TABLES[name]:
            write_input_batch(export, table, "all", rows)

    def run_stream():
        return getattr(streams, name)(spark, str(export), store.folder.location)

    for batch_index in range(NUM_BATCHES):
        for table in STREAMED_TABLES[name]:
            write_input_batch(
                export, table, batch_index, tables[table][batch_index::NUM_BATCHES]
            )
        # The second batch fails just after its commit, and the third just before.
        if batch_index:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                crash_at_commit(patch, committed=batch_index == 1)
                run_stream()
        result_df = run_stream()

    assert to_multiset(result_df) == get_expected_multiset(awkward_export, name)
    if name == "stream_clean_logs":
        quarantined_rows = get_expected_multiset(
            awkward_export, "quarantine_removed_rows"
        )
        rejected_df = store.read(logs.REJECTED_LOGS).select("id", "reason")
        assert to_multiset(rejected_df) == to_multiset(
            row[1:] for row in quarantined_rows if row[0] == "user_logs"
        )
    if name == "stream_profile_upserts":
        assert set(to_multiset(store.read(accounts.INVALID_CHANGES)).values()) == {1}


def test_late_update_does_not_override_newer_delete(spark, store, tmp_path):
    def apply_change(change_id, change_type, day):
        change = {"change_id": change_id, "change_type": change_type, "user_id": 1}
        change["updated_at"] = datetime(2024, 12, day)
        write_input_batch(tmp_path, "profile_updates", day, [change])
        return streams.stream_profile_upserts(
            spark, str(tmp_path), store.folder.location
        ).count()

    write_input_batch(tmp_path, "users", "all", [{"id": 1}])
    assert [
        apply_change(1, "delete", 2),
        apply_change(2, "update", 1),
        apply_change(3, "update", 3),
    ] == [0, 0, 1]


def generate_tables(ids: range) -> dict[str, list[dict]]:
    """Generate a synthetic user, credential, profile update and log entry for each ID."""
    timestamp = datetime(2024, 12, 1, 12)
    change_fields = {"change_type": "update", "updated_at": timestamp}
    log_fields = {"action": "profile_updated", "created_at": timestamp}
    return {
        "users": [{"id": n} for n in ids],
        "auth": [
            {"id": n, "email": f"{n}@x.example", "created_at": timestamp} for n in ids
        ],
        "profile_updates": [
            {"change_id": n, "user_id": n, **change_fields} for n in ids
        ],
        "user_logs": [{"id": n, "user_id": 2 * n, **log_fields} for n in ids],
    }


@pytest.mark.parametrize(
    ("name", "table", "rows"),
    [
        ("stream_oldest_credentials", "auth", 1010),
        ("stream_profile_upserts", "users", 1010),
        ("stream_unlogged_updates", "unlogged_updates", 505),
    ],
)
def test_micro_batch_does_not_read_target_table(
    spark, store, tmp_path, monkeypatch, name, table, rows
):
    def ingest_batch(ids):
        for source_table, new_rows in generate_tables(ids).items():
            write_input_batch(tmp_path, source_table, ids.start, new_rows)
        return getattr(streams, name)(spark, str(tmp_path), store.folder.location)

    def guarded_read_parts(self, *parts):
        is_target_table = parts[0].folder.startswith(f"{table}/")
        assert current_thread() is main_thread() or not is_target_table
        return original_read_parts(self, *parts)

    ingest_batch(range(1000))
    original_read_parts = TableStore.read_parts
    monkeypatch.setattr(TableStore, "read_parts", guarded_read_parts)
    assert ingest_batch(range(1000, 1010)).count() == rows


def test_backlog_is_processed_in_batches_of_configured_size(spark, store, tmp_path):
    for user_id in range(3):
        write_input_batch(tmp_path, "users", user_id, [{"id": user_id}])
    streams.stream_quality_monitor(
        spark, str(tmp_path), store.folder.location, batch_bytes=1
    )
    assert store.note(f"stream/{accounts.QUALITY_COUNTERS}") == 2


def test_new_file_is_processed_regardless_of_mtime(spark, store, tmp_path):
    for user_id, mtime in [(1, datetime(2024, 12, 1)), (2, datetime(2023, 1, 1))]:
        write_input_batch(tmp_path, "users", user_id, [{"id": user_id}])
        os.utime(
            tmp_path / "users.parquet" / f"{user_id}.parquet", (mtime.timestamp(),) * 2
        )
        counts_df = streams.stream_quality_monitor(
            spark, str(tmp_path), store.folder.location
        )
    assert counts_df.first().total_rows == 2


def test_running_stream_publishes_after_every_batch(spark, store, tmp_path):
    (tmp_path / "users.parquet").mkdir()
    stream_df = stream_table(spark, str(tmp_path), "users", batch_bytes=1)
    query = accounts.monitor_user_quality(
        stream_df, store, date(2025, 1, 1), interval="50 milliseconds"
    )
    try:
        totals = [store.read(accounts.QUALITY_COUNTERS).first().total_rows]
        for user_id in (1, 2):
            # Write then rename, so the running stream never sees a partially written file.
            write_rows(tmp_path / "next.parquet", "users", [{"id": user_id}])
            (tmp_path / "next.parquet").rename(
                tmp_path / "users.parquet" / f"{user_id}.parquet"
            )
            query.processAllAvailable()
            totals.append(store.read(accounts.QUALITY_COUNTERS).first().total_rows)
    finally:
        query.stop()
    assert totals == [0, 1, 2]
