"""Feed jobs run against the same output with a second, different batch. All rows are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime

import pytest

from tests.awkward_rows import generate_edge_case_tables
from tests.support import to_multiset
from tidyroster import TableStore, load_tables
from tidyroster.plans import log_loads
from tidyroster.queries import feeds, streams

AUTH = [{"id": 1, "email": "a@x.example"}]


def user(username):
    return {"auth_id": 1, "full_name": "N", "username": username}


def make_change(change_id, change_type, user_id, day, **fields):
    fields["updated_at"] = datetime(2024, 12, day)
    return dict(fields, change_id=change_id, change_type=change_type, user_id=user_id)


@pytest.mark.parametrize(
    ("query", "feed", "order"),
    [
        (feeds.admit_signups, "signups", "request_id"),
        (feeds.append_signups_with_defaults, "signups", "request_id"),
        (feeds.ingest_log_files, "log_lines", "line_id"),
        (feeds.merge_profile_updates, "profile_updates", None),
        (feeds.reclean_after_updates, "profile_updates", None),
    ],
)
def test_incremental_load_matches_single_batch(
    spark, make_export, awkward_export, tmp_path, query, feed, order
):
    tables = generate_edge_case_tables()
    rows = random.Random(0).sample(tables[feed], len(tables[feed]))
    if order:
        rows.sort(key=lambda row: row[order])
    query(spark, awkward_export, str(tmp_path / "once"))
    for batch in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):
        query(spark, make_export(**{**tables, feed: batch}), str(tmp_path / "twice"))

    full_store, incremental_store = (
        TableStore(spark, str(tmp_path / name)) for name in ("once", "twice")
    )
    assert full_store.names() == incremental_store.names()
    for name in full_store.names():
        assert to_multiset(incremental_store.read(name)) == to_multiset(
            full_store.read(name)
        ), name


def test_username_released_in_earlier_batch_can_be_reused(spark, make_export, store):
    users = [
        {"id": n, "created_at": datetime(2020 + n, 1, 1), **user("_ab"[n])}
        for n in (1, 2)
    ]
    for rename in (
        make_change(1, "update", 1, 1, **user("z")),
        make_change(2, "update", 2, 2, **user("a")),
    ):
        export = make_export(auth=AUTH, users=users, profile_updates=[rename])
        feeds.reclean_after_updates(spark, export, store.folder.location)
    assert to_multiset(store.read("users").select("id", "username")) == to_multiset(
        [(1, "z"), (2, "a")]
    )


def test_late_delete_does_not_override_newer_update(spark, make_export, store):
    deletes = [make_change(1, "delete", 1, 3), make_change(2, "delete", 2, 3)]
    for batch in ([make_change(3, "update", 1, 5)], deletes):
        export = make_export(users=[{"id": 1}, {"id": 2}], profile_updates=batch)
        feeds.cascade_user_deletes(spark, export, store.folder.location)
    assert to_multiset(store.read("users").select("id")) == {(1,): 1}


def test_signup_can_reuse_deleted_user_id(spark, make_export, store):
    request = {"request_id": 1, "payload": json.dumps({"username": "new"})}
    export = make_export(
        users=[{"id": 1}, {"id": 2}],
        profile_updates=[make_change(1, "delete", 2, 1)],
        signups=[request],
    )
    streams.stream_profile_upserts(spark, export, store.folder.location)
    loaded_df = feeds.append_signups_with_defaults(spark, export, store.folder.location)
    assert to_multiset(loaded_df.select("user_id", "username")) == {(2, "new"): 1}
    assert to_multiset(store.read("users").select("id", "username")) == to_multiset(
        [(1, None), (2, "new")]
    )


def test_malformed_lines_from_same_named_files_are_each_stored_once(
    spark, empty_export, store, tmp_path
):
    store.publish({"user_logs": load_tables(spark, empty_export).user_logs})
    for day in ("mon", "tue"):
        (tmp_path / day).mkdir()
        (tmp_path / day / "log.csv").write_text(f"bad on {day}\nbad\n")
    for path_glob in ("mon", "tue", "{mon,tue}"):
        log_loads.ingest_log_lines(
            store, log_loads.read_log_files(spark, f"{tmp_path}/{path_glob}")
        )
    malformed_df = store.read(log_loads.MALFORMED_LINES).select("line_id", "line_text")
    assert to_multiset(malformed_df) == {
        (1, "bad on mon"): 1,
        (1, "bad on tue"): 1,
        (2, "bad"): 2,
    }
