"""Tests that publishing is atomic and that readers get snapshot isolation."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df, to_local_path, create_session
from tidyroster import TableStore
from tidyroster.sources import store as store_module
from tidyroster.sources.scratch import discard_steps, materialize, scratch_folder
from tidyroster.sources.store import Changes, TableNotFoundError
from tidyroster.threads import map_concurrently


def create_id_value_df(spark, *rows):
    return create_df(spark, "id bigint, value string", rows)


def test_failed_publish_leaves_no_visible_changes(spark, store):
    store.publish({"kept": create_id_value_df(spark, (1, "old"))})
    failing_df = spark.range(3).select(
        F.raise_error("made-up failure").cast("string").alias("value")
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.publish(
            {"kept": create_id_value_df(spark, (1, "new")), "broken": failing_df},
            notes={"done": True},
        )

    reader = TableStore(spark, store.folder.location)
    assert (reader.names(), reader.note("done")) == (["kept"], None)
    assert to_multiset(reader.read("kept")) == {(1, "old"): 1}
    with pytest.raises(TableNotFoundError):
        reader.read("broken")


def test_reads_are_snapshot_isolated(spark, store):
    store.publish({"table": create_id_value_df(spark, (1, "old"))})
    snapshot_df = store.read("table")
    store.publish({"table": create_id_value_df(spark, (1, "new"))})
    store.publish(append={"table": create_id_value_df(spark, (2, None))})
    assert to_multiset(snapshot_df) == {(1, "old"): 1}
    assert to_multiset(store.read("table")) == {(1, "new"): 1, (2, None): 1}


@pytest.mark.parametrize(("size", "is_rewritten"), [(4, True), (20_000, False)])
def test_changes_apply_in_order_and_are_compacted(
    spark, store, monkeypatch, size, is_rewritten
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    expected_table = {key: f"value {key}" for key in range(size)}
    expected_log = list(expected_table.items())
    store.publish(
        dict.fromkeys(
            ["table", "log"], create_id_value_df(spark, *expected_log).coalesce(1)
        )
    )
    first_parts = {name: store.parts(name)[0] for name in store.names()}

    batches = [
        ({1: "x", -1: "d"}, 2),
        ({2: "back"}, -1),
        ({1: None}, 3),
        ({-1: "e"}, 1),
    ]
    for upserts, deleted_key in batches:
        upserts_df = create_id_value_df(spark, *upserts.items())
        changes = Changes(
            "id", upserts_df, create_id_value_df(spark, (deleted_key, "ignored"))
        )
        store.publish(append={"log": upserts_df}, upsert={"table": changes})
        expected_table = {
            key: value
            for key, value in (expected_table | upserts).items()
            if key != deleted_key
        }
        expected_log += upserts.items()
        assert (to_multiset(store.read("table")), to_multiset(store.read("log"))) == (
            to_multiset(expected_table.items()),
            to_multiset(expected_log),
        )

    for name, first_part in first_parts.items():
        assert len(store.parts(name)) <= 3
        assert (store.parts(name)[0] != first_part) == is_rewritten


@pytest.mark.parametrize("size", [0, 20_000])
def test_mixed_appends_upserts_and_deletes_match_reference_dict(
    spark, store, monkeypatch, size
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 4)
    rng, expected_table = random.Random(size), {
        key: f"value {key}" for key in range(size)
    }
    store.publish(
        {"table": create_id_value_df(spark, *expected_table.items()).coalesce(1)}
    )
    for step in range(7):
        upsert, append = {}, {}
        if step % 3 != 1:
            upserted_key, *deleted_keys = rng.sample(range(5), 3)
            deletes_df = create_id_value_df(
                spark, *((key, None) for key in deleted_keys)
            )
            upsert["table"] = Changes(
                "id",
                create_id_value_df(spark, (upserted_key, f"put {step}")),
                deletes_df,
            )
            expected_table = {
                key: value
                for key, value in expected_table.items()
                if key not in deleted_keys
            }
            expected_table[upserted_key] = f"put {step}"
        if step % 3:
            new_rows = {
                key: f"added {step}"
                for key in rng.sample(range(5), 4)
                if key not in expected_table
            }
            append["table"] = create_id_value_df(spark, *new_rows.items())
            expected_table |= new_rows
        store.publish(append=append, upsert=upsert)
        assert to_multiset(store.read("table")) == to_multiset(expected_table.items())
        assert len(store.parts("table")) <= 4


def test_finds_latest_of_many_releases(spark, store):
    for release_number in range(1, 20):
        store.commit(notes={"number": release_number})
        assert TableStore(spark, store.folder.location).note("number") == release_number


def test_release_file_is_never_overwritten(store):
    store.folder.create_text("release.json", "first")
    with pytest.raises(FileExistsError):
        store.folder.create_text("release.json", "second")
    assert store.folder.read_text("release.json") == "first"


def test_relative_location_resolves_to_absolute_path(spark):
    assert (
        TableStore(spark, "not/created").folder.location
        == f"file:{Path.cwd()}/not/created"
    )


def test_integrity_check_detects_missing_file(spark, store):
    part = store.write("table", create_id_value_df(spark, (1, "a")))
    assert store.is_intact(part)
    next(to_local_path(store.folder.path(part.folder)).glob("part-*")).unlink()
    assert not store.is_intact(part)


def mock_cluster_session(checkpoint_dir, warehouse_dir):
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    settings = {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.warehouse.dir": warehouse_dir,
    }
    return SimpleNamespace(sparkContext=context, conf=settings)


@pytest.mark.parametrize("named", ["hdfs:///shared", None])
def test_scratch_folder_uses_checkpoint_or_warehouse_dir(named):
    scratch_dir = scratch_folder(mock_cluster_session(named, "hdfs:///warehouse"), "x")
    assert scratch_dir.startswith(f"{named or 'hdfs:///warehouse'}/")


def test_scratch_folder_rejects_local_fallback_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_cluster_session(None, "file:/home/spark-warehouse"), "x")


def test_discard_steps_only_deletes_intermediates_created_in_scope(spark):
    existing_df = materialize(create_id_value_df(spark, (1, "a")))
    with discard_steps(spark):
        intermediate_df = materialize(existing_df)
        output_store = TableStore(spark, scratch_folder(spark, "output"))
        output_store.publish({"table": intermediate_df})
    assert not to_local_path(intermediate_df.inputFiles()[0]).parent.exists()
    assert (
        to_multiset(output_store.read("table"))
        == to_multiset(existing_df)
        == {(1, "a"): 1}
    )


def test_materialized_rows_are_computed_once(spark):
    random_df = materialize(
        spark.range(5).selectExpr("java_method('java.lang.Math', 'random') AS x")
    )
    assert to_multiset(random_df) == to_multiset(random_df.filter("x IS NOT NULL"))


def test_concurrent_actions_inherit_the_callers_tags(spark):
    session = create_session(spark, {})
    session.addTag("nightly")
    assert map_concurrently(
        session, "ab", lambda _: session.getTags()
    ) == dict.fromkeys("ab", {"nightly"})
