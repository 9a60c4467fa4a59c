"""Tests for the CLI commands, from argument parsing to printed output."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    to_multiset,
    get_expected_multiset,
    get_expected_rows,
    get_file_mtimes,
)
from tidyroster import load_tables
from tidyroster.cli import main


@pytest.fixture
def command(spark, capsys):
    """Return a function that runs a CLI command and parses its printed table into rows."""

    def run_command(*args):
        main([str(arg) for arg in args])
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]
        ]

    return run_command


def test_read_only_commands_report_without_modifying_files(command, awkward_export):
    mtimes_before = get_file_mtimes(awkward_export)
    assert ["counter", "total_rows", "131"] in command("analyze", awkward_export)
    assert len(command("validate", awkward_export, "--today", "2025-01-01")) == 15
    [summary] = get_expected_rows(awkward_export, "cleaning_summary")
    assert command("report", awkward_export)[0][1] == str(summary["total_users"])
    assert get_file_mtimes(awkward_export) == mtimes_before


def test_clean_then_report_then_restore(command, awkward_export, tmp_path, catalog_db):
    output_rows = command("clean", awkward_export, tmp_path, "--database", catalog_db)
    expected_user_count = str(
        get_expected_multiset(awkward_export, "clean_users").total()
    )
    assert ["after", "table_rows", "users", expected_user_count] in output_rows
    assert command("report", tmp_path)[0][1] == expected_user_count
    [(user_id, *_), *_] = get_expected_multiset(awkward_export, "clean_users")
    assert {row[0] for row in command("lookup", tmp_path, user_id)} == {str(user_id)}
    assert command("lookup", tmp_path, 987_654_321) == []
    command("restore", tmp_path)
    assert command("report", tmp_path)[0][1] == "131"


def test_setup_loads_database(spark, command, awkward_export, catalog_db):
    assert ["users", "131"] in command("setup", awkward_export, catalog_db)
    assert spark.table(f"{catalog_db}.user_logs").count() == 900


def test_log_files_are_ingested(spark, command, empty_export, store, tmp_path):
    store.publish(load_tables(spark, empty_export).by_name())
    (tmp_path / "logs.csv").write_text(
        "id,user_id,action,created_at\n7,1,first,\n7,1,second,\n"
    )
    outcomes = command("ingest", tmp_path / "logs.csv", store.folder.location)
    assert outcomes == [["inserted", "1"], ["malformed", "1"], ["repeated", "1"]]
    assert to_multiset(store.read("user_logs")) == {(7, 1, "first", None): 1}


def test_update_loads_and_cleans_feeds_idempotently(command, make_export, tmp_path):
    lines = [{"line_id": 1, "file_name": "log.csv", "line_text": "7,1, Login,"}]
    # The request and its password are synthetic.
    request = {
        "email": "A@x.example",
        "password": "p",
        "full_name": "N",
        "username": "u",
    }
    signups = [{"request_id": 1, "payload": json.dumps(request)}]
    feeds = make_export(signups=signups, log_lines=lines)
    totals = command("update", feeds, feeds, tmp_path)
    assert ["user_logs", "1", "1", "1", "5", "0"] in totals
    mtimes_before = get_file_mtimes(tmp_path)
    assert command("update", feeds, feeds, tmp_path) == totals
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_query_accepts_parameters_and_saves_result(
    spark, command, awkward_export, tmp_path
):
    output_path = tmp_path / "result"
    command(
        "query",
        "users_in_division",
        awkward_export,
        "--division",
        "HR",
        "--save",
        output_path,
    )
    assert set(
        to_multiset(spark.read.parquet(str(output_path)).select("division_name"))
    ) == {("HR",)}
    with pytest.raises(SystemExit, match="does not take: user_id"):
        command("query", "users_in_division", awkward_export, "--user-id", 1)


def test_command_fails_on_missing_input_path(command, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        command("clean", tmp_path / "absent", tmp_path / "output")
