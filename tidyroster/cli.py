"""Check, clean and query user-account tables.

Data quality findings never fail a command; any error does. INPUT is a directory with one
<table>.parquet per table. For analyze, validate and report it may also be the OUTPUT of a previous
clean run, or a JDBC URL.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tidyroster.model import AccountTables
from tidyroster.operators import cleaning, profiling, validation
from tidyroster.plans.backups import restore_tables
from tidyroster.plans.cleaning_run import KEYED_FOLDER, CleaningRun
from tidyroster.plans.database_cleaning import (
    clean_database,
    export_database,
    read_database,
)
from tidyroster.plans.log_loads import ingest_log_lines, read_log_files
from tidyroster.plans.profile_serving import read_profile_from_keyed_tables
from tidyroster.plans.recurring_run import RecurringRun
from tidyroster.plans.setup import create_tables
from tidyroster.queries.registry import QUERIES
from tidyroster.session import build_session
from tidyroster.sources.files import join_path
from tidyroster.sources.jdbc import Database
from tidyroster.sources.parquet import load_checked_tables
from tidyroster.sources.scratch import discard_steps
from tidyroster.sources.store import TableStore

PASSWORD_ENV_VAR = "DB_PASSWORD"

# Built-in query parameters exposed as CLI options, mapped to their type converters.
_QUERY_PARAMETERS = {
    "output": str,
    "today": date.fromisoformat,
    "now": datetime.fromisoformat,
    "database": str,
    "user_id": int,
    "division": str,
    "feeds": str,
    "interval": str,
    "batch_bytes": int,
}


def _is_published(spark: SparkSession, location: str) -> bool:
    return "users" in TableStore(spark, location)


def _build_database(url: str, args: argparse.Namespace) -> Database:
    return Database(
        url, args.user, os.environ.get(PASSWORD_ENV_VAR), connections=args.connections
    )


def _load_input_tables(spark: SparkSession, args: argparse.Namespace) -> AccountTables:
    if args.input.startswith("jdbc:"):
        return read_database(spark, _build_database(args.input, args))
    if _is_published(spark, args.input):
        return TableStore(spark, args.input).read_accounts()
    return load_checked_tables(spark, args.input)


def _setup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """create and load any account tables missing from a catalog database"""
    return validation.count_table_rows(
        create_tables(spark, args.input, args.database, args.location)
    )


def _analyze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """count missing values and malformed emails, and show duplicated usernames"""
    tables = _load_input_tables(spark, args)
    return profiling.analyze_quality(tables.users, tables.auth)


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """back up, clean and publish the tables; rerun with the same arguments to resume"""
    raw_tables = load_checked_tables(spark, args.input)
    store = TableStore(spark, args.output)
    return CleaningRun(raw_tables, store, args.today, args.run_name).clean_and_serve(
        args.database
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """show the first users with a malformed email, phone or birth date"""
    tables = _load_input_tables(spark, args)
    return validation.validate_patterns(tables.users, tables.auth, args.today)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """show table row counts; for an export, the expected counts after cleaning"""
    tables = _load_input_tables(spark, args)
    if args.input.startswith("jdbc:") or _is_published(spark, args.input):
        row_counts_df = validation.count_table_rows(tables)
    else:
        row_counts_df = cleaning.cleaned_row_counts(tables)
    return validation.cleaning_summary(row_counts_df, args.now or datetime.now())


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """roll back cleaning by republishing the backups"""
    changes_df = restore_tables(TableStore(spark, args.output))
    return changes_df.groupBy("table_name", "restore_action").count()


def _lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """show one user's profile from the keyed tables written by a previous clean run"""
    return read_profile_from_keyed_tables(
        spark, join_path(args.output, KEYED_FOLDER), args.user_id
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """load profile changes, signups and log lines into a copy of INPUT, then re-clean the copy"""
    run = RecurringRun(
        TableStore(spark, args.output), load_checked_tables(spark, args.input)
    )
    run.load(args.feeds, datetime.now())
    return run.clean(args.today)


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """copy the tables of a relational database to a new folder, as INPUT for other commands"""
    return validation.count_table_rows(
        export_database(spark, _build_database(args.url, args), args.folder)
    )


def _clean_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """write cleaned copies of a relational database's tables to the same database"""
    return clean_database(
        spark, _build_database(args.url, args), args.today, args.suffix
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """append entries from CSV log files to the published log table"""
    outcomes_df = ingest_log_lines(
        TableStore(spark, args.output), read_log_files(spark, args.files)
    )
    return outcomes_df.groupBy("outcome").count()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run a built-in query; 'query --help' lists them"""
    query = QUERIES[args.name]
    query_params = inspect.signature(query).parameters
    cli_kwargs = {
        name: value for name, value in vars(args).items() if name in _QUERY_PARAMETERS
    }
    if unsupported := cli_kwargs.keys() - query_params.keys():
        raise SystemExit(f"{args.name} does not take: {', '.join(sorted(unsupported))}")
    time_defaults = {"today": date.today(), "now": datetime.now()}
    default_kwargs = {
        name: value for name, value in time_defaults.items() if name in query_params
    }
    result_df = query(spark, args.input, **{**default_kwargs, **cli_kwargs})
    if args.save is None:
        return result_df
    result_df.write.parquet(args.save)
    return spark.read.parquet(args.save)


def _format_query_list() -> str:
    return "queries:\n" + "\n".join(
        f"  {name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )


def build_parser() -> argparse.ArgumentParser:
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "tidyroster", description=__doc__, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positional: str, with_today: bool = False
    ):
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=formatter,
        )
        subparser.set_defaults(run=handler)
        for argument in positional:
            subparser.add_argument(argument, metavar=argument.upper())
        if with_today:
            subparser.add_argument(
                "--today",
                type=date.fromisoformat,
                default=date.today(),
                help="the last valid birth date (default: the current date)",
            )
        subparser.add_argument(
            "--show", type=int, default=100, help="rows to print (default: 100)"
        )
        return subparser

    setup = add_command("setup", _setup, "input", "database")
    setup.add_argument(
        "--location", help="folder of a new database (default: the warehouse)"
    )

    analyze = add_command("analyze", _analyze, "input")

    clean = add_command("clean", _clean, "input", "output", with_today=True)
    clean.add_argument(
        "--database", default="clean_accounts", help="serves the cleaned tables"
    )
    clean.add_argument(
        "--run-name", default="clean", help="a new name cleans the same input again"
    )

    validate = add_command("validate", _validate, "input", with_today=True)

    report = add_command("report", _report, "input")
    report.add_argument(
        "--now", type=datetime.fromisoformat, help="the time put on the report"
    )

    add_command("lookup", _lookup, "output").add_argument(
        "user_id", type=int, metavar="USER_ID"
    )
    add_command("restore", _restore, "output")
    add_command("update", _update, "input", "feeds", "output", with_today=True)
    add_command("ingest", _ingest, "files", "output")

    export = add_command("export", _export, "url", "folder")
    clean_db = add_command("clean-database", _clean_database, "url", with_today=True)
    clean_db.add_argument(
        "--suffix", default="_clean", help="ends the target tables' names"
    )
    for jdbc_parser in (analyze, validate, report, export, clean_db):
        jdbc_parser.add_argument(
            "--user", help=f"the password is read from ${PASSWORD_ENV_VAR}"
        )
        jdbc_parser.add_argument(
            "--connections", type=int, default=8, help="for each table"
        )

    query = add_command("query", _query)
    query.epilog = _format_query_list()
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("input", metavar="INPUT")
    query.add_argument("--save", help="a new folder for the whole result, as Parquet")
    for name, converter in _QUERY_PARAMETERS.items():
        query.add_argument(
            f"--{name.replace('_', '-')}", type=converter, default=argparse.SUPPRESS
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tidyroster").setLevel(logging.INFO)
    spark = build_session()
    with discard_steps(spark):
        result_df = args.run(spark, args)
        result_df.orderBy(result_df.columns).show(args.show, truncate=80)
