"""The cleaning job: back up, profile, clean and publish the tables, then prepare them for serving.

The input is never modified. All output is written to a single ``TableStore``:

    <table>_backup      the first snapshot of each raw table
    <table>             the five cleaned tables, always published atomically
    reports/before/*    the quality analysis and defect reports for the raw tables
    reports/after/*     the quality analysis and remaining defects for the cleaned tables
    statistics/columns  row, null and approximate distinct counts of the cleaned columns
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame

from tidyroster.model import TABLE_NAMES, AccountTables
from tidyroster.operators import cleaning, profiling, validation
from tidyroster.operators.frames import union_with_label
from tidyroster.operators.id_sets import IdSet
from tidyroster.operators.statistics import reconcile
from tidyroster.plans import monitoring
from tidyroster.plans.backups import backup_name, backup_tables
from tidyroster.sources.catalog import read_column_statistics, quote_identifier
from tidyroster.sources.files import compute_files_fingerprint
from tidyroster.sources.keyed_layout import write_keyed_account_tables
from tidyroster.sources.store import Part, TableStore
from tidyroster.threads import map_concurrently, run_concurrently

KEYED_FOLDER = "keyed"

_log = logging.getLogger(__name__)


def _build_quality_report(tables: AccountTables) -> DataFrame:
    row_counts = union_with_label(
        {"table_rows": validation.count_table_rows(tables).toDF("item", "amount")},
        "section",
    )
    return profiling.analyze_quality(tables.users, tables.auth).unionByName(row_counts)


def _input_version(raw: AccountTables) -> str:
    """Return a fingerprint of the input files, or a random id if any rows are not file-backed."""
    input_files = []
    for df in raw.by_name().values():
        table_files = df.inputFiles()
        if not table_files and not df.isEmpty():
            return uuid4().hex
        input_files += map(unquote, table_files)
    return compute_files_fingerprint(raw.spark, input_files)


class CleaningRun:
    """A run that cleans ``raw`` into ``store`` and can be resumed after any failure.

    Each completed step is recorded in the store. A retry with the same input files, date and
    ``name`` runs only the remaining steps and republishes any output that has since been replaced.
    If any of the three differs, the run starts from scratch.
    """

    def __init__(
        self, raw: AccountTables, store: TableStore, today: date, name: str = "clean"
    ) -> None:
        self.raw = raw
        self.store = store
        self.today = today
        self._input = _input_version(raw)
        self.name = f"{name}-{today}-{self._input}"
        self.attempt = self._recorded("attempt", 0) + 1

    def clean(self) -> AccountTables:
        """Back up, clean and publish the tables, with quality reports before and after."""
        self._clean_and_then(self.report_after)
        return self.cleaned()

    def clean_and_serve(self, database: str) -> DataFrame:
        """Run the full job and return the before and after analyses, labelled by ``stage``."""
        self._clean_and_then(self.report_after, partial(self.serve, database))
        stages = ("before", "after")
        return union_with_label(
            {stage: self.report(stage, "analysis") for stage in stages}, "stage"
        )

    def back_up(self) -> None:
        """Snapshot the raw tables, unless this or an earlier run has already done so."""
        if created := backup_tables(self.raw, self.store):
            source_versions = {f"source/{backup}": self._input for backup in created}
            self.store.commit(
                notes=self._progress("backups", created) | source_versions
            )

    def report_before(self) -> None:
        """Write the quality analysis and defect reports for the raw tables."""

        def build_reports() -> dict[str, DataFrame]:
            defect_reports = profiling.defect_reports(
                self.raw.users, self.raw.auth, self.today
            )
            return {"analysis": _build_quality_report(self.raw), **defect_reports}

        self._store_once("reports/before", build_reports)

    def clean_tables(self, tables: Iterable[str] = TABLE_NAMES) -> None:
        """Clean and stage any of ``tables`` that are still pending, without publishing them."""
        pending_tables = [table for table in tables if not self._recorded(table)]
        if not pending_tables:
            return
        if self._recorded("users"):
            survivor_ids = IdSet(self._finished_table("users"))
        else:
            survivor_ids = cleaning.find_survivors(self.raw.users, self.raw.auth)

        def stage_table(table: str) -> None:
            cleaned_df = cleaning.clean_table(
                table, self.raw[table], survivor_ids, self.today
            )
            step_state = {
                "part": self.store.write(table, cleaned_df)._asdict(),
                "attempt": self.attempt,
            }
            self.store.commit(notes=self._progress(table, step_state))
            _log.info("run %s: cleaned %s", self.name, table)

        map_concurrently(self.store.spark, pending_tables, stage_table)

    def publish(self) -> None:
        """Atomically publish the five staged tables."""
        self._show({table: self._finished_part(table) for table in TABLE_NAMES})

    def report_after(self) -> None:
        """Write the quality analysis and remaining defects for the cleaned tables."""

        def build_reports() -> dict[str, DataFrame]:
            tables = self.cleaned()
            return {
                "analysis": _build_quality_report(tables),
                "final_quality_report": validation.final_quality_report(
                    tables.users, self.today
                ),
                "remaining_duplicates": validation.count_remaining_duplicates(
                    tables.users, tables.auth
                ),
            }

        self._store_once("reports/after", build_reports)

    def serve(self, database: str) -> None:
        """Write keyed tables with statistics to ``database`` and register the quality checks."""
        spark = self.store.spark
        served_key = f"served/{database}"
        users_table = quote_identifier(database, "users")
        auth_table = quote_identifier(database, "auth")
        # An in-memory catalog loses its tables when the session ends.
        if self.store.note(served_key) != self.name or not spark.catalog.tableExists(
            users_table
        ):
            write_keyed_account_tables(
                self.cleaned(), database, self.store.folder.path(KEYED_FOLDER)
            )
            self.store.commit(notes={served_key: self.name})

        def build_statistics() -> dict[str, DataFrame]:
            return {
                "columns": read_column_statistics(
                    spark, database, TABLE_NAMES
                ).coalesce(1)
            }

        def register_checks() -> None:
            for scope in (database, None):
                monitoring.register_quality_monitor(spark, users_table, database=scope)
                monitoring.register_validation_check(
                    spark, users_table, auth_table, database=scope
                )

        run_concurrently(
            spark,
            register_checks,
            partial(self._store_once, "statistics", build_statistics),
        )

    def cleaned(self) -> AccountTables:
        """Return the cleaned tables written by this run."""
        return AccountTables.from_reader(self._finished_table)

    def report(self, stage: str, name: str) -> DataFrame:
        """Read the store's latest ``name`` report for the ``before`` or ``after`` stage."""
        return self.store.read(f"reports/{stage}/{name}")

    def reconciliation(self) -> DataFrame:
        """Reconcile the backups with the cleaned tables row by row, reading both from storage.

        If the first backup was taken from a different input, this run's input is used instead.
        """

        def read_baseline(table: str) -> DataFrame:
            backup_matches_input = (
                self.store.note(f"source/{backup_name(table)}") == self._input
            )
            return (
                self.store.read(backup_name(table))
                if backup_matches_input
                else self.raw[table]
            )

        return reconcile(AccountTables.from_reader(read_baseline), self.cleaned())

    def written_in_attempt(self, table: str) -> int | None:
        """Return the 1-based attempt that wrote ``table``, or ``None`` if it is still pending."""
        return self._recorded(table, {}).get("attempt")

    def _clean_and_then(self, *post_publish_steps: Callable[[], None]) -> None:
        def back_up_and_clean() -> None:
            self.back_up()
            self.clean_tables()

        run_concurrently(self.store.spark, back_up_and_clean, self.report_before)
        self.publish()
        run_concurrently(self.store.spark, *post_publish_steps)

    def _store_once(
        self, group: str, build_tables: Callable[[], Mapping[str, DataFrame]]
    ) -> None:
        if recorded_parts := self._recorded(group):
            self._show({name: Part(*part) for name, part in recorded_parts.items()})
            return
        tables = {f"{group}/{name}": df for name, df in build_tables().items()}
        parts = map_concurrently(
            self.store.spark, tables, lambda name: self.store.write(name, tables[name])
        )
        self.store.commit(parts, notes=self._progress(group, parts))
        _log.info("run %s: stored %s", self.name, group)

    def _show(self, parts: Mapping[str, Part]) -> None:
        published_parts = {
            name: self.store.parts(name) for name in parts if name in self.store
        }
        if published_parts != {name: [part] for name, part in parts.items()}:
            self.store.commit(parts)
            _log.info("run %s: published %s", self.name, ", ".join(parts))

    def _finished_part(self, table: str) -> Part:
        if not (step_state := self._recorded(table)):
            raise RuntimeError(f"run {self.name} has not cleaned {table} yet")
        return Part(**step_state["part"])

    def _finished_table(self, table: str) -> DataFrame:
        return self.store.read_parts(self._finished_part(table))

    def _recorded(self, step: str, default: Any = None) -> Any:
        return self.store.note(f"run/{self.name}/{step}", default)

    def _progress(self, step: str, value: Any) -> dict[str, Any]:
        return {
            f"run/{self.name}/{step}": value,
            f"run/{self.name}/attempt": self.attempt,
        }
