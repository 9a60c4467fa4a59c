"""The recurring job: load the feeds into a raw copy of the tables, then rerun cleaning on it.

Cleaning drops rows that a later change can make valid again, so each batch starts from the raw
copy. That copy and the feeds' quarantine tables are in a separate store, in the ``loaded`` folder.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyroster.model import TABLE_NAMES, AccountTables
from tidyroster.operators.frames import count_rows, union_with_label
from tidyroster.operators.statistics import content_totals
from tidyroster.plans import log_loads, profile_changes, signup_loads
from tidyroster.plans.backups import backup_tables, read_backups
from tidyroster.plans.cleaning_run import CleaningRun
from tidyroster.sources.files import compute_files_fingerprint
from tidyroster.sources.parquet import read_tables, table_path
from tidyroster.sources.store import TableStore
from tidyroster.threads import run_concurrently

FEEDS = ("profile_updates", "signups", "log_lines")


class RecurringRun:
    """Load, clean and publish to ``store``. The first run backs up and copies ``initial``."""

    def __init__(self, store: TableStore, initial: AccountTables) -> None:
        self.store = store
        self.loaded = TableStore(store.spark, store.folder.path("loaded"))
        seed_raw_tables = partial(self.loaded.create_missing, initial.by_name())
        run_concurrently(
            store.spark, seed_raw_tables, partial(backup_tables, initial, store)
        )

    def load(self, feed_folder: str, now: datetime) -> None:
        """Apply a folder's profile changes, then its valid signups, then its log lines.

        Each step is idempotent, and a set of files that was already fully loaded is skipped.
        """
        spark, raw_store = self.store.spark, self.loaded
        completion_key = f"feeds/{compute_files_fingerprint(spark, [table_path(feed_folder, name) for name in FEEDS])}"
        if raw_store.note(completion_key):
            return
        updates, signups, lines = read_tables(spark, feed_folder, *FEEDS)
        users = profile_changes.merge_updates(
            raw_store, raw_store.read("users"), updates
        )
        outcomes = signup_loads.validate_signups(
            raw_store, signups, raw_store.read("auth"), users
        )
        accepted = signups.join(
            outcomes.filter("outcome = 'accepted'"), "request_id", "left_semi"
        )
        signup_loads.append_signups(raw_store, accepted, now)
        log_loads.ingest_log_lines(raw_store, lines)
        raw_store.commit(notes={completion_key: True})

    def clean(self, today: date) -> DataFrame:
        """Clean and publish the raw copy, and return control totals read back from each table."""
        raw = self.loaded.read_accounts()
        CleaningRun(raw, self.store, today).clean()
        published = self.store.read_accounts()
        backups = read_backups(self.store)

        def compute_control_totals(table: str) -> DataFrame:
            return content_totals(published[table]).select(
                count_rows(raw[table], "rows").scalar().alias("input_rows"),
                F.col("row_count").alias("published_rows"),
                "null_cells",
                "text_chars",
                count_rows(backups[table], "rows").scalar().alias("backup_rows"),
            )

        return union_with_label(
            {table: compute_control_totals(table) for table in TABLE_NAMES}
        )
