"""Create write-once snapshots of the five account tables, and restore them to roll back cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyroster.functions.labels import first_matching_label
from tidyroster.model import TABLE_NAMES, AccountTables
from tidyroster.operators.frames import union_with_label
from tidyroster.operators.statistics import compare_by_id, fingerprint
from tidyroster.sources.store import Part, TableStore
from tidyroster.threads import map_concurrently

RESTORED_ROWS = "reports/restored_rows"

# Maps a row's change kind (backup relative to the live table) to its restore action.
_RESTORE_ACTIONS = {"added": "reinserted", "changed": "reverted", "removed": "deleted"}


class RestoreError(RuntimeError):
    """Raised when a restore is aborted, leaving the live tables unchanged."""


def backup_name(table: str) -> str:
    return f"{table}_backup"


def backup_tables(tables: AccountTables, store: TableStore) -> list[str]:
    """Snapshot each table that has no backup yet, and return the names of the new backups.

    An existing snapshot is never refreshed, since a later one would contain cleaned rows. An
    interrupted snapshot is never published, so the next run retries it.
    """
    snapshots = {backup_name(table): df for table, df in tables.by_name().items()}
    return store.create_missing(snapshots)


def read_backups(store: TableStore) -> AccountTables:
    """Read the five snapshots, keyed by source table name."""
    return AccountTables.from_reader(lambda table: store.read(backup_name(table)))


def _validate_backups(store: TableStore) -> None:
    for name in map(backup_name, TABLE_NAMES):
        if name not in store:
            raise RestoreError(f"{name} is missing")
        if not all(map(store.is_intact, store.parts(name))):
            raise RestoreError(f"{name} is incomplete")


def restore_tables(store: TableStore) -> DataFrame:
    """Publish verified copies of the backups as the live tables, and return the affected rows.

    Each row is ``reinserted``, ``reverted`` or, if it was added after the backup, ``deleted``.
    """
    _validate_backups(store)
    live = store.read_accounts()
    backups = read_backups(store)
    change_kind = F.col("change_kind")
    action = first_matching_label(
        {action: change_kind == change for change, action in _RESTORE_ACTIONS.items()}
    )

    def find_affected_rows(table: str) -> DataFrame:
        changed_rows = compare_by_id(live[table], backups[table]).filter(
            change_kind.isNotNull()
        )
        return changed_rows.select("id", action.alias("restore_action"))

    def copy_and_verify(table: str) -> Part:
        part = store.write(table, backups[table])
        if (
            fingerprint(store.read_parts(part)).first()
            != fingerprint(backups[table]).first()
        ):
            raise RestoreError(f"the copy of {backup_name(table)} differs from it")
        return part

    copies = map_concurrently(store.spark, TABLE_NAMES, copy_and_verify)
    report = store.write(
        RESTORED_ROWS,
        union_with_label({table: find_affected_rows(table) for table in TABLE_NAMES}),
    )
    store.commit({**copies, RESTORED_ROWS: report})
    return store.read(RESTORED_ROWS)
