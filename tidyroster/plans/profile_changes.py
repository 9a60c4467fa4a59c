"""Apply a batch from the profile change feed to stored tables.

Each job tracks the last change it applied to each user. This prevents a late-arriving older change
from restoring a deleted user or winning a tie, so results do not depend on batch boundaries.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyroster.model import TABLE_NAMES, AccountTables
from tidyroster.operators import changes
from tidyroster.operators.frames import empty_like, union_with_label
from tidyroster.sources.scratch import materialize
from tidyroster.sources.store import Changes, TableStore

INVALID_CHANGES = "quarantine/profile_updates"
ERASED_ROWS = "reports/erased_rows"
RAW_USERS = "raw_users"


def _get_unapplied_changes(
    store: TableStore, job: str, users: DataFrame, batch: DataFrame
) -> tuple[DataFrame, dict[str, Changes]]:
    """Return the effective changes that supersede those ``job`` has applied, and a state upsert."""
    state_table = f"applied_changes/{job}"
    candidates = changes.effective_changes(users, batch)
    state_columns = ("id", changes.change_precedence().alias("applied"))
    store.create_missing({state_table: empty_like(candidates.select(*state_columns))})
    is_newer = F.isnull("applied") | (changes.change_precedence() > F.col("applied"))
    unapplied = materialize(
        candidates.join(store.read(state_table), "id", "left").filter(is_newer)
    )
    return unapplied, {state_table: Changes("id", unapplied.select(*state_columns))}


def merge_updates(store: TableStore, users: DataFrame, batch: DataFrame) -> DataFrame:
    """Publish and return ``users`` with the batch merged in; invalid changes are quarantined."""
    unapplied, state_upsert = _get_unapplied_changes(store, "merge", users, batch)
    merged = changes.apply_changes(users, unapplied)
    invalid = store.unseen(INVALID_CHANGES, changes.invalid_changes(batch), "change_id")
    store.publish(
        {"users": merged}, append={INVALID_CHANGES: invalid}, upsert=state_upsert
    )
    return store.read("users")


def erase_deleted_users(
    store: TableStore, tables: AccountTables, batch: DataFrame
) -> DataFrame:
    """Cascade the batch's user deletes, publish the five tables and return the erased row ids.

    Rows are removed from the published tables only. Backups and earlier table versions retain
    them until those are expired. A later batch cannot restore an erased user.
    """
    unapplied, state_upsert = _get_unapplied_changes(
        store, "erase", tables.users, batch
    )
    remaining, erased = changes.cascade_deletes(tables, unapplied)
    erased_ids = materialize(
        union_with_label({table: erased[table].select("id") for table in TABLE_NAMES})
    )
    store.publish(
        remaining.by_name(), append={ERASED_ROWS: erased_ids}, upsert=state_upsert
    )
    return erased_ids


def reclean_users(
    store: TableStore, auth: DataFrame, batch: DataFrame, today: date
) -> DataFrame:
    """Atomically apply a batch to the store's ``RAW_USERS`` and cleaned ``users`` tables.

    Only changed rows are written. Returns the ``users`` diff with the old and new usernames.
    """
    raw = store.read(RAW_USERS)
    published = store.read("users")
    unapplied, state_upsert = _get_unapplied_changes(store, "reclean", raw, batch)
    diff = materialize(
        changes.diff_cleaned_users(raw, auth, published, unapplied, today)
    )
    upserts = diff.filter("change_kind != 'removed'").select("id", "after.*")
    deletes = diff.filter("change_kind = 'removed'")
    raw_changes = Changes(
        "id", changes.upserted_users(unapplied), changes.deleted_users(unapplied)
    )
    store.publish(
        upsert={
            "users": Changes("id", upserts, deletes),
            RAW_USERS: raw_changes,
            **state_upsert,
        }
    )
    return diff.selectExpr(
        "id",
        "change_kind",
        "before.username AS old_username",
        "after.username AS new_username",
    )
