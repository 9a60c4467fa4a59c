"""Incrementally maintain a table of each user's log, role and division counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tidyroster.operators.counts import merge_counts, child_counts, with_counts
from tidyroster.sources.store import Changes, TableStore

USER_COUNTS = "user_counts"


def increment_user_counts(
    store: TableStore, batch_id: str, child_tables: Mapping[str, DataFrame]
) -> bool:
    """Add new child rows, keyed by table name, to the stored counts; the first call creates them.

    Earlier child rows are not read, and only users in the batch are upserted. ``batch_id`` is
    committed with the counts. If it has already been recorded, the call is a no-op and returns
    ``False``.
    """
    batch_key = f"{USER_COUNTS}/{batch_id}"
    if store.note(batch_key):
        return False
    batch_counts = child_counts(child_tables)
    if USER_COUNTS in store:
        totals = merge_counts(batch_counts, store.read(USER_COUNTS), "id")
        store.publish(
            upsert={USER_COUNTS: Changes("id", totals)}, notes={batch_key: True}
        )
    else:
        store.publish({USER_COUNTS: batch_counts}, notes={batch_key: True})
    return True


def read_counts(store: TableStore, users: DataFrame) -> DataFrame:
    """Return the counts for ``users``. Unmatched ids stay in the store for late-arriving users."""
    return with_counts(users.select("id"), store.read(USER_COUNTS))
