"""Batch jobs that repair accounts and publish the results."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from tidyroster.operators import cleaning, repairs
from tidyroster.operators.counts import child_counts, with_counts
from tidyroster.sources.scratch import materialize
from tidyroster.sources.store import TableStore

MERGED_IDS = "merged_ids"


def relink_orphaned_users(
    store: TableStore, users: DataFrame, auth: DataFrame, today: date
) -> DataFrame:
    """Publish cleaned users, each linked to a retained credential, and return those relinked."""
    cleaned = cleaning.clean_users(users, cleaning.find_survivors(users, auth), today)
    orphaned_users = materialize(repairs.find_users_to_relink(cleaned, auth))
    store.publish({"users": repairs.relink_credentials(cleaned, orphaned_users)})
    return orphaned_users


def merge_duplicate_accounts(
    store: TableStore, users: DataFrame, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Merge users who share a username into the oldest, including field values and child rows.

    Publishes ``users``, the child tables and the mapping from merged ids to survivor ids together.
    Returns one row per merged account, with its row counts in the published child tables.
    """
    merge_map = materialize(repairs.build_merge_map(users))
    accounts = materialize(repairs.merged_accounts(users, merge_map))
    merged_ids = merge_map.filter("id != survivor_id")
    store.publish(
        {
            MERGED_IDS: merged_ids,
            "users": repairs.merge_duplicate_users(users, merge_map, accounts),
            **{
                table: repairs.reassign_child_rows(df, merged_ids)
                for table, df in children.items()
            },
        }
    )
    counts = child_counts({table: store.read(table) for table in children})
    report = with_counts(accounts.withColumnRenamed("survivor_id", "id"), counts)
    return report.withColumnRenamed("id", "survivor_id")
