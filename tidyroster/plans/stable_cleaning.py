"""Repeat cleaning passes until the tables reach a fixed point."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyroster.model import AccountTables
from tidyroster.operators.cleaning import clean_table
from tidyroster.operators.frames import union_all
from tidyroster.operators.impact import DryRun
from tidyroster.sources.scratch import materialize
from tidyroster.sources.store import Part, TableStore
from tidyroster.threads import map_concurrently


def _run_cleaning_pass(
    tables: AccountTables, store: TableStore, today: date
) -> tuple[DataFrame, dict[str, Part]]:
    """Run one pass and return its impact and the staged part for each table it changes."""
    dry_run = DryRun(tables, today)
    impact = materialize(dry_run.by_table())
    changed_tables = [
        row.table_name
        for row in impact.filter("rows_removed + rows_changed > 0").collect()
    ]
    if not changed_tables:
        return impact, {}
    survivor_ids = dry_run.survivors()

    def stage_table(name: str) -> Part:
        return store.write(name, clean_table(name, tables[name], survivor_ids, today))

    return impact, map_concurrently(store.spark, changed_tables, stage_table)


def clean_until_stable(raw: AccountTables, store: TableStore, today: date) -> DataFrame:
    """Clean the tables until they converge, publish them and return the impact of each pass.

    One pass can leave orphaned users and empty division names, which the next pass then removes.
    Each pass is measured with a dry run first, and only the tables it changes are written.
    """
    tables, parts, pass_impacts = raw, {}, []
    for pass_number in count(1):
        impact, new_parts = _run_cleaning_pass(tables, store, today)
        pass_impacts.append(impact.select(F.lit(pass_number).alias("pass_number"), "*"))
        if not new_parts:
            break
        parts |= new_parts
        tables = replace(
            tables, **{name: store.read_parts(parts[name]) for name in new_parts}
        )

    unchanged_tables = [name for name in raw.by_name() if name not in parts]
    parts |= map_concurrently(
        store.spark, unchanged_tables, lambda name: store.write(name, raw[name])
    )
    store.commit(parts)
    return union_all(pass_impacts)
