"""Publish tables that satisfy the declared database constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidyroster.model import CHILD_TABLES, TABLE_NAMES, AccountTables
from tidyroster.operators import enforcement
from tidyroster.operators.constraints import constraint_audit
from tidyroster.operators.frames import union_with_label
from tidyroster.operators.id_sets import IdSet
from tidyroster.sources.scratch import materialize
from tidyroster.sources.store import Part, TableStore
from tidyroster.threads import map_concurrently


class ConstraintViolationError(RuntimeError):
    """Raised when violations remain after enforcement, in which case no table is published."""


def quarantine_table_name(table: str) -> str:
    return f"quarantine/constraints/{table}"


def publish_conforming_tables(cleaned: AccountTables, store: TableStore) -> DataFrame:
    """Enforce constraints, parent tables first, then audit and atomically publish all five tables.

    Removed and modified rows are quarantined with their original values.
    Returns ``(table_name, id, outcome)``.
    """
    parts: dict[str, Part] = {}

    def enforce_and_stage(table: str, parent_ids: IdSet | None) -> DataFrame:
        df = materialize(cleaned[table])
        violations = materialize(enforcement.find_violations(table, df, parent_ids))
        outputs = {
            table: enforcement.enforce_constraints(table, df, violations),
            quarantine_table_name(table): df.join(violations, "id"),
        }
        parts.update(
            map_concurrently(
                store.spark, outputs, lambda name: store.write(name, outputs[name])
            )
        )
        return store.read_parts(parts[table])

    auth = enforce_and_stage("auth", None)
    users = enforce_and_stage("users", IdSet(auth))
    user_ids = IdSet(users)
    child_tables = map_concurrently(
        store.spark, CHILD_TABLES, lambda table: enforce_and_stage(table, user_ids)
    )

    audit = constraint_audit(AccountTables(auth, users, **child_tables))
    if failed_checks := audit.filter("violation_count > 0").collect():
        messages = (
            f"{table}.{column} breaks {rule}"
            for table, column, rule, _ in failed_checks
        )
        raise ConstraintViolationError("; ".join(messages))
    store.commit(parts)
    quarantined = {
        table: store.read(quarantine_table_name(table)) for table in TABLE_NAMES
    }
    return union_with_label(
        {table: df.select("id", "outcome") for table, df in quarantined.items()}
    )
