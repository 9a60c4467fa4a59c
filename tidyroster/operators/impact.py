"""A dry run of cleaning: how many rows each step, and a whole pass, would change or remove.

The metrics for all of a table's steps are computed in a single aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyroster.functions.labels import is_distinct_from
from tidyroster.model import CHILD_TABLES, LABEL_COLUMNS, AccountTables
from tidyroster.operators import cleaning, removals
from tidyroster.operators.frames import union_with_label, union_all
from tidyroster.operators.id_sets import IdSet
from tidyroster.sources.scratch import materialize


class _UpdateStep(NamedTuple):
    """A step that updates ``columns``."""

    number: int
    columns: Sequence[str]
    apply: Callable[[DataFrame], DataFrame]


class _RemovalStep(NamedTuple):
    """A step that drops rows whose removal reason is in ``reasons``."""

    number: int
    reasons: Sequence[str]


def _steps(today: date) -> dict[str, list[_UpdateStep | _RemovalStep]]:
    """Return the twenty cleaning steps by table, numbered in execution order."""

    def drop_invalid(number: int) -> _RemovalStep:
        return _RemovalStep(number, ["blank_label", "user_removed", "unknown_user"])

    def normalize(number: int, table: str) -> _UpdateStep:
        return _UpdateStep(
            number, [LABEL_COLUMNS[table]], partial(cleaning.normalize_child, table)
        )

    def dedupe(number: int) -> _RemovalStep:
        return _RemovalStep(number, ["duplicate"])

    return {
        "auth": [
            _UpdateStep(1, ["email"], cleaning.normalize_emails),
            _RemovalStep(2, ["invalid_email"]),
            dedupe(11),
        ],
        "users": [
            _UpdateStep(3, ["phone_number"], cleaning.strip_phone_chars),
            _UpdateStep(4, ["phone_number"], cleaning.null_short_phones),
            _UpdateStep(5, ["username"], cleaning.normalize_usernames),
            _UpdateStep(6, ["full_name"], cleaning.normalize_full_names),
            _UpdateStep(
                7,
                ["birth_date"],
                partial(cleaning.null_invalid_birth_dates, today=today),
            ),
            _UpdateStep(8, ["bio", "long_bio"], cleaning.clean_bios),
            _RemovalStep(9, ["no_credential", "invalid_email"]),
            dedupe(10),
            _RemovalStep(12, ["incomplete"]),
        ],
        "user_roles": [drop_invalid(13), normalize(14, "user_roles"), dedupe(15)],
        "user_divisions": [
            drop_invalid(16),
            normalize(17, "user_divisions"),
            dedupe(18),
        ],
        "user_logs": [drop_invalid(19), normalize(20, "user_logs")],
    }


def _weighted_count(condition: str) -> Column:
    """Count the source rows matching ``condition``; each row represents ``weight`` source rows."""
    return F.expr(f"coalesce(sum(weight) FILTER (WHERE {condition}), 0)")


class DryRun:
    """The impact of one cleaning pass on ``raw``. Only the user classification is materialized."""

    def __init__(self, raw: AccountTables, today: date) -> None:
        self._raw = raw
        self._steps = _steps(today)
        self._judged_users = materialize(removals.classify_users(raw.users, raw.auth))
        self._owners = removals.build_user_id_set(self._judged_users)

    def survivors(self) -> IdSet:
        """Return the ids of the users that cleaning would retain."""
        return IdSet(removals.retained_rows(self._judged_users))

    def by_step(self) -> DataFrame:
        """Return ``(step_number, table_name, rows_in, rows_changed, rows_removed)`` per step."""

        def step_metrics(table: str, step: _UpdateStep | _RemovalStep) -> Column:
            is_present = f"(removed_in IS NULL OR removed_in >= {step.number})"
            is_changed = (
                f"edited_in_{step.number}" if isinstance(step, _UpdateStep) else "false"
            )
            return F.struct(
                F.lit(step.number).alias("step_number"),
                F.lit(table).alias("table_name"),
                _weighted_count(is_present).alias("rows_in"),
                _weighted_count(f"{is_present} AND {is_changed}").alias("rows_changed"),
                _weighted_count(f"removed_in = {step.number}").alias("rows_removed"),
            )

        return union_all(
            self._trace(table)
            .agg(F.array(*(step_metrics(table, step) for step in steps)).alias("steps"))
            .select(F.inline("steps"))
            for table, steps in self._steps.items()
        )

    def by_table(self) -> DataFrame:
        """Return ``(table_name, rows_removed, rows_changed, rows_after)`` for the whole pass."""

        def table_metrics(table: str) -> DataFrame:
            step_numbers = [
                step.number
                for step in self._steps[table]
                if isinstance(step, _UpdateStep)
            ]
            is_changed = " OR ".join(f"edited_in_{number}" for number in step_numbers)
            return self._trace(table).agg(
                _weighted_count("removed_in IS NOT NULL").alias("rows_removed"),
                _weighted_count(f"removed_in IS NULL AND ({is_changed})").alias(
                    "rows_changed"
                ),
                _weighted_count("removed_in IS NULL").alias("rows_after"),
            )

        return union_with_label({table: table_metrics(table) for table in self._steps})

    def _trace(self, table: str) -> DataFrame:
        """Annotate rows with ``weight``, ``removed_in`` and ``edited_in_<step>`` per update."""
        steps, raw = self._steps[table], self._raw[table]
        df = raw.withColumn("weight", F.lit(1))
        if table == "user_logs":
            # Entries with the same user and action have the same outcome, so pre-aggregate them.
            grouped = df.groupBy("user_id", "action")
            df = grouped.agg(F.min("id").alias("id"), F.count("*").alias("weight"))
        if table == "auth":
            df = removals.classify_credentials(df)
        elif table in CHILD_TABLES:
            df = removals.classify_child_rows(table, df, self._owners, sample_from=raw)
        for update in (step for step in steps if isinstance(step, _UpdateStep)):
            fields = F.struct(*update.columns)
            updated = update.apply(df.withColumn("_before", fields))
            df = updated.withColumn(
                f"edited_in_{update.number}", is_distinct_from(F.col("_before"), fields)
            )
        if table == "users":
            # Join last, once the long text columns have been reduced to flags.
            df = df.join(self._judged_users, "id")
        removal_cases = [
            F.when(F.col("reason").isin(*step.reasons), step.number)
            for step in steps
            if isinstance(step, _RemovalStep)
        ]
        return df.withColumn("removed_in", F.coalesce(*removal_cases))
