"""Atomic commits across multiple Parquet tables.

Parquet has no transactions, so data files are immutable. Each write goes to a new directory and is
committed by a *release*: a small, numbered manifest listing the directories of each table. Readers
use the latest release, so they never see partial changes or the output of a failed job.

A store supports one writer job at a time and never deletes data.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import groupby
from threading import RLock
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyroster.model import AccountTables
from tidyroster.sources.files import Folder
from tidyroster.threads import map_concurrently

# When a table exceeds this many parts, the newest are compacted to keep reads cheap.
MAX_PARTS = 32


class Part(NamedTuple):
    """A fully written Parquet directory.

    A delta part has a ``key`` and holds changes to earlier parts. A data part has no ``key``.
    """

    folder: str
    schema: str
    size: int
    key: str | None = None


class Changes(NamedTuple):
    """Rows to upsert and keys to delete. Each key may appear at most once across both.

    ``key`` is a column name or SQL expression and must be the same for all changes to a table.
    Changes apply to all previously published rows with that key, but not to rows appended later.
    """

    key: str
    rows: DataFrame
    deleted: DataFrame | None = None


class TableNotFoundError(LookupError):
    """Raised when a table is not in the latest release."""


class TableStore:
    """A set of published tables under one directory on shared storage."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)
        self._lock = RLock()
        self._number = 0
        self._release: dict[str, Any] = {"tables": {}, "notes": {}}

    def __contains__(self, name: str) -> bool:
        return name in self.names()

    def names(self) -> list[str]:
        """Return the table names in the latest release."""
        return sorted(self._newest()["tables"])

    def note(self, key: str, default: Any = None) -> Any:
        """Return a small metadata value from the latest release, such as a job's last batch ID."""
        return self._newest()["notes"].get(key, default)

    def parts(self, name: str) -> list[Part]:
        """Return a table's parts, oldest first."""
        return self._parts_in(self._newest(), name)

    def is_intact(self, part: Part) -> bool:
        """Return whether the part's directory exists and still matches its recorded size."""
        return (
            self.folder.exists(part.folder)
            and self.folder.size(part.folder) == part.size
        )

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table. Later releases do not affect the result."""
        return self.read_parts(*self.parts(name))

    def read_or(self, name: str, initial: DataFrame) -> DataFrame:
        """Read a table, or return ``initial`` if it has not been published."""
        return self.read(name) if name in self else initial

    def unseen(self, name: str, df: DataFrame, *keys: str) -> DataFrame:
        """Return rows of ``df`` whose ``keys`` are not in the table, using a null-safe anti join."""
        if name not in self:
            return df
        existing_keys_df = self.read(name).select(F.struct(*keys).alias("_seen"))
        return df.join(existing_keys_df, F.struct(*keys) == F.col("_seen"), "left_anti")

    def read_accounts(self) -> AccountTables:
        """Read all five account tables from the same release."""
        release = self._newest()
        return AccountTables.from_reader(
            lambda name: self.read_parts(*self._parts_in(release, name))
        )

    def read_parts(self, *parts: Part) -> DataFrame:
        """Read and merge the given parts, whether or not they are published."""
        df = self._appended_rows(parts)
        if delta_parts := [part for part in parts if part.key]:
            upserts_df = self._last_changes(delta_parts).filter("NOT _deleted")
            return df.union(upserts_df.select(df.columns))
        return df

    def write(self, name: str, df: DataFrame) -> Part:
        """Write ``df`` as a new part, which is invisible to readers until committed."""
        part_dir = f"{name}/{uuid4().hex}"
        df.write.parquet(self.folder.path(part_dir))
        return Part(
            part_dir, df.schema.toNullable().toDDL(), self.folder.size(part_dir)
        )

    def commit(
        self,
        replace: Mapping[str, Part] | None = None,
        *,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit previously written tables and the metadata in ``notes``."""
        self._release_parts(
            {name: [part] for name, part in (replace or {}).items()}, notes
        )

    def publish(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        *,
        append: Mapping[str, DataFrame] | None = None,
        upsert: Mapping[str, Changes] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Replace, append to and upsert into tables in one atomic commit.

        Appends and upserts write only the given rows. If a table has both, the upsert is applied
        first. A table must exist before its first upsert.
        """
        replace, append, upsert = replace or {}, append or {}, upsert or {}
        inserts = {**replace, **append}

        def write_parts(name: str) -> list[Part]:
            parts = [self._write_changes(name, upsert[name])] if name in upsert else []
            return (
                [*parts, self.write(name, inserts[name])] if name in inserts else parts
            )

        new_parts = map_concurrently(self.spark, {**inserts, **upsert}, write_parts)
        incremental_tables = {*append, *upsert}.intersection(self.names())
        old_parts = {
            name: self.parts(name) if name in incremental_tables else []
            for name in new_parts
        }
        self._release_parts(
            {name: old_parts[name] + new_parts[name] for name in new_parts}, notes
        )
        for name in incremental_tables:
            self._fold_newest_parts(name)

    def create_missing(self, tables: Mapping[str, DataFrame]) -> list[str]:
        """Publish each missing table in a separate commit and return the names of those created."""
        existing = self.names()
        missing = [name for name in tables if name not in existing]
        map_concurrently(
            self.spark, missing, lambda name: self.publish({name: tables[name]})
        )
        return missing

    def _write_changes(self, name: str, changes: Changes) -> Part:
        if name not in self:
            raise TableNotFoundError(
                f"{name} must be published before its first upsert"
            )
        key_expr = f"{changes.key} AS _key"
        delta_df = changes.rows.selectExpr("*", key_expr, "false AS _deleted")
        if changes.deleted is not None:
            tombstones_df = changes.deleted.selectExpr(key_expr, "true AS _deleted")
            delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
        sequenced_df = delta_df.withColumn("_sequence", F.lit(self._number))
        return self.write(name, sequenced_df)._replace(key=changes.key)

    def _appended_rows(self, parts: Sequence[Part]) -> DataFrame:
        """Return the rows from data parts that are not superseded by a later delta part."""
        dfs, later_deltas = [], []
        for key, group in groupby(reversed(parts), lambda part: part.key):
            if key:
                later_deltas += group
                continue
            df = self._scan(list(group)[::-1])
            if later_deltas:
                join_condition = F.expr(later_deltas[0].key) == F.col("_key")
                df = df.join(
                    self._scan(later_deltas).select("_key"), join_condition, "left_anti"
                )
            dfs.append(df)
        return reduce(lambda left, right: left.unionByName(right), reversed(dfs))

    def _last_changes(self, parts: Sequence[Part]) -> DataFrame:
        newest_first = Window.partitionBy("_key").orderBy(F.desc("_sequence"))
        ranked_df = self._scan(parts).withColumn(
            "_rank", F.row_number().over(newest_first)
        )
        return ranked_df.filter("_rank = 1").drop("_rank")

    def _fold_newest_parts(self, name: str) -> None:
        parts = self.parts(name)
        if len(parts) <= MAX_PARTS:
            return
        # Compact a large older part only once the newer parts add up to at least its size.
        num_retained = MAX_PARTS // 2
        while num_retained and parts[num_retained - 1].size <= sum(
            part.size for part in parts[num_retained:]
        ):
            num_retained -= 1
        # The deltas must still apply to the retained parts. The compacted rows already reflect
        # them, so those rows go after the delta part.
        result_parts = parts[:num_retained]
        parts_to_compact = parts[num_retained:]
        delta_parts = [part for part in parts_to_compact if part.key]
        if delta_parts and num_retained:
            compacted_delta = self.write(name, self._last_changes(delta_parts))
            result_parts.append(compacted_delta._replace(key=delta_parts[0].key))
        if delta_parts != parts_to_compact:
            df = (
                self._appended_rows(parts_to_compact)
                if num_retained
                else self.read_parts(*parts_to_compact)
            )
            result_parts.append(self.write(name, df))
        self._release_parts({name: result_parts})

    def _release_parts(
        self,
        tables: Mapping[str, Sequence[Part]],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        table_entries = {
            name: [part._asdict() for part in parts] for name, parts in tables.items()
        }
        with self._lock:
            previous = self._newest()
            release = {
                "tables": {**previous["tables"], **table_entries},
                "notes": {**previous["notes"], **(notes or {})},
            }
            self.folder.create_text(
                _release_file(self._number + 1), json.dumps(release, indent=1)
            )

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        paths = [self.folder.path(part.folder) for part in parts]
        return self.spark.read.schema(parts[0].schema).parquet(*paths)

    def _parts_in(self, release: Mapping[str, Any], name: str) -> list[Part]:
        if name not in release["tables"]:
            raise TableNotFoundError(
                f"no table {name} is published in {self.folder.location}"
            )
        return [Part(**part) for part in release["tables"][name]]

    def _newest(self) -> dict[str, Any]:
        # Release numbers are contiguous, so exponential search finds the latest without listing files.
        with self._lock:
            number, step = self._number, 1
            while step:
                if self.folder.exists(_release_file(number + step)):
                    number, step = number + step, step * 2
                else:
                    step //= 2
            if number != self._number:
                self._release = json.loads(self.folder.read_text(_release_file(number)))
                self._number = number
            return self._release


def _release_file(number: int) -> str:
    return f"_releases/{number:010d}.json"
