"""Bitmap-based membership tests of a large table against a large set of ids.

Many cleaning steps only check whether a row's id is in a set. A plain join shuffles the whole table
once the set is too large to broadcast. Generated ids are dense, so the set can be stored as a
bitmap with one word per 64 consecutive ids, which keeps tens of millions of ids under Spark's
default broadcast threshold. The table is then filtered without a shuffle. A set that is still too
large, or too sparse to compress, falls back to a ``salted_join``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyroster.operators.skew import salted_join
from tidyroster.sources.scratch import materialize
from tidyroster.sources.sizes import fits_broadcast

MEMBER_COLUMN = "is_member"
WORD_INDEX_COLUMN = "_word"


def with_word_index(df: DataFrame, column: str) -> DataFrame:
    """Add the bitmap join key, ``WORD_INDEX_COLUMN``, so later steps can reuse its partitioning."""
    return df.withColumn(WORD_INDEX_COLUMN, F.shiftright(column, 6))


def _bit_mask(column: str) -> Column:
    return F.expr(f"shiftleft(1L, int({column} & 63))")


class IdSet:
    """A bitmap of the ``id`` values in ``members``, eagerly materialized to shared storage.

    Each entry in ``subsets`` is a predicate on ``members`` that is looked up along with membership.
    """

    def __init__(self, members: DataFrame, **subsets: Column) -> None:
        conditions = {MEMBER_COLUMN: F.lit(True), **subsets}
        bitmaps = (
            F.bit_or(F.when(cond, _bit_mask("id"))).alias(name)
            for name, cond in conditions.items()
        )
        # Spark cannot estimate the bitmap's size, so materialize it to get accurate statistics.
        self._words = materialize(
            with_word_index(members, "id").groupBy(WORD_INDEX_COLUMN).agg(*bitmaps)
        )
        self._names = list(conditions)

    def mark(
        self, df: DataFrame, column: str, *, sample_from: DataFrame | None = None
    ) -> DataFrame:
        """Add non-null ``is_member`` and per-subset flags for the id in ``column``.

        Rows with a hot key are salted by their own ``id``.
        """
        return self._look_up(
            df, column, "left", df if sample_from is None else sample_from
        )

    def _look_up(
        self, df: DataFrame, column: str, how: str, sample_from: DataFrame
    ) -> DataFrame:
        sample_source = with_word_index(sample_from, column)
        joined = salted_join(
            with_word_index(df, column),
            self._words,
            [WORD_INDEX_COLUMN],
            how,
            sample_from=sample_source,
        )
        flags = (
            F.coalesce(
                F.col(name).bitwiseAND(_bit_mask(column)) != 0, F.lit(False)
            ).alias(name)
            for name in self._names
        )
        return joined.select(*df.columns, *flags)

    def keep(self, df: DataFrame, column: str = "id") -> DataFrame:
        """Return the rows whose ``column`` is in the set."""
        return (
            self._look_up(df, column, "inner", df)
            .filter(MEMBER_COLUMN)
            .drop(*self._names)
        )

    def exclude(self, df: DataFrame, column: str = "id") -> DataFrame:
        """Return the rows whose ``column`` is null or not in the set."""
        return self.mark(df, column).filter(f"NOT {MEMBER_COLUMN}").drop(*self._names)

    def has_any(self, subset: str = MEMBER_COLUMN) -> Column:
        """Return a subquery that checks whether the set, or the given subset, is non-empty."""
        return self._words.filter(F.isnotnull(subset)).exists()

    def size(self, alias: str) -> DataFrame:
        """Return the number of ids as a single-row DataFrame."""
        return self._words.agg(
            F.coalesce(F.sum(F.bit_count(MEMBER_COLUMN)), F.lit(0)).alias(alias)
        )


def semi_join(df: DataFrame, members: DataFrame, column: str = "id") -> DataFrame:
    """Keep rows whose ``column`` is an id in ``members``; use a bitmap if too big to broadcast."""
    ids = members.selectExpr(f"id AS {column}")
    if fits_broadcast(ids):
        return df.join(ids, column, "left_semi").select(df.columns)
    return IdSet(members).keep(df, column)


def anti_join(df: DataFrame, members: DataFrame, column: str = "id") -> DataFrame:
    """Keep rows whose ``column`` is null or not an id in ``members``."""
    ids = members.selectExpr(f"id AS {column}")
    if fits_broadcast(ids):
        return df.join(ids, column, "left_anti").select(df.columns)
    return IdSet(members).exclude(df, column)
