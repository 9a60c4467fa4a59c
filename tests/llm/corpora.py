"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "findings",
    "fingerprint",
    "count",
    "shard",
    "start",
    "score",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnopé"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, a duplicate and an id with two texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "x" * 200_000),
        (9005, generate_text("long", 60_000)),
        (9006, generate_text("repeated", 70)),
        (9006, generate_text("repeated", 70)),
        (9007, generate_text("one", 60)),
        (9007, generate_text("other", 60)),
        (-(2**63), "🙂 no break wide \x00 ÉCOLE İ"),
        (None, generate_text("unnamed", 60)),
        (None, None),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with ``CONFLICTING_COLUMNS`` appended."""
    df = create_df(spark, "doc_id bigint, text string", rows).repartition(partitions)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def add_conflicting_columns(rows: Iterable[tuple]) -> list[tuple]:
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def run_corpus_sql(folder: str, table: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
