"""Tests for substring deduplication and its FM-index against brute-force implementations."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    run_corpus_sql,
    create_documents_df,
    get_executed_plan,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import to_multiset, create_session
from tidyroster.llm.fm_index import SEPARATOR, FMIndex, WaveletTree
from tidyroster.llm.queries import SUBSTRING_DEDUP_SQL, substring_dedup
from tidyroster.llm.substrings import remove_repeated_passages


def brute_force_dedup(rows, width):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in get_ngrams(text):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        duplicate_positions = {
            position
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id
            for position in range(start, start + width)
        }
        remaining_words = [
            word
            for position, word in enumerate(split_words(text))
            if position not in duplicate_positions
        ]
        yield doc_id, remaining_words, len(split_words(text)), len(
            duplicate_positions
        ), sorted(duplicate_positions)


def assert_matches_brute_force(spark, rows, width, **options):
    def expand_intervals(intervals):
        return [
            position for start, stop in intervals for position in range(start, stop)
        ]

    result = remove_repeated_passages(
        create_documents_df(spark, rows), width, **options
    ).collect()
    actual = [
        (row[0], split_words(row.text), *row[2:4], expand_intervals(row.removed))
        for row in result
    ]
    assert to_multiset(actual) == to_multiset(brute_force_dedup(rows, width))
    return result


def test_wavelet_tree_answers_rank_queries_in_near_entropy_space():
    rng = np.random.default_rng(0)
    symbols = np.unique(rng.zipf(1.6, 20_000), return_inverse=True)[1]
    tree = WaveletTree(symbols)
    query_symbols = rng.choice(symbols, 300)
    positions = rng.integers(0, len(symbols) + 1, 300)
    expected = [
        (symbols[:position] == symbol).sum()
        for symbol, position in zip(query_symbols, positions)
    ]
    assert tree.rank(query_symbols, positions).tolist() == expected

    probabilities = np.bincount(symbols) / len(symbols)
    assert (
        tree.bits.size / len(symbols)
        < 1 - (probabilities * np.log2(probabilities)).sum()
    )


@pytest.mark.parametrize("depth", [1, 2, 5, 8, 50, 130])
def test_matching_statistics_equal_brute_force(depth):
    rng = random.Random(depth)
    passages = [
        bytes(rng.choices([1, 1, 1, 2, 3], k=rng.randint(1, 300))) for _ in range(8)
    ]
    text = np.frombuffer(
        b"".join(passage + bytes([SEPARATOR]) for passage in passages), np.uint8
    )
    doc_ids = np.repeat(np.arange(8), [len(passage) + 1 for passage in passages])
    query = (
        passages[1]
        + passages[6]
        + bytes([SEPARATOR])
        + passages[3][5:]
        + bytes([3, 3, 2, 1])
    )

    def get_longest_match_length(start):
        window = query[start : start + depth].split(bytes([SEPARATOR]))[0]
        lengths = range(len(window) + 1)
        return max(
            n for n in lengths if any(window[:n] in passage for passage in passages[:5])
        )

    index = FMIndex(text.astype(np.int32), doc_ids, depth)
    actual = index.matching_statistics(np.array(list(query)), np.full(len(query), 5))
    assert actual.tolist() == list(map(get_longest_match_length, range(len(query))))


def test_removes_only_passages_meeting_minimum_length(spark):
    passage = generate_text("shared", 50)
    rows = [
        (1, f"first {passage} and again {passage}"),
        (2, f"Keep\nthis. {passage.replace(' ', '  ')}\tAnd\nthis."),
        (3, passage.rpartition(" ")[0] + " other"),
        (4, passage.upper()),
    ]
    result = {
        row.doc_id: row.text for row in assert_matches_brute_force(spark, rows, 50)
    }
    assert result == {**dict(rows), 2: "Keep\nthis. And\nthis."}


def test_handles_edge_case_rows(spark):
    duplicate_rows = [
        (9900 + i, text) for i, (_, text) in enumerate(make_edge_case_rows())
    ]
    assert_matches_brute_force(
        spark,
        [*make_edge_case_rows(), *duplicate_rows, (None, generate_text("one", 60))],
        50,
    )


@pytest.mark.parametrize(("width", "crowd"), [(1, 4), (6, 2), (12, 16), (12, 10_000)])
def test_result_is_independent_of_partitioning(spark, width, crowd):
    rng = random.Random(width)
    passages = [generate_text(i, rng.randint(3, 30), "ab") for i in range(12)] + [
        "la " * 40
    ]
    rows = [
        (
            doc_id,
            " ".join(
                [
                    *rng.choices(passages, k=3),
                    generate_text(doc_id, 4),
                    *rng.choices(passages, k=2),
                ]
            ),
        )
        for doc_id in rng.sample(range(10_000), 150)
    ]
    rows += [(20_000 + i, rows[0][1]) for i in range(75)]
    assert_matches_brute_force(spark, rows, width, shard_words=3_000, crowd=crowd)


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 50)


def test_query_matches_reference_sql_and_shuffles_text_once(spark, sample_export):
    no_broadcast_spark = create_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    result_df = substring_dedup(no_broadcast_spark, sample_export)
    assert get_executed_plan(result_df).count("documents.parquet") == 1
    columns, rows = run_corpus_sql(sample_export, "documents", SUBSTRING_DEDUP_SQL)
    assert (result_df.columns, to_multiset(result_df.collect())) == (
        columns,
        to_multiset(rows),
    )


def test_query_handles_null_text_and_irregular_whitespace(spark, tmp_path):
    texts = [text for _, text in make_edge_case_rows()] + [
        "  a \x0b\x0cb\rc\x1fd\x85e "
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    _, rows = run_corpus_sql(str(tmp_path), "documents", SUBSTRING_DEDUP_SQL)
    assert to_multiset(substring_dedup(spark, str(tmp_path))) == to_multiset(rows)
