"""Tests for benchmark decontamination, checked against brute-force greedy string tiling."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset, create_df, read_rows
from tidyroster.llm.leaks import drop_leaks, find_leaks
from tidyroster.llm.queries import benchmark_leaks
from tidyroster.llm.tiling import greedy_tiles


def create_benchmark_df(spark, items):
    return create_df(spark, "item_id bigint, text string", items)


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_tiles(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(pattern_pos, text_pos):
        pairs = [*zip(pattern[pattern_pos:], text[text_pos:]), (None, None)]
        return next(n for n, (a, b) in enumerate(pairs) if a is None or a != b)

    while pattern and text:
        matches = (
            (p, t, match_length(p, t))
            for p in range(len(pattern))
            for t in range(len(text))
        )
        pattern_pos, text_pos, size = max(matches, key=lambda match: match[2])
        if size < min_match:
            break
        pattern[pattern_pos : pattern_pos + size] = text[text_pos : text_pos + size] = [
            None
        ] * size
        tiles.append((pattern_pos, text_pos, size))
    return sorted(tiles)


@pytest.mark.parametrize("min_match", [1, 3, 20])
def test_running_karp_rabin_tiling_matches_brute_force(min_match):
    rng = random.Random(min_match)
    for _ in range(25):
        pattern = rng.choices([-5, 1, 1, 1, 2**62], k=rng.randrange(70))
        spans = [sorted(rng.choices(range(70), k=2)) for _ in range(3)]
        text = [token for start, stop in spans for token in pattern[start:stop]]
        actual = greedy_tiles(pattern, text, min_match)
        assert sorted(actual) == brute_force_tiles(pattern, text, min_match)


def test_detects_reordered_and_reformatted_items(spark):
    a, b, c, d = (generate_text(seed, 6) for seed in "abcd")
    rows = [
        (1, f"{d} {generate_text(1, 30)} {b}. {generate_text(2, 9)} {a}\n{c}"),
        (2, f"“{a.upper()}”—{b.replace(' ', '!! ')}"),
        (3, f"{a} {generate_text(3, 20)} {a} {a}"),
        (4, " ".join(reversed(f"{a} {b} {c} {d}".split()))),
    ]
    actual_df = find_leaks(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, [(7, f"{a}, {b}, {c}, {d}?")]),
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        (1, True, 1, 7, 1.0, [(0, 51, 6), (6, 36, 6), (12, 57, 6), (18, 0, 6)]),
        (2, True, 1, 7, 0.5, [(0, 0, 12)]),
        (3, False, 0, None, 0.0, None),
        (4, False, 0, None, 0.0, None),
    ]


def test_frequent_phrases_cause_no_false_negatives(either_spark):
    rng = random.Random(0)
    phrases = [generate_text(seed, rng.randint(2, 6)) for seed in range(14)]

    def sample_text(num_phrases):
        return " ".join(rng.choices(phrases, weights=range(14, 0, -1), k=num_phrases))

    items = list(enumerate(dict.fromkeys(sample_text(4) for _ in range(12))))
    rows = [(doc_id, sample_text(6)) for doc_id in range(60)]
    expected = []
    for doc_id, text in rows:
        tilings = [
            (brute_force_tiles(tokenize(item), tokenize(text), 3), item)
            for _, item in items
        ]
        coverages = [
            sum(tile[2] for tile in tiles) / len(tokenize(item))
            for tiles, item in tilings
        ]
        leaked = [coverage for coverage in coverages if coverage >= 0.7]
        best_item_id = coverages.index(max(leaked)) if leaked else None
        expected.append(
            (doc_id, bool(leaked), len(leaked), best_item_id, max(leaked, default=0.0))
        )

    actual_df = find_leaks(
        create_documents_df(either_spark, rows),
        create_benchmark_df(either_spark, items),
        3,
        0.7,
    )
    assert to_multiset(actual_df.drop("tiles")) == to_multiset(expected)
    assert 5 < sum(row[1] for row in expected) < 55


def test_handles_edge_case_documents_and_benchmark_items(spark):
    long_text_suffix = " ".join(generate_text("long", 60_000).split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "no break wide"),
        (None, long_text_suffix),
        (8, "la " * 30),
    ]
    items += [
        (5, generate_text("one", 20)),
        (4, generate_text("one", 20)),
        (6, generate_text("unnamed", 20)),
    ]
    rows = [*make_edge_case_rows(), (1, "la " * 50_000)]
    contaminated = {
        generate_text("long", 60_000),
        generate_text("one", 60),
        generate_text("unnamed", 60),
        rows[-1][1],
    }
    actual_df = drop_leaks(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert to_multiset(actual_df) == to_multiset(
        add_conflicting_columns(row for row in rows if row[1] not in contaminated)
    )


def test_handles_empty_tables(spark):
    rows = [(1, generate_text(1, 10))]
    assert (
        find_leaks(
            create_documents_df(spark, []), create_benchmark_df(spark, rows)
        ).count()
        == 0
    )
    assert (
        drop_leaks(
            create_documents_df(spark, rows), create_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_query_flags_documents_containing_benchmark_items(spark, sample_export):
    def normalize_text(row):
        return f" {' '.join(tokenize(row['text']))} "

    items = list(map(normalize_text, read_rows(sample_export, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_rows(sample_export, "documents")
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    actual = benchmark_leaks(spark, sample_export).collect()
    assert len(actual) == len(texts)
    assert {row.doc_id for row in actual if row.contaminated} == expected_ids != set()
