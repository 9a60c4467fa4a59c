"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    create_documents_df,
    get_executed_plan,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, read_rows, create_file_backed_df
from tidyroster.llm import simhash
from tidyroster.llm.queries import simhash_groups

ALL_BITS = 2**64 - 1


def compute_simhash(text):
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def close(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


def brute_force_groups(rows):
    doc_fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    groups = connected_components(fingerprints, close(fingerprints, 3))
    for doc_id, fp in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in groups[fp] and other_id is not None
        ]
        yield doc_id, fp, min(member_ids, default=None)


def generate_fingerprints(seed):
    """Generate fingerprint chains (1-5 bit flips per step), a dense cluster and isolated values."""
    rng, fingerprints = random.Random(seed), set()
    for _ in range(40):
        fp = rng.getrandbits(64)
        for _ in range(8):
            fp ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(fp)
    fingerprints |= {fp ^ rng.getrandbits(14) << 20 for _ in range(200)}
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


def test_pivot_pruning_keeps_all_close_pairs():
    fingerprints = generate_fingerprints(0)
    batches = simhash.find_close_pairs(
        np.zeros(len(fingerprints), np.int64), fingerprints, 3
    )
    pairs = [
        sorted(pair)
        for left, right in batches
        for pair in zip(fingerprints[left], fingerprints[right])
    ]
    assert to_multiset(pairs) == to_multiset(
        map(sorted, close(fingerprints.tolist(), 3))
    )


@pytest.mark.parametrize(
    ("distance", "bands", "tile_rows"), [(3, 4, 512), (3, 7, 16), (5, 6, 3)]
)
def test_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, bands, tile_rows
):
    monkeypatch.setattr(simhash, "band_count", lambda *_: bands)
    fingerprints = generate_fingerprints(bands).tolist()
    fingerprints_df = create_file_backed_df(
        spark, "fingerprint bigint", zip(fingerprints)
    )
    edges = simhash.build_fingerprint_edges(
        fingerprints_df, distance, tile_rows=tile_rows
    ).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, close(fingerprints, distance)
    )


def test_splits_dense_cluster_without_losing_close_pairs(spark):
    rng = random.Random(0)
    varying_bits = sum(1 << bit for bit in rng.sample(range(64), 14))
    fingerprints = np.unique(
        np.array([rng.getrandbits(64) & varying_bits for _ in range(1500)], np.uint64)
    )
    fingerprints = fingerprints.view(np.int64).tolist()
    assignments_df = simhash.assign_candidate_cells(
        create_file_backed_df(spark, "fingerprint bigint", zip(fingerprints)), 3, 100
    )
    cells = defaultdict(set)
    for cell, fp, size in assignments_df.collect():
        assert size <= 100
        cells[fp].add(cell)
    assert all(cells[a] & cells[b] for a, b in close(fingerprints, 3))


def test_band_count_increases_with_corpus_size():
    counts = [simhash.band_count(10**power, 3) for power in range(12)]
    assert counts == sorted(counts) and counts[0] == 4 and 6 < counts[-1] <= 10


def test_handles_edge_case_rows_and_heavy_duplication(either_spark):
    base_text = generate_text("base", 400)
    rows = [
        *make_edge_case_rows(),
        (1, "One"),
        (2, "one\n"),
        (3, "two words"),
        (None, base_text),
    ]
    rows += [(100 + i, f"{base_text} {i % 25}") for i in range(60)]
    actual = simhash.near_duplicate_groups(
        create_documents_df(either_spark, rows)
    ).collect()
    assert to_multiset(
        (row[0], row[1] & ALL_BITS, row[2]) for row in actual
    ) == to_multiset(brute_force_groups(rows))


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    a, b, c, d = (generate_text(seed, 80) for seed in "abcd")
    rows = [
        (5, a),
        (3, a.replace("a", "A")),
        (None, a),
        (7, b),
        (7, b),
        (7, c),
        (None, d),
    ]
    rows.append((9, None))
    deduplicated_df = simhash.drop_near_duplicates(
        create_documents_df(spark, [*rows, (10, "")])
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        add_conflicting_columns([rows[1], *rows[4:]])
    )


def test_text_column_is_shuffled_once(spread_spark):
    documents_df = create_file_backed_df(
        spread_spark, "doc_id bigint, text string", [(1, "a"), (2, "b")]
    )
    plan = get_executed_plan(simhash.drop_near_duplicates(documents_df)).splitlines()
    assert (
        sum(
            "Exchange" in line and "text#" in next_line
            for line, next_line in pairwise(plan)
        )
        == 1
    )


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_export):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_export, "documents")
    ]
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in brute_force_groups(rows)
    ]
    assert to_multiset(simhash_groups(spark, sample_export)) == to_multiset(expected)
