"""Tests for token IDs, packing limits and padding overhead. All chat turns are synthetic."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from tests.support import to_multiset, create_df, read_rows
from tidyroster.llm import tokens
from tidyroster.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_bins,
    pack_conversations,
    pack_documents,
)
from tidyroster.llm.queries import TOKENIZER_FILE, packed_sequences
from tidyroster.llm.tokens import TokenEncoder, read_tokenizer

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def group_by_sequence(segments):
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    return list(sequences.values())


def assert_within_limits(segments, limits):
    for sequence in group_by_sequence(segments):
        assert sum(segment.length for segment in sequence) <= limits.tokens
        assert len(sequence) <= limits.segments
        assert sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens


def flatten_packed_tokens(segments):
    """Return packed tokens as a multiset of ``(example ID, position, token ID, loss mask)``."""
    return Counter(
        (segment[0], segment.start + position, token, bool(segment.loss_mask[position]))
        for segment in segments
        for position, token in enumerate(
            np.frombuffer(segment.token_ids, "<u4").tolist()
        )
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 300)
    fragments = [
        *"    \n\t\r'st1.<é😀中\x00\x1c\x85\xa0 　",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    tokenizer_json = read_tokenizer(name)
    encoder = TokenEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.cuts_at_spaces == (name == TOKENIZER_FILE)
    for batch_size in [0, 1, *[200] * 20]:
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12)))
            for _ in range(batch_size)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
        ] == expected


def test_dot_product_heuristic_pairs_complementary_examples():
    answers = [(5, 1, 5)] * 20
    prompts = [(5, 1, 1)] * 20
    bins = pack_bins(
        prompts + answers, SequenceLimits(tokens=10, segments=4, loss_tokens=6)
    )
    assert [sorted(index < 20 for index in indices) for indices in bins] == [
        [False, True]
    ] * 20


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, definition, ids_of):
    rows = [*make_edge_case_rows(), *((doc_id, "") for doc_id in range(30))]
    limits = SequenceLimits(tokens=512, segments=4, loss_tokens=512)
    documents_df = create_documents_df(spark, rows)
    segments = pack_documents(
        documents_df, definition, 0, limits, pool_tokens=9_000
    ).collect()
    assert_within_limits(segments, limits)
    assert flatten_packed_tokens(segments) == Counter(
        (doc_id, position, token, True)
        for doc_id, text in rows
        for position, token in enumerate(ids_of(text))
    )


def test_masks_non_assistant_tokens_and_respects_all_limits(spark, definition, ids_of):
    rows = [
        (
            conv_id,
            turn,
            ["user", "assistant"][turn % 2],
            generate_text((conv_id, turn), conv_id % 23),
        )
        for conv_id in range(60)
        for turn in range(1 + conv_id % 5)
    ]
    rows += [
        (70, None, None, "no role"),
        (70, 0, "assistant", None),
        (None, 0, "user", "alone"),
    ]
    expected, offsets = Counter(), Counter()
    for conv_id, _, role, text in rows:
        for token in ids_of(text):
            expected[conv_id, offsets[conv_id], token, role == "assistant"] += 1
            offsets[conv_id] += 1

    limits = SequenceLimits(tokens=256, segments=5, loss_tokens=100)
    turns_df = create_df(spark, TURNS_SCHEMA, [*reversed(rows), rows[3]])
    segments = pack_conversations(turns_df, definition, 0, limits).collect()
    assert_within_limits(segments, limits)
    assert flatten_packed_tokens(segments) == expected


def test_assembles_segments_into_padded_sequences(spark, definition, ids_of):
    rows = [(1, 0, "user", "a b"), (1, 1, "assistant", "c"), (2, 0, "user", "d")]
    turns_df = create_df(spark, TURNS_SCHEMA, rows)
    [sequence] = assemble_sequences(
        pack_conversations(turns_df, definition, 0), 9, pad_id=70_000
    ).collect()
    assert sequence.segment_lengths == [5, 2]
    expected_ids = [*ids_of("a b"), *ids_of("c"), *ids_of("d"), 70_000, 70_000]
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == expected_ids
    assert list(sequence.loss_mask) == [0, 0, 0, 1, 1, 0, 0, 0, 0]


def test_conversation_packing_is_independent_of_input_order(spark, definition):
    # Stay under 128 groups: above that, Spark happens to sort them, hiding any order dependence.
    rows = [
        (conv_id or None, turn, "user", "hi")
        for conv_id in range(40)
        for turn in range(3)
    ]

    def pack_rows(rows):
        turns_df = create_df(spark, TURNS_SCHEMA, rows).coalesce(1)
        return to_multiset(
            pack_conversations(
                turns_df, definition, 0, SequenceLimits(tokens=16), example_turns=2
            )
        )

    assert pack_rows(rows) == pack_rows(rows[::-1])


def test_recomputation_does_not_drop_or_duplicate_segments(spark, definition, ids_of):
    def permute_rows(batches):
        return (
            batch.take(np.random.default_rng().permutation(len(batch)))
            for batch in batches
        )

    rows = [(doc_id, generate_text(doc_id, 2)) for doc_id in range(200)]
    documents_df = create_df(spark, "doc_id bigint, text string", rows).coalesce(1)
    permuted_df = documents_df.mapInArrow(permute_rows, documents_df.schema)
    sequences_df = assemble_sequences(
        pack_documents(permuted_df, definition, 0, SequenceLimits(tokens=32)), 0, 0
    )
    even, odd = (
        sequences_df.filter(f"sequence_id % 2 = {parity}").collect()
        for parity in (0, 1)
    )
    packed_ids = np.frombuffer(b"".join(row.token_ids for row in even + odd), "<u4")
    assert Counter(packed_ids.tolist()) == Counter(
        token for _, text in rows for token in ids_of(text)
    )


def test_splits_long_conversation_into_multiple_examples(spark, definition):
    turns_df = create_df(
        spark, TURNS_SCHEMA, [(1, turn, "user", "hi") for turn in range(100)]
    )
    segments = pack_conversations(turns_df, definition, 0, example_turns=10).collect()
    assert [segment.example_tokens for segment in segments] == [20] * 10


def test_handles_empty_input(spark, definition):
    assert pack_documents(create_documents_df(spark, []), definition, 0).count() == 0
    assert (
        pack_conversations(create_df(spark, TURNS_SCHEMA, []), definition, 0).count()
        == 0
    )


def test_query_packs_corpus_with_low_padding_overhead(spark, sample_export, ids_of):
    ids_by_doc = {
        row["doc_id"]: ids_of(row["text"])
        for row in read_rows(sample_export, "documents")
    }
    segments = packed_sequences(spark, sample_export).collect()
    offsets = Counter()
    for segment in sorted(segments, key=lambda segment: segment.start):
        token_ids = ids_by_doc[segment.doc_id]
        expected_ids = np.array(
            token_ids[segment.start : segment.start + segment.length], "<u4"
        )
        assert segment[1:5] == (
            offsets[segment.doc_id],
            len(expected_ids),
            zlib.crc32(expected_ids),
            len(token_ids),
        )
        offsets[segment.doc_id] += segment.length
    assert offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert 0.98 < offsets.total() / (1024 * len(group_by_sequence(segments))) <= 1
