"""Detect benchmark contamination in documents, including items whose passages were reordered.

A *seed* is an n-gram of ``min_match`` tokens. Every tile consists of seeds shared by the document
and the item, so the corpus is scanned once and reduced to *excerpts*: the tokens covered by seeds
that may occur in the benchmark. Excerpts are joined to items on seeds, and each candidate pair is
scored with greedy string tiling.

A phrase common to many items and documents would cause a join explosion. An item's most frequent
seeds are therefore excluded from the join, provided that together they cannot reach the coverage
threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyroster.llm.arrays import (
    to_binary_array,
    get_byte_buffer,
    to_list_array,
    concat_ranges,
    split_batches_by_bytes,
)
from tidyroster.llm.documents import document_key, unique_column_name
from tidyroster.llm.key_filter import KeyFilter, build_key_filter
from tidyroster.llm.tiling import greedy_tiles
from tidyroster.llm.words import Words, ngram_hashes
from tidyroster.operators.skew import many_to_many_join, salted_join
from tidyroster.sources.scratch import materialize

# Placeholder for a run of tokens omitted from an excerpt.
_GAP_TOKEN = 0

_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"
_ASCII_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
_TILE_FIELDS = ("item_start", "doc_start", "length")


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, coverage, tiles)`` for every input row.

    Tokens are lowercased runs of letters and digits. An item of ``benchmark (item_id, text)`` has
    leaked into a document if tiles of at least ``min_match`` tokens cover at least ``min_coverage``
    of the item's tokens. ``n_items`` counts these items. The last three columns describe the item
    with the highest coverage, with ties broken by smallest id. A clean document has coverage 0 and
    null ``item_id`` and ``tiles``.

    On either side, texts that are null, empty or shorter than ``min_match`` tokens never match.
    Items are deduplicated by text, keeping the smallest id. Duplicate rows and rows with a null id
    are processed normally, other columns are ignored, and an empty benchmark flags no documents.
    """
    leaks = _match_benchmark_items(documents, benchmark, min_match, min_coverage)
    ranked_match = F.struct(-F.col("coverage"), "item_id", "coverage", "tiles")
    top_matches = leaks.groupBy("key").agg(
        F.count("*").alias("n_items"), F.min(ranked_match).alias("worst")
    )
    return (
        documents.select(document_key())
        .join(top_matches, "key", "left")
        .select(
            "key.doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "worst.item_id",
            F.coalesce("worst.coverage", F.lit(0.0)).alias("coverage"),
            "worst.tiles",
        )
    )


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, leaving the rest unchanged."""
    leaks = _match_benchmark_items(documents, benchmark, min_match, min_coverage)
    key_column = unique_column_name(documents, "key")
    contaminated_keys = materialize(
        leaks.select(F.col("key").alias(key_column)).distinct()
    )
    return documents.join(
        contaminated_keys, document_key() == F.col(key_column), "left_anti"
    )


def _match_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return ``(key, item_id, coverage, tiles)`` for document-item pairs with enough coverage."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be at least 1, and min_coverage above 0 and at most 1"
        )
    items = materialize(
        benchmark.groupBy("text")
        .agg(
            F.min("item_id").cast("bigint").alias("item_id"),
            F.xxhash64("text").alias("item"),
        )
        .mapInArrow(
            partial(_tokenize_items, min_match=min_match),
            "item bigint, item_id bigint, pattern array<bigint>, seeds array<bigint>",
        )
    )
    seed_filter = build_key_filter(items.select(F.explode("seeds")))
    texts = documents.select(document_key(), "text")
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    excerpts = materialize(
        texts.mapInArrow(
            partial(_extract_excerpts, known=seed_filter, min_match=min_match),
            f"{key_ddl}, tokens array<bigint>, places array<bigint>, seeds array<bigint>",
        )
    )

    doc_seeds = excerpts.select(
        "key", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    item_seeds = materialize(
        _select_candidate_seeds(items, doc_seeds, min_match, min_coverage)
    )
    pairs = materialize(
        many_to_many_join(doc_seeds, item_seeds, ["seed"])
        .select("key", "item")
        .distinct()
    )
    pairs_with_tokens = salted_join(
        pairs, items.drop("seeds"), ["item"], "inner", row_key=["key"]
    )
    pairs_with_tokens = salted_join(
        pairs_with_tokens,
        excerpts.drop("seeds"),
        ["key"],
        "inner",
        row_key=["item"],
        sample_from=pairs,
    )
    tile_ddl = ", ".join(f"{name}: bigint" for name in _TILE_FIELDS)
    return pairs_with_tokens.mapInArrow(
        partial(_tile_pairs, min_match=min_match),
        f"{key_ddl}, item_id bigint, coverage double, tiles array<struct<{tile_ddl}>>",
    ).filter(F.col("coverage") >= min_coverage)


def _select_candidate_seeds(
    items: DataFrame, doc_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Select the ``(seed, item)`` rows to join on, using prefix filtering.

    Any document that reaches ``min_coverage`` for an item contains one of its selected seeds.
    """
    min_tokens = F.greatest(F.lit(1), F.floor(F.size("pattern") * min_coverage)).cast(
        "int"
    )
    seeds = items.select(
        "item", min_tokens.alias("needed"), F.posexplode("seeds").alias("at", "seed")
    )
    seeds = salted_join(
        seeds, doc_seeds.groupBy("seed").count(), ["seed"], "inner", row_key=["item"]
    )

    # Seeds with a document frequency above the cutoff together cover fewer than min_tokens tokens.
    token_position = F.explode(F.sequence("at", F.col("at") + min_match - 1)).alias(
        "token"
    )
    frequencies_desc = F.sort_array(F.collect_list("count"), asc=False)
    cutoffs = (
        seeds.select("item", "needed", "count", token_position)
        .groupBy("item", "needed", "token")
        .agg(F.max("count").alias("count"))
        .groupBy("item", "needed")
        .agg(F.try_element_at(frequencies_desc, F.col("needed")).alias("cutoff"))
    )
    return (
        seeds.join(cutoffs, "item")
        .filter("count <= cutoff")
        .select("seed", "item")
        .distinct()
    )


def _tokenize(texts: pa.Array) -> Words:
    lowercased = pc.utf8_lower(
        pc.replace_substring_regex(texts.fill_null(""), _NON_ASCII_SEPARATOR, " ")
    )
    data, offsets = get_byte_buffer(lowercased)
    normalized = np.frombuffer(
        data.tobytes().translate(_ASCII_SEPARATORS_TO_SPACES), np.uint8
    )
    return Words(to_binary_array(normalized, offsets))


def _tokenize_items(
    batches: Iterable[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        words = _tokenize(batch["text"])
        hashes = words.hashes()
        seed_rows, seed_starts = words.windows(min_match)
        seeds = ngram_hashes(hashes, min_match)[seed_starts]
        yield pa.record_batch(
            {
                "item": batch["item"],
                "item_id": batch["item_id"],
                "pattern": to_list_array(words.counts, hashes.view(np.int64)),
                "seeds": to_list_array(
                    np.bincount(seed_rows, minlength=len(batch)), seeds.view(np.int64)
                ),
            }
        )


def _extract_excerpts(
    batches: Iterable[pa.RecordBatch], known: KeyFilter, min_match: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        words = _tokenize(batch["text"])
        hashes = words.hashes()
        seed_rows, seed_starts = words.windows(min_match)
        seeds = ngram_hashes(hashes, min_match)[seed_starts]
        hit_mask = known.may_contain(seeds)
        rows, seed_counts = np.unique(seed_rows[hit_mask], return_counts=True)
        covered = np.unique(
            concat_ranges(seed_starts[hit_mask], np.full(hit_mask.sum(), min_match))
        )
        sizes = np.diff(
            np.searchsorted(covered, words.first[rows]), append=len(covered)
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "tokens": to_list_array(sizes, hashes[covered].view(np.int64)),
                "places": to_list_array(
                    sizes, covered - np.repeat(words.first[rows], sizes)
                ),
                "seeds": to_list_array(seed_counts, seeds[hit_mask].view(np.int64)),
            }
        )


def _tile_pairs(
    batches: Iterable[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    tile_type = pa.struct([(name, pa.int64()) for name in _TILE_FIELDS])
    for batch in batches:
        coverages, tilings = [], []
        for pair in zip(batch["pattern"], batch["tokens"], batch["places"]):
            pattern, tokens, positions = (column.values.to_numpy() for column in pair)
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            text, positions = np.insert(tokens, gaps, _GAP_TOKEN), np.insert(
                positions, gaps, -1
            )
            tiles = greedy_tiles(pattern.tolist(), text.tolist(), min_match)
            coverages.append(sum(tile.length for tile in tiles) / len(pattern))
            tilings.append(
                [
                    (item_start, positions[text_start], length)
                    for item_start, text_start, length in sorted(tiles)
                ]
            )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "item_id": batch["item_id"],
                "coverage": pa.array(coverages, pa.float64()),
                "tiles": pa.array(tilings, pa.list_(tile_type)),
            }
        )
