"""Exact substring deduplication: remove long passages that occur in an earlier document.

A *window* is ``min_words`` consecutive words of one document. Querying every shard's FM-index with
every document would be quadratic in the corpus size, so the data is sharded by content:

1. Each window has an *anchor*, the minimum hash of its shorter word n-grams (a minimizer). Equal
   windows have equal anchors, and a run of adjacent windows shares one.
2. Anchors that occur in only one document are dropped. The rest are routed to the shard of the
   first document containing them, so the runs of a copied passage are co-located and can be merged.
3. Each shard indexes its *sources*, the passages that a later document may duplicate, and queries
   the index with its *probes*. Matching statistics that reach ``min_words`` identify duplicates.

Hashes are only used for routing; the index compares the actual words.

Boilerplate and heavily duplicated text would cause shard skew. Windows with such a *hot* anchor use
their full-window hash as the anchor instead. Their first occurrence is then the only source, and is
replicated to as many shards as the probes need.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyroster.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
    group_sorted_batches,
    split_batches_by_bytes,
)
from tidyroster.llm.documents import document_key
from tidyroster.llm.fm_index import SEPARATOR, FMIndex
from tidyroster.llm.key_filter import KeyFilter, build_key_filter
from tidyroster.llm.words import Words, ngram_hashes, sliding_reduce
from tidyroster.operators.skew import salted_join
from tidyroster.session import shuffle_partitions
from tidyroster.sources.scratch import materialize

# Expected number of occurrences in the sample of an anchor right at the hot-anchor threshold.
_SAMPLED_DOCS_PER_HOT_ANCHOR = 8

# Size in bytes of the probe batches used to query an index.
_PROBE_BYTES = 4 << 20

_INTERVALS_TYPE = "array<struct<start: int, stop: int>>"


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    *,
    shard_words: int = 2_000_000,
    crowd: int = 256,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Returns ``(doc_id, text, n_words, n_removed, removed)`` for every input row. ``removed`` lists
    zero-based, half-open intervals of word indices; each is replaced by a space in ``text``. Words
    are split on ASCII whitespace and compared without normalization. Windows are matched against
    the original input, and duplicates within a single document are kept.

    Null, empty and short texts are returned unchanged, and empty input yields no rows. Rows with
    the same id are not deduplicated against each other. Rows with a null id are left unchanged and
    never cause removals from other rows. Other columns are ignored.

    ``shard_words`` is the expected maximum number of words per shard, and ``crowd`` is the
    approximate occurrence count at which an anchor is hot. Both only affect partitioning, never
    the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = documents.select(document_key(), "text")
    texts_with_id = texts.filter("key.doc_id IS NOT NULL")
    hot_anchors = _find_hot_anchors(texts_with_id, min_words, crowd)
    runs = materialize(_anchor_runs(texts_with_id, min_words, hot_anchors))
    shared_anchors = materialize(_find_shared_anchors(runs, min_words, crowd))
    num_shards = max(
        1, math.ceil((shared_anchors.agg(F.sum("words")).first()[0] or 0) / shard_words)
    )

    # Both joins with the texts are outer joins in the same plan, so they reuse one shuffle.
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    passages = (
        texts.join(
            _route_windows_to_shards(runs, shared_anchors, num_shards), "key", "left"
        )
        .select(
            "key", "routes", F.when(F.isnotnull("routes"), F.col("text")).alias("text")
        )
        .mapInArrow(
            partial(_extract_passages, min_words=min_words),
            f"{key_ddl}, shard int, copies int, is_probe boolean, start int, text binary",
        )
        .withColumn(
            "shard", F.explode(F.sequence("shard", F.expr("shard + copies - 1")))
        )
        .withColumn("shard", F.col("shard") % num_shards)
    )
    num_partitions = min(num_shards, shuffle_partitions(documents.sparkSession))
    repeated_spans = (
        passages.repartitionById(num_partitions, F.col("shard") % num_partitions)
        .sortWithinPartitions("shard", "is_probe")
        .mapInArrow(
            partial(_search_shards, min_words=min_words),
            f"{key_ddl}, start int, stop int",
        )
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "stop")).alias("repeats"))
    )
    return (
        texts.join(repeated_spans, "key", "left")
        .select(F.col("key.doc_id").cast("bigint").alias("doc_id"), "text", "repeats")
        .mapInArrow(
            _remove_repeated_spans,
            f"doc_id bigint, text string, n_words bigint, n_removed bigint, removed {_INTERVALS_TYPE}",
        )
    )


def _anchor_runs(
    texts: DataFrame, min_words: int, hot_anchors: KeyFilter | None = None
) -> DataFrame:
    """Return ``(key, anchor, start, stop)`` for each run of windows that share an anchor.

    The run's windows begin at word indices ``start:stop``. An odd anchor is a full-window hash.
    """
    ngram_size = max(1, 3 * min_words // 8)

    def find_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = Words(batch["text"])
            ngrams = ngram_hashes(words.hashes(), ngram_size)
            rows, window_starts = words.windows(min_words)
            ngrams_per_window = min_words - ngram_size + 1
            anchors = (
                sliding_reduce(ngrams, ngrams_per_window, np.minimum)[
                    window_starts
                ].view(np.int64)
                & ~1
            )
            bounds = find_run_boundaries(anchors, rows)
            if (
                hot_anchors
                and (is_hot_run := hot_anchors.may_contain(anchors[bounds[:-1]])).any()
            ):
                is_hot = np.repeat(is_hot_run, np.diff(bounds))
                anchors[is_hot] = (
                    ngram_hashes(ngrams, ngrams_per_window)[window_starts[is_hot]].view(
                        np.int64
                    )
                    | 1
                )
                bounds = find_run_boundaries(anchors, rows)
            run_starts = bounds[:-1]
            start = window_starts[run_starts] - words.first[rows[run_starts]]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows[run_starts]),
                    "anchor": anchors[run_starts],
                    "start": start.astype(np.int32),
                    "stop": (start + np.diff(bounds)).astype(np.int32),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        find_runs, f"key {key_type}, anchor bigint, start int, stop int"
    )


def _find_hot_anchors(texts: DataFrame, min_words: int, crowd: int) -> KeyFilter:
    """Estimate from a sample which anchors occur at least ``crowd`` times.

    Sampling error does not affect which duplicates are found.
    """
    sample = texts.sample(min(1.0, _SAMPLED_DOCS_PER_HOT_ANCHOR / crowd), seed=0)
    anchor_counts = _anchor_runs(sample, min_words).groupBy("anchor").count()
    hot_anchors = anchor_counts.filter(
        F.col("count") >= min(crowd, _SAMPLED_DOCS_PER_HOT_ANCHOR)
    )
    return build_key_filter(materialize(hot_anchors.select("anchor")))


def _find_shared_anchors(runs: DataFrame, min_words: int, crowd: int) -> DataFrame:
    """Return anchors found in multiple documents, with their source id range and estimated size.

    ``home`` is a hash identifying the block of the first document that contains the anchor. Probes
    are distributed across ``spread`` shards; it is a power of two so that adjacent windows tend to
    get the same value.
    """
    anchor_stats = runs.groupBy("anchor").agg(
        F.min("key.doc_id").alias("first_id"),
        F.max("key.doc_id").alias("last_id"),
        F.min_by("start", "key.doc_id").alias("first_start"),
        F.count("*").alias("holders"),
        F.sum(F.col("stop") - F.col("start")).alias("windows"),
    )
    is_window_hash = F.col("anchor").bitwiseAND(1) == 1
    log2_fanout = F.greatest(F.lit(0), F.ceil(F.log2(F.col("holders") / crowd)))
    fanout = F.when(is_window_hash, F.pow(2, log2_fanout).cast("bigint")).otherwise(1)
    num_sources = F.when(is_window_hash, fanout).otherwise(F.col("holders"))
    return anchor_stats.filter("first_id < last_id").select(
        "anchor",
        "first_id",
        F.when(is_window_hash, F.col("first_id"))
        .otherwise(F.col("last_id") - 1)
        .alias("last_source_id"),
        F.hash("first_id", F.expr("first_start div 1024")).alias("home"),
        fanout.alias("spread"),
        (F.col("windows") + num_sources * min_words).alias("words"),
    )


def _route_windows_to_shards(
    runs: DataFrame, shared_anchors: DataFrame, num_shards: int
) -> DataFrame:
    """Return ``(key, routes)``, assigning a document's windows to shards as sources or probes."""
    doc_id = F.col("key.doc_id")
    fanout = F.least("spread", F.lit(num_shards)).cast("int")

    def build_route(shard_offset, copies, is_probe: bool):
        shard = (
            F.pmod(F.col("home").cast("bigint") + shard_offset, num_shards)
            .cast("int")
            .alias("shard")
        )
        is_probe_col = F.lit(is_probe).alias("is_probe")
        return F.struct(shard, copies.alias("copies"), is_probe_col, "start", "stop")

    routes = F.array(
        F.when(doc_id <= F.col("last_source_id"), build_route(0, fanout, False)),
        F.when(
            doc_id > F.col("first_id"),
            build_route(F.pmod(F.hash(doc_id), fanout), F.lit(1), True),
        ),
    )
    return (
        salted_join(
            runs,
            shared_anchors.drop("words"),
            ["anchor"],
            "inner",
            row_key=["key", "start"],
        )
        .select("key", F.explode(routes).alias("route"))
        .groupBy("key")
        .agg(F.collect_list("route").alias("routes"))
    )


def _merge_intervals(
    start: np.ndarray, stop: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent intervals within each group.

    For each merged interval, returns the index of its first input interval and its stop.
    """
    order = np.lexsort((start, *reversed(group_keys)))
    bounds = find_run_boundaries(*(key[order] for key in group_keys))
    group_offsets = np.repeat(np.arange(len(bounds) - 1) << 32, np.diff(bounds))
    max_stop = np.maximum.accumulate(stop[order] + group_offsets)
    is_new_interval = start[order] + group_offsets > np.append(-1, max_stop[:-1])
    return (
        order[is_new_interval],
        (max_stop - group_offsets)[np.roll(is_new_interval, -1)],
    )


def _flatten_struct_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten lists of structs into an array of parent row indices and one array per field."""
    rows = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return [
        rows,
        *(field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()),
    ]


def _extract_passages(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        words = Words(batch["text"])
        rows, shard, copies, is_probe, start, stop = _flatten_struct_lists(
            batch["routes"]
        )
        first_indices, stops = _merge_intervals(
            start, stop + min_words - 1, rows, shard, copies, is_probe
        )
        spans = zip(
            rows[first_indices].tolist(), start[first_indices].tolist(), stops.tolist()
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows[first_indices]),
                "shard": shard[first_indices],
                "copies": copies[first_indices],
                "is_probe": is_probe[first_indices],
                "start": start[first_indices],
                "text": pa.array([words.passage(*span) for span in spans], pa.binary()),
            }
        )


class _ShardIndex:
    """An FM-index over one shard's sources, with its vocabulary and document id mapping."""

    def __init__(self, sources: pa.RecordBatch, min_words: int) -> None:
        self._vocabulary = pc.unique(Words(sources["text"]).values())
        self._doc_ids = np.unique(sources["key"].field("doc_id").to_numpy())
        symbols, doc_ranks, _ = self._encode(sources)
        self._index = FMIndex(symbols, doc_ranks, min_words)

    def repeats(self, probes: pa.RecordBatch) -> pa.RecordBatch:
        """Return ``(key, start, stop)`` for probe spans matching at least ``min_words`` words."""
        symbols, doc_ranks, offsets = self._encode(probes)
        is_match = (
            self._index.matching_statistics(symbols, doc_ranks) >= self._index.depth
        )
        run_starts, run_stops = (
            np.flatnonzero(np.diff(is_match, prepend=False)).reshape(-1, 2).T
        )
        probe_rows = np.searchsorted(offsets, run_starts, "right") - 1
        shift = probes["start"].to_numpy()[probe_rows] - offsets[probe_rows]
        return pa.record_batch(
            {
                "key": probes["key"].take(probe_rows),
                "start": (run_starts + shift).astype(np.int32),
                "stop": (run_stops + shift + self._index.depth - 1).astype(np.int32),
            }
        )

    def _encode(
        self, passages: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated symbols, each symbol's document rank and the passage offsets."""
        words = Words(passages["text"])
        offsets = lengths_to_offsets(words.counts + 1)
        word_ids = pc.add(pc.index_in(words.values(), self._vocabulary), 1)
        symbols = np.full(offsets[-1], SEPARATOR, np.int32)
        symbols[concat_ranges(offsets[:-1], words.counts)] = word_ids.fill_null(
            SEPARATOR
        ).to_numpy()
        doc_ranks = np.searchsorted(
            self._doc_ids, passages["key"].field("doc_id").to_numpy()
        )
        return symbols, np.repeat(doc_ranks.astype(np.int32), words.counts + 1), offsets


def _search_shards(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for (_, is_probe), passages in group_sorted_batches(batches, "shard", "is_probe"):
        if not is_probe:
            shard_index = _ShardIndex(pa.concat_batches(list(passages)), min_words)
        else:
            yield from map(
                shard_index.repeats, split_batches_by_bytes(passages, _PROBE_BYTES)
            )


def _remove_repeated_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    interval_type = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    for batch in split_batches_by_bytes(batches):
        words = Words(batch["text"])
        rows, start, stop = _flatten_struct_lists(batch["repeats"])
        first_indices, stop = _merge_intervals(start, stop, rows)
        rows = rows[first_indices]
        start = start[first_indices]
        removed: list[list[tuple[int, int]]] = [[] for _ in range(len(batch))]
        for row, *span in zip(rows.tolist(), start.tolist(), stop.tolist()):
            removed[row].append(tuple(span))

        output_texts = batch["text"].cast(pa.binary()).to_pylist()
        for row in np.unique(rows).tolist():
            bounds = [
                0,
                *(bound for span in removed[row] for bound in span),
                words.counts[row],
            ]
            retained_spans = zip(bounds[::2], bounds[1::2])
            output_texts[row] = b" ".join(
                words.passage(row, *interval)
                for interval in retained_spans
                if interval[0] < interval[1]
            )
        yield pa.record_batch(
            {
                "doc_id": batch.column(0),
                "text": pa.array(output_texts, pa.binary()).view(pa.string()),
                "n_words": words.counts,
                "n_removed": np.bincount(rows, stop - start, len(batch)).astype(
                    np.int64
                ),
                "removed": pa.array(removed, pa.list_(interval_type)),
            }
        )
