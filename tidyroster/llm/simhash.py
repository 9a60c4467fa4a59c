"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

The *pivot table* stores each fingerprint's Hamming distances to 64 fixed fingerprints, the pivots.
By the triangle inequality, the largest column difference between two rows is a lower bound on the
distance between their fingerprints. Candidate pairs are pruned by this bound before verification.

Pivot distances also determine which fingerprints must be colocated in a task. Pivots come in pairs
that differ in two bits, so a fingerprint's *pivot bias*, the difference between its distances to
the two, depends only on those bits. Fingerprints within distance ``d`` therefore differ in at most
``d`` biases. With the biases grouped into bands, at most ``d`` bands differ, so using one *cell*
(candidate bucket) per combination of all but ``d`` bands produces no false negatives.

Larger corpora use more bands to keep cells small. Large near-duplicate clusters can still cause hot
cells, which are split again with different pivots. Finally, cells are partitioned into tiles of
bounded size.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyroster.llm.documents import document_key, unique_column_name
from tidyroster.operators.components import connected_components
from tidyroster.operators.frames import union_all
from tidyroster.operators.skew import salted_join
from tidyroster.session import shuffle_partitions
from tidyroster.sources.scratch import materialize

HASH_SEED = 42

_PIVOT_PAIRS = 32

# Probability that unrelated fingerprints share a pivot bias, and how many may share a cell.
_PIVOT_BIAS_MATCH_RATE = 3 / 8
_FALSE_CANDIDATES_PER_CELL = 128

# Stop adding bands before a fingerprint is replicated to more than this many cells.
_MAX_CELLS = 128

# Hot cell threshold, as a multiple of tile_rows, and the maximum number of times a cell is split.
_HOT_CELL_TILES = 16
_MAX_SPLIT_DEPTH = 6

# Batch size for unpacking shingle hashes into bits.
_MAX_UNPACKED_HASHES = 65_535


def _generate_pivots(seed: int) -> np.ndarray:
    """Generate 32 random pivots, then their paired pivots. Each bit differs in exactly one pair."""
    rng = random.Random(seed)
    pivots = [rng.getrandbits(64) for _ in range(_PIVOT_PAIRS)]
    bits = rng.sample(range(64), 64)
    paired_pivots = [pivot ^ (1 << bits.pop()) ^ (1 << bits.pop()) for pivot in pivots]
    return np.array(pivots + paired_pivots, np.uint64)


PIVOTS = _generate_pivots(0)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_UNPACKED_HASHES):
        hash_bytes = hashes[start : start + _MAX_UNPACKED_HASHES].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of each full text as a ``bigint``.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hashes of more than half of the shingles, including duplicates. Text shorter than
    ``shingle_words`` words forms a single shingle. Null text or text with no words hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = (scalar.as_py() or b"" for scalar in texts.cast(pa.large_binary()))
        return pa.array(
            [_compute_simhash(value, shingle_words) for value in values], pa.int64()
        )

    return F.arrow_udf(compute_fingerprints, "bigint")(text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    tile_rows: int = 512,
) -> DataFrame:
    """Group near duplicates, returning ``(doc_id, fingerprint, component_id)`` for every input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Texts with no words have
    fingerprint 0 and are matched like any other. Rows with null ids can connect other rows but do
    not supply the component id; a component containing only such rows has a null ``component_id``.
    Other columns are ignored, and empty input produces empty output.

    Each tile holds about ``2 * tile_rows`` fingerprints. Tile size does not affect the result.
    """
    groups = _assign_duplicate_groups(documents, shingle_words, max_distance, tile_rows)
    return groups.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    tile_rows: int = 512,
) -> DataFrame:
    """Keep one row per ``near_duplicate_groups`` group, preserving all columns.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by the
    smallest text checksum, and exact duplicates are reduced to a single row.
    """
    groups = _assign_duplicate_groups(documents, shingle_words, max_distance, tile_rows)
    key_col = unique_column_name(documents, "key")
    canonical_keys = groups.filter("key = leader").select(F.col("key").alias(key_col))
    # Match the stored key type exactly so the join needs no cast and deduplication reuses its shuffle.
    keyed_df = documents.withColumn(
        key_col, document_key().cast(canonical_keys.schema[key_col].dataType)
    )
    return (
        keyed_df.join(canonical_keys, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return ``(key, fingerprint, leader)``, where ``leader`` is the group's canonical key."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint = simhash_fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(documents.select(document_key(), fingerprint))

    # Deduplicate first so the pair search and the graph process each fingerprint only once.
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = build_fingerprint_edges(distinct_df, max_distance, tile_rows=tile_rows)
    nodes = distinct_df.withColumnRenamed("fingerprint", "id")
    clusters = materialize(nodes.join(connected_components(nodes, edges), "id"))

    canonical_keys = clusters.groupBy("cluster_id").agg(
        F.min("first")["key"].alias("leader")
    )
    assignments = salted_join(clusters, canonical_keys, ["cluster_id"], "inner")
    assignments = assignments.select(F.col("id").alias("fingerprint"), "leader")
    return salted_join(
        fingerprints, assignments, ["fingerprint"], "inner", row_key=["key"]
    )


def build_fingerprint_edges(
    distinct_df: DataFrame, max_distance: int, *, tile_rows: int = 512
) -> DataFrame:
    """Build near-duplicate edges ``(a, b)`` between distinct ``fingerprint`` values.

    Each task emits a spanning forest of its verified pairs rather than every pair, which yields
    the same connected components.
    """
    if not 0 <= max_distance < _PIVOT_PAIRS:
        raise ValueError(f"max_distance must be from 0 to {_PIVOT_PAIRS - 1}")

    # A tile contains a pair of slices from one cell, or the whole cell if it has a single slice.
    own_slice = F.col("slice")
    other_slice = F.col("other")
    tile = F.xxhash64(
        "cell", F.least(own_slice, other_slice), F.greatest(own_slice, other_slice)
    )
    return (
        assign_candidate_cells(distinct_df, max_distance, _HOT_CELL_TILES * tile_rows)
        .withColumn("slices", F.ceil(F.col("count") / tile_rows).cast("int"))
        .withColumn("slice", F.pmod(F.hash("fingerprint"), F.col("slices")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .filter((own_slice != other_slice) | (F.col("slices") == 1))
        .select(tile.alias("tile"), "fingerprint")
        .repartition(shuffle_partitions(distinct_df.sparkSession), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_build_tile_edges, max_distance=max_distance), "a bigint, b bigint"
        )
    )


def band_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the fewest bands that keep false candidates per cell low, within the fan-out limit."""
    num_bands = max_distance + 1
    while (
        num_bands < _PIVOT_PAIRS
        and math.comb(num_bands + 1, max_distance) <= _MAX_CELLS
    ):
        matching_biases = _PIVOT_PAIRS * (num_bands - max_distance) / num_bands
        if (
            num_fingerprints * _PIVOT_BIAS_MATCH_RATE**matching_biases
            <= _FALSE_CANDIDATES_PER_CELL
        ):
            break
        num_bands += 1
    return num_bands


def assign_candidate_cells(
    distinct_df: DataFrame, max_distance: int, crowd: int
) -> DataFrame:
    """Assign fingerprints to candidate cells, returning ``(cell, fingerprint, count)``.

    Any two fingerprints within ``max_distance`` share a cell. Cells with more than ``crowd`` rows
    are split again, up to ``_MAX_SPLIT_DEPTH`` times.
    """
    pending = distinct_df.select(F.lit(0).alias("cell"), "fingerprint")
    num_bands = band_count(distinct_df.count(), max_distance)
    finalized_dfs = []
    is_hot_cell = F.col("count") > crowd
    while True:
        members = _split_cells(
            pending, _generate_pivots(len(finalized_dfs)), num_bands, max_distance
        )
        cell_sizes = materialize(members.groupBy("cell").count().filter("count > 1"))
        candidates = salted_join(
            members, cell_sizes, ["cell"], "inner", row_key=["fingerprint"]
        )
        if (
            len(finalized_dfs) == _MAX_SPLIT_DEPTH
            or cell_sizes.filter(is_hot_cell).isEmpty()
        ):
            return union_all([*finalized_dfs, candidates])
        candidates = materialize(candidates)
        finalized_dfs.append(candidates.filter(~is_hot_cell))
        pending = candidates.filter(is_hot_cell)
        num_bands = max_distance + 1


def _split_cells(
    members: DataFrame, pivots: np.ndarray, num_bands: int, max_distance: int
) -> DataFrame:
    """Explode each ``(cell, fingerprint)`` row into one subcell per band combination."""
    distances = [
        f"bit_count(fingerprint ^ {pivot}L)" for pivot in pivots.view(np.int64)
    ]
    biases = [
        f"{dist} - {paired_dist}"
        for dist, paired_dist in zip(distances, distances[_PIVOT_PAIRS:])
    ]
    band_cols = [f"band{band}" for band in range(num_bands)]
    band_exprs = [
        f"xxhash64({', '.join(biases[band::num_bands])}) AS band{band}"
        for band in range(num_bands)
    ]
    band_combinations = enumerate(combinations(band_cols, num_bands - max_distance))
    cells = F.array(
        *(F.xxhash64("cell", F.lit(i), *cols) for i, cols in band_combinations)
    )
    return members.selectExpr("cell", "fingerprint", *band_exprs).select(
        F.explode(cells).alias("cell"), "fingerprint"
    )


def _build_tile_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges batch by batch, buffering the last tile as it may continue in the next batch."""
    rows = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [rows, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        last_tile_start = np.searchsorted(rows[0], rows[0, -1])
        yield _spanning_forest(*rows[:, :last_tile_start], max_distance)
        rows = rows[:, last_tile_start:]
    yield _spanning_forest(*rows, max_distance)


def find_close_pairs(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indexes of all same-tile pairs within ``max_distance``, in batches."""
    fingerprints = fingerprints.view(np.uint64)
    order = np.lexsort((np.bitwise_count(fingerprints ^ PIVOTS[0]), tiles))
    fingerprints = fingerprints[order]
    distances = np.bitwise_count(PIVOTS[:, None] ^ fingerprints).astype(np.int8)

    # Each tile is sorted by distance to the first pivot, so filtering on it is a range lookup.
    sort_keys = np.unique(tiles[order], return_inverse=True)[1] * 128 + distances[0]
    candidate_counts = (
        np.searchsorted(sort_keys, sort_keys + max_distance, "right")
        - np.arange(len(sort_keys))
        - 1
    )
    rows = np.arange(len(sort_keys))
    for offset in range(1, candidate_counts.max(initial=0) + 1):
        left = rows = rows[candidate_counts[rows] >= offset]
        for columns in (distances[1:4], distances[4:12], distances[12:]):
            difference = np.abs(
                columns.take(left, axis=1) - columns.take(left + offset, axis=1)
            )
            left = left[difference.max(axis=0) <= max_distance]
        left = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
            <= max_distance
        ]
        yield order[left], order[left + offset]


def _spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    values, node_ids = np.unique(fingerprints, return_inverse=True)
    parent = np.arange(len(values))
    for left, right in find_close_pairs(tiles, fingerprints, max_distance):
        while not np.array_equal(
            a := parent[node_ids[left]], b := parent[node_ids[right]]
        ):
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
    is_child = parent != np.arange(len(values))
    return pa.record_batch({"a": values[parent[is_child]], "b": values[is_child]})
