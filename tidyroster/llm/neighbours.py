"""Approximate nearest neighbour search by inner product, calibrated to a target recall.

A k-means tree is fitted on a bounded sample, and every vector is assigned to a leaf. A query visits
leaves in best-bin-first order. The number of visits is calibrated by running a brute-force search
for a sample of queries, then increasing the visits until the target recall is met. Well-clustered
data therefore needs few visits, while unclustered data needs many.

Adjacent leaves are grouped into *blocks* of bounded size, and an oversized leaf is split across
several blocks. Queries are shuffled to the blocks that hold their leaves, so neither side is
broadcast or loaded fully into memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyroster.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_rows,
    find_run_boundaries,
    group_sorted_batches,
)
from tidyroster.llm.kmeans_tree import KMeansTree
from tidyroster.session import shuffle_partitions
from tidyroster.sources.scratch import materialize

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_VISIT_SCHEMA = "block int, is_query boolean, vec_id bigint, embedding array<double>, leaves array<int>"

# Number of queries scored against a block at a time.
_QUERY_BATCH_ROWS = 256

# Approximate maximum rows per routing batch, after queries are replicated to their blocks.
_ROUTING_BATCH_ROWS = 4096


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree and all valid vectors, materialized as ``(vec_id, embedding, leaf)`` rows."""

    tree: KMeansTree
    vectors: DataFrame
    leaf_sizes: np.ndarray
    dimensions: int


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    *,
    sample_rows: int = 16_384,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` approximate neighbours per query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner
    product in double precision. Ties are broken by smallest id, and a query's own id is excluded.

    A row is skipped if its id is null, or if its vector is null, is all zeros, has a null or
    non-finite component, or does not have the most common dimension. Duplicate rows count once.
    Rows with the same id but different vectors are separate candidates, and as queries they share
    one ranking. The result is empty if there are no valid rows.
    """
    index = build_index(embeddings, sample_rows=sample_rows)
    if index is None:
        return embeddings.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    visits = calibrate_visits(index, queries, k, recall, block_rows=block_rows)
    return search(index, queries, k, visits, block_rows=block_rows).drop("leaf")


def build_index(
    embeddings: DataFrame,
    *,
    sample_rows: int = 16_384,
    branching: int = 16,
    leaf_rows: int = 12,
) -> VectorIndex | None:
    """Index all valid rows, or return ``None`` if there are none.

    The tree is fitted on at most ``sample_rows`` rows.
    """
    vector_dims = _filter_valid_embeddings(embeddings).select(
        "vec_id", F.size("embedding").alias("dimensions")
    )
    dimension_counts = vector_dims.distinct().groupBy("dimensions").count()
    most_common = dimension_counts.orderBy(F.desc("count"), "dimensions").first()
    if most_common is None:
        return None
    dimensions, id_count = most_common
    vectors = _filter_valid_embeddings(embeddings, dimensions)
    sample = _to_matrix(
        _sample_vectors(vectors, id_count, sample_rows)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    tree = KMeansTree(sample, branching, leaf_rows)

    def assign_leaves(points: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(_to_matrix(points)))

    indexed_vectors = materialize(
        vectors.withColumn("leaf", F.arrow_udf(assign_leaves, "int")("embedding"))
    )
    leaf_sizes = np.zeros(tree.leaf_count, np.int64)
    for leaf, size in indexed_vectors.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = size
    return VectorIndex(tree, indexed_vectors, leaf_sizes, dimensions)


def calibrate_visits(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    *,
    trial_queries: int = 256,
    block_rows: int = 8_192,
) -> int:
    """Return the number of leaves to visit to reach a mean recall of ``recall``.

    Recall is measured against brute-force search on at most ``trial_queries`` sampled queries, and
    must meet the target with a margin of two standard errors.
    """
    valid_queries = _filter_valid_embeddings(queries, index.dimensions)
    sample = materialize(
        _sample_vectors(
            valid_queries,
            valid_queries.select("vec_id").distinct().count(),
            trial_queries,
        )
    )
    ground_truth = search(
        index, sample, k, index.tree.leaf_count, block_rows=block_rows
    )
    true_leaves = dict(
        ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
    )
    traversals = [
        (index.tree.best_bins_first(np.array(vector)), np.array(true_leaves[query_id]))
        for query_id, vector in sample.collect()
        if query_id in true_leaves
    ]

    visits, recalls = 0, np.zeros(len(traversals))
    while traversals and visits < index.tree.leaf_count:
        step = math.ceil((visits + 1) / 16)
        visits += step
        recalls += [
            np.isin(leaves, list(islice(traversal, step))).mean()
            for traversal, leaves in traversals
        ]
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(traversals)) >= recall:
            break
    return min(visits, index.tree.leaf_count)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    visits: int,
    *,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return the ``k`` nearest neighbours within each query's first ``visits`` leaves.

    Each result includes the neighbour's ``leaf``. If necessary, a query visits additional leaves
    until they contain more than ``k`` rows in total.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    first_block = (lengths_to_offsets(index.leaf_sizes)[:-1] // block_rows).astype(
        np.int32
    )
    block_counts = np.maximum(index.leaf_sizes // block_rows, 1).astype(np.int32)

    # Small enough to broadcast: one row per leaf, so at most one per sampled vector.
    leaf_blocks = spark.createDataFrame(
        pa.table(
            {
                "leaf": np.arange(len(first_block)),
                "first": first_block,
                "count": block_counts,
            }
        )
    )
    block_vectors = index.vectors.join(F.broadcast(leaf_blocks), "leaf").select(
        (F.col("first") + F.pmod(F.hash("vec_id"), F.col("count"))).alias("block"),
        F.lit(False).alias("is_query"),
        "vec_id",
        "embedding",
        F.array("leaf").alias("leaves"),
    )
    router = _QueryRouter(
        index.tree, index.leaf_sizes, first_block, block_counts, visits, k
    )
    routed_queries = _filter_valid_embeddings(queries, index.dimensions).mapInArrow(
        router.route, _VISIT_SCHEMA
    )

    num_partitions = min(
        int(first_block[-1] + block_counts[-1]), shuffle_partitions(spark)
    )
    candidates = (
        block_vectors.unionByName(routed_queries)
        .repartitionById(num_partitions, F.col("block") % num_partitions)
        .sortWithinPartitions("block", "is_query")
        .mapInArrow(
            partial(_search_blocks, k=k),
            "query_id bigint, vec_id bigint, score double, leaf int",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.dense_rank().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked.groupBy("query_id", "rank", "vec_id", "score").agg(
        F.min("leaf").alias("leaf")
    )


def _filter_valid_embeddings(
    embeddings: DataFrame, dimensions: int | None = None
) -> DataFrame:
    valid_rows = embeddings.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    ).filter(
        F.isnotnull("vec_id")
        & F.forall("embedding", lambda component: F.abs(component) < math.inf)
        & F.exists("embedding", lambda component: component != 0)
    )
    return (
        valid_rows
        if dimensions is None
        else valid_rows.filter(F.size("embedding") == dimensions)
    )


def _sample_vectors(vectors: DataFrame, id_count: int, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows from a table with ``id_count`` distinct ids.

    The sample is deterministic regardless of partitioning or duplicate rows.
    """
    id_hash = F.xxhash64("vec_id")
    return (
        vectors.filter(F.pmod(id_hash, max(id_count, 1)) < max_rows)
        .distinct()
        .orderBy(id_hash)
        .limit(max_rows)
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


@dataclass(frozen=True)
class _QueryRouter:
    """Traverses the tree for each query and routes it to the blocks holding its visited leaves."""

    tree: KMeansTree
    leaf_sizes: np.ndarray
    first_block: np.ndarray
    block_counts: np.ndarray
    visits: int
    k: int

    def route(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_blocks = int(self.first_block[-1] + self.block_counts[-1])
        for batch in split_batches_by_rows(
            batches, min(_QUERY_BATCH_ROWS, math.ceil(_ROUTING_BATCH_ROWS / num_blocks))
        ):
            visited = list(map(self._visit, _to_matrix(batch["embedding"])))
            leaves = np.concatenate(visited)
            fanout = self.block_counts[leaves]
            block_ids = concat_ranges(self.first_block[leaves], fanout)
            query_rows = np.repeat(
                np.repeat(np.arange(len(batch)), list(map(len, visited))), fanout
            )
            run_bounds = find_run_boundaries(query_rows, block_ids)
            run_starts = run_bounds[:-1]
            yield pa.record_batch(
                {
                    "block": block_ids[run_starts].astype(np.int32),
                    "is_query": np.ones(len(run_starts), bool),
                    "vec_id": batch["vec_id"].take(query_rows[run_starts]),
                    "embedding": batch["embedding"].take(query_rows[run_starts]),
                    "leaves": to_list_array(
                        np.diff(run_bounds), np.repeat(leaves, fanout)
                    ),
                }
            )

    def _visit(self, query: np.ndarray) -> np.ndarray:
        traversal = self.tree.best_bins_first(query)
        leaves = list(islice(traversal, self.visits))
        while (
            self.leaf_sizes[leaves].sum() <= self.k
            and len(leaves) < self.tree.leaf_count
        ):
            leaves.append(next(traversal))
        sorted_leaves = np.sort(np.array(leaves, np.int32))
        return sorted_leaves[self.leaf_sizes[sorted_leaves] > 0]


class _VectorBlock:
    """The vectors of one block, sorted by leaf."""

    def __init__(self, members: pa.RecordBatch, k: int) -> None:
        ids = members["vec_id"].to_numpy()
        vectors = _to_matrix(members["embedding"])
        leaves = members["leaves"].flatten().to_numpy()

        # Duplicate vectors tie on score, so only the k + 1 with the smallest ids can be returned.
        duplicate_groups = np.unique(
            vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
        )[1]
        order = np.lexsort((ids, duplicate_groups, leaves))
        order = order[find_run_boundaries(ids[order], duplicate_groups[order])[:-1]]
        order = order[_positions_within_groups(duplicate_groups[order]) <= k]
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._leaves = leaves[order]
        self._k = min(k, len(order))

    def nearest(self, query_batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return each query's ``k`` nearest neighbours among its visited leaves in this block."""
        query_ids = query_batch["vec_id"].to_numpy()
        queries = _to_matrix(query_batch["embedding"])
        scores = self._visited_scores(queries, query_batch["leaves"])
        scores[query_ids[:, None] == self._ids] = -np.inf

        # Matmul rounding varies by position, so rescore near ties with a fixed summation order.
        tolerance = 1e-9 * np.abs(queries).sum(axis=1) * np.abs(self._vectors).max()
        threshold = np.partition(scores, -self._k, axis=1)[:, -self._k] - tolerance
        query_rows, vector_rows = np.nonzero(
            (scores >= threshold[:, None]) & (scores > -np.inf)
        )
        final_scores = np.zeros(len(vector_rows))
        for query_column, vector_column in zip(queries.T, self._vectors.T):
            final_scores += query_column[query_rows] * vector_column[vector_rows]
        order = np.lexsort((self._ids[vector_rows], -final_scores, query_rows))
        top_k = order[_positions_within_groups(query_rows[order]) < self._k]
        return pa.record_batch(
            {
                "query_id": query_ids[query_rows[top_k]],
                "vec_id": self._ids[vector_rows[top_k]],
                "score": final_scores[top_k],
                "leaf": self._leaves[vector_rows[top_k]],
            }
        )

    def _visited_scores(
        self, queries: np.ndarray, visited_leaves: pa.ListArray
    ) -> np.ndarray:
        leaves = visited_leaves.flatten().to_numpy()
        query_rows = np.repeat(
            np.arange(len(queries)), visited_leaves.value_lengths().to_numpy()
        )
        order = np.argsort(leaves, kind="stable")
        scores = np.full((len(queries), len(self._ids)), -np.inf)
        for group in np.split(order, find_run_boundaries(leaves[order])[1:-1]):
            start, stop = np.searchsorted(
                self._leaves, leaves[group[0]] + np.int32([0, 1])
            )
            group_rows = query_rows[group]
            scores[group_rows, start:stop] = (
                queries[group_rows] @ self._vectors[start:stop].T
            )
        return scores


def _positions_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    lengths = np.diff(find_run_boundaries(groups))
    return concat_ranges(np.zeros_like(lengths), lengths)


def _search_blocks(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    loaded_block_id = None
    for (block_id, is_query), rows in group_sorted_batches(
        batches, "block", "is_query"
    ):
        if not is_query:
            loaded_block_id = block_id
            block = _VectorBlock(pa.concat_batches(list(rows)), k)
        elif loaded_block_id == block_id:
            yield from map(
                block.nearest, split_batches_by_rows(rows, _QUERY_BATCH_ROWS)
            )
