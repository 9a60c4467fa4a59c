"""Connected components by iterative graph contraction.

In each iteration, every node merges into the lowest-ranked node among itself and its neighbors.
Random ranks shrink even a long chain by a constant factor, so the number of iterations grows with
the logarithm of the graph's size rather than with its diameter (Lacki, Mirrokni and Wlodarczyk,
"Connected Components at Scale via Local Contractions", 2018). Once the remaining edges fit in a
single task, they are resolved there. Every iteration is materialized to shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyroster.operators.skew import with_group_aggregates, salted_join
from tidyroster.session import TASK_ROWS
from tidyroster.sources.scratch import materialize


def build_group_edges(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build edges ``(a, b)`` connecting the ids that share the same ``keys``.

    Each member is linked to the group's lowest id, giving one edge per member instead of per pair.
    """
    with_hub = with_group_aggregates(members, keys, {"hub": F.min("id")})
    return with_hub.where("id != hub").selectExpr("hub AS a", "id AS b")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Return ``(node, leader)``, where the leader ranks lowest among a node and its neighbors."""
    # The first iteration ranks by id, which immediately contracts each group from build_group_edges.
    # Each later ranking is used for two iterations, which a large star graph needs to collapse.
    seed = (iteration + 1) // 2
    rank_a, rank_b = (
        F.xxhash64(F.lit(seed), endpoint) if seed else F.col(endpoint)
        for endpoint in "ab"
    )
    min_endpoint = F.least(
        F.struct(rank_a.alias("rank"), F.col("a").alias("end")),
        F.struct(rank_b.alias("rank"), F.col("b").alias("end")),
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("best")
    )
    return endpoints.groupBy("node").agg(
        F.min_by("best.end", "best.rank").alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    remapped = edges
    for endpoint in "ab":
        lookup = leaders.toDF(endpoint, f"new_{endpoint}")
        remapped = salted_join(
            remapped, lookup, [endpoint], "inner", row_key=["a", "b"], sample_from=edges
        )
    return _normalize_edges(remapped.selectExpr("new_a AS a", "new_b AS b"))


def _find_roots_in_single_task(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a graph with at most ``TASK_ROWS`` edges."""

    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edge_arrays = [batch.to_numpy() for batch in batches]
        if not edge_arrays:
            return
        nodes, endpoints = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        parent = np.arange(len(nodes))
        while not np.array_equal(
            left := parent[endpoints[::2]], right := parent[endpoints[1::2]]
        ):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
        yield pd.DataFrame({"node": nodes, "root": nodes[parent]})

    return edges.coalesce(1).mapInPandas(union_find, "node bigint, root bigint")


def _find_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node with an edge; a component's root is one of its nodes."""
    rows_per_task = TASK_ROWS.of(edges.sparkSession)
    edges = materialize(_normalize_edges(edges))
    leader_mappings: list[DataFrame] = []
    while edges.count() > rows_per_task:
        leader_mappings.append(
            materialize(_choose_leaders(edges, len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    roots = _find_roots_in_single_task(edges)
    for leaders in reversed(leader_mappings):
        leader_roots = materialize(roots).withColumnRenamed("node", "leader")
        joined = salted_join(
            leaders, leader_roots, ["leader"], "left", row_key=["node"]
        )
        roots = joined.select("node", F.coalesce("root", "leader").alias("root"))
    return roots


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(id, cluster_id, cluster_size)`` for each id in ``nodes``, given edges ``(a, b)``.

    ``cluster_id`` is the lowest id in the cluster. An isolated node forms a singleton cluster.
    """
    roots = materialize(_find_roots(edges)).withColumnRenamed("node", "id")
    clusters = roots.groupBy("root").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    assignments = salted_join(roots, clusters, ["root"], "inner")
    return (
        nodes.select("id")
        .join(assignments, "id", "left")
        .select(
            "id",
            F.coalesce("cluster_id", "id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )
