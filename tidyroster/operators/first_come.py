"""First-come, first-served conflict resolution for rows (claims) with multiple unique keys.

A claim is accepted unless an earlier *accepted* claim has one of its key values, so one decision
can depend on a long chain of others. Claims are resolved iteratively: each iteration finds claims
that are guaranteed to be accepted and drops those that conflict with them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyroster.operators.frames import union_all
from tidyroster.operators.skew import with_group_aggregates, salted_join
from tidyroster.session import TASK_ROWS
from tidyroster.sources.scratch import materialize


def _with_min_conflict_id(claims: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``first_rival``: the lowest id among a claim and all claims sharing a key value with it."""
    with_min_id = claims.withColumn("first_rival", F.col("id"))
    for key in keys:
        with_min_id = with_group_aggregates(
            with_min_id, [key], {"_first": F.min("id")}, sample_from=claims
        )
        with_min_id = with_min_id.withColumn(
            "first_rival", F.least("first_rival", "_first")
        ).drop("_first")
    return with_min_id


def _find_winners_by_range(
    candidates: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Scan each range partition in id order and return the claims guaranteed to be accepted.

    A claim with a conflict in an earlier partition stays unresolved, as does any claim that depends
    on it. The first partition has no such claims, so every call fully resolves at least that one.
    """

    def resolve_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start_id = None
        accepted_values = set()
        unresolved_values = set()
        for batch in batches:
            accepted_indices = []
            for row_index, (claim_id, min_conflict_id, *values) in enumerate(
                batch.itertuples(index=False)
            ):
                start_id = claim_id if start_id is None else start_id
                key_values = set(enumerate(values))
                if key_values & accepted_values:
                    continue
                if min_conflict_id < start_id or key_values & unresolved_values:
                    unresolved_values |= key_values
                else:
                    accepted_values |= key_values
                    accepted_indices.append(row_index)
            yield batch.iloc[accepted_indices]

    claims = candidates.select("id", "first_rival", *keys)
    sorted_claims = claims.repartitionByRange(
        num_partitions, "id"
    ).sortWithinPartitions("id")
    return sorted_claims.mapInPandas(resolve_partition, claims.schema)


def resolve_claims_in_order(claims: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the claims that are accepted when processed sequentially by their unique ``id``.

    ``keys`` lists the unique key columns, which must be non-null. ``claims`` is read several times.
    """
    rows_per_task = TASK_ROWS.of(claims.sparkSession)
    pending = claims.select("id", *keys)
    # Fast path: most claims have the lowest id for all of their key values and can skip mapInPandas.
    accepted = _with_min_conflict_id(pending, keys).where("first_rival = id")
    accepted_batches = []
    while True:
        accepted_batches.append(materialize(accepted.select("id", *keys)))
        unresolved = pending
        for key in keys:
            accepted_values = accepted_batches[-1].select(key)
            unresolved = salted_join(
                unresolved, accepted_values, [key], "left_anti", sample_from=pending
            )
        pending = materialize(unresolved)
        num_partitions = math.ceil(pending.count() / rows_per_task)
        if not num_partitions:
            return union_all(accepted_batches)
        accepted = _find_winners_by_range(
            _with_min_conflict_id(pending, keys), keys, num_partitions
        )
