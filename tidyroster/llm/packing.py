"""Pack examples into training sequences using vector bin packing.

Each sequence is a bin with three capacity limits: tokens, segments and loss tokens. Bins are filled
one at a time by choosing the piece whose demand vector has the largest weighted dot product with
the remaining capacity (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing",
2011).

Each task tokenizes its own partition and packs it in pools of bounded size, so documents are never
shuffled. Placement therefore depends on row order within the partition, which must be the same if
Spark retries the task after losing an executor. This holds for a stored table, and conversations
are sorted explicitly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidyroster.llm.arrays import split_by_weight, split_batches_by_bytes
from tidyroster.llm.tokens import ID_TYPE, TokenEncoder
from tidyroster.sources.scratch import materialize

POOL_TOKENS = 2_000_000

# Tokenization batch size, in bytes of text.
_ENCODED_BYTES = 6 << 20

# A sequence id is the partition id followed by a per-partition counter of this many bits.
_SEQUENCE_BITS = 36

_PIECE_FIELDS = [
    ("start", pa.int64()),
    ("length", pa.int64()),
    ("loss_tokens", pa.int64()),
    ("example_tokens", pa.int64()),
    ("token_ids", pa.binary()),
    ("loss_mask", pa.binary()),
    ("sequence_id", pa.int64()),
    ("offset", pa.int64()),
]


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


class Example(NamedTuple):
    """A training example's token ids and per-token loss mask."""

    example_id: int | None
    ids: np.ndarray
    bears_loss: np.ndarray


class _Piece(NamedTuple):
    example_id: int | None
    start: int
    length: int
    loss_tokens: int
    example_tokens: int
    token_ids: bytes
    loss_mask: bytes


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    *,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenize and pack documents, appending ``end_id`` to each. All tokens contribute to the loss.

    ``tokenizer`` is a definition from ``tokens.read_tokenizer``. An example is split only if it
    exceeds a limit on its own. Returns one row per piece:

    - ``doc_id``, ``start`` and ``length`` identify a slice of the document's ``example_tokens``;
    - ``token_ids`` holds the tokens as little-endian 32-bit integers, and ``loss_mask`` holds one
      byte per token, set to 1 for the ``loss_tokens`` that contribute to the loss;
    - ``sequence_id`` and ``offset`` give its position. Offsets are contiguous; sequence ids are not.

    A null or empty text becomes the single token ``end_id``. Duplicate rows are each packed, null
    ids are preserved, other columns are ignored, and empty input produces no rows. Pieces with
    equal scores are placed longest first, then in input order.
    """

    def build_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[Example]:
        encoder = TokenEncoder(tokenizer)
        end_token = np.array([end_id], ID_TYPE)
        for batch in split_batches_by_bytes(batches, _ENCODED_BYTES):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                yield Example(
                    doc_id,
                    np.concatenate([ids, end_token]),
                    np.ones(len(ids) + 1, bool),
                )

    df = documents.select("doc_id", "text")
    return pack_examples(df, build_examples, "doc_id", limits, pool_tokens=pool_tokens)


def pack_conversations(
    turns: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    *,
    loss_roles: Sequence[str] = ("assistant",),
    example_turns: int = 256,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack instruction data ``(conv_id, turn, role, text)``; see ``pack_documents`` for the output.

    Turns are ordered by ``turn`` (nulls first), then role and text. Each ends with ``end_id`` and
    contributes to the loss if its role is in ``loss_roles``; a null role never does. A new example
    starts every ``example_turns`` turn numbers, so that a very long conversation is distributed
    across tasks. Rows are deduplicated, and a turn with a null ``conv_id`` is a separate example.
    """

    def build_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[Example]:
        encoder = TokenEncoder(tokenizer)
        end_token = np.array([end_id], ID_TYPE)
        for batch in batches:
            for start, stop in split_by_weight(
                batch["size"].to_numpy(), _ENCODED_BYTES
            ):
                turn_lists = batch["turns"][start:stop]
                flat_turns = turn_lists.flatten()
                ids = iter(encoder.encode(flat_turns.field("text")))
                roles = iter(flat_turns.field("role").to_pylist())
                turn_counts = pc.list_value_length(turn_lists).to_pylist()
                for conv_id, turn_count in zip(
                    batch["conv_id"][start:stop].to_pylist(), turn_counts
                ):
                    turn_tokens = [
                        np.concatenate([next(ids), end_token])
                        for _ in range(turn_count)
                    ]
                    is_loss_turn = [
                        next(roles) in loss_roles for _ in range(turn_count)
                    ]
                    loss_mask = np.repeat(is_loss_turn, list(map(len, turn_tokens)))
                    yield Example(conv_id, np.concatenate(turn_tokens), loss_mask)

    turn = F.struct("turn", "role", "text")
    orphan_key = F.when(F.isnull("conv_id"), F.xxhash64(turn)).alias("alone")
    turn_bucket = F.floor(F.zeroifnull("turn") / example_turns).alias("part")
    df = turns.groupBy("conv_id", turn_bucket, orphan_key).agg(
        F.sort_array(F.collect_set(turn)).alias("turns"),
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size"),
    )
    df = df.sortWithinPartitions("conv_id", "part", "alone").select(
        "conv_id", "turns", "size"
    )
    return pack_examples(df, build_examples, "conv_id", limits, pool_tokens=pool_tokens)


def pack_examples(
    df: DataFrame,
    build_examples: Callable[[Iterable[pa.RecordBatch]], Iterable[Example]],
    id_column: str,
    limits: SequenceLimits,
    *,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Apply ``build_examples`` to each partition and pack the results; see ``pack_documents``."""
    if min(limits) < 1:
        raise ValueError(f"every limit must be at least 1: {limits}")
    schema = pa.schema([(id_column, pa.int64()), *_PIECE_FIELDS])

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() << _SEQUENCE_BITS)
        pieces = (
            piece
            for example in build_examples(batches)
            for piece in _split_example(example, limits)
        )
        for pool in _group_into_pools(pieces, pool_tokens):
            packed_rows = []
            for piece_indices in pack_bins(
                [(piece.length, 1, piece.loss_tokens) for piece in pool], limits
            ):
                sequence_id, offset = next(sequence_ids), 0
                for index in piece_indices:
                    packed_rows.append((*pool[index], sequence_id, offset))
                    offset += pool[index].length
            yield pa.record_batch(list(map(list, zip(*packed_rows))), schema=schema)

    return df.mapInArrow(pack_partition, from_arrow_schema(schema))


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, segment_lengths, token_ids, loss_mask)`` rows.

    Each sequence is padded to ``length`` tokens with ``pad_id``, which is masked out of the loss.

    The pieces are materialized first. Otherwise, a packing task retried mid-shuffle with a
    different row order would mix sequences from both attempts, dropping or duplicating pieces.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids", "loss_mask"))
    )

    def concat_and_pad(column: str, padding: bytes) -> Column:
        concatenated = F.aggregate(
            sorted_pieces[column], F.lit(b""), lambda acc, piece: F.concat(acc, piece)
        )
        padded_size = F.greatest(F.length(concatenated), F.lit(length * len(padding)))
        return F.rpad(concatenated, padded_size, F.lit(padding)).alias(column)

    return (
        materialize(pieces)
        .groupBy("sequence_id")
        .agg(
            sorted_pieces["length"].alias("segment_lengths"),
            concat_and_pad("token_ids", np.array(pad_id, ID_TYPE).tobytes()),
            concat_and_pad("loss_mask", b"\0"),
        )
    )


def pack_bins(
    demands: Sequence[tuple[int, ...]], capacity: Sequence[int]
) -> list[list[int]]:
    """Assign items to bins with the dot-product heuristic and return each bin's item indices.

    Every item must fit in an empty bin and have a positive demand for the first resource. Each
    resource is weighted by the number of bins it would fill on its own, so the scarcest dominates.
    """
    bins = []
    items_by_demand: dict[tuple[int, ...], list[int]] = defaultdict(list)
    for item, demand in enumerate(demands):
        if demand[0] == capacity[0]:
            bins.append([item])
        else:
            items_by_demand[demand].append(item)
    if not items_by_demand:
        return bins

    # Score each distinct demand once. When its queue is empty, make it infinite so it never fits.
    unique_demands = sorted(items_by_demand, reverse=True)
    queues = [items_by_demand[demand][::-1] for demand in unique_demands]
    bin_capacity = np.array(capacity, float)
    demand_matrix = np.array(unique_demands, float).T.copy()
    weights = demand_matrix @ list(map(len, queues)) / bin_capacity
    weighted_demands = demand_matrix * (weights / bin_capacity**2)[:, None]
    unpacked_count = sum(map(len, queues))
    while unpacked_count:
        free_capacity, bin_items = bin_capacity.copy(), []
        while (fits := (demand_matrix <= free_capacity[:, None]).all(axis=0)).any():
            best = np.where(fits, free_capacity @ weighted_demands, -1.0).argmax()
            bin_items.append(queues[best].pop())
            free_capacity -= demand_matrix[:, best]
            if not queues[best]:
                demand_matrix[0, best] = np.inf
        bins.append(bin_items)
        unpacked_count -= len(bin_items)
    return bins


def _split_example(example: Example, limits: SequenceLimits) -> Iterator[_Piece]:
    """Split an example into as few pieces as the limits allow."""
    example_id, ids, loss_mask = example
    start = 0
    while start < len(ids):
        mask = loss_mask[start : start + limits.tokens]
        loss_tokens = int(np.count_nonzero(mask))
        if loss_tokens > limits.loss_tokens:
            mask = mask[: np.flatnonzero(mask)[limits.loss_tokens]]
            loss_tokens = limits.loss_tokens
        stop = start + len(mask)
        token_bytes = ids[start:stop].astype(ID_TYPE, copy=False).tobytes()
        yield _Piece(
            example_id,
            start,
            len(mask),
            loss_tokens,
            len(ids),
            token_bytes,
            mask.tobytes(),
        )
        start = stop


def _group_into_pools(
    pieces: Iterable[_Piece], pool_tokens: int
) -> Iterator[list[_Piece]]:
    # Add a fixed token overhead per piece to account for the memory used by its metadata.
    pool, token_count = [], 0
    for piece in pieces:
        pool.append(piece)
        token_count += piece.length + 32
        if token_count >= pool_tokens:
            yield pool
            pool, token_count = [], 0
    if pool:
        yield pool
