"""Reshard a table to new shard capacities with minimal data movement.

A *layout* lists the Parquet files in each shard. A minimum-cost flow from the current shard sizes
to the new capacities determines how many bytes move between shards, and each transfer becomes one
block of consecutive rows. Only files that lose rows are rewritten; the new layout references the
rest in place. Planning uses only file-level and shard-level metadata, never individual rows.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidyroster.llm.documents import unique_column_name
from tidyroster.llm.min_cost_flow import Arc, min_cost_flow
from tidyroster.sources.files import Folder
from tidyroster.sources.scratch import materialize

_MANIFEST = "_layout.json"

# Compute cumulative sizes in chunks of this many rows so that no task needs an entire file.
_CHUNK_ROWS = 4096


class ShardFile(NamedTuple):
    """A Parquet file in a shard. ``size`` is the sum of its row sizes."""

    shard: int
    uri: str
    rows: int
    size: int


class ShardTransfer(NamedTuple):
    """Bytes assigned from a source shard to a target shard. Nothing moves if they are the same."""

    source: int
    target: int
    size: int


@dataclass(frozen=True)
class ShardLayout:
    """Schema and files of a sharded table. Row order within a shard follows the file order."""

    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ShardLayout:
        """Load the layout from the manifest that ``reshard`` wrote to ``folder``."""
        manifest = json.loads(Folder(spark, folder).read_text(_MANIFEST))
        files = [ShardFile(*file) for file in manifest["files"]]
        return cls(StructType.fromJson(manifest["schema"]), files)

    def sizes(self) -> Counter[int]:
        """Return the total size of each shard."""
        sizes: Counter[int] = Counter()
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def even_capacities(self, num_shards: int) -> dict[int, int]:
        """Split the table size into capacities that differ by at most 1, keyed by 0-based shard."""
        total = self.sizes().total()
        return {shard: (total + shard) // num_shards for shard in range(num_shards)}


def text_size_bytes() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for a terminator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1


def get_file_layout(
    spark: SparkSession, path: str, size: Column | None = None
) -> ShardLayout:
    """Map each non-empty file of an unpartitioned Parquet table to its own shard, in name order."""
    table = spark.read.parquet(path)
    files = _collect_file_stats(
        table, F.lit(0), text_size_bytes() if size is None else size
    )
    return ShardLayout(
        table.schema, [file._replace(shard=shard) for shard, file in enumerate(files)]
    )


def read_layout(spark: SparkSession, layout: ShardLayout) -> DataFrame:
    """Read a sharded table as ``(shard, slot, row)``.

    ``row`` is the record as a struct, and ``slot`` is its contiguous, 0-based index in the shard.
    """
    row_offsets: Counter[int] = Counter()
    entries = []
    for file in layout.files:
        entries.append((file.uri, file.shard, row_offsets[file.shard]))
        row_offsets[file.shard] += file.rows
    metadata_df = _create_file_metadata_df(
        spark, "uri string, shard int, first_slot bigint", entries
    )
    rows = _scan(spark, layout.schema, [file.uri for file in layout.files]).join(
        metadata_df, "uri"
    )
    return rows.select(
        "shard", (F.col("first_slot") + F.col("number")).alias("slot"), "row"
    )


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    zones: Mapping[int, str] | None = None,
) -> list[ShardTransfer]:
    """Assign all bytes to shards, minimizing bytes moved first and cross-zone traffic second.

    Shards missing from ``capacities`` are drained. Flow is routed through one hub per zone and one
    cross-zone hub, which keeps the network size linear in the number of shards.
    """
    total = sum(sizes.values())
    if total > sum(capacities.values()):
        raise ValueError(
            f"{total} bytes do not fit capacities of {sum(capacities.values())}"
        )

    # A move costs 2 within a zone and 3 across zones, so moving two bytes never costs less than one.
    def get_hub_costs(shard: int) -> dict[Hashable, int]:
        return {
            ("stay", shard): 0,
            ("zone", (zones or {}).get(shard)): 2,
            "anywhere": 3,
        }

    send_routes = [
        (src, hub, cost)
        for src in sorted(sizes)
        for hub, cost in get_hub_costs(src).items()
    ]
    receive_routes = [
        (dst, hub) for dst in sorted(capacities) for hub in get_hub_costs(dst)
    ]
    arcs = [
        *(Arc(("old", src), hub, total, cost) for src, hub, cost in send_routes),
        *(Arc(hub, ("new", dst), total) for dst, hub in receive_routes),
        *(Arc("source", ("old", src), size) for src, size in sorted(sizes.items())),
        *(Arc(("new", dst), "sink", capacity) for dst, capacity in capacities.items()),
    ]
    flows = iter(min_cost_flow(arcs, "source", "sink"))
    sent = defaultdict(list)
    received = defaultdict(list)
    for src, hub, _ in send_routes:
        sent[hub].append((src, next(flows)))
    for dst, hub in receive_routes:
        received[hub].append((dst, next(flows)))
    return sorted(
        ShardTransfer(*match)
        for hub in sent
        for match in _match_senders_to_receivers(sent[hub], received[hub])
    )


def reshard(
    spark: SparkSession,
    layout: ShardLayout,
    capacities: Mapping[int, int],
    output: str,
    *,
    size: Column | None = None,
    zones: Mapping[int, str] | None = None,
) -> ShardLayout:
    """Execute the ``plan_transfers`` plan, writing changed files and a manifest to a new folder.

    ``size`` is the row size expression used to build the layout. It must be positive and defaults
    to ``text_size_bytes``. Rows are never split. Each is assigned by its byte midpoint, so a shard
    can deviate from its planned size by half a row at each end of a block, and a row larger than a
    shard leaves the adjacent shards underfilled.

    Rows are moved unchanged for any schema, including nulls and duplicates, and an empty layout
    stays empty. Existing files are never modified or deleted. The manifest is written last, so a
    failed run does not commit a layout.
    """
    size = text_size_bytes() if size is None else size
    blocks = _plan_row_blocks(
        spark, layout, plan_transfers(layout.sizes(), capacities, zones), size
    )
    folder = Folder(spark, output)
    files = [file for file in layout.files if file.uri not in blocks]
    if blocks:
        rows = _scan(spark, layout.schema, blocks).join(
            _create_blocks_df(spark, blocks), "uri"
        )
        shard_col = unique_column_name(rows.select("row.*"), "shard")
        resharded_df = rows.select(
            "row.*", _target_shard_at(F.col("number")).alias(shard_col)
        )
        resharded_df.write.partitionBy(shard_col).parquet(folder.path("files"))
        written_df = spark.read.parquet(_escape_glob(folder.path("files")))
        files += _collect_file_stats(written_df, F.col(shard_col).cast("int"), size)
    manifest = {"schema": layout.schema.jsonValue(), "files": files}
    folder.create_text(_MANIFEST, json.dumps(manifest))
    return ShardLayout(layout.schema, files)


def _match_senders_to_receivers(
    senders: Iterable[tuple], receivers: Iterable[tuple]
) -> Iterator[tuple]:
    """Match supply to demand in order, yielding ``(sender, receiver, amount)``.

    Both inputs contain ``(name, amount)`` pairs and must have the same total.
    """
    pending = deque(receivers)
    for sender, supply in senders:
        while supply:
            receiver, demand = pending.popleft()
            amount = min(supply, demand)
            supply -= amount
            if amount:
                yield sender, receiver, amount
            if demand > amount:
                pending.appendleft((receiver, demand - amount))


def _plan_byte_blocks(
    layout: ShardLayout, transfers: Sequence[ShardTransfer]
) -> dict[str, list[tuple[int, int]]]:
    """Return ``(byte offset, target shard)`` blocks for each file with outgoing bytes."""
    files = defaultdict(list)
    targets = defaultdict(list)
    for file in layout.files:
        files[file.shard].append((file.uri, file.size))
    # Assign retained bytes first so that outgoing bytes are confined to a shard's last files.
    for source, target, size in sorted(transfers, key=lambda t: t.source != t.target):
        targets[source].append((target, size))

    blocks = defaultdict(list)
    byte_offsets = Counter()
    for shard in files:
        for uri, target, size in _match_senders_to_receivers(
            files[shard], targets[shard]
        ):
            blocks[uri].append((byte_offsets[uri], target))
            byte_offsets[uri] += size
    return _drop_unchanged_files(layout, blocks)


def _plan_row_blocks(
    spark: SparkSession,
    layout: ShardLayout,
    transfers: Sequence[ShardTransfer],
    size: Column,
) -> dict[str, list[tuple[int, int]]]:
    """Return ``(first row index, target shard)`` blocks for each file with outgoing rows."""
    byte_blocks = _plan_byte_blocks(layout, transfers)
    if not byte_blocks:
        return {}
    chunk = F.expr(f"number div {_CHUNK_ROWS}")
    row_sizes = materialize(
        _scan(spark, layout.schema, byte_blocks, size.alias("size"))
    )
    row_sizes = row_sizes.withColumn("chunk", chunk)

    file_window = Window.partitionBy("uri").orderBy("chunk")
    chunk_offset = F.sum(F.sum("size")).over(file_window) - F.sum("size")
    chunks = row_sizes.groupBy("uri", "chunk").agg(chunk_offset.alias("before_chunk"))
    chunk_window = Window.partitionBy("uri", "chunk").orderBy("number")
    midpoint = (
        F.col("before_chunk") + F.sum("size").over(chunk_window) - F.col("size") / 2
    )
    first_rows = (
        row_sizes.join(
            chunks.join(_create_blocks_df(spark, byte_blocks), "uri"), ["uri", "chunk"]
        )
        .withColumn("middle", midpoint)
        .groupBy("uri", _target_shard_at(F.col("middle")))
        .agg(F.min("number"))
    )
    blocks = defaultdict(list)
    for uri, target, first_row in sorted(
        first_rows.collect(), key=lambda block: block[2]
    ):
        blocks[uri].append((first_row, target))
    return _drop_unchanged_files(layout, blocks)


def _drop_unchanged_files(
    layout: ShardLayout, blocks: Mapping[str, list]
) -> dict[str, list]:
    return {
        file.uri: blocks[file.uri]
        for file in layout.files
        if any(target != file.shard for _, target in blocks.get(file.uri, ()))
    }


def _create_blocks_df(spark: SparkSession, blocks: Mapping[str, list]) -> DataFrame:
    columns = "uri string, blocks array<struct<start: bigint, target: int>>"
    return _create_file_metadata_df(spark, columns, blocks.items())


def _target_shard_at(position: Column) -> Column:
    return F.element_at(
        F.filter("blocks", lambda block: block["start"] <= position), -1
    )["target"]


def _create_file_metadata_df(
    spark: SparkSession, columns: str, entries: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with one row per file.

    Spark has size statistics for the result and broadcasts it only if it is small enough.
    """
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, entry)) for entry in entries]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _scan(
    spark: SparkSession,
    schema: StructType,
    uris: Iterable[str],
    content: Column | None = None,
) -> DataFrame:
    """Read files as ``(uri, number, row)``: file path, row index in the file and row struct.

    If given, ``content`` is selected instead of the row struct.
    """
    rows = spark.read.schema(schema).parquet(
        *(_escape_glob(unquote(uri)) for uri in uris)
    )
    metadata = rows.metadataColumn("_metadata")
    content = F.struct("*").alias("row") if content is None else content
    uri = metadata["file_path"].alias("uri")
    row_index = metadata["row_index"].alias("number")
    return rows.select(uri, row_index, content)


def _collect_file_stats(
    table: DataFrame, shard: Column, size: Column
) -> list[ShardFile]:
    uri = table.metadataColumn("_metadata")["file_path"]
    row_sizes = table.select(shard, uri, size).toDF("shard", "uri", "size")
    file_stats = row_sizes.groupBy("shard", "uri").agg(F.count("*"), F.sum("size"))
    return sorted(ShardFile(*file) for file in file_stats.collect())
