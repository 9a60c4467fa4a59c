"""Tests for resharding: optimal transfer plans, lossless round trips and minimal file rewrites."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_file_mtimes, read_rows
from tidyroster.llm import resharding
from tidyroster.llm.min_cost_flow import Arc, min_cost_flow
from tidyroster.llm.queries import balanced_shards
from tidyroster.llm.resharding import (
    ShardLayout,
    get_file_layout,
    plan_transfers,
    read_layout,
    reshard,
)


def assert_contiguous_slots(sharded_rows):
    slots_by_shard = defaultdict(list)
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_min_cost_flow_solves_assignment_problems():
    rng = random.Random(0)
    for _ in range(30):
        costs = [[rng.randrange(20) for _ in range(5)] for _ in range(5)]
        arcs = [Arc(i, ~j, 1, costs[i][j]) for i in range(5) for j in range(5)]
        arcs += [arc for i in range(5) for arc in (Arc("in", i, 1), Arc(~i, "out", 1))]
        flows = min_cost_flow(arcs, "in", "out")
        min_cost = min(
            sum(row[j] for row, j in zip(costs, order))
            for order in permutations(range(5))
        )
        assert sum(flows[:25]) == 5
        assert sum(flow * arc.cost for flow, arc in zip(flows, arcs)) == min_cost


def test_plan_minimizes_data_movement_and_cross_zone_transfers():
    rng = random.Random(0)
    for num_shards in [*range(3, 30), 3_000]:
        sizes = {shard: rng.randrange(100) for shard in range(num_shards)}
        capacities = Counter(
            rng.choices(
                range(2, num_shards + 3), k=sum(sizes.values()) + num_shards % 3
            )
        )
        zones = {shard: shard % 3 for shard in range(num_shards + 3)}
        sent = Counter()
        received = Counter()
        surplus = Counter()
        transfers = plan_transfers(sizes, capacities, zones)
        for source, target, size in transfers:
            sent[source] += size
            received[target] += size
        for shard, zone in zones.items():
            surplus[zone] += sizes.get(shard, 0) - capacities[shard]
        assert sent == Counter(sizes) and received <= capacities
        assert (
            sum(size for a, b, size in transfers if a != b)
            == (sent - capacities).total()
        )
        assert (
            sum(size for a, b, size in transfers if zones[a] != zones[b])
            == (+surplus).total()
        )


def test_raises_on_insufficient_capacity():
    with pytest.raises(ValueError, match="do not fit"):
        plan_transfers({0: 10}, {0: 4, 1: 5})


def test_rewrites_only_files_that_lose_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(resharding, "_CHUNK_ROWS", 7)
    table_dir = tmp_path / "old table 100%"
    table_dir.mkdir()
    for shard, num_rows in enumerate([130, 20, 50]):
        columns = {
            "doc_id": range(1000 * shard, 1000 * shard + num_rows),
            "text": ["nine byte"] * num_rows,
        }
        pq.write_table(pa.table(columns), table_dir / f"{shard}.parquet")
    mtimes_before = get_file_mtimes(table_dir)

    old_layout = get_file_layout(spark, str(table_dir))
    new_layout = reshard(
        spark, old_layout, old_layout.even_capacities(4), str(tmp_path / "new [1]")
    )
    assert new_layout == ShardLayout.load(spark, str(tmp_path / "new [1]"))
    assert new_layout.sizes() == dict.fromkeys(range(4), 500)
    assert (
        set(old_layout.files) & set(new_layout.files) == set(old_layout.files[1:])
        and get_file_mtimes(table_dir) == mtimes_before
    )
    sharded_rows = read_layout(spark, new_layout).collect()
    assert_contiguous_slots(sharded_rows)
    assert (
        sum(record.shard != record.row.doc_id // 1000 for record in sharded_rows) == 80
    )

    assert (
        reshard(
            spark, new_layout, new_layout.even_capacities(4), str(tmp_path / "same")
        )
        == new_layout
    )
    merged_layout = reshard(
        spark, new_layout, {1: 1500, 2: 500}, str(tmp_path / "merged")
    )
    assert merged_layout.sizes() == {1: 1500, 2: 500}
    assert to_multiset(
        read_layout(spark, merged_layout).select("row.*")
    ) == to_multiset(record.row for record in sharded_rows)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_reshard_preserves_all_rows(spark, tmp_path, rows):
    create_documents_df(spark, rows).selectExpr("*", "1 AS _metadata").write.parquet(
        str(tmp_path / "old")
    )
    old_layout = get_file_layout(spark, str(tmp_path / "old"))
    new_layout = reshard(
        spark, old_layout, old_layout.even_capacities(8), str(tmp_path / "new")
    )
    sharded_rows = read_layout(spark, new_layout).collect()
    assert_contiguous_slots(sharded_rows)
    assert to_multiset(record.row[:-1] for record in sharded_rows) == to_multiset(
        add_conflicting_columns(rows)
    )


def test_query_balances_corpus_across_shards(spark, sample_export):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_export, "documents")
    }
    sharded_rows = balanced_shards(spark, sample_export).collect()
    assert_contiguous_slots(sharded_rows)
    assert to_multiset(row[:3] for row in sharded_rows) == to_multiset(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    sizes = [
        sum(row.size for row in sharded_rows if row.shard == shard)
        for shard in range(8)
    ]
    assert all(
        abs(size - sum(sizes) / 8) <= max(row.size for row in sharded_rows)
        for size in sizes
    )
