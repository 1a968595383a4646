"""Tests for sharding: balanced slot maps, minimal data movement and contiguous positions."""

import random
from collections import Counter

import pytest

from stashlens.llm import sharding
from stashlens.llm.sharding import (
    SlotLoad,
    SlotMap,
    SlotMapStore,
    with_shards,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus
from tests.support import in_any_order, rows_of, read_parquet_rows


def shard_sizes(slot_map: SlotMap, load: SlotLoad) -> list[int]:
    sizes = [0] * slot_map.shards
    for shard, size in zip(slot_map.shard_of_slot, load.sizes, strict=True):
        sizes[shard] += size
    return sizes


@pytest.mark.parametrize(("shards", "least_move"), [(16, 0), (17, 1 / 17), (12, 1 / 4)])
def test_rebalancing_data_movement_is_near_minimal(shards, least_move):
    rng = random.Random(0)
    load = SlotLoad([1] * 4096, [int(rng.lognormvariate(8, 1)) for _ in range(4096)])
    before = SlotMap.balanced(load, 16)
    after = before.rebalanced(load, shards)
    sizes = shard_sizes(after, load)
    total = sum(load.sizes)
    assert max(sizes) - min(sizes) <= 0.01 * total / shards
    assignments = zip(
        load.sizes, before.shard_of_slot, after.shard_of_slot, strict=True
    )
    assert (
        sum(size for size, old, new in assignments if old != new)
        <= 1.1 * least_move * total
    )
    assert (before.version, after.version) == (1, 1 if shards == 16 else 2)


def test_balances_shards_with_skewed_or_empty_slots():
    load = SlotLoad([1] * 1000, [10**6, *[10] * 300, *[0] * 699])
    rebalanced = SlotMap.balanced(load, 3).rebalanced(load, 4, tolerance=0)
    assert sorted(shard_sizes(rebalanced, load)) == [1000, 1000, 1000, 10**6]
    zero_load_map = SlotMap.balanced(SlotLoad([0] * 12, [0] * 12), 3)
    assert Counter(zero_load_map.shard_of_slot) == {0: 4, 1: 4, 2: 4}
    with pytest.raises(ValueError, match="at least one"):
        SlotMap.balanced(load, 1001)


def test_initial_slot_count_scales_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLOT_BYTES", 100)
    load = SlotLoad.in_enough_slots(
        make_corpus(spark, [(n, "x" * 99) for n in range(50)]), slots=4
    )
    assert (len(load.sizes), sum(load.sizes), sum(load.rows)) == (64, 5000, 50)


def test_shards_are_balanced_contiguous_versioned_and_written_in_order(spark, tmp_path):
    rng = random.Random(0)
    map_dir = f"{tmp_path}/maps"
    rows = [(n, "é" * rng.randrange(400)) for n in range(3000)] + [(7, "twin")] * 2
    rows += [(-n, "one of many copies") for n in range(1500)] + [
        (None, t) for t in EDGE_CASE_TEXTS
    ]
    docs = make_corpus(spark, rows)
    sharded = with_shards(docs, 8, map_dir)
    write_shards(sharded, f"{tmp_path}/shards")
    shards = [
        read_parquet_rows(tmp_path / "shards" / f"shard={shard}") for shard in range(8)
    ]
    assert in_any_order(row[:2] for shard in shards for row in shard) == in_any_order(
        rows
    )
    assert all(
        [row[-2] for row in shard] == list(range(len(shard))) for shard in shards
    )
    sizes = [sum(len((row[1] or "").encode()) + 1 for row in shard) for shard in shards]
    assert max(sizes) < 1.001 * min(sizes)

    assert in_any_order(with_shards(docs.repartition(3), 8, map_dir)) == in_any_order(
        sharded
    )
    resharded = (
        with_shards(docs, 9, map_dir)
        .select("virtual_slot", "shard", "map_version")
        .distinct()
    )
    store = SlotMapStore(spark, map_dir)
    new_map = store.load(2).shard_of_slot
    assert store.versions() == [1, 2] and store.load(1).shards == 8
    assert all(
        (new_map[slot], 2) == (shard, version)
        for slot, shard, version in rows_of(resharded)
    )
