"""Shard documents using a fixed set of virtual slots.

Each document ID hashes permanently to one of thousands of slots. Slots are assigned to shards by
byte size, and the assignment is stored as a small versioned map. Adding or removing shards, or
rebalancing after the corpus changes, updates the map: only a few slots move, and all other
documents stay in their shards.
"""

from __future__ import annotations

import heapq
import json
import re
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stashlens.llm.columns import document_key, pack_rows, unpack_rows, text_or_empty
from stashlens.sources.files import Location
from stashlens.sources.literals import from_rows

SLOTS = 4096
# Each slot is sorted by a single task, so the initial map uses more slots if they would exceed this.
SLOT_BYTES = 1 << 30
MAX_SLOTS = 1 << 18

_MAP_FILE_PATTERN = re.compile(r"slot-map-(\d+)\.json")

# A shard's slots as (bytes, slot), in ascending order.
ShardSlots = list[tuple[int, int]]


@dataclass(frozen=True)
class SlotLoad:
    """Row count and byte size of each virtual slot."""

    rows: Sequence[int]
    sizes: Sequence[int]

    @classmethod
    def of(cls, docs: DataFrame, slots: int = SLOTS) -> SlotLoad:
        row_counts, sizes = [0] * slots, [0] * slots
        totals = docs.groupBy(_virtual_slot(slots)).agg(
            F.count("*"), F.sum(record_size())
        )
        for slot, count, size in totals.collect():
            row_counts[slot], sizes[slot] = count, size
        return cls(row_counts, sizes)

    @classmethod
    def in_enough_slots(cls, docs: DataFrame, slots: int = SLOTS) -> SlotLoad:
        load = cls.of(docs, slots)
        required_slots = min(
            1 << (sum(load.sizes) // SLOT_BYTES).bit_length(), MAX_SLOTS
        )
        return cls.of(docs, required_slots) if required_slots > slots else load


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards."""

    version: int
    shards: int
    shard_of_slot: Sequence[int]

    @classmethod
    def balanced(cls, load: SlotLoad, shards: int) -> SlotMap:
        """Create the initial map, balancing shard sizes as evenly as whole slots allow."""
        unassigned = cls(0, shards, [shards] * len(load.sizes))
        return unassigned.rebalanced(load, shards, tolerance=0.0)

    def rebalanced(
        self, load: SlotLoad, shards: int, tolerance: float = 0.01
    ) -> SlotMap:
        """Return the rebalanced map as a new version, or this map if nothing changes.

        Slots of removed shards are reassigned to the least loaded shards, largest slot first. Slots
        then move from the largest shard to the smallest until the two differ by at most
        ``tolerance`` times the mean size, or no move would reduce the gap.
        """
        if not 0 < shards <= len(self.shard_of_slot) == len(load.sizes):
            raise ValueError(
                "Map and load need the same slots, and at least one for each shard."
            )
        shard_slots = _assign_orphan_slots(self.shard_of_slot, load.sizes, shards)
        _rebalance_shards(shard_slots, tolerance * sum(load.sizes) / shards)
        assignments = sorted(
            (slot, shard)
            for shard, entries in enumerate(shard_slots)
            for _, slot in entries
        )
        new_mapping = [shard for _, shard in assignments]
        is_unchanged = shards == self.shards and new_mapping == list(self.shard_of_slot)
        return self if is_unchanged else SlotMap(self.version + 1, shards, new_mapping)


class SlotMapStore:
    """Stores slot map versions as immutable JSON files in one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def versions(self) -> list[int]:
        folder = Location(self._spark, self._folder)
        names = folder.child_names() if folder.exists() else []
        return sorted(
            int(match[1])
            for name in names
            if (match := _MAP_FILE_PATTERN.fullmatch(name))
        )

    def load(self, version: int) -> SlotMap:
        return SlotMap(**json.loads(self._file(version).read_text()))

    def save(self, slot_map: SlotMap) -> None:
        self._file(slot_map.version).create_text(json.dumps(asdict(slot_map)))

    def _file(self, version: int) -> Location:
        return Location(self._spark, f"{self._folder}/slot-map-{version:06d}.json")


def record_size() -> Column:
    """Return the text's UTF-8 length plus one separator byte, so empty texts have nonzero size."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def with_shards(
    docs: DataFrame, shards: int, map_folder: str, slots: int = SLOTS
) -> DataFrame:
    """Add ``virtual_slot``, ``shard``, a contiguous ``position`` in the shard, and ``map_version``.

    The latest map in ``map_folder`` is rebalanced for these documents and saved as a new version
    if it changed. ``slots`` is the minimum slot count for the initial map; later versions keep that
    map's count. Use at least 100 slots per shard.

    Positions are ordered by slot, ID and text hash. Rows with the same ID share a slot, and
    duplicate rows get adjacent positions. Rows with a null ID are assigned by their text.
    """
    store = SlotMapStore(docs.sparkSession, map_folder)
    latest_map = store.load(versions[-1]) if (versions := store.versions()) else None
    if latest_map:
        load = SlotLoad.of(docs, len(latest_map.shard_of_slot))
        slot_map = latest_map.rebalanced(load, shards)
    else:
        load = SlotLoad.in_enough_slots(docs, slots)
        slot_map = SlotMap.balanced(load, shards)
    if slot_map is not latest_map:
        store.save(slot_map)

    shard_row_counts, slot_offsets = [0] * shards, []
    for slot, shard in enumerate(slot_map.shard_of_slot):
        slot_offsets.append((slot, shard, shard_row_counts[shard]))
        shard_row_counts[shard] += load.rows[slot]
    slot_offsets = from_rows(
        docs.sparkSession, slot_offsets, "virtual_slot int, shard int, offset long"
    )
    packed_df = pack_rows(
        docs, virtual_slot=_virtual_slot(len(load.rows)), key=document_key()
    )
    row_number = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("key"))
    # The broadcast table has only one row per slot.
    return unpack_rows(
        packed_df.withColumn("number", row_number).join(
            F.broadcast(slot_offsets), "virtual_slot"
        ),
        virtual_slot=F.col("virtual_slot"),
        shard=F.col("shard"),
        position=F.col("offset") + F.col("number") - 1,
        map_version=F.lit(slot_map.version),
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the result of ``with_shards`` to a new directory, partitioned by shard.

    Multiple tasks may write to one shard. Reading its files in name order yields rows in position
    order.
    """
    sort_columns = ("shard", "position")
    sorted_df = sharded.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _virtual_slot(slots: int) -> Column:
    text_if_no_id = F.when(F.isnull("doc_id"), text_or_empty())
    return F.pmod(F.xxhash64("doc_id", text_if_no_id), F.lit(slots)).cast("int")


def _assign_orphan_slots(
    shard_of_slot: Sequence[int], sizes: Sequence[int], shards: int
) -> list[ShardSlots]:
    """Reassign slots whose shard does not exist, and return each shard's slots."""
    shard_slots = [[] for _ in range(shards)]
    orphans = []
    for slot, shard in enumerate(shard_of_slot):
        (shard_slots[shard] if shard < shards else orphans).append((sizes[slot], slot))
    # Balance empty slots by count so that future documents are also distributed evenly.
    for is_empty, cost in ((False, lambda size: size), (True, lambda size: 1)):
        load_heap = [
            (sum(cost(size) for size, _ in entries), i)
            for i, entries in enumerate(shard_slots)
        ]
        heapq.heapify(load_heap)
        for size, slot in sorted(orphans, reverse=True):
            if (size == 0) == is_empty:
                total, shard = load_heap[0]
                shard_slots[shard].append((size, slot))
                heapq.heapreplace(load_heap, (total + cost(size), shard))
    return [sorted(entries) for entries in shard_slots]


def _rebalance_shards(shard_slots: list[ShardSlots], max_gap: float) -> None:
    """Move slots from the largest shard to the smallest, picking sizes closest to half the gap."""
    totals = sorted(
        (sum(size for size, _ in entries), shard)
        for shard, entries in enumerate(shard_slots)
    )
    while len(totals) > 1 and (gap := totals[-1][0] - totals[0][0]) > max_gap:
        source_size, source = totals.pop()
        index = bisect_left(shard_slots[source], (gap / 2, 0))
        nearest = shard_slots[source][max(index - 1, 0) : index + 1]
        if candidates := [entry for entry in nearest if 0 < entry[0] < gap]:
            moved = min(candidates, key=lambda entry: abs(entry[0] - gap / 2))
            target_size, target = totals.pop(0)
            shard_slots[source].remove(moved)
            insort(shard_slots[target], moved)
            insort(totals, (source_size - moved[0], source))
            insort(totals, (target_size + moved[0], target))
