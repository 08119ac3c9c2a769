"""Split records into shards of nearly equal byte size, using a fixed number of virtual slots.

A record's slot is a hash of its text and is independent of the number of shards. A small versioned
map assigns slots to shards. Rebalancing updates that map, so only records in reassigned slots
move. Only per-slot byte totals are collected to the driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.sources.results import Results

SLOT_MAP_NAME = "slot_map"
SHARDS_NAME = "shards"


def record_bytes() -> Column:
    """Return a record's size: the UTF-8 bytes of its ``text`` (0 if null) plus a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


@dataclass(frozen=True)
class SlotMap:
    """The slot-to-shard mapping, with each slot's size in bytes as of the last update.

    Identical texts hash to the same slot and therefore the same shard. A text is oversized if its
    duplicates fill over half a shard and make their slot larger than a whole one. Shards then
    cannot be balanced while keeping duplicates co-located, and ``spread_oversized`` selects the
    trade-off. If false, the duplicates stay together. If true, the text's hash is listed in
    ``dissolved``, and its duplicates are salted with ``doc_id`` and flagged as ``spread``. Other
    texts in that slot are unaffected.
    """

    n_shards: int
    shards: tuple[int, ...]
    slot_bytes: tuple[int, ...]
    dissolved: frozenset[int] = frozenset()

    @classmethod
    def plan(
        cls,
        docs_df: DataFrame,
        n_shards: int,
        n_slots: int = 4096,
        spread_oversized: bool = False,
    ) -> SlotMap:
        """Build the initial map for ``docs_df`` (doc_id, text). Empty input splits slots evenly."""
        return cls(0, (-1,) * n_slots, (0,) * n_slots).rebalanced(
            docs_df, n_shards, spread_oversized
        )

    @classmethod
    def load(cls, store: Results) -> SlotMap:
        """Load the latest stored version of the map."""
        rows = sorted(store.read(SLOT_MAP_NAME).collect())
        salted_hashes = frozenset(
            text_hash for row in rows for text_hash in row.dissolved
        )
        shards, slot_bytes = zip(
            *((row.shard, row.n_bytes) for row in rows), strict=True
        )
        return cls(rows[0].n_shards, shards, slot_bytes, salted_hashes)

    def save(self, store: Results) -> None:
        """Publish the map as a new version, with one row per slot. Earlier versions are retained."""
        slot = F.col("id").cast("int")
        n_slots = len(self.shards)
        salted_hashes = F.filter(
            _long_array_literal(self.dissolved), lambda x: F.pmod(x, n_slots) == slot
        )
        slot_map_df = store.spark.range(n_slots, numPartitions=1).select(
            slot.alias("virtual_slot"),
            _long_array_literal(self.shards)[slot].cast("int").alias("shard"),
            _long_array_literal(self.slot_bytes)[slot].alias("n_bytes"),
            salted_hashes.alias("dissolved"),
            F.lit(self.n_shards).alias("n_shards"),
        )
        store.write(SLOT_MAP_NAME, slot_map_df)

    def rebalanced(
        self,
        docs_df: DataFrame,
        n_shards: int,
        spread_oversized: bool = False,
        tolerance: float = 0.01,
    ) -> SlotMap:
        """Return a map rebalanced for the current records and ``n_shards``, moving few slots.

        Slots of removed shards are reassigned, largest first. Other slots move only while two
        shards differ by more than ``tolerance`` of the mean size and a move narrows the gap.
        """
        if not 0 < n_shards <= len(self.shards):
            raise ValueError(f"{len(self.shards)} slots cannot fill {n_shards} shards")
        salted_hashes = self.dissolved if spread_oversized else frozenset()
        updated = replace(self, dissolved=salted_hashes)._measured(docs_df)
        target_bytes = sum(updated.slot_bytes) / n_shards
        if spread_oversized and (
            skewed_hashes := updated._heavy_texts(docs_df, target_bytes) - salted_hashes
        ):
            updated = replace(self, dissolved=salted_hashes | skewed_hashes)._measured(
                docs_df
            )
        shards = _rebalance_shards(
            list(self.shards), updated.slot_bytes, n_shards, tolerance * target_bytes
        )
        return replace(updated, n_shards=n_shards, shards=tuple(shards))

    @property
    def imbalance(self) -> float:
        """The ratio of the largest shard size to the mean shard size, in bytes."""
        loads = [0] * self.n_shards
        for shard, n_bytes in zip(self.shards, self.slot_bytes, strict=True):
            loads[shard] += n_bytes
        return max(loads) * self.n_shards / sum(loads) if any(loads) else 1.0

    def assign(self, docs_df: DataFrame) -> DataFrame:
        """Add ``virtual_slot``, ``spread`` and ``shard`` columns, overwriting any existing ones.

        Null and duplicate ids and texts are hashed like any other value.
        """
        is_salted = F.xxhash64("text").isin(sorted(self.dissolved))
        slotted_df = docs_df.withColumns(
            {"virtual_slot": self._slot(), "spread": is_salted}
        )
        return slotted_df.withColumn(
            "shard", _long_array_literal(self.shards)[F.col("virtual_slot")].cast("int")
        )

    def _slot(self) -> Column:
        slot_hash = F.xxhash64("text")
        if self.dissolved:
            salted_hash = F.xxhash64("doc_id", "text")
            slot_hash = F.when(
                slot_hash.isin(sorted(self.dissolved)), salted_hash
            ).otherwise(slot_hash)
        return F.pmod(slot_hash, len(self.shards)).cast("int")

    def _heavy_texts(self, docs_df: DataFrame, target_bytes: float) -> set[int]:
        """Return hashes of texts totalling over half of ``target_bytes``, in slots that exceed it.

        There are fewer than two such texts per shard, so the result is safe to collect.
        """
        oversized_slots = [
            slot for slot, size in enumerate(self.slot_bytes) if size > target_bytes
        ]
        if not oversized_slots:
            return set()
        text_groups = docs_df.where(self._slot().isin(oversized_slots)).groupBy(
            F.xxhash64("text")
        )
        sizes_df = text_groups.agg(F.sum(record_bytes()).alias("n_bytes"))
        return {
            text_hash
            for text_hash, _ in sizes_df.where(
                2 * sizes_df.n_bytes > target_bytes
            ).collect()
        }

    def _measured(self, docs_df: DataFrame) -> SlotMap:
        bytes_by_slot = dict(
            docs_df.groupBy(self._slot()).agg(F.sum(record_bytes())).collect()
        )
        return replace(
            self,
            slot_bytes=tuple(
                bytes_by_slot.get(slot, 0) for slot in range(len(self.shards))
            ),
        )


def write_shards(
    docs_df: DataFrame, store: Results, n_shards: int, spread_oversized: bool = False
) -> DataFrame:
    """Publish ``docs_df`` partitioned by shard, and return the stored data.

    The slot map in ``store`` is rebalanced, or created if missing, and published as a new version.
    Large shards are written by multiple tasks.
    """
    if store.has(SLOT_MAP_NAME):
        slot_map = SlotMap.load(store).rebalanced(docs_df, n_shards, spread_oversized)
    else:
        slot_map = SlotMap.plan(docs_df, n_shards, spread_oversized=spread_oversized)
    slot_map.save(store)
    assigned_df = slot_map.assign(docs_df)
    with store.publishing(SHARDS_NAME) as output_dir:
        assigned_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
            output_dir
        )
    return store.spark.read.schema(assigned_df.schema).parquet(output_dir)


def _long_array_literal(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<long>"
    )


def _rebalance_shards(
    shards: list[int],
    slot_bytes: tuple[int, ...],
    n_shards: int,
    tolerance_bytes: float,
) -> list[int]:
    slots_by_shard: list[set[int]] = [set() for _ in range(n_shards)]
    unassigned_slots = []
    for slot, shard in enumerate(shards):
        if 0 <= shard < n_shards:
            slots_by_shard[shard].add(slot)
        else:
            unassigned_slots.append(slot)
    loads = [sum(slot_bytes[slot] for slot in slots) for slots in slots_by_shard]

    def assign_slot(slot: int, shard: int) -> None:
        shards[slot] = shard
        slots_by_shard[shard].add(slot)
        loads[shard] += slot_bytes[slot]

    # Balance non-empty slots by bytes. Balance empty slots by count, to spread future records.
    for non_empty, get_load in (
        (True, loads.__getitem__),
        (False, lambda shard: len(slots_by_shard[shard])),
    ):
        heap = sorted((get_load(shard), shard) for shard in range(n_shards))
        for slot in sorted(unassigned_slots, key=lambda slot: -slot_bytes[slot]):
            if (slot_bytes[slot] > 0) == non_empty:
                assign_slot(slot, target_shard := heap[0][1])
                heapq.heapreplace(heap, (get_load(target_shard), target_shard))

    while True:
        target_shard, *other_shards = sorted(range(n_shards), key=loads.__getitem__)
        for source_shard in reversed(other_shards):
            gap = loads[source_shard] - loads[target_shard]
            movable_slots = [
                slot
                for slot in slots_by_shard[source_shard]
                if 0 < slot_bytes[slot] < gap
            ]
            if gap > tolerance_bytes and movable_slots:
                break
        else:
            return shards
        slot = min(
            movable_slots, key=lambda slot: (abs(gap - 2 * slot_bytes[slot]), slot)
        )
        slots_by_shard[source_shard].remove(slot)
        loads[source_shard] -= slot_bytes[slot]
        assign_slot(slot, target_shard)
