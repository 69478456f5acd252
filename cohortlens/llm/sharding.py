"""Shards of near-equal size by fixed virtual slots.

Every record hashes to one of a few thousand slots, which never change. Only the
map from slots to shards decides where a slot's records go. The map is made from
the bytes in each slot, stored under a version number, and edited when sizes
drift: slots move one at a time, and all others stay where they are.
"""

from __future__ import annotations

import heapq
import os
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
SLOT_MAP = "slot int, shard int, bytes long, n_records long, first_place long"


def slot_of(*columns: str | Column) -> Column:
    """The virtual slot of a record, from all its identifying columns; nulls hash like any other value."""
    return F.pmod(F.xxhash64(*columns), F.lit(SLOTS)).cast("int")


def slot_sizes(df: DataFrame, slot_column: str = "virtual_slot", size_column: str = "size") -> dict[int, tuple[int, int]]:
    """Bytes and records of each slot that has any: ``SLOTS`` rows at most."""
    rows = df.groupBy(slot_column).agg(F.sum(size_column), F.count(F.lit(1))).collect()
    return {slot: (int(size), n) for slot, size, n in rows}


def assign(sizes: dict[int, tuple[int, int]], n_shards: int) -> dict[int, int]:
    """A first map: the largest slot goes to the emptiest shard, and so on."""
    loads = [(0, shard) for shard in range(n_shards)]
    shards = {}
    for slot, (size, _) in sorted(sizes.items(), key=lambda x: (-x[1][0], x[0])):
        load, shard = heapq.heappop(loads)
        shards[slot] = shard
        heapq.heappush(loads, (load + size, shard))
    return shards


def rebalance(shards: dict[int, int], sizes: dict[int, tuple[int, int]], n_shards: int, tolerance: float = 0.01) -> dict[int, int]:
    """An edited map for new sizes or more shards.

    While the fullest shard is over the mean by more than ``tolerance``, the slot of
    it that best closes the gap to the emptiest shard moves there. New slots start
    in the emptiest shard.
    """
    edited = {slot: shard for slot, shard in shards.items() if slot in sizes and shard < n_shards}
    held: dict[int, set[int]] = defaultdict(set)
    loads = dict.fromkeys(range(n_shards), 0)
    for slot, shard in edited.items():
        held[shard].add(slot)
        loads[shard] += sizes[slot][0]

    def put(slot: int, shard: int) -> None:
        edited[slot] = shard
        held[shard].add(slot)
        loads[shard] += sizes[slot][0]

    for slot in sorted(sizes.keys() - edited.keys(), key=lambda s: (-sizes[s][0], s)):
        put(slot, min(loads, key=lambda s: (loads[s], s)))
    mean = sum(loads.values()) / n_shards
    while True:
        full, empty = max(loads, key=lambda s: (loads[s], -s)), min(loads, key=lambda s: (loads[s], s))
        gap = loads[full] - loads[empty]
        movable = [s for s in held[full] if 0 < sizes[s][0] < gap]
        if loads[full] <= mean * (1 + tolerance) or not movable:
            return edited
        slot = min(movable, key=lambda s: (abs(gap / 2 - sizes[s][0]), s))
        held[full].remove(slot)
        loads[full] -= sizes[slot][0]
        put(slot, empty)


def store_map(spark: SparkSession, folder: str, version: int, shards: dict[int, int], sizes: dict[int, tuple[int, int]]) -> DataFrame:
    """Write a map as ``version`` and read it back. Its rows also say at which place of its shard each slot begins."""
    places: dict[int, int] = defaultdict(int)
    rows = []
    for slot, shard in sorted(shards.items()):
        size, n = sizes[slot]
        rows.append((slot, shard, size, n, places[shard]))
        places[shard] += n
    path = os.path.join(folder, f"version={version}")
    spark.createDataFrame(rows, SLOT_MAP).coalesce(1).write.parquet(path)
    return read_map(spark, folder, version)


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema(SLOT_MAP).parquet(os.path.join(folder, f"version={version}"))


def place(df: DataFrame, slot_map: DataFrame, order: list[str], slot_column: str = "virtual_slot") -> DataFrame:
    """``df`` with ``shard`` and ``place``, its position in the shard, counted from 0 without gaps.

    Records are numbered within their slot, by ``order``; the map adds where the slot
    begins. No task sees a whole shard. The map has ``SLOTS`` rows at most, so it is broadcast.
    """
    within = Window.partitionBy(slot_column).orderBy(*order)
    begins = slot_map.select(F.col("slot").alias(slot_column), "shard", "first_place")
    return (df.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(begins), slot_column)
            .withColumn("place", F.col("place") + F.col("first_place")).drop("first_place"))
