"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

Two fingerprints that differ in at most ``distance`` bits must be close in one of
several groups of bits. Bits that agree with each other across documents go into
the same group, so that the groups are nearly independent, and each group gets an
allowance of its own: a dynamic programme shares out the allowances so that the
fewest candidates are expected. Fingerprints that meet under a group's value are
compared in full, and the links among them are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import bounded, stored
from cohortlens.llm.components import connected_components

SHINGLE, DISTANCE, SEED = 3, 3, 42
#: Fingerprints that the groups and allowances are fitted on. Results don't depend on them, only the number of comparisons.
FITTED_ON = 3000
#: What a comparison costs, in rows written to the shuffle.
COMPARISON = 0.02
#: Groups of more fingerprints are searched from one to the next instead of pair by pair.
CROWD = 32
_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.int64)


def simhash(text: str, shingle: int = SHINGLE) -> int:
    """64 bits; each is set if more than half of the shingles' hashes have it. 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: len(words) - width] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    h = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1 :].tolist(), strict=True)], np.uint64)
    counts = np.bincount((h.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256).ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(2 * counts.ravel() > len(h), bitorder="little").tobytes(), "little")


def fingerprint(df: DataFrame, text_column: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """One column ``fingerprint`` (long) beside the columns of ``df`` other than the text."""
    others = [c for c in df.columns if c != text_column]
    rows = df.select(F.col(text_column), *others)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            made = np.array([simhash(t or "", shingle) for t in batch.column(0).to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(made)], [*others, "fingerprint"])

    kinds = "".join(f"`{c}` {df.schema[c].dataType.simpleString()}, " for c in others)
    return rows.mapInArrow(run, f"{kinds}fingerprint long")


class Group(NamedTuple):
    bits: tuple[int, ...]
    allowance: int  # differing bits to look for within the group


def group_bits(sample: np.ndarray, n_groups: int) -> list[tuple[int, ...]]:
    """Bits in groups of equal size: each group starts with a free bit and takes those that go with its bits most."""
    sample = sample if len(sample) else np.zeros(1, np.uint64)
    bits = (sample[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(float)
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0))
    likeness = np.abs(centred.T @ centred) / np.maximum(np.outer(spread, spread), 1e-9)
    free, groups = set(range(64)), []
    for n in range(n_groups, 0, -1):
        group = [min(free)]
        free.remove(group[0])
        for _ in range(len(free) // n if n > 1 else len(free)):
            if len(group) >= -(-64 // n_groups):
                break
            group.append(max(sorted(free), key=lambda b: likeness[b, group].sum()))
            free.remove(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def plan(sample: np.ndarray, total: int, distance: int) -> list[Group]:
    """Groups and allowances with the least expected work for ``total`` fingerprints.

    Allowances plus one must add up to ``distance`` plus one; a group may also get
    none and be left out. The candidates of an allowance are estimated from all
    pairs of the sample.
    """
    best, chosen = float("inf"), []
    for n_groups in range(1, distance + 2):
        groups = group_bits(sample, n_groups)
        # state: allowances given out so far -> (cost, groups)
        states: dict[int, tuple[float, list[Group]]] = {0: (0.0, [])}
        for bits in groups:
            part = sample & np.uint64(sum(1 << b for b in bits))
            apart = np.bincount(np.concatenate([np.bitwise_count(part[k + 1 :] ^ part[k]) for k in range(len(part) - 1)] or [np.array([64])]), minlength=65)
            within = (np.cumsum(apart) + 1) / apart.sum()
            following: dict[int, tuple[float, list[Group]]] = {}
            for used, (cost, given) in states.items():
                for share in range(distance + 2 - used):
                    rows = sum(comb(len(bits), k) for k in range(share)) * total
                    more = cost + rows + COMPARISON * within[share - 1] * total**2 / 2 if share else cost
                    if used + share not in following or more < following[used + share][0]:
                        following[used + share] = more, [*given, Group(bits, share - 1)] if share else given
            states = following
        if states[distance + 1][0] < best:
            best, chosen = states[distance + 1]
    return chosen


def keys_of(fingerprints: np.ndarray, groups: list[Group]) -> Iterator[np.ndarray]:
    """Keys under which fingerprints meet: each group's value, and its values with allowed bits turned."""
    for n, group in enumerate(groups):
        mask = np.uint64(sum(1 << b for b in group.bits))
        for turned in range(group.allowance + 1):
            for bits in combinations(group.bits, turned):
                value = fingerprints & mask ^ np.uint64(sum(1 << b for b in bits))
                yield value * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n)


def linked(fingerprints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, int]]:
    """Links that connect what is connected among ``fingerprints``, as positions and the position they link to.
    Every fingerprint is linked once at most, however many lie close together."""
    rest = np.arange(len(fingerprints))
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(fingerprints[rest] ^ fingerprints[at]) <= distance
            if near.any():
                yield rest[near], at
                reached += rest[near].tolist()
                rest = rest[~near]


def _links(batches: Iterable[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links among the rows (key, fingerprint, id) of equal key, which come together."""

    def within(key: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        a, b, prints = [], [], prints.view(np.uint64)  # signed numbers are counted without their sign
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(starts, len(key)))
        for start, size in zip(starts[sizes > CROWD].tolist(), sizes[sizes > CROWD].tolist(), strict=True):
            for near, at in linked(prints[start : start + size], distance):
                a.append(ids[start + near])
                b.append(np.full(len(near), ids[start + at]))
        left = np.repeat(np.where(sizes > CROWD, 0, sizes), sizes) - (np.arange(len(key)) - np.repeat(starts, sizes))
        for step in range(1, CROWD):
            at = np.flatnonzero(left > step)
            if not len(at):
                break
            at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
            a.append(ids[at])
            b.append(ids[at + step])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x or [np.zeros(0, np.int64)])) for x in (a, b)], ["a", "b"])

    held = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns, strict=True)]
        if len(held[0]) and held[0][0] != held[0][-1]:
            cut = int(np.searchsorted(held[0], held[0][-1]))
            yield within(*(h[:cut] for h in held))
            held = [h[cut:] for h in held]
    if len(held[0]):
        yield within(*held)


def near_duplicates(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``id_column``, ``fingerprint`` (long) and ``component_id`` of every document: the smallest id reachable
    by links of at most ``distance`` differing bits.

    A null text counts as empty, and texts without words have fingerprint 0, linked
    like any other. A row with a null id joins the component of equal fingerprints
    but links nothing itself. Rows of equal id belong to one component.
    """
    prints = stored(fingerprint(df.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")), "text", shingle), "simhash")
    # Equal fingerprints are compared once, under their smallest id.
    distinct = stored(prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("first")), "simhash-distinct")
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(FITTED_ON).toArrow().column("fingerprint").to_numpy().view(np.uint64)
    groups = plan(sample, distinct.count(), distance)

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key in keys_of(batch.column(0).to_numpy().view(np.uint64), groups):
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *batch.columns], ["key", "fingerprint", "first"])

    met = distinct.mapInArrow(meet, "key long, fingerprint long, first long").repartition("key").sortWithinPartitions("key")
    links = met.mapInArrow(lambda batches: _links(batches, distance), "a long, b long")
    # An id given to several texts links their fingerprints.
    reused = prints.groupBy("id").agg(F.count_distinct("fingerprint").alias("n")).where("n > 1")
    same_id = prints.join(reused, "id").join(distinct, "fingerprint").select(F.col("id").alias("a"), F.col("first").alias("b"))
    components = connected_components(links.union(same_id))
    found = distinct.join(components, distinct["first"] == components["id"], "left").select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(found, "fingerprint", "left").select(F.col("id").alias(id_column), "fingerprint", "component_id")
