"""Document fingerprints from the phrases of a Lempel-Ziv parse.

A text is parsed into phrases, each the shortest one not seen before in it. Texts
that compress well together share phrases, so the overlap of two phrase sets is a
likeness close to what compressing both at once would show. The fingerprint keeps
eight bits of the smallest phrase hash in each of ``SLOTS`` equal shares of the
hash range, as hexadecimal text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.common import bounded

SLOTS = 128
_UP = 0x9E3779B97F4A7C15
_DOWN = pow(_UP, -1, 1 << 64)


def parse(text: str) -> list[int]:
    """Where the phrases of ``text`` end. The last phrase may have been seen before."""
    seen: set[str] = set()
    add, ends, start = seen.add, [], 0
    for end in range(1, len(text) + 1):
        phrase = text[start:end]
        if phrase not in seen:
            add(phrase)
            ends.append(end)
            start = end
    if start < len(text):
        ends.append(len(text))
    return ends


class Fingerprinter:
    """Holds the powers that hash all phrases of a text at once, as differences of running polynomial sums."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def _hashes(self, text: str, ends: np.ndarray) -> np.ndarray:
        n = len(text)
        if n >= len(self.up):
            self.up, self.down = (np.cumprod(np.array([1] + [b] * (2 * n), np.uint64), dtype=np.uint64) for b in (_UP, _DOWN))
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(points * self.up[:n], out=total[1:])
        starts = np.concatenate([[0], ends[:-1]])
        h = (total[ends] - total[starts]) * self.down[starts]
        for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):  # mixes high bits into low ones and back
            h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
        return h ^ (h >> np.uint64(33))

    def fingerprint(self, text: str) -> str:
        smallest = np.full(SLOTS, np.iinfo(np.uint64).max)
        if text:
            h = self._hashes(text, np.array(parse(text)))
            np.minimum.at(smallest, (h % np.uint64(SLOTS)).astype(np.int64), h // np.uint64(SLOTS))
        empty = smallest == np.iinfo(np.uint64).max
        return np.where(empty, 0, smallest % np.uint64(255) + np.uint64(1)).astype(np.uint8).tobytes().hex()


def fingerprint(df: DataFrame, text_column: str = "text", fingerprint_column: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of each whole text. Equal texts have equal fingerprints; null counts
    as empty, and an empty text has a fingerprint of zeros."""
    if fingerprint_column in df.columns:
        raise ValueError(f"the table already has a column {fingerprint_column}")
    place = df.columns.index(text_column)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maker = Fingerprinter()
        for batch in bounded(batches):
            made = pa.array([maker.fingerprint(t or "") for t in batch.column(place).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, fingerprint_column])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(fingerprint_column, T.StringType())]))


def estimate_likeness(a: list[str], b: list[str]) -> np.ndarray:
    """Likeness of fingerprints pair by pair: the share of equal slots among those that either text fills."""
    a, b = (np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(-1, SLOTS) for x in (a, b))
    filled = ((a > 0) | (b > 0)).sum(axis=1)
    equal = ((a == b) & (a > 0)).sum(axis=1)
    # Slots of different phrases agree by chance once in 255.
    share = np.maximum(0, (equal / np.maximum(filled, 1) - 1 / 255) / (1 - 1 / 255))
    return np.where(filled == 0, 1.0, share)


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated share of common phrases of two fingerprinted texts, from 0 to 1: 1 for two empty texts,
    null if a fingerprint is null."""
    out, known = pd.Series(np.nan, a.index), a.notna() & b.notna()
    out[known] = estimate_likeness(a[known].tolist(), b[known].tolist())
    return out.astype(object).where(known, None)
