"""Whitening of embeddings onto the leading components of their covariance.

Vectors are put on a fixed integer grid, and each distinct one counts once in
the fit. Spark sums their covariance; its size depends on the dimension alone.
The leading eigenvalues are found by spectrum slicing: the signs in an LDLᵀ
factorisation of the shifted covariance count the eigenvalues above the shift,
so bisection isolates the k-th one, Rayleigh quotient iteration converges to it,
and two more counts certify that it is the k-th.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import bounded, stored

#: Steps of the grid in a unit.
GRID = 256
EPS = float(np.finfo(np.float64).eps)


def tridiagonal(matrix: np.ndarray) -> tuple[list[float], list[float]]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one, by reflections."""
    a = matrix.copy()
    beside = [0.0]
    for k in range(len(a) - 1):
        x, rest = a[k + 1 :, k], a[k + 1 :, k + 1 :]
        beside.append(float(x @ x))
        v = x.copy()
        v[0] += np.copysign(np.sqrt(beside[-1]), x[0])
        if norm := np.linalg.norm(v):
            v /= norm
            p = 2 * (rest @ v)
            q = p - (p @ v) * v
            rest -= np.outer(v, q) + np.outer(q, v)
    return np.diagonal(a).tolist(), beside


def eigenvalues_above(diagonal: list[float], beside: list[float], shift: float) -> int:
    """How many eigenvalues lie above ``shift``: as many as D has positive entries in the LDLᵀ factorisation of the shifted matrix."""
    above, d, tiny = 0, 1.0, EPS**2 * (abs(shift) + max(map(abs, diagonal)) + 1e-280)
    for a, b in zip(diagonal, beside, strict=True):
        d = a - shift - b / d or tiny
        above += d > 0
    return above


def _without(x: np.ndarray, found: list[np.ndarray]) -> np.ndarray:
    """The unit vector of what ``x`` has outside the vectors already found."""
    for _ in range(2):
        for v in found:
            x = x - (x @ v) * v
        x = x / np.linalg.norm(x)
    return x


def _refined(matrix: np.ndarray, shift: float, x: np.ndarray, found: list[np.ndarray], size: float) -> tuple[float, np.ndarray, float]:
    """Rayleigh quotient iteration from ``x``: eigenvalue, vector and the norm of what the equation misses."""
    best = (0.0, x, np.inf)
    for turn in range(30):
        shifted = matrix - shift * np.eye(len(matrix))
        try:
            y = np.linalg.solve(shifted, x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            y = np.linalg.solve(shifted + EPS * size * np.eye(len(matrix)), x)
        x = _without(y, found)
        value = float(x @ matrix @ x)
        missed = float(np.linalg.norm(matrix @ x - value * x))
        if missed < best[2]:
            best = value, x, missed
        elif turn > 3:
            break
        if turn:  # the first turns stay with the given shift
            shift = value
    return best


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix in falling order, and their unit vectors as columns."""
    size = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    if size == 0:
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    slack = 8 * len(matrix) * EPS * size
    diagonal, beside = tridiagonal(matrix)
    above = {-size - slack: len(matrix), size + slack: 0}  # eigenvalues above each shift tried so far
    values: list[float] = []
    vectors: list[np.ndarray] = []

    def slice_at(shift: float) -> int:
        above[shift] = eigenvalues_above(diagonal, beside, shift)
        return above[shift]

    for k in range(1, count + 1):
        start = _without(np.random.default_rng(k).standard_normal(len(matrix)), vectors)
        while True:
            low, high = max(s for s, n in above.items() if n >= k), min(s for s, n in above.items() if n < k)
            narrow = high - low <= slack
            if narrow or (above[low], above[high]) == (k, k - 1):
                value, vector, missed = _refined(matrix, (low + high) / 2, start, vectors, size)
                if narrow or missed <= slack and slice_at(value + 2 * slack) < k <= slice_at(value - 2 * slack):
                    break
            slice_at((low + high) / 2)
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).T


class Whitening(NamedTuple):
    """``n`` distinct vectors with ``sums`` per dimension; ``values`` and ``vectors`` of the leading components
    (0 where the data have no spread), the covariance's ``trace``, and ``identity_error``: the largest entry by which
    the covariance of the whitened vectors departs from the identity."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float

    def project(self, x: np.ndarray) -> np.ndarray:
        """Grid vectors on each component, over the root of its eigenvalue; NaN for a component without spread."""
        spread = np.where(self.values > 0, self.values, np.nan)
        return (x - np.array([s / self.n for s in self.sums])) @ self.vectors / np.sqrt(spread)


def _on_grid(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector in a column: the rows that have it and their grid coordinates. Vectors that are null or
    empty, or have null or non-finite entries, are left out."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    finite = np.isfinite(entries)
    bad = np.bincount(np.repeat(np.arange(len(lengths)), lengths)[~finite], minlength=len(lengths)) > 0
    with np.errstate(over="ignore"):
        scaled = np.floor(np.where(finite, entries, 0) * GRID)
    x = np.clip(scaled, -(2.0**63), 2.0**63 - 1024).astype(np.int64)
    x[scaled >= 2.0**63] = np.iinfo(np.int64).max
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero((lengths == length) & ~bad)
        if len(rows):
            yield rows, x[starts[rows, None] + np.arange(length)]


def _packed(x: np.ndarray) -> list[bytes]:
    """Each row as its width in bytes and its numbers. Equal rows give equal bytes, other rows other bytes."""
    small = np.abs(x.astype(np.float64)).max(axis=1) < 2**15
    return [(b"\2" + r.astype("<i2").tobytes()) if s else (b"\x08" + r.astype("<i8").tobytes()) for r, s in zip(x, small.tolist(), strict=True)]


def _unpacked(column: pa.BinaryArray) -> Iterator[np.ndarray]:
    """The rows that :func:`_packed` wrote, all of one length, as a matrix for each width."""
    widths: dict[int, list[bytes]] = {}
    for row in column.to_pylist():
        widths.setdefault(row[0], []).append(row[1:])
    for width, rows in widths.items():
        yield np.frombuffer(b"".join(rows), f"<i{width}").astype(np.int64).reshape(len(rows), -1)


def _summed(rows: DataFrame, part: Callable[[Iterable[pa.RecordBatch]], dict[int, np.ndarray]], kind: str) -> DataFrame:
    """``part`` gives each task's arrays by key; the result holds one row for each key: ``key`` and the sum of its arrays,
    as the bytes of ``kind``. Tasks hold their own keys only."""
    def local(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = part(batches)
        for key, array in found.items():
            yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.int64()), "sums": [array.astype(kind).tobytes()]})

    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, array in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[key] = sums.get(key, 0) + np.frombuffer(array, kind)
        for key, array in sums.items():
            yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.int64()), "sums": [array.tobytes()]})

    return rows.mapInArrow(local, "key long, sums binary").repartition("key").mapInArrow(total, "key long, sums binary")


def _totals(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    """The sums of the upper (0) and lower (1) 32 bits in each dimension, which stay exact for any number of vectors."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for x in _unpacked(batch.column(0)):
            for key, half in enumerate((x >> 32, x & 0xFFFFFFFF)):
                sums[key] = sums.get(key, 0) + half.sum(axis=0)
    return sums


def _second_moments(of: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterable[pa.RecordBatch]], dict[int, np.ndarray]]:
    """Row by row, the sum over all vectors of the products of the centred numbers that ``of`` makes from them."""
    def part(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
        total = 0
        for batch in batches:
            for x in _unpacked(batch.column(0)):
                y = of(x)
                total = total + y.T @ y
        return dict(enumerate(total)) if isinstance(total, np.ndarray) else {}

    return part


def _matrix(sums: DataFrame, n: int) -> np.ndarray:
    return np.array([np.frombuffer(r["sums"]) for r in sums.orderBy("key").collect()]) / n


def fit(df: DataFrame, column: str = "embedding", components: int = 4) -> Whitening | None:
    """The whitening of the distinct grid vectors in ``column``, or None if there are none.

    Repeated vectors count once. If vectors differ in length, those of the most
    frequent length (of two such, the greater) are fitted. A component without
    spread has the eigenvalue 0. What the driver gets is the covariance
    matrix, whose size depends on the dimension only.
    """
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            for _, x in _on_grid(batch.column(0)):
                yield pa.RecordBatch.from_pydict({"length": pa.array([x.shape[1]] * len(x), pa.int32()), "x": pa.array(_packed(x), pa.binary())})

    vectors = df.select(F.col(column).cast("array<double>").alias("v")).mapInArrow(pack, "length int, x binary")
    distinct = stored(vectors.distinct(), "distinct-vectors")
    most = distinct.groupBy("length").count().orderBy(F.desc("count"), F.desc("length")).first()
    if most is None:
        return None
    length, n = most
    fitted = distinct.where(F.col("length") == length).select("x")
    upper, lower = (np.frombuffer(r["sums"], "<i8").tolist() for r in _summed(fitted, _totals, "<i8").orderBy("key").collect())
    sums = [(a << 32) + b for a, b in zip(upper, lower, strict=True)]
    mean = np.array([s / n for s in sums])
    covariance = _matrix(_summed(fitted, _second_moments(lambda x: x - mean), "<f8"), n)
    covariance = (covariance + covariance.T) / 2
    values, directions = leading_eigenpairs(covariance, min(components, length))
    values = np.where(values > 64 * length * EPS * max(values[0], 0), values, 0)
    model = Whitening(n, sums, values, directions, float(np.trace(covariance)), 0.0)
    used = int((values > 0).sum())
    if not used:
        return model
    whitened = _matrix(_summed(fitted, _second_moments(lambda x: model.project(x)[:, :used]), "<f8"), n)
    return model._replace(identity_error=float(np.abs(whitened - np.eye(used)).max()))


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """The exact sum over dimensions of (n * x - sum)²; null beyond 38 digits."""
    largest = (max(abs(int(x.max())), abs(int(x.min()))) * n + max(map(abs, sums))) ** 2 * len(sums)
    if largest < 2**63:
        return pa.array(((n * x - np.array(sums)) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    exact = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return pa.array([v if v < 10**38 else None for v in exact.tolist()], pa.decimal128(38, 0))


def whiten(df: DataFrame, model: Whitening | None, column: str = "embedding", id_column: str = "vec_id") -> DataFrame:
    """One row for each vector and component: the id, ``component`` from 1, ``deviation`` (exact squared distance from the
    mean, times n²), ``whitened`` (null for a component without spread) and ``explained`` (the component's share of the variance).

    Rows whose vector is null, empty, of another length than the model's or with
    null or non-finite entries are left out. Repeated rows and ids stay.
    """
    id_type = df.schema[id_column].dataType.simpleString()
    out = f"`{id_column}` {id_type}, component int, deviation decimal(38,0), whitened double, explained double"
    if model is None:
        return df.sparkSession.createDataFrame([], out)
    k = len(model.values)
    explained = model.values / model.trace if model.trace > 0 else np.zeros(k)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            for rows, x in _on_grid(batch.column(1)):
                if x.shape[1] != len(model.sums):
                    continue
                each = np.repeat(np.arange(len(rows)), k)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows[each])), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                    _deviations(x, model.n, model.sums).take(pa.array(each)), pa.array(model.project(x).ravel(), from_pandas=True),
                    pa.array(np.tile(explained, len(rows)))], names=[id_column, "component", "deviation", "whitened", "explained"])

    return df.select(id_column, F.col(column).cast("array<double>").alias("_vector")).mapInArrow(project, out)
