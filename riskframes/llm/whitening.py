"""Whitening of vectors: centred, turned to their main axes and scaled to unit variance.

The axes come from a QR decomposition of all centred vectors, taken block by
block: each task reduces its rows to one small triangular factor, and factors are
reduced again until one is left. Its singular values and vectors give variances
and axes without ever multiplying out a covariance matrix, which would square the
rounding errors. Equal vectors count once, so copies don't pull the axes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframes.llm.bidiagonal import leading_eigenpairs
from riskframes.llm.work import store

COMPONENTS = 16
FACTORS_TOGETHER = 16  # triangular factors that one task, and at last the driver, reduces to one
LARGEST_LONG = 2**63 - 1


@dataclass(frozen=True)
class Axes:
    """What whitens vectors of one length."""

    n: int  # distinct vectors
    sums: list[int]  # of each dimension, exact
    scale: np.ndarray  # dimensions x components: unit axes over their standard deviations
    explained: np.ndarray  # share of the total variance, per component

    def centre(self, rows: np.ndarray) -> np.ndarray:
        """Rows less their mean; its whole part goes first, so large offsets cost no precision."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        return (rows - whole) - np.array([s % self.n / self.n for s in self.sums])

    def deviation(self, rows: np.ndarray) -> list[int | None]:
        """Sum over dimensions of ``(n * x - sum) ** 2``, exact; null beyond 64 bits."""
        if (np.square(self.centre(rows) * self.n).sum(1) < 2**62).all():
            return np.square(rows * self.n - np.array(self.sums, np.int64)).sum(1).tolist()
        exact = [sum((int(x) * self.n - s) ** 2 for x, s in zip(row, self.sums, strict=True)) for row in rows]
        return [x if x <= LARGEST_LONG else None for x in exact]


def _by_length(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Non-empty vectors of a batch by their length: ``(length, places in the batch, rows)``."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for size in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == size)
        yield int(size), at, column.take(pa.array(at)).flatten().to_numpy().reshape(-1, size)


def _sums(distinct: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """Per vector length: how many there are, and the exact sum of each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(size, len(rows), rows.sum(0).tolist()) for size, _, rows in _by_length(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int32(), pa.int64(), pa.list_(pa.int64())))], ["size", "n", "sums"])

    parts = distinct.mapInArrow(run, "size int, n long, sums array<long>").select("size", "n", F.posexplode("sums").alias("dimension", "sum"))
    totals = parts.groupBy("size", "dimension").agg(F.sum("n").alias("n"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"))
    found: dict[int, tuple[int, list[int]]] = {}
    for row in totals.orderBy("size", "dimension").collect():  # one row per dimension
        found.setdefault(row["size"], (row["n"], []))[1].append(int(row["sum"]))
    return found


def _reduce(factors: dict[int, np.ndarray], size: int, rows: np.ndarray) -> None:
    """Fold ``rows`` into the triangular factor of their length."""
    rows = np.vstack([factors[size], rows]) if size in factors else rows
    factors[size] = np.linalg.qr(rows, mode="r")


def _factors(distinct: DataFrame, centres: dict[int, Axes]) -> dict[int, np.ndarray]:
    """Per vector length, the triangular factor of all centred rows."""

    def emit(factors: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(factors), pa.int32()), pa.array([r.tobytes() for r in factors.values()], pa.binary())], ["size", "factor"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, rows in _by_length(batch.column(0)):
                _reduce(factors, size, centres[size].centre(rows))
        yield emit(factors)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, factor in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                _reduce(factors, size, np.frombuffer(factor.as_buffer()).reshape(-1, size))
        yield emit(factors)

    kind = "size int, factor binary"
    left = store(distinct.mapInArrow(first, kind), "factors")
    while (count := left.count()) > FACTORS_TOGETHER * len(centres):
        left = store(left.coalesce(-(-count // FACTORS_TOGETHER)).mapInArrow(merge, kind), "factors")
    found: dict[int, np.ndarray] = {}
    for row in left.toLocalIterator():  # a few small squares
        _reduce(found, row["size"], np.frombuffer(row["factor"]).reshape(-1, row["size"]))
    return found


def fit(distinct: DataFrame, components: int = COMPONENTS) -> dict[int, Axes]:
    """Axes for every vector length in a stored one-column table of distinct whole-number vectors."""
    centres = {size: Axes(n, sums, np.empty((size, 0)), np.empty(0)) for size, (n, sums) in _sums(distinct).items()}
    fitted = {}
    for size, factor in _factors(distinct, centres).items():
        n, sums = centres[size].n, centres[size].sums
        square = np.zeros((size, size))
        square[: len(factor)] = factor
        values, vectors = leading_eigenpairs(square, components)
        fitted[size] = Axes(n, sums, vectors / np.sqrt(values / n), values / np.square(factor).sum())
    return fitted


def identity_errors(distinct: DataFrame, axes: dict[int, Axes]) -> dict[int, float]:
    """Per vector length, how far the whitened vectors' covariance is from the identity at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(size, axes[size].centre(rows) @ axes[size].scale) for size, _, rows in _by_length(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in found], pa.int32()), pa.array([(w.T @ w).ravel().tolist() for _, w in found], pa.list_(pa.float64()))], ["size", "products"])

    sums = distinct.mapInArrow(run, "size int, products array<double>").select("size", F.posexplode("products").alias("cell", "product")).groupBy("size", "cell").agg(F.sum("product").alias("product"))
    errors = {size: 0.0 for size in axes}
    for row in sums.collect():  # components squared
        a = axes[row["size"]]
        i, j = divmod(row["cell"], a.scale.shape[1])
        errors[row["size"]] = max(errors[row["size"]], abs(row["product"] / a.n - (i == j)))
    return errors


def whiten(vectors: DataFrame, components: int = COMPONENTS, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """One row per vector and component: ``(vec_id, component, n, deviation, whitened, explained, identity_error)``.

    ``vector`` holds whole numbers (``array<long>``), so equal vectors are found
    and sums are exact, however the rows are spread. Components are numbered from
    1 by falling variance; there are as many as ``components``, or fewer where the
    vectors vary in fewer directions (none if all are equal). ``n`` counts
    distinct vectors, and ``deviation`` is n squared times the squared distance
    from their mean, or null beyond 64 bits. Null vectors and vectors with null
    entries are left out; vectors of different lengths are whitened apart from
    each other. An empty table gives an empty result.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<long>").alias("vector")).where(F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False)))
    distinct = store(rows.select("vector").distinct(), "distinct-vectors")
    axes = fit(distinct, components)
    errors = identity_errors(distinct, axes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, at, found in _by_length(batch.column(1)):
                a = axes[size]
                parts, count = a.scale.shape[1], len(found)
                columns = [
                    batch.column(0).take(pa.array(np.repeat(at, parts))),
                    np.tile(np.arange(1, parts + 1, dtype=np.int32), count),
                    np.full(count * parts, a.n),
                    pa.array(a.deviation(found), pa.int64()).take(pa.array(np.repeat(np.arange(count), parts))),
                    (a.centre(found) @ a.scale).ravel(),
                    np.tile(a.explained, count),
                    np.full(count * parts, errors[size]),
                ]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
