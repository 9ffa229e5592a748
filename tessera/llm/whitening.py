"""Whitening of embeddings: exact covariances from squared sums, and projection on principal components."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import work_path

STEPS, SHIFT = 64, 1_000_000  # an entry c is the integer floor(64 * c) + 1000000
_LARGEST = float(2 ** 40)
_ROWS = 256
_SAFE = 2 ** 26  # squares of sums of two such values, added over _ROWS rows, fit 64 bits


@dataclass(frozen=True)
class Whitening:
    """Vectors' count, sums and rounded means by dimension, and the axes and variances of their components."""

    n: int
    sums: list[int]
    means: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors minus the mean."""
        rest = np.array([(s - self.n * m) / self.n for s, m in zip(self.sums, self.means)])
        return (x - np.array(self.means)) - rest

    def project(self, x: np.ndarray) -> np.ndarray:
        """Uncorrelated coordinates of unit variance, largest component first."""
        return self.centred(x) @ self.axes / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The squares of n * x - sum, added over the dimensions; None beyond 64 bits."""
        near = (self.centred(x) ** 2).sum(axis=1) * float(self.n) ** 2
        with np.errstate(over="ignore"):
            exact = ((self.n * (x - np.array(self.means)) - np.array([s - self.n * m for s, m in zip(self.sums, self.means)])) ** 2).sum(axis=1)
        return [e if f < 9.2e18 else None for e, f in zip(exact.tolist(), near.tolist())]


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of integers as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): the vectors without null, infinite or undefined entries, as integers."""
    c = F.col("embedding").cast("array<double>")
    whole = F.forall(c, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    x = F.transform(c, lambda v: F.floor(F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), v * STEPS))) + SHIFT)
    return vectors.where((F.size(c) > 0) & whole).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"))


def squared_sums(distinct: DataFrame, means: list[int]) -> dict[tuple[int, int], int]:
    """Exact sums of squares of the centred dimensions (i, i) and of the sums of two of them (i, j)."""
    size = len(means)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), object)
        for batch in batches:
            rows = matrix(batch["x"]) - np.array(means)
            for start in range(0, len(rows), _ROWS):
                part = rows[start:start + _ROWS]
                part = part if np.abs(part).max() < _SAFE else part.astype(object)
                for i in range(size):
                    both = part[:, i:] + part[:, i:i + 1]
                    both[:, 0] = part[:, i]
                    total[i, i:] += (both * both).sum(axis=0)
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([str(v) for v in total[i, j]])], ["i", "j", "squares"])

    parts = distinct.mapInArrow(add, "i int, j int, squares string")
    return {(r["i"], r["j"]): int(r["squares"]) for r in parts.groupBy("i", "j").agg(F.sum(F.col("squares").cast("decimal(38,0)")).alias("squares")).collect()}


def fit(distinct: DataFrame, size: int, components: int) -> Whitening | None:
    """Learn the components of ``distinct`` (x), vectors of ``size`` dimensions; None if they don't vary.

    The variance of a sum of two dimensions exceeds their own variances by twice their covariance.  So
    squares alone give the whole covariance matrix.  They are added as integers, around the mean rounded to
    an integer, whose remainder is taken off at the end: every covariance is exact until its last division."""
    found = distinct.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.count("*").alias("n"), F.sum(F.col("v").cast("decimal(38,0)")).alias("s")).collect()
    if not found:
        return None
    n, sums = found[0]["n"], [int(r["s"]) for r in sorted(found)]
    means = [(2 * s + n) // (2 * n) for s in sums]
    rest = [s - n * m for s, m in zip(sums, means)]
    squares = squared_sums(distinct, means)
    own = [n * squares[i, i] - rest[i] ** 2 for i in range(size)]
    covariance = np.diag([v / n ** 2 for v in own])
    for i in range(size):
        for j in range(i + 1, size):
            both = n * squares[i, j] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / (2 * n ** 2)
    values, axes = np.linalg.eigh(covariance)
    values, axes, total = values[::-1], axes[:, ::-1], sum(own) / n ** 2
    kept = np.flatnonzero(values > total * size * 1e-15)[:components]
    return Whitening(n, sums, means, axes[:, kept], values[kept], total) if len(kept) else None


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariances of the whitened vectors are from the identity matrix, measured on all of them."""
    k = len(model.variances)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            z = model.project(matrix(batch["x"]))
            total += np.vstack([z.T @ z, z.sum(axis=0)])
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], ["i", "j", "v"])

    total = np.zeros((k + 1, k))
    for i, j, v in distinct.mapInArrow(add, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        total[i, j] = v / model.n
    return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Return (vec_id, component, n, deviation, whitened, explained, identity_error) for every usable row
    of ``vectors`` (vec_id, embedding) and each of its first ``components`` principal components.

    Entries become integers in steps of 1/64.  The components are learned from the ``n`` distinct vectors, so
    copies carry no weight.  ``whitened`` is the coordinate on the component in units of its standard
    deviation, ``explained`` the component's share of all variance.  ``deviation`` adds the squares of
    n * x - sum over the dimensions; it is null where it exceeds 64 bits.  ``identity_error`` is the same
    for all rows, see :func:`identity_error`.

    Left out: null and empty vectors, those with a null, infinite or undefined entry, those of another length
    than most distinct ones (of two equally frequent lengths the longer), and components without variance.
    Entries beyond 2**40 / 64 count as that.  Null and repeated ids keep their rows; other columns
    are ignored.  Without two different vectors the result is empty."""
    spark, schema = vectors.sparkSession, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    path, rows = work_path(spark, "distinct-vectors"), integer_vectors(vectors)
    rows.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head(1)
    size = lengths[0]["size"] if lengths else 0
    distinct = distinct.where(F.size("x") == size)
    model = fit(distinct, size, components)
    if model is None:
        return spark.createDataFrame([], schema)
    error, k = identity_error(distinct, model), len(model.variances)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, places = matrix(batch["x"]), pa.array(np.repeat(np.arange(len(batch)), k))
            cells = len(batch) * k
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(places), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))), pa.array(np.full(cells, model.n)),
                pa.array(model.deviations(x), pa.int64()).take(places), pa.array(model.project(x).ravel()),
                pa.array(np.tile(model.variances / model.total, len(batch))), pa.array(np.full(cells, error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.where(F.size("x") == size).mapInArrow(apply, schema)
