"""Whitening of embeddings: principal components of equal variance.

Vectors become whole numbers, so that all sums are exact and agree however Spark groups them. Covariances
come from variances alone: the variance of a sum of two dimensions, less those of both, is twice their covariance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.session import ensure_checkpoint_dir

#: Steps of a unit that a vector's entries are rounded down to, and what is added to them.
STEPS, SHIFT = 64, 1_000_000

#: Vectors that a task sums up at least: its partial sums have an entry for every pair of dimensions.
LEAST_PER_TASK = 50_000


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _total(rows: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sum of `part` over all vectors, entry by entry; each task sends one partial sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                one = part(_matrix(batch.column(0).slice(start, 4096), width))
                # Whole numbers are added as Python's, which do not overflow.
                one = one.astype(object) if one.dtype == np.int64 else one
                total = one if total is None else total + one
        if total is not None:
            values = [Decimal(v) for v in total] if kind != "double" else total
            yield pa.record_batch({"at": pa.array(range(len(total)), pa.int32()), "part": pa.array(values, pa.float64() if kind == "double" else pa.decimal128(38))})

    sums = rows.mapInArrow(run, f"at int, part {kind}").groupBy("at").agg(F.sum("part").alias("total"))
    # One row for each dimension or pair of dimensions, however many vectors there are.
    found = {r["at"]: r["total"] for r in sums.collect()}
    return [found[k] if kind == "double" else int(found[k]) for k in range(len(found))]


def _pair_squares(y: np.ndarray) -> np.ndarray:
    """Sums of the squares of y[i] + y[j] for every pair i <= j; of a dimension with itself, four times its own."""
    found = []
    for i in range(y.shape[1]):
        both = y[:, i : i + 1] + y[:, i:]
        found.append(np.einsum("rj,rj->j", both, both))
    return np.concatenate(found)


@dataclass(frozen=True)
class Whitening:
    """What `fit` learned: vectors less `center` and `rest` / `n`, projected on `axes`, have the covariance 1."""

    n: int
    center: np.ndarray
    rest: np.ndarray
    values: np.ndarray
    axes: np.ndarray
    trace: float

    def apply(self, y: np.ndarray) -> np.ndarray:
        """Whitened components of vectors from which `center` has been taken."""
        return (y - self.rest / self.n) @ self.axes / np.sqrt(self.values)


def whole_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """`rows` with `_x`, the vector in whole steps, without rows whose vector is null, empty or not finite throughout.

    Only vectors of the most common length stay (the longest of equally common ones).
    """
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.where(finite & (F.size(value) > 0))
    common = rows.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    steps = F.transform(value, lambda c: F.floor(c * STEPS) + SHIFT)
    return rows.where(F.size(vector) == (common["width"] if common else 0)).withColumn("_x", steps)


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learn the whitening from vectors of whole numbers in the only column; None if there is no variance.

    Components without variance are left out: their vectors cannot be scaled to one.
    """
    first = vectors.first()
    if first is None:
        return None
    width = len(first[0])
    sums = _total(vectors, width, lambda x: np.append((x - SHIFT).sum(0), len(x)), "decimal(38,0)")
    n, sums = sums[-1], sums[:-1]
    means = [(2 * s + n) // (2 * n) for s in sums]
    center, rest = np.array(means, np.int64) + SHIFT, [s - m * n for s, m in zip(sums, means)]
    squares = iter(_total(vectors, width, lambda x: _pair_squares(x - center), "decimal(38,0)"))
    # Times n * n, all variances are whole numbers.
    of_sum = {(i, j): n * next(squares) - (rest[i] + rest[j]) ** 2 for i in range(width) for j in range(i, width)}
    cov = np.zeros((width, width))
    for (i, j), both in of_sum.items():
        pair = both // 4 * 2 if i == j else both - of_sum[i, i] // 4 - of_sum[j, j] // 4
        cov[i, j] = cov[j, i] = pair / (2 * n * n)
    values, axes = np.linalg.eigh(cov)
    keep = np.argsort(-values)[:components]
    keep = keep[values[keep] > width * np.finfo(float).eps * max(np.trace(cov), 0)]
    if not len(keep):
        return None
    return Whitening(n, center, np.array(rest, float), values[keep], axes[:, keep], float(np.trace(cov)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most, over all its entries."""
    size = len(model.values)

    def part(x: np.ndarray) -> np.ndarray:
        w = model.apply(x - model.center)
        return np.append((w.T @ w).ravel(), w.sum(0))

    sums = np.array(_total(vectors, len(model.center), part, "double")) / model.n
    mean = sums[size * size :]
    return float(np.abs(sums[: size * size].reshape(size, size) - np.outer(mean, mean) - np.eye(size)).max())


def whiten(rows: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = 16) -> DataFrame:
    """Whitened components of every vector, one row each, by falling share of the variance.

    Returns `key`, `component` from 1, `n` (different vectors that the model is fitted on), `deviation`
    (squared distance from the mean times n * n, exact), `whitened`, `explained` (the component's share of
    the variance) and `identity_error`. Equal vectors count once in the fit, and all get their rows.
    A table without any variance gives no rows. Other columns are ignored.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = whole_vectors(rows.select(key, vector), vector).select(F.col(key).alias("key"), "_x")
    different = rows.select("_x").distinct().checkpoint()
    different = different.coalesce(different.count() // LEAST_PER_TASK + 1)
    model = fit(different, components)
    schema = "key long, component int, n long, deviation decimal(38,0), whitened double, explained double"
    if model is None:
        return rows.sparkSession.createDataFrame([], schema + ", identity_error double").withColumnRenamed("key", key)
    rest, n, size = model.rest.astype(np.int64), model.n, len(model.values)
    rest_square = sum(int(r) ** 2 for r in rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            y = _matrix(batch.column(1), len(rest)) - model.center
            # (n * y - rest) ** 2, summed, with the factors n outside so that nothing overflows.
            far = np.einsum("rj,rj->r", y, y).astype(object) * (n * n) - (y @ rest).astype(object) * (2 * n) + rest_square
            every = pa.array(np.repeat(np.arange(len(y)), size))
            yield pa.record_batch({
                "key": batch.column(0).cast(pa.int64()).take(every),
                "component": pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(y))),
                "n": pa.array(np.full(len(every), n)),
                "deviation": pa.array([Decimal(v) for v in far], pa.decimal128(38)).take(every),
                "whitened": pa.array(model.apply(y).ravel()),
                "explained": pa.array(np.tile(model.values / model.trace, len(y))),
            })

    error = F.lit(identity_error(different, model)).alias("identity_error")
    return rows.mapInArrow(run, schema).select("*", error).withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen whitened components of every embedding. `deviation` is null where it exceeds a long."""
    found = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
