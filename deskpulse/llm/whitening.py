"""Whitening of embeddings by their principal components, from exact integer sums.

Entries count as ``floor(scale * c)``, so sums and products of the distinct
vectors are exact and the centred scatter has no rounding error. Its pivoted
Cholesky factor is taken in long decimals. One-sided Jacobi rotations then make
the factor's columns orthogonal: their norms give the eigenvalues, the columns
themselves the components, small ones as precisely as large ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.writers import new_run_dir, write_mart

SCALE = 256.0
COMPONENTS = 4
# Digits of the factorisation, and the part of the largest variance below which a rest counts as none.
DIGITS = 70
NOTHING = Decimal("1e-45")
EXACT = 2**53


@dataclass
class Whitening:
    """Number, entry sums and components of the distinct vectors.

    ``directions`` has a unit component in each row; ``spreads`` are the standard
    deviations along them, times the number of vectors.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    spreads: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exact; Python integers where 64 bits may not hold it or its squares."""
        largest = max(int(np.abs(x).max(initial=0)) * self.n, int(abs(self.sums).max(initial=0)))
        if 4 * largest * largest * max(1, x.shape[1]) < 2**63:
            return self.n * x - self.sums.astype(np.int64)
        return self.n * x.astype(object) - self.sums

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return centred.astype(np.float64) @ self.directions.T / self.spreads


def integer_entries(vector: Column, scale: float) -> Column:
    """Entries as ``floor(scale * c)``; NULL for a vector that is or holds NULL, NaN or infinity."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(vector.isNotNull() & finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0), np.int64)


def _products(x: np.ndarray) -> np.ndarray:
    """Exact sum of the outer products of all rows, as Python integers."""
    largest = int(np.abs(x).max(initial=0))
    if largest * largest > EXACT:
        return x.astype(object).T @ x.astype(object)
    rows = max(1, EXACT // max(1, largest * largest))
    parts = (x[a : a + rows].astype(np.float64) for a in range(0, len(x), rows))
    return sum((p.T @ p).astype(np.int64).astype(object) for p in parts)


def moments(distinct: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, sums of their entries and sums of the products of any two entries, all exact."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column("x"))
                total = total + _products(np.column_stack([np.ones(len(x), np.int64), x]))
        if not isinstance(total, int):
            i, j = np.triu_indices(len(total))
            values = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), values], ["i", "j", "s"])

    # As many rows as pairs of dimensions, whatever the number of vectors.
    rows = distinct.mapInArrow(add, "i long, j long, s decimal(38,0)").groupBy("i", "j").agg(F.sum("s").alias("s")).collect()
    size = max((r["j"] for r in rows), default=0) + 1
    out = np.zeros((size, size), object)
    for r in rows:
        out[r["i"], r["j"]] = out[r["j"], r["i"]] = int(r["s"])
    return int(out[0, 0]), out[0, 1:], out[1:, 1:]


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Columns whose products give back an integer scatter matrix, largest remaining diagonal first."""
    with localcontext() as context:
        context.prec = DIGITS
        rest = np.array([[Decimal(v) for v in row] for row in scatter], object).reshape(scatter.shape)
        least = max([Decimal(0), *rest.diagonal()]) * NOTHING
        columns = []
        for _ in range(len(rest)):
            pivot = int(np.argmax(rest.diagonal()))
            if rest[pivot, pivot] <= least:
                break
            column = rest[:, pivot] / rest[pivot, pivot].sqrt()
            rest = rest - np.outer(column, column)
            columns.append([np.longdouble(str(v)) for v in column])
    return np.array(columns, np.longdouble).reshape(len(columns), len(scatter)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor's columns rotated until they are orthogonal (one-sided Jacobi), longest first.

    Each pass turns every pair of columns once, in groups of pairs that share no column.
    """
    columns = factor.copy()
    count = columns.shape[1]
    ring = np.arange(count + count % 2)
    tiny = 4 * np.finfo(columns.dtype).eps
    turned = count > 1
    while turned:
        turned = False
        for _ in range(len(ring) - 1):
            p, q = ring[: len(ring) // 2], ring[::-1][: len(ring) // 2]
            real = (p < count) & (q < count)
            p, q = p[real], q[real]
            a, b = columns[:, p], columns[:, q]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            turn = np.abs(ab) > tiny * np.sqrt(len(columns) * aa * bb)
            turned |= bool(turn.any())
            slope = (bb - aa) / np.where(turn, 2 * ab, 1)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.sqrt(1 + slope * slope)), 0)
            cosine = 1 / np.sqrt(1 + tangent * tangent)
            columns[:, p], columns[:, q] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            ring[1:] = np.roll(ring[1:], 1)
    return columns[:, np.argsort(-(columns * columns).sum(axis=0), kind="stable")]


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Components of distinct integer vectors ``x`` of one length; fewer if the vectors span fewer."""
    n, sums, products = moments(distinct)
    scatter = n * products - np.outer(sums, sums)
    columns = orthogonal_columns(pivoted_cholesky(scatter))[:, :components]
    spreads = np.sqrt((columns * columns).sum(axis=0))
    trace = np.longdouble(str(sum(scatter.diagonal()))) if len(scatter) else np.longdouble(1)
    # The scatter is n times the sum of centred products, so its roots are n times the deviations.
    directions = (columns / np.where(spreads > 0, spreads, 1)).T
    return Whitening(n, sums, directions.astype(np.float64), spreads.astype(np.float64), (spreads**2 / trace).astype(np.float64))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' measured covariance minus the identity."""
    size = len(model.spreads)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if len(batch):
                y = np.column_stack([np.ones(len(batch)), model.whitened(model.centred(_matrix(batch.column("x"))))])
                total += y.T @ y
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "s"])

    total = np.zeros((size + 1, size + 1))
    for r in distinct.mapInArrow(add, "i long, j long, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).collect():
        total[r["i"], r["j"]] = r["s"] / model.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(size)).max(initial=0))


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: float = SCALE, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """A row for each vector and component: the vector's whitened coordinate, and figures of the fit.

    Columns: ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors fitted), ``deviation`` (squared distance from the mean times n²; NULL
    beyond 64 bits), ``whitened``, ``explained`` (share of all variance) and
    ``identity_error``. Vectors that are or hold NULL, NaN or infinity are left
    out, as are those of another length than most. Repeated vectors count once in
    the fit but each row is returned. Vectors that differ in fewer directions than
    ``components`` have fewer components; equal vectors have none and give no rows.
    """
    folder = new_run_dir(vectors.sparkSession, "whitening")
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), integer_entries(F.col(vector_column), scale).alias("x")).filter("x IS NOT NULL")
    distinct = write_mart(rows.select("x").distinct(), f"{folder}/distinct")
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths["length"] if lengths else 0
    distinct = distinct.filter(F.size("x") == length)
    model = fit_whitening(distinct, components)
    error = identity_error(distinct, model) if len(model.spreads) else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.spreads)
        for batch in batches:
            if not len(batch) or not size:
                continue
            centred = model.centred(_matrix(batch.column("x")))
            squares = (centred * centred).sum(axis=1).tolist()
            deviation = pa.array([v if v < 2**63 else None for v in squares], pa.int64())
            row = pa.array(np.repeat(np.arange(len(batch)), size))
            values = {
                "vec_id": batch.column("vec_id").take(row),
                "component": pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(batch))),
                "n": pa.array(np.full(len(row), model.n)),
                "deviation": deviation.take(row),
                "whitened": pa.array(model.whitened(centred).ravel()),
                "explained": pa.array(np.tile(model.explained, len(batch))),
                "identity_error": pa.array(np.full(len(row), error)),
            }
            yield pa.RecordBatch.from_pydict(values)

    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.filter(F.size("x") == length).mapInArrow(project, schema)


def corpus_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The embeddings table in its first four principal directions, each with unit variance."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
