"""Whitening of embedding vectors: centred, uncorrelated components of unit variance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from ledgerline.sources.writer import materialize

#: Vectors are rounded down to multiples of 1 / SCALE and moved by SHIFT, so that all sums are exact.
SCALE, SHIFT = 64, 1_000_000
#: Whole numbers stop here on either side, so that differences fit 64 bits.
LARGEST = 2**61


def fixed_point(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Valid rows with ``column`` as whole numbers ``x``: floor(64 * entry) + 1,000,000 for each entry.

    Rows whose vector is null or empty or holds a null, infinite or NaN entry
    are left out. A column of the table that is called x is replaced.
    """
    finite = lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))
    floor = lambda c: F.floor(c.cast("double") * SCALE).cast("long")
    whole = lambda c: F.greatest(F.least(floor(c), F.lit(LARGEST)), F.lit(-LARGEST)) + SHIFT
    valid = vectors.where(F.size(column) > 0).where(F.forall(column, finite))
    return valid.withColumn("x", F.transform(column, whole))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``matrix = L @ L.T`` for a symmetric matrix without negative eigenvalues.

    Each step takes the largest diagonal entry left. It stops where only
    rounding is left, so ``L`` has as many columns as the matrix has rank. With
    its rows in the order of the pivots ``L`` is lower triangular.
    """
    rest, factor = matrix.astype("float64"), []
    least = np.trace(rest) * len(rest) * np.finfo("float64").eps
    while len(factor) < len(rest) and (pivot := rest.diagonal().argmax()) >= 0 and rest[pivot, pivot] > least:
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest = rest - np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0
        factor.append(column)
    return np.array(factor).reshape(len(factor), len(matrix)).T


def jacobi_components(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of ``factor @ factor.T``.

    One-sided Jacobi: pairs of columns are rotated until all are orthogonal.
    Their squared norms then are the eigenvalues, the normalised columns the
    eigenvectors. A round rotates disjoint pairs at once; as in a tournament,
    a sweep of rounds brings each pair together once.
    """
    columns = factor.copy()
    n = columns.shape[1]
    seats = np.arange(n + n % 2)
    for _ in range(60):
        largest = 0.0
        for _ in range(len(seats) - 1):
            a, b = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            met = (a < n) & (b < n)
            a, b = a[met], b[met]
            left, right = columns[:, a], columns[:, b]
            aa, bb, ab = (left**2).sum(0), (right**2).sum(0), (left * right).sum(0)
            cosine = np.abs(ab) / np.sqrt(aa * bb)
            largest = max(largest, cosine.max(initial=0))
            turn = cosine > 1e-16
            zeta = (bb - aa) / np.where(turn, 2 * ab, 1)
            tangent = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            cos = 1 / np.hypot(1, tangent)
            columns[:, a], columns[:, b] = cos * (left - tangent * right), cos * (right + tangent * left)
            seats[1:] = np.roll(seats[1:], 1)
        if largest < 1e-15:
            break
    values = (columns**2).sum(0)
    order = np.argsort(-values, kind="stable")
    return values[order], columns[:, order] / np.sqrt(values[order])


@dataclass(frozen=True)
class Whitening:
    """What :func:`learn_whitening` found: a handful of numbers a dimension, whatever the table's size."""

    n: int
    sums: tuple[int, ...]  # of x over the different vectors
    values: np.ndarray  # eigenvalues, falling
    components: np.ndarray  # unit eigenvectors, one a column
    trace: float
    identity_error: float


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    x = batch.column("x")
    return pc.list_flatten(x).to_numpy(zero_copy_only=False).reshape(len(x), -1)


def _sum_over(vectors: DataFrame, moment, dims: int) -> np.ndarray:
    """The sum of ``moment(matrix of x)``, one matrix from each task, added up by Spark row by row.

    Only its rows, as many as dimensions, come to the driver.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = moment(_matrix(batch.slice(start, 4096)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": pa.array(np.arange(len(total))), "sums": pa.array(list(total))})

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for batch in parts:
            for i, sums in zip(batch.column("i").to_pylist(), batch.column("sums")):
                totals[i] = totals.get(i, 0) + sums.values.to_numpy()
        if totals:
            yield pa.RecordBatch.from_pydict({"i": pa.array(list(totals)), "sums": pa.array(list(totals.values()))})

    schema = "i long, sums array<double>"
    rows = vectors.select("x").mapInArrow(partial, schema).repartition("i").mapInArrow(add, schema).collect()
    result = np.zeros((dims, dims))
    for row in rows:
        result[row["i"], : len(row["sums"])] = row["sums"]
    return result


def learn_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learn the leading ``components`` of the vectors ``x`` from :func:`fixed_point`.

    Equal vectors count once. Counts and sums are exact; the scatter is summed
    over centred vectors, so large means cost no precision. Vectors of
    different lengths raise an error. Fewer components come out where the
    vectors span fewer dimensions, and None if there is no vector.
    """
    fit = materialize(vectors.select("x").distinct(), "different-vectors")
    total = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("sum"), F.count("*").alias("n"))
    total = sorted(total.collect())
    if not total:
        return None
    n, sums = total[0]["n"], tuple(int(row["sum"]) for row in total)
    if total[-1]["n"] != n:
        raise ValueError("vectors differ in length")
    center, rest = _center(n, sums)
    centred = lambda x: (x - center) - rest
    scatter = _sum_over(fit, lambda x: (y := centred(x)).T @ y, len(sums)) / n
    values, vectors_ = jacobi_components(pivoted_cholesky((scatter + scatter.T) / 2))
    values, vectors_, trace = values[:components], vectors_[:, :components], float(np.trace(scatter))
    projection = vectors_ / np.sqrt(values)
    identity = _sum_over(fit, lambda x: (y := centred(x) @ projection).T @ y, len(sums)) / n
    k = len(values)
    error = float(np.abs(identity[:k, :k] - np.eye(k)).max(initial=0))
    return Whitening(n, sums, values, vectors_, trace, error)


def _center(n: int, sums: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The mean as a whole number, which is subtracted exactly, and the fraction that is left."""
    return np.array([s // n for s in sums]), np.array([s % n / n for s in sums])


def _squares(x: np.ndarray, n: int, sums: tuple[int, ...]) -> list[int | None]:
    """The exact sum of ``(n * x - sum)^2`` of each row; None where 64 bits can't hold it."""
    bound = n * max(map(abs, (int(x.min()), int(x.max())))) + max(map(abs, sums))
    deviation = n * x.astype("int64" if bound < 2**62 else object) - np.array(sums, "int64" if bound < 2**62 else object)
    if int(abs(deviation).max()) ** 2 * len(sums) >= 2**63:
        deviation = deviation.astype(object)
    return [int(v) if v < 2**63 else None for v in (deviation**2).sum(1)]


def whiten(vectors: DataFrame, learnt: Whitening) -> DataFrame:
    """Add ``whitened`` and ``deviation`` to the vectors ``x`` from :func:`fixed_point`.

    ``whitened`` holds the components in order of falling variance, each centred
    and divided by its standard deviation. ``deviation`` is the exact squared
    distance from the mean times n squared, null where it passes 2^63. All
    other columns stay; ones of these two names are replaced.
    """
    center, rest = _center(learnt.n, learnt.sums)
    projection = learnt.components / np.sqrt(learnt.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x = _matrix(batch)
            values = {
                "whitened": pa.array(list(((x - center) - rest) @ projection), pa.list_(pa.float64())),
                "deviation": pa.array(_squares(x, learnt.n, learnt.sums), pa.int64()),
            }
            yield pa.RecordBatch.from_arrays([*batch.columns, *values.values()], names=[*batch.schema.names, *values])

    rows = vectors.drop("whitened", "deviation")
    schema = StructType([*rows.schema, StructField("whitened", ArrayType(DoubleType())), StructField("deviation", LongType())])
    return rows.mapInArrow(project, schema)
