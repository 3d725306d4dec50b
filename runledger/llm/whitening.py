"""Whitening of embeddings: centred, uncorrelated components of equal variance.

The covariance is summed by all tasks over centred vectors; only a matrix of
the embedding's dimension reaches the driver. There it is brought to
tridiagonal form, its largest eigenvalues are bisected by counting sign
changes, and their eigenvectors found by inverse iteration. The projection is
sent to the tasks, which apply it to every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from runledger.llm.storage import save
from runledger.llm.words import as_lists

COMPONENTS = 16
#: Eigenvalues that differ by less than this part of the largest get orthogonal vectors explicitly.
CLUSTER = 1e-3
#: Directions with less than this part of the variance cannot be scaled to one.
NO_VARIANCE = 1e-12


class Whitening(NamedTuple):
    count: int              # distinct vectors that it was fitted on
    sums: np.ndarray        # of these vectors, by dimension
    components: np.ndarray  # a unit vector in each row, by falling variance
    variances: np.ndarray
    total_variance: float
    identity_error: float   # how far the whitened covariance is from the identity at most

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    @property
    def projection(self) -> np.ndarray:
        return (self.components / np.sqrt(self.variances)[:, None]).T


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the Householder reflections that lead to them."""
    a = np.array(matrix, float)
    reflections = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length > 0:
            v[0] += np.copysign(length, v[0])
            v /= np.linalg.norm(v)
            a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, falling.

    The number of eigenvalues under a value is the number of negative pivots
    after subtracting it (Sturm), which halves each interval until it is as
    narrow as the numbers allow.
    """
    reach = np.abs(np.append(beside, 0)) + np.abs(np.insert(beside, 0, 0))
    tiny = np.finfo(float).tiny * max(1.0, (beside ** 2).max(initial=0) * 4)
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(k)
    for _ in range(200):
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        below, pivot = np.zeros(k, int), np.ones(k)
        for d, b in zip(diagonal, np.insert(beside ** 2, 0, 0)):
            pivot = d - middle - b / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        low, high = np.where(below < wanted, middle, low), np.where(below < wanted, high, middle)
    return (low + high) / 2


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve the tridiagonal system for each shift (a column each), exchanging rows where that is more exact."""
    n, k = right.shape
    least = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0))
    upper, right = np.zeros((n, 3, k)), right.copy()
    row = np.stack([diagonal[0] - shifts, np.full(k, beside[0] if n > 1 else 0.0), np.zeros(k)])
    for i in range(n - 1):
        after = np.stack([np.full(k, beside[i]), diagonal[i + 1] - shifts,
                          np.full(k, beside[i + 1] if i + 2 < n else 0.0)])
        swap = np.abs(after[0]) > np.abs(row[0])
        first, second = np.where(swap, after, row), np.where(swap, row, after)
        upward, downward = np.where(swap, right[i + 1], right[i]), np.where(swap, right[i], right[i + 1])
        first[0] = np.where(np.abs(first[0]) < least, least, first[0])
        factor = second[0] / first[0]
        upper[i], right[i], right[i + 1] = first, upward, downward - factor * upward
        row = np.stack([second[1] - factor * first[1], second[2] - factor * first[2], np.zeros(k)])
    row[0] = np.where(np.abs(row[0]) < least, least, row[0])
    upper[n - 1] = row
    for i in range(n - 1, -1, -1):
        for step in (1, 2):
            if i + step < n:
                right[i] -= upper[i, step] * right[i + step]
        right[i] /= upper[i, 0]
    return right


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and a unit eigenvector in each row."""
    if not np.any(matrix):
        return np.zeros(k), np.eye(len(matrix))[:k]
    diagonal, beside, reflections = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, beside, k)
    scale = max(np.abs(values).max(initial=0), np.finfo(float).tiny)
    clusters = np.split(np.arange(k), np.flatnonzero(values[:-1] - values[1:] > CLUSTER * scale) + 1)
    shifts = values - 4 * np.finfo(float).eps * scale * np.arange(k)
    vectors = np.random.default_rng(7).standard_normal((len(matrix), k))
    for _ in range(5):
        vectors = solve_shifted(diagonal, beside, shifts, vectors)
        vectors /= np.linalg.norm(vectors, axis=0)
        for cluster in clusters:
            vectors[:, cluster] = np.linalg.qr(vectors[:, cluster])[0]
    for at in range(len(reflections) - 1, -1, -1):
        v = reflections[at]
        vectors[at + 1:] -= 2 * np.outer(v, v @ vectors[at + 1:])
    return values, vectors.T


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sum of a task's vectors, for each length that they have."""
    found: dict[int, list] = {}
    for batch in batches:
        column = batch.column("vector")
        lengths = column.value_lengths().to_numpy()
        for width in np.unique(lengths).tolist():
            rows = _rows(column.filter(pa.array(lengths == width)), width)
            total = found.setdefault(width, [0, np.zeros(width)])
            total[0] += len(rows)
            total[1] += rows.sum(axis=0)
    for width, (count, total) in found.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([width]), pa.array([count]), as_lists(total, np.array([width]), pa.float64())],
            ["width", "count", "sums"])


def _product_batches(projection):
    """A task's sum of the products of all coordinates, after centring and projecting."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, matrix = projection.value
        total = 0
        for batch in batches:
            if batch.num_rows:
                rows = _rows(batch.column("vector"), len(mean)) - mean
                rows = rows if matrix is None else rows @ matrix
                total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total))), as_lists(total.ravel(), np.full(len(total), len(total)), pa.float64())],
                ["line", "products"])
    return multiply


def _covariance(vectors: DataFrame, count: int, mean: np.ndarray, matrix: np.ndarray | None = None) -> np.ndarray:
    projection = vectors.sparkSession.sparkContext.broadcast((mean, matrix))
    width = len(mean) if matrix is None else matrix.shape[1]
    found = (vectors.mapInArrow(_product_batches(projection), "line long, products array<double>")
             .select("line", F.posexplode("products").alias("place", "product"))
             .groupBy("line", "place").agg(F.sum("product")).collect())
    total = np.zeros((width, width))
    for line, place, product in found:
        total[line, place] = product
    return (total + total.T) / (2 * count)


def is_finite(vector: Column) -> Column:
    """False for null and empty vectors and those with a null, infinite or undefined entry."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def fit_whitening(docs: DataFrame, vector_column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Fit on all distinct vectors of a table; repeated ones count once.

    Vectors that are not finite are left out, and so are those of another
    length than most. There are fewer components than asked for if the vectors
    do not vary in as many directions, and none without vectors.
    """
    vector = F.col(vector_column).cast("array<double>")
    vectors = save(docs.select(vector.alias("vector")).where(is_finite(F.col("vector"))).distinct(), "vectors")
    sums = (vectors.mapInArrow(_sum_batches, "width long, count long, sums array<double>")
            .select("width", "count", F.posexplode("sums").alias("place", "value"))
            .groupBy("width", "place").agg(F.sum("count").alias("count"), F.sum("value").alias("value")))
    common = sums.where("place = 0").orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    width, count = common["width"], common["count"]
    total = np.array([row["value"] for row in sums.where(F.col("width") == width).orderBy("place").collect()])
    vectors = vectors.where(F.size("vector") == width)
    covariance = _covariance(vectors, count, total / count)
    variances, directions = leading_eigenvectors(covariance, min(components, width))
    variance = float(np.trace(covariance))
    usable = variances > NO_VARIANCE * variance
    found = Whitening(count, total, directions[usable], variances[usable], variance, 0.0)
    if not usable.any():
        return found
    whitened = _covariance(vectors, count, found.mean, found.projection)
    return found._replace(identity_error=float(np.abs(whitened - np.eye(len(whitened))).max()))


def _whiten_batches(model, column: str, names: list[str]):
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, projection = model.value
        for batch in batches:
            rows = (_rows(batch.column(column), len(mean)) - mean) @ projection
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, as_lists(rows.ravel(), np.full(len(rows), rows.shape[1]), pa.float64())],
                [*names, "whitened"])
    return whiten


def whiten(docs: DataFrame, model: Whitening, vector_column: str = "embedding") -> DataFrame:
    """``docs`` with ``whitened``, the components of each vector; rows that could not be fitted on are dropped.

    Repeated rows stay. A column named ``whitened`` is replaced.
    """
    docs = docs.drop("whitened")
    double = docs.schema[vector_column].dataType.simpleString()
    usable = docs.where(is_finite(F.col(vector_column)) & (F.size(vector_column) == len(model.sums)))
    if double != "array<double>":
        usable = usable.withColumn(vector_column, F.col(vector_column).cast("array<double>"))
    shared = docs.sparkSession.sparkContext.broadcast((model.mean, model.projection))
    schema = StructType([*usable.schema.fields, StructField("whitened", ArrayType(DoubleType()))])
    return usable.mapInArrow(_whiten_batches(shared, vector_column, usable.columns), schema)
