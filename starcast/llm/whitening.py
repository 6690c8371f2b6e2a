"""Whitening of embeddings: leading principal components, each scaled to variance 1.

Spark adds up the sums and the centred products of the distinct vectors, so that
copies don't bend the axes.  The covariance has dimensions x dimensions numbers,
whatever the number of vectors, and is taken apart on the driver: Householder
reflections make it tridiagonal, bisection on Sturm counts finds its largest
eigenvalues, and inverse iteration their vectors, made orthogonal again within
clusters of close eigenvalues.  The components are sent to all tasks, which
project the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from starcast.llm.column_blocks import finite, scaled_components
from starcast.session import materialize

COMPONENTS = 16
SCALE = 64
OFFSET = 1_000_000
CLOSE = 1e-3             # eigenvalues nearer than this share of the largest form a cluster
NEGLIGIBLE = 1e-10       # share of the variance below which a direction counts as flat


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(diagonal, off-diagonal, reflectors) of a symmetric matrix under Householder reflections."""
    a, reflectors = matrix.astype(float).copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        reflectors.append(v)
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        q = p - (p @ v) * v
        rest -= 2 * (np.outer(v, q) + np.outer(q, v))
        a[k + 1, k] -= 2 * v[0] * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflectors


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The `count` largest eigenvalues, falling, by bisection on the number of eigenvalues below a value."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    size = len(diagonal)
    rank = size - np.arange(count)  # so many eigenvalues lie at or below the one sought
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    tiny = np.finfo(float).eps * max(np.abs(low).max(), np.abs(high).max(), np.finfo(float).tiny)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= tiny)).all():
            return middle
        below, pivot = np.zeros(count, int), np.ones(count)
        for k in range(size):
            pivot = diagonal[k] - middle - (beside[k - 1] ** 2 / pivot if k else 0)
            pivot = np.where(np.abs(pivot) < tiny * tiny, -tiny * tiny, pivot)
            below += pivot < 0
        high = np.where(below >= rank, middle, high)
        low = np.where(below >= rank, low, middle)


def _solver(diagonal: np.ndarray, beside: np.ndarray, value: float, tiny: float) -> Callable[[np.ndarray], np.ndarray]:
    """Solves (T - value) x = b by elimination with row exchanges."""
    size = len(diagonal)
    upper = np.zeros((size, 3))
    upper[:, 0] = diagonal - value
    upper[:-1, 1] = beside
    factors, swaps = np.zeros(size), np.zeros(size, bool)
    for k in range(size - 1):
        below = np.array([beside[k], upper[k + 1, 0], upper[k + 1, 1]])
        if abs(below[0]) > abs(upper[k, 0]):
            swaps[k] = True
            upper[k], below = below, upper[k].copy()
        if abs(upper[k, 0]) < tiny:
            upper[k, 0] = tiny
        factors[k] = below[0] / upper[k, 0]
        upper[k + 1] = [below[1] - factors[k] * upper[k, 1], below[2] - factors[k] * upper[k, 2], 0]
    if abs(upper[-1, 0]) < tiny:
        upper[-1, 0] = tiny

    def solve(right: np.ndarray) -> np.ndarray:
        x = right.copy()
        for k in range(size - 1):
            if swaps[k]:
                x[k], x[k + 1] = x[k + 1], x[k]
            x[k + 1] -= factors[k] * x[k]
        for k in range(size - 1, -1, -1):
            x[k] = (x[k] - upper[k, 1:1 + size - 1 - k] @ x[k + 1:k + 3]) / upper[k, 0]
        return x

    return solve


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as rows) of the `count` largest eigenvalues, falling."""
    diagonal, beside, reflectors = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, beside, min(count, len(matrix)))
    scale = max(np.abs(diagonal).max(), np.abs(beside).max() if len(beside) else 0, np.finfo(float).tiny)
    random, vectors = np.random.default_rng(7), np.zeros((len(values), len(matrix)))
    cluster = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLOSE * scale:
            cluster = k
        solve = _solver(diagonal, beside, value, np.finfo(float).eps * scale)
        x = random.standard_normal(len(matrix))
        for _ in range(5):
            x = solve(x / np.linalg.norm(x))
            for _ in range(2):
                x -= vectors[cluster:k].T @ (vectors[cluster:k] @ x)
            x /= np.linalg.norm(x)
        vectors[k] = x
    for k in range(len(reflectors) - 1, -1, -1):
        v = reflectors[k]
        vectors[:, k + 1:] -= 2 * np.outer(vectors[:, k + 1:] @ v, v)
    return values, vectors


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("v")
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _added_up(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of `of` over blocks of vectors; only sums of `shape` leave a task."""
    whole_numbers = len(shape) == 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((of(_matrix(batch)) for batch in batches if len(batch)), np.zeros(shape, int if whole_numbers else float))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])

    sums = (vectors.mapInArrow(add, f"at bigint, total {'bigint' if whole_numbers else 'double'}")
            .groupBy("at").agg(F.sum("total").alias("total")).toPandas().sort_values("at")["total"])
    return sums.to_numpy().reshape(shape) if len(sums) else np.zeros(shape)


def whiten_vectors(embeddings: DataFrame, components: int = COMPONENTS, vector: str = "embedding",
                   into: str = "whitening") -> DataFrame:
    """The columns of each usable vector's row and, as the struct `into`, its whitened components.

    Vectors with null or non-finite components go, as do those of another length
    than most (the longer on ties).  Entry c counts as floor(64 * c) + 1,000,000.
    The struct holds n, the number of distinct vectors; deviation, the exact sum
    of (n * x - sum)^2 over the dimensions, null where it exceeds a long; whitened
    and explained, one value per component by falling eigenvalue; identity_error,
    the largest departure of the whitened vectors' covariance from the identity.
    Directions without variance give no component, so equal vectors have none.
    No usable vector gives no rows.
    """
    usable = (embeddings.where(finite(F.col(vector)) & (F.size(vector) > 0))
              .withColumn("v", F.transform(scaled_components(F.col(vector), SCALE), lambda x: x + OFFSET))
              .select(F.struct(*embeddings.columns).alias("row"), "v"))
    sizes = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head()
    size = sizes["size"] if sizes else 0
    usable = usable.where(F.size("v") == size)
    distinct = materialize(usable.select("v").distinct(), "distinct-vectors")
    n = distinct.count()
    sums = _added_up(distinct, lambda x: x.sum(axis=0), (size,)).astype(np.int64)
    base = sums // max(n, 1)
    rest = (sums - n * base) / max(n, 1)
    centred = lambda x: (x - base) - rest  # whole numbers first, so that no digits are lost
    products = lambda x: centred(x).T @ centred(x)
    covariance = _added_up(distinct, products, (size, size)) / max(n, 1)
    trace = np.trace(covariance)
    values, vectors = leading_components(covariance, components) if trace > 0 else (np.zeros(0), np.zeros((0, size)))
    real = values > NEGLIGIBLE * trace
    values, axes = values[real], (vectors[real] / np.sqrt(values[real])[:, None]).T
    among = _added_up(distinct, lambda x: (centred(x) @ axes).T @ (centred(x) @ axes), (len(values), len(values))) / max(n, 1)
    error = float(np.abs(among - np.eye(len(values))).max()) if len(values) else 0.0
    explained = (values / trace).tolist() if len(values) else []

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch)
            from_mean = n * (x - base) - (sums - n * base)
            if float(np.abs(from_mean).max()) ** 2 * size < 2 ** 62:
                deviation = (from_mean ** 2).sum(axis=1).tolist()
            else:
                exact = [sum(d * d for d in row) for row in from_mean.tolist()]
                deviation = [total if total < 2 ** 63 else None for total in exact]
            whitened = centred(x) @ axes
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(deviation, pa.int64()), pa.array(list(whitened), pa.list_(pa.float64()))],
                ["row", "deviation", "whitened"])

    schema = StructType([usable.schema["row"], StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))])
    return usable.mapInArrow(project, schema).select("row.*", F.struct(
        F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error")).alias(into))
