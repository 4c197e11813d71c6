"""Whiten embeddings: project them on the leading eigenvectors of their covariance, each scaled to unit variance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgewatch.llm.staging import staged

#: Components that are returned.
COMPONENTS = 16
#: Fixed-point steps in a unit, and the number that stands for 0.
STEPS, ZERO = 64, 1_000_000
#: Components with less than this share of the largest variance are rounding noise.
MIN_VARIANCE = 1e-11
#: Entries further out count as this many steps.
_FURTHEST = float(1 << 50)


def fixed_point(embedding: Column) -> Column:
    """Entries as whole steps of 1/64, moved by a million."""
    return F.transform(embedding, lambda c: F.floor(
        F.greatest(F.lit(-_FURTHEST), F.least(F.lit(_FURTHEST), c.cast("double") * STEPS))) + ZERO)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reduction: diagonal, off-diagonal and Q with ``matrix = Q T Q'``."""
    a, size = matrix.astype(float).copy(), len(matrix)
    q = np.eye(size)
    for k in range(size - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        edge = a[k + 1:, k] - 2 * v * (v @ a[k + 1:, k])
        a[k + 1:, k] = a[k, k + 1:] = edge
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection on the number of eigenvalues below a value."""
    size = len(diagonal)
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    wanted = size - np.arange(k)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        below, pivot = np.zeros(k, int), np.ones(k)
        for i in range(size):
            pivot = diagonal[i] - middle - (beside[i - 1] ** 2 / pivot if i else 0)
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        enough = below >= wanted
        low, high = np.where(enough, low, middle), np.where(enough, middle, high)


def _solve_tridiagonal(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Elimination with row exchanges; pivots of a singular matrix are raised to ``least``."""
    size = len(diagonal)
    main, up, up2, x = diagonal.copy(), np.append(beside, 0.0), np.zeros(size), right.copy()
    for i in range(size - 1):
        below, next_main, next_up = beside[i], main[i + 1], up[i + 1]
        if abs(below) > abs(main[i]):
            factor = main[i] / below
            main[i], main[i + 1] = below, up[i] - factor * next_main
            up[i], up[i + 1], up2[i] = next_main, -factor * next_up, next_up
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            main[i] = main[i] if abs(main[i]) > least else least
            factor = below / main[i]
            main[i + 1] -= factor * up[i]
            x[i + 1] -= factor * x[i]
    for i in reversed(range(size)):
        if i + 1 < size:
            x[i] -= up[i] * x[i + 1]
        if i + 2 < size:
            x[i] -= up2[i] * x[i + 2]
        x[i] /= main[i] if abs(main[i]) > least else least
    return x


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Vectors come from inverse iteration; those of close eigenvalues are kept at right angles.
    """
    scale = np.abs(matrix).sum(axis=1).max()
    if scale == 0:
        return np.zeros(k), np.eye(len(matrix))[:, :k]
    diagonal, beside, q = tridiagonal(matrix / scale)
    values = largest_eigenvalues(diagonal, beside, k)
    found, random, least = np.zeros((len(diagonal), k)), np.random.default_rng(12), np.finfo(float).eps
    shift, cluster = np.inf, 0
    for j, value in enumerate(values):
        if j and values[j - 1] - value > 1e-3:
            cluster = j
        shift = min(value, shift - 2 * least)
        near, x = found[:, cluster:j], random.normal(size=len(diagonal))
        for _ in range(5):
            x = _solve_tridiagonal(diagonal - shift, beside, x / np.linalg.norm(x), least)
            for _ in range(2):
                x /= np.linalg.norm(x)
                x -= near @ (near.T @ x)
        found[:, j] = x / np.linalg.norm(x)
    return values * scale, q @ found


@dataclass(frozen=True)
class Centre:
    """Number of vectors and exact sums of their entries."""

    n: int
    sums: tuple[int, ...]

    def _fits(self, x: np.ndarray) -> bool:
        furthest = self.n * float(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        return furthest < 2**62

    def from_sums(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums`` without rounding, as 64-bit or, where they are too narrow, Python integers."""
        return x * self.n - np.array(self.sums, np.int64) if self._fits(x) else \
            x.astype(object) * self.n - np.array(self.sums, object)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.from_sums(x) / self.n).astype(float)

    def deviation(self, x: np.ndarray) -> list[int | None] | np.ndarray:
        """Sum of squares of ``n * x - sums``, exact; None beyond 64 bits."""
        away = self.from_sums(x)
        if away.dtype != object and float(np.abs(away).max(initial=0)) ** 2 * x.shape[1] < 2**62:
            return (away * away).sum(axis=1)
        return [total if total < 2**63 else None for total in (away.astype(object) ** 2).sum(axis=1)]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _sum_vectors(vectors: DataFrame, size: int) -> Centre:
    """Sums of high and low halves, which can't overflow in a task, put together as whole numbers."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, high, low = 0, np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            x = _matrix(batch["x"], size)
            n, high, low = n + len(x), high + (x >> 20).sum(axis=0), low + (x & 0xFFFFF).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(np.full(size, n)), pa.array(high), pa.array(low)],
                                         ["entry", "n", "high", "low"])

    sums = vectors.mapInArrow(add, "entry long, n long, high long, low long").groupBy("entry").agg(
        *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", "high", "low")]).orderBy("entry").collect()
    return Centre(int(sums[0].n), tuple((int(r.high) << 20) + int(r.low) for r in sums))


def _covariance(vectors: DataFrame, centre: Centre, project: np.ndarray | None = None) -> np.ndarray:
    """Covariance of ``x``, or of its projection. Each task sends one matrix, whose rows are added up apart."""
    size = len(centre.sums)
    width = size if project is None else project.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            y = centre.centred(_matrix(batch["x"], size))
            y = y if project is None else y @ project
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(list(total), pa.list_(pa.float64()))],
                                         ["entry", "products"])

    def add(rows: pa.Table) -> pa.Table:
        total = _matrix(rows["products"].combine_chunks(), width).sum(axis=0)
        return pa.table({"entry": rows["entry"][:1], "products": pa.array([total], pa.list_(pa.float64()))})

    shape = "entry long, products array<double>"
    rows = vectors.mapInArrow(products, shape).groupBy("entry").applyInArrow(add, shape).orderBy("entry").collect()
    total = np.array([r.products for r in rows]) / centre.n
    return (total + total.T) / 2


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened ``embedding`` of every vector: a row per ``vec_id`` and ``component`` (from 1).

    ``n`` is the number of different vectors, from which mean and covariance are taken;
    ``deviation`` the sum of squares of ``n * x`` less the sums, exact, or null beyond 64
    bits; ``whitened`` the centred vector on the component in units of its standard
    deviation; ``explained`` the component's share of the whole variance; and
    ``identity_error`` how far the covariance of all whitened values is from the identity.

    ``x`` are the entries in fixed point (:func:`fixed_point`), so equal vectors are equal
    for certain and sums are exact. Vectors that are null or hold a null or an entry that
    is not finite are left out, as are those of another length than most (the longer, in a
    tie). Repeated rows are returned again but weigh once. Components without variance
    can't be scaled and are left out, so equal vectors alone give no rows. Other columns of
    ``vectors`` are left out.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = staged(vectors.filter(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0)).select(
        "vec_id", fixed_point(F.col("embedding")).alias("x")), "vectors")
    different = staged(rows.select("x").distinct(), "vectors")
    lengths = different.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    out = "vec_id long, deviation long, whitened array<double>"
    size = lengths.size if lengths else 0
    rows, different = (t.filter(F.size("x") == size) for t in (rows, different))
    centre = _sum_vectors(different, size) if size else Centre(0, ())
    variance = _covariance(different, centre) if size else np.zeros((0, 0))
    values, axes = leading_eigenvectors(variance, min(components, size)) if size else (np.zeros(0), np.zeros((0, 0)))
    held = (values > 0) & (values > values.max(initial=0) * MIN_VARIANCE)
    project = axes[:, held] / np.sqrt(values[held])
    error = float(np.abs(_covariance(different, centre, project) - np.eye(held.sum())).max()) if held.any() else 0.0
    explained = F.array(*[F.lit(float(v / np.trace(variance))) for v in values[held]])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], size)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(centre.deviation(x), pa.int64()),
                 pa.array(list(centre.centred(x) @ project), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    scaled = (rows if held.any() else rows.limit(0)).mapInArrow(apply, out)
    return scaled.select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened")).select(
        "vec_id", (F.col("_at") + 1).alias("component"), F.lit(centre.n).cast("long").alias("n"), "deviation", "whitened",
        (F.element_at(explained, F.col("_at") + 1) if held.any() else F.lit(None).cast("double")).alias("explained"),
        F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 leading components of their covariance."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
