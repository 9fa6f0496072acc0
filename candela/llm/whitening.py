"""Whitening of embeddings by spectral divide and conquer.

The covariance of the vectors is split again and again: the polar factor of the
covariance minus a shift has eigenvalues 1 above the shift and -1 below it, so
it gives the projectors onto two invariant subspaces. The polar factor comes
from the QR-based, dynamically weighted Halley iteration, which needs no
eigenvalues itself. Splitting ends at single components.

Spark gathers the sums behind the covariance and whitens the rows; the split
works on one matrix of dimensions by dimensions, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.session import new_work_dir
from candela.sources.tables import read_table

SCALE = 256
#: Longest vectors the driver will split the covariance of: a matrix of 128 MB.
MAX_DIMENSIONS = 4096
NEGLIGIBLE = 1e-12


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix, by QDWH iteration."""
    n = len(a)
    x, low = a / np.linalg.norm(a), 1e-16  # bounds of the singular values: low to 1
    for _ in range(12):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        u = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        q = np.linalg.qr(np.vstack([np.sqrt(w) * x, np.eye(n)]))[0]
        before, x = x, v / w * x + (u - v / w) / np.sqrt(w) * q[:n] @ q[n:].T
        low = min(1.0, low * (u + v * low**2) / (1 + w * low**2))
        if np.abs(x - before).max() <= 1e-14:
            break
    return x


def _upper_projector(a: np.ndarray, middle: float, spread: float) -> tuple[np.ndarray, int]:
    """The projector onto the eigenvectors above a shift near the mean eigenvalue, and their number.

    An eigenvalue right at the shift leaves no projector, so the shift moves on.
    """
    n, best = len(a), None
    for step in (0, 0.013, -0.013, 0.037, -0.037, 0.071, -0.071):
        upper = (polar_factor(a - (middle + step * spread / np.sqrt(n)) * np.eye(n)) + np.eye(n)) / 2
        size = int(round(np.trace(upper)))
        error = np.abs(upper @ upper - upper).max()
        if 0 < size < n and (best is None or error < best[0]):
            best = error, upper, size
            if error <= 1e-12:
                break
    return best[1:]


def eigen_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    n = len(a)
    middle = np.trace(a) / n
    spread = np.linalg.norm(a - middle * np.eye(n))
    if n == 1 or spread <= 1e-15 * n * abs(middle):
        return np.full(n, middle), np.eye(n)
    upper, size = _upper_projector(a, middle, spread)
    # An orthonormal basis of the upper subspace, completed by one of the lower.
    start = np.linalg.qr(upper @ np.random.default_rng(n).standard_normal((n, size)))[0]
    basis = np.linalg.qr(np.linalg.qr(upper @ start)[0], mode="complete")[0]
    parts = []
    for side in (basis[:, :size], basis[:, size:]):
        inner = side.T @ a @ side
        values, vectors = eigen_components((inner + inner.T) / 2)
        parts.append((values, side @ vectors))
    values, vectors = np.concatenate([p[0] for p in parts]), np.hstack([p[1] for p in parts])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors).astype(np.int64)


def _totals(rows: DataFrame, part, shape: tuple[int, ...], kind: str) -> np.ndarray:
    """The sum of ``part(matrix)`` over all rows, added up within tasks and then by cell."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum((part(_matrix(batch["x"])) for batch in batches if len(batch)), np.zeros(shape, dtype=kind))
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = rows.mapInPandas(sums, f"cell int, value {'long' if kind == 'int64' else 'double'}")
    found = cells.groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(int(np.prod(shape)), dtype=kind)
    total[found["cell"].to_numpy()] = found["value"].to_numpy()
    return total.reshape(shape)


def _steps(vector: Column) -> Column:
    """A vector in whole steps of ``1 / SCALE``; null if it holds a null or non-finite entry."""
    number = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(number, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(number, lambda c: F.floor(c * SCALE)))


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened coordinates of every vector: a row per vector and leading component.

    Columns: the id, ``component`` (from 1), ``n``, ``deviation``, ``whitened``,
    ``explained`` and ``identity_error``. Vectors are rounded down to steps of
    1/256, and each distinct one of the ``n`` counts once in the mean and the
    covariance. ``deviation`` is the exact squared distance from the mean, times
    ``n * n``, in steps; null if it exceeds a long. ``explained`` is the
    component's share of the variance. ``identity_error`` is the largest
    difference between the whitened vectors' covariance and the identity.

    Vectors that are null or empty, hold a null or non-finite entry, or are not
    of the most frequent length give no rows. Repeated ids keep their rows.
    Components without variance are left out, so fewer than two distinct
    vectors give no rows at all. Other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = vectors.select(F.col(f"`{id_col}`").alias("id"), _steps(F.col(f"`{vector_col}`")).alias("x")).where(F.size("x") > 0)
    lengths = whole.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 1
    if size > MAX_DIMENSIONS:
        raise ValueError(f"vectors of {size} dimensions; at most {MAX_DIMENSIONS} can be whitened")
    whole = whole.where(F.size("x") == size)
    path = new_work_dir(spark, "distinct_vectors")
    whole.select("x").distinct().write.parquet(path)
    fit = spark.read.parquet(path)

    n = fit.count()
    total = _totals(fit, lambda x: x.sum(axis=0), (size,), "int64")
    mean = total / max(n, 1)
    covariance = _totals(fit, lambda x: (x - mean).T @ (x - mean), (size, size), "float64") / max(n, 1)
    values, axes = eigen_components(covariance)
    kept = np.flatnonzero(values[:components] > NEGLIGIBLE * np.trace(covariance))
    explained = values[kept] / np.trace(covariance) if len(kept) else values[kept]
    weights = axes[:, kept] / np.sqrt(values[kept])
    spread = _totals(fit, lambda x: ((x - mean) @ weights).T @ ((x - mean) @ weights), (len(kept), len(kept)), "float64")
    identity_error = float(np.abs(spread / max(n, 1) - np.eye(len(kept))).max()) if len(kept) else 0.0

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch) or not len(kept):
                continue
            x = _matrix(batch["x"])
            away = n * x - total
            fits = (away.astype(np.float64) ** 2).sum(axis=1) < 2.0**63
            deviation = pd.array((away**2).sum(axis=1), dtype="Int64")
            deviation[~fits] = pd.NA
            yield pd.DataFrame({
                "id": np.repeat(batch["id"].to_numpy(), len(kept)),
                "component": np.tile(kept + 1, len(batch)),
                "n": n,
                "deviation": deviation.repeat(len(kept)),
                "whitened": ((x - mean) @ weights).ravel(),
                "explained": np.tile(explained, len(batch)),
                "identity_error": identity_error,
            })

    schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    id_type = whole.schema["id"].dataType.simpleString()
    return whole.mapInPandas(rows, f"id {id_type}, {schema}").withColumnRenamed("id", id_col)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten(read_table(spark, tables_dir, "embeddings"), components=4)
