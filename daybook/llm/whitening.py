"""Whitening: embedding vectors turned so that their components are uncorrelated and of equal variance.

Entries are first rounded to a grid of 1/1024, which makes all sums exact and
independent of how rows are spread over tasks.  The centred scatter of all vectors is
factored by a pivoted Cholesky decomposition.  One-sided Jacobi rotations then make the
columns of the triangular factor orthogonal: their squared norms are the eigenvalues of the
covariance, and the columns themselves, at unit length, its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.tables import settled

GRID = 1024
SHIFT = 100_000  # keeps the grid numbers of usual vectors positive
COMPONENTS = 8


def grid_numbers(column: pa.Array) -> np.ndarray:
    """A matrix of the grid numbers of equally long vectors."""
    size = len(column[0]) if len(column) else 0
    return np.floor(column.flatten().to_numpy().astype(np.float64) * GRID).reshape(-1, size) + SHIFT


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor F with F @ F.T equal to ``matrix``, one column per step.

    Each step takes the row with the largest remainder, so the rows of F in the order they
    were taken form a lower triangle.  It ends when only rounding errors remain.
    """
    size = len(matrix)
    factor = np.zeros((size, size))
    rest = np.diag(matrix).copy()
    least = size * np.finfo(float).eps * rest.max(initial=0)
    open_rows = np.ones(size, bool)
    for k in range(size):
        pivot = int(np.argmax(np.where(open_rows, rest, -np.inf)))
        if rest[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(rest[pivot])
        factor[:, k] = np.where(open_rows, column, 0)
        factor[pivot, k] = np.sqrt(rest[pivot])
        open_rows[pivot] = False
        rest -= factor[:, k] ** 2
    return factor


def one_sided_jacobi(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor with its columns rotated among each other until all are orthogonal.

    Each round rotates disjoint pairs of columns at once; after a sweep of rounds every
    column has met every other.
    """
    columns = factor.T.copy()
    count = len(columns)
    if count < 2:
        return factor
    players = np.arange(count + count % 2)  # with an odd number, one column rests in each round
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(len(players) - 1):
            a, b = players[: len(players) // 2], players[::-1][: len(players) // 2]
            both = (a < count) & (b < count)
            a, b = a[both], b[both]
            x, y = columns[a], columns[b]
            xx, yy, xy = (x * x).sum(1), (y * y).sum(1), (x * y).sum(1)
            cosine = np.abs(xy) / np.sqrt(np.maximum(xx * yy, np.finfo(float).tiny))
            largest = max(largest, cosine.max())
            turn = cosine > np.finfo(float).eps
            slope = (yy - xx) / np.where(turn, 2 * xy, 1)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cos = (1 / np.hypot(1, tangent))[:, None]
            sin = cos * tangent[:, None]
            columns[a], columns[b] = cos * x - sin * y, sin * x + cos * y
            players[1:] = np.roll(players[1:], 1)
        if largest < len(factor) * np.finfo(float).eps:
            break
    return columns.T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) by falling eigenvalue; those of eigenvalue 0 are left out."""
    rotated = one_sided_jacobi(pivoted_cholesky(covariance))
    norms = np.sqrt((rotated**2).sum(0))
    order = np.argsort(-norms, kind="stable")
    order = order[norms[order] > 0]
    return norms[order] ** 2, rotated[:, order] / norms[order]


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of vectors and sum of each dimension, one row per dimension and task."""
    n, total = 0, 0
    for batch in batches:
        if len(batch):
            n += len(batch)
            total = total + grid_numbers(batch.column(1)).astype(np.int64).sum(0)
    if n:
        at = np.arange(len(total), dtype=np.int32)
        yield pa.record_batch([at, np.full(len(total), n), total], ["i", "n", "s"])


def _products(middle: np.ndarray):
    """Sums of products of each two dimensions, less ``middle``, one row per pair and task."""
    i, j = np.triu_indices(len(middle))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(middle), len(middle)))
        for batch in batches:
            if len(batch):
                x = grid_numbers(batch.column(1)) - middle
                total += x.T @ x
        yield pa.record_batch([i.astype(np.int32), j.astype(np.int32), total[i, j]], ["i", "j", "s"])

    return run


def _projections(n: int, sums: np.ndarray, axes: np.ndarray):
    """Each vector's deviation from the mean and its whitened components."""
    middle = np.rint(sums / n)
    rest = (sums - n * middle.astype(np.int64)) / n  # what the mean has beyond its nearest integer

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = grid_numbers(batch.column(1))
            apart = n * x.astype(np.int64) - sums
            deviation = (apart * apart).sum(1)
            too_large = (apart.astype(np.float64) ** 2).sum(1) >= 2.0**63
            white = (x - middle - rest) @ axes
            offsets = np.arange(0, white.size + 1, white.shape[1], dtype=np.int32)
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(deviation, pa.int64(), mask=too_large),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel())),
                ],
                ["vec_id", "deviation", "whitened"],
            )

    return run


def whiten(
    vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The whitened components of every vector, one row per vector and component.

    Returns vec_id, component (from 1, by falling variance), n (vectors used), deviation
    (sum over dimensions of the squared difference of n times the grid number and its
    sum over all vectors; null beyond 64 bits), whitened, explained (the component's
    share of the variance) and identity_error (the largest entry of the covariance of the
    whitened vectors less the identity).

    Null vectors and those with null or non-finite entries are left out, as are vectors of
    another length than the most frequent one.  Repeated rows count each time.  Components
    without variance are left out, so equal vectors, or none, give an empty result.
    """
    spark = vectors.sparkSession
    v = F.col("v")
    rows = (
        vectors.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"), F.col(f"`{vector_col}`").alias("v"))
        .where(v.isNotNull() & F.forall(v, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))))
    )
    lengths = rows.groupBy(F.size("v").alias("size")).count().where("size > 0")
    length = lengths.orderBy(F.desc("count"), "size").first()
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    if length is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("v") == length["size"])

    # One row per dimension, then one per pair of dimensions: bounded by the vectors' length.
    totals = rows.mapInArrow(_sums, "i int, n long, s long").groupBy("i").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    found = sorted(totals.collect())
    n, sums = found[0]["n"], np.array([r["s"] for r in found], np.int64)
    middle = np.rint(sums / n)
    pairs = rows.mapInArrow(_products(middle), "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s"))
    scatter = np.zeros((len(sums), len(sums)))
    for r in pairs.collect():
        scatter[r["i"], r["j"]] = scatter[r["j"], r["i"]] = r["s"]
    rest = (sums - n * middle.astype(np.int64)) / n
    covariance = scatter / n - np.outer(rest, rest)

    variances, axes = principal_components(covariance)
    kept = min(components, len(variances))
    if not kept:
        return spark.createDataFrame([], schema)
    axes = axes[:, :kept] / np.sqrt(variances[:kept])
    white = settled(
        rows.mapInArrow(_projections(n, sums, axes), "vec_id long, deviation long, whitened array<double>")
    )
    part = [F.get("whitened", F.lit(k)) for k in range(kept)]
    errors = [
        F.abs(F.covar_pop(part[a], part[b]) - F.lit(float(a == b))) for a in range(kept) for b in range(a, kept)
    ]
    error = white.agg(F.array_max(F.array(*errors)).alias("e")).first()["e"]
    shares = F.array(*(F.lit(float(e)) for e in variances[:kept] / np.trace(covariance)))
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("k")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def embedding_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first eight whitened components of every vector of the ``embeddings`` table."""
    return whiten(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
