"""Approximate nearest neighbours with an inverted multi-index (Babenko and Lempitsky, 2012).

Both halves of a vector are quantised separately, so a few centroids give many
cells.  A query visits cells by the summed distance of its halves to the cells'
centroids, taken from a heap, until it has seen its share of all vectors; what the
cells hold is ranked by exact distance.  The share is set on a bounded sample: it
is what finds ``RECALL`` of the true neighbours there.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.tables import settled

SAMPLE = 10_000  # vectors that the centroids and the share are fitted on
SAMPLE_QUERIES = 200
RECALL = 0.99
LEAST_SEEN = 2000  # a query sees at least so many vectors, or all
GROUP = 8192  # most candidates or queries compared in one group


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, v) of vectors that are neither null nor zero and hold finite numbers only."""
    v = F.col("v")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"), F.col(f"`{vector_col}`").cast("array<double>").alias("v"))
        .where("vec_id IS NOT NULL AND v IS NOT NULL")
        .where(F.coalesce(finite, F.lit(False)) & F.exists(v, lambda x: x != 0))
    )


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def fit_centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means from evenly spread distinct starting points."""
    distinct = np.unique(points, axis=0)
    centroids = distinct[np.linspace(0, len(distinct) - 1, min(count, len(distinct))).astype(int)]
    for _ in range(rounds):
        nearest = _distances(points, centroids).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


class MultiIndex:
    """Two codebooks; cell numbers are ``left * len(right codebook) + right``."""

    def __init__(self, sample: np.ndarray, centroids: int):
        self.half = sample.shape[1] // 2
        self.left = fit_centroids(sample[:, : self.half], centroids)
        self.right = fit_centroids(sample[:, self.half :], centroids)

    def cells(self, v: np.ndarray) -> np.ndarray:
        left = _distances(v[:, : self.half], self.left).argmin(1)
        return left * len(self.right) + _distances(v[:, self.half :], self.right).argmin(1)

    def visit(self, v: np.ndarray) -> Iterator[int]:
        """All cells, nearest first by the sum of both halves' distances."""
        a = _distances(v[None, : self.half], self.left)[0]
        b = _distances(v[None, self.half :], self.right)[0]
        i, j = a.argsort(kind="stable"), b.argsort(kind="stable")
        heap, reached = [(a[i[0]] + b[j[0]], 0, 0)], {(0, 0)}
        while heap:
            _, x, y = heapq.heappop(heap)
            yield int(i[x]) * len(b) + int(j[y])
            for nx, ny in ((x + 1, y), (x, y + 1)):
                if nx < len(a) and ny < len(b) and (nx, ny) not in reached:
                    reached.add((nx, ny))
                    heapq.heappush(heap, (a[i[nx]] + b[j[ny]], nx, ny))

    def share(self, sample: np.ndarray, k: int) -> float:
        """Share of the vectors to see so that ``RECALL`` of the sample's true neighbours are found."""
        cells = self.cells(sample)
        sizes = np.bincount(cells, minlength=len(self.left) * len(self.right)) / len(sample)
        needed = []
        for q in np.linspace(0, len(sample) - 1, min(SAMPLE_QUERIES, len(sample))).astype(int):
            true = np.argsort(((sample - sample[q]) ** 2).sum(1), kind="stable")[: k + 1]
            order = np.fromiter(self.visit(sample[q]), np.int64)
            seen = np.zeros(len(sizes))
            seen[order] = np.cumsum(sizes[order])
            needed += seen[cells[true]].tolist()
        return float(np.quantile(needed, RECALL))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each row that meets ``is_query`` (on vec_id), its k nearest other rows found.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in
    double precision; ties go to the smaller vec_id.  Null and zero vectors and those
    with null or non-finite parts take no part, nor do vectors of another length
    than the most frequent one.  Equal vectors are searched once.  Without usable
    vectors the result is empty.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    rows = usable(vectors, id_col, vector_col)
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("v") == lengths["n"])
    if lengths["n"] == 1:  # a second half that is zero everywhere leaves all distances as they are
        rows = rows.withColumn("v", F.concat("v", F.array(F.lit(0.0))))
    # Of equal vectors only the first k + 1 ids can be among the nearest of anything.
    copies = Window.partitionBy("v").orderBy("vec_id")
    entries = settled(rows.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1).drop("n"))
    queries = settled(rows.where(is_query))
    probes = queries.groupBy("v").agg(F.min("vec_id").alias("probe"))

    sample = entries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").toPandas()["v"]
    sample = np.array(sample.tolist())
    total = entries.count()
    index = MultiIndex(sample, int(np.clip(round(total**0.25), 2, 256)))
    share = index.share(sample, k)
    fitted = spark.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = fitted.value.cells(_matrix(batch.column(1)))
                yield pa.record_batch([pa.array(cells.astype(np.int32)), *batch.columns], ["cell", "vec_id", "v"])

    stored = settled(entries.select("vec_id", "v").mapInArrow(place, "cell int, vec_id long, v array<double>"))
    sizes = np.zeros(len(index.left) * len(index.right), np.int64)
    for r in stored.groupBy("cell").count().collect():  # one row per cell, 65,536 at most
        sizes[r["cell"]] = r["count"]
    wanted = max(share * total, min(LEAST_SEEN, total))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, cells, which = batch.column(0).to_pylist(), [], []
            for k, v in enumerate(_matrix(batch.column(1)) if ids else ()):
                seen = 0
                for cell in fitted.value.visit(v):
                    if sizes[cell]:
                        cells.append(cell)
                        which.append(k)
                        seen += sizes[cell]
                    if seen >= wanted:
                        break
            yield pa.record_batch(
                [pa.array(cells, pa.int32()), *(c.take(pa.array(which, pa.int64())) for c in batch.columns)], ["cell", "probe", "v"]
            )

    routed = settled(probes.select("probe", "v").mapInArrow(route, "cell int, probe long, v array<double>"))
    asked = routed.groupBy("cell").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("q_parts"))
    held = stored.groupBy("cell").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("v_parts"))
    parts = F.broadcast(asked.join(held, "cell"))

    def spread(df: DataFrame, own: str, other: str, key: str) -> DataFrame:
        """Each row in one part of its own side, met by every part of the other side."""
        return df.join(parts, "cell").select(
            "cell",
            F.pmod(F.xxhash64(key), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
            key,
            "v",
        )

    def rerank(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found):
            ids, points = found["vec_id"].to_numpy(), np.array(found["v"].tolist())
            for probe, v in zip(asked["probe"], asked["v"]):
                distance = np.sqrt(((points - v) ** 2).sum(1))
                best = np.lexsort((ids, distance))[: k + 1]
                out.append(pd.DataFrame({"probe": probe, "vec_id": ids[best], "score": distance[best]}))
        return pd.concat(out) if out else pd.DataFrame({"probe": [], "vec_id": [], "score": []})

    keys = ["cell", "q_parts", "v_parts"]
    near = (
        spread(stored, "v_parts", "q_parts", "vec_id")
        .groupBy(*keys)
        .cogroup(spread(routed, "q_parts", "v_parts", "probe").groupBy(*keys))
        .applyInPandas(rerank, "probe long, vec_id long, score double")
    )
    by_probe = Window.partitionBy("probe").orderBy("score", "vec_id")
    near = near.withColumn("n", F.row_number().over(by_probe)).where(F.col("n") <= k + 1).drop("n")
    named = queries.join(probes, "v").select(F.col("vec_id").alias("query_id"), "probe")
    by_query = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        named.join(near, "probe")
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(by_query))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth row of the ``embeddings`` table, among all rows."""
    return nearest_neighbours(spark.read.parquet(f"{base_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
