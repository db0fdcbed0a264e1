"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when ``100 * |A & B| >= percent * |A | B|`` for their sets of
distinct word shingles.  The join finds every component of linked documents:

1. Documents with equal sets form one class, so copies cost one row each.
2. Shingles are ordered from rare to frequent by a fixed-size count sketch of the
   whole corpus.  Two linked sets share at least one of their first
   ``|A| - ceil(percent * |A| / 100) + 1`` shingles, the prefixes, which form an index.
3. Two classes are a pair to compare only if enough shingles can be common from
   the one on where they meet.  The join itself decides that from counts its rows
   carry, so pairs that merely share a passage are never written.
4. Classes are first compared with one central class per shingle (a pivot), a number
   of pairs that grows with the rows, not with their square.  What is linked so far
   forms components.
5. Then every pair that lies in two components is compared, so no component is
   missed, whatever the pivots found.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.components import connected_components
from daybook.llm.tables import read_documents, settled, texts_of
from daybook.llm.words import shingle_sets

WIDTH = 5
PERCENT = 80
SLOTS = 1 << 20  # counters of the frequency sketch: 4 MB, whatever the corpus
BROADCAST_IDS = 1_000_000  # up to here the ids of candidates are broadcast (16 MB)
PIVOT_ROUNDS = 6
FEW_PAIRS = 1.0  # pairs left per index entry that are cheaper to compare than another round of pivots


def _as_long(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _describe(width: int):
    """Per text its set size and class; per partition, one row with its shingle counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            sizes, classes = [], []
            for s in shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                classes.append(int.from_bytes(_digest(s), "little", signed=True) if len(s) else None)
                np.add.at(counts, (s & np.uint64(SLOTS - 1)).astype(np.int64), 1)
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.nulls(len(sizes), pa.binary())],
                ["doc_id", "n_shingles", "class", "counts"],
            )
        yield pa.record_batch(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([zlib.compress(counts.tobytes(), 1)])],
            ["doc_id", "n_shingles", "class", "counts"],
        )

    return run


def _digest(s: np.ndarray) -> bytes:
    return blake2b(s.tobytes(), digest_size=8).digest()


def prefix_of(s: np.ndarray, frequency: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set, rare ones first, of which a linked set holds at least one."""
    return s[np.lexsort((s, frequency))][: len(s) - -(-percent * len(s) // 100) + 1]


def _prefixes(width: int, percent: int, sketch):
    """Index entries: every prefix shingle of every text, with its place in the prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sketch.value
        usual = np.median(counts)  # what unrelated shingles add to a counter
        for batch in batches:
            shingles, classes, sizes = [], [], []
            for s in shingle_sets(batch.column(0), width):
                if len(s):
                    seen = counts[(s & np.uint64(SLOTS - 1)).astype(np.int64)]
                    shingles.append(prefix_of(s, np.maximum(seen - usual, 0), percent))
                    classes.append(int.from_bytes(_digest(s), "little", signed=True))
                    sizes.append(len(s))
            if shingles:
                lengths = [len(s) for s in shingles]
                yield pa.record_batch(
                    [
                        _as_long(np.concatenate(shingles)),
                        pa.array(np.repeat(np.array(classes, np.int64), lengths)),
                        pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                        pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])),
                    ],
                    ["shingle", "class", "size", "place"],
                )

    return run


def _compare(width: int, percent: int):
    """Keep the pairs whose whole texts are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [
                100 * (both := len(np.intersect1d(x, y, assume_unique=True))) >= percent * (len(x) + len(y) - both)
                for x, y in zip(shingle_sets(batch.column(2), width), shingle_sets(batch.column(3), width))
            ]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, percent: int = PERCENT
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    component_id is the smallest doc_id that links reach from the document, itself
    included.  A document without words (or with a null text) has no shingles and
    links with nothing; one with fewer than ``width`` words has its whole sequence
    as its only shingle.  Other columns of ``docs`` are ignored.  Rows with a null
    id are left out; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = texts_of(docs, id_col, text_col).where("doc_id IS NOT NULL")
    described = settled(
        texts.mapInArrow(_describe(width), "doc_id long, n_shingles long, class long, counts binary")
    )
    sets = described.where("counts IS NULL").drop("counts")
    counts = (
        described.where("counts IS NOT NULL")
        .select("counts")
        .rdd.map(lambda r: np.frombuffer(zlib.decompress(r[0]), np.uint32).astype(np.float32))
    )
    sketch = spark.sparkContext.broadcast(counts.treeReduce(np.add) if not counts.isEmpty() else np.zeros(SLOTS, np.float32))

    entries = texts.select("text").mapInArrow(
        _prefixes(width, percent, sketch), "shingle long, class long, size int, place int"
    )
    shared = entries.groupBy("shingle").agg(F.min("class").alias("lo"), F.max("class").alias("hi")).where("lo < hi")
    index = settled(entries.join(shared.select("shingle"), "shingle", "left_semi").distinct())
    first = sets.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    links = _linked(index, first, texts, width, percent)

    group = connected_components(links)
    placed = sets.join(
        group.select(F.col("node").alias("class"), "component"), "class", "left"
    ).select("doc_id", "n_shingles", F.coalesce("component", "class").alias("group"))
    least = placed.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )


def _linked(index: DataFrame, first: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between classes that give the components of all links."""

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = settled(pairs.select("a", "b").distinct())
        ends = pairs.select("a").union(pairs.select(F.col("b").alias("a"))).distinct()
        wanted = settled(ends.join(first, ends["a"] == first["class"]).select("class", "doc_id"))
        small = wanted.count() <= BROADCAST_IDS
        bodies = texts.join(F.broadcast(wanted) if small else wanted, "doc_id").select("class", "text")
        a = bodies.select(F.col("class").alias("a"), F.col("text").alias("text_a"))
        b = bodies.select(F.col("class").alias("b"), F.col("text").alias("text_b"))
        rows = pairs.join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b")
        return settled(rows.mapInArrow(_compare(width, percent), "a long, b long"))

    onward = Window.partitionBy("class").orderBy(F.desc("place"))
    sides = ["class", "group", "size", "rest", "behind", "held"]

    def counted(entries: DataFrame, *more: str) -> DataFrame:
        """Entries with what can be common from their shingle on, in the order of the prefix.

        ``rest`` counts all shingles of the set from there, ``held`` those of the given
        entries, and ``behind`` those behind the prefix.  ``own`` counts the shingles of
        the whole prefix that are not among the entries.
        """
        behind = F.ceil(F.col("size") * percent / 100) - 1
        own = F.col("size") - behind - F.count("*").over(Window.partitionBy("class"))
        return settled(
            entries.withColumns(
                {
                    "rest": F.col("size") - F.col("place"), "behind": behind.cast("int"),
                    "held": F.row_number().over(onward), "own": own.cast("int"),
                }
            ).select("shingle", *sides, "own", *more)
        )

    def undecided(groups: DataFrame) -> DataFrame:
        """Index entries of shingles that classes of several groups hold; ``main``: of the largest group there."""
        placed = index.join(groups, "class", "left").withColumn("group", F.coalesce("component", "class"))
        members = placed.groupBy("shingle", "group").agg(F.count("*").alias("n"))
        mixed = members.groupBy("shingle").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.count("*").alias("groups"))
        placed = placed.join(mixed.where("groups > 1"), "shingle").withColumn("main", F.col("group") == F.col("largest"))
        return counted(placed, "main")

    def meeting(a: DataFrame, b: DataFrame) -> DataFrame:
        """Pairs of classes of two groups that can be linked if they share no shingle before this one.

        Linked classes pass at the first shingle they share.  From there on, both prefixes hold
        the common ones up to the end of one of them, and what lies behind that one is the rest.
        """
        a, b = (x.select("shingle", *(F.col(c).alias(f"{c}_{y}") for c in sides)) for x, y in ((a, "a"), (b, "b")))
        most = F.least("rest_a", "rest_b", F.least("held_a", "held_b") + F.greatest("behind_a", "behind_b"))
        enough = most * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent
        met = a.join(b, (a["shingle"] == b["shingle"]) & (F.col("group_a") != F.col("group_b")) & enough)
        return met.select(F.least("class_a", "class_b").alias("a"), F.greatest("class_a", "class_b").alias("b"))

    open_ = counted(index.withColumn("group", F.col("class")))
    links = None
    for _ in range(PIVOT_ROUNDS):
        # A class with few prefix shingles of its own is close to many others.
        pivot = open_.groupBy("shingle").agg(F.min_by(F.struct(*sides), F.struct("own", "class")).alias("p"))
        found = verified(meeting(open_, pivot.select("shingle", "p.*")))
        links = found if links is None else links.union(found)
        open_ = undecided(connected_components(links).select(F.col("node").alias("class"), "component"))
        # Of two groups at a shingle, one at least is not the largest there: members of that one never meet.
        left = meeting(open_.where("NOT main"), open_)
        if found.isEmpty() or left.count() <= FEW_PAIRS * open_.count():
            break
    return links.union(verified(left))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their near-duplicate group, one row per id.

    All columns stay.  Rows with a null id are left out.
    """
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_documents(spark, base_dir))
