"""Packing documents into training sequences next to lexically similar ones.

Documents are encoded once and dealt to shards by a min-hash of their tokens, so
that texts with common vocabulary tend to meet, while a key that many documents
share is spread over neighbouring shards by document id.  Each shard holds an
inverted index with BM25 weights.  A seed document asks it for the nearest
documents that are still unused, and they fill the seed's window; the last one is
cut where the window ends, and its rest stays available.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.bpe import vocabulary_file, worker_encoder
from daybook.llm.tables import read_documents, settled, texts_of
from daybook.llm.words import mix

WINDOW = 4096
END_ID = 2
SHARD_TOKENS = 1 << 20  # tokens indexed at a time: bounds the memory of a task
TASK_TOKENS = 1 << 23
K1, B = 1.2, 0.75


class Shard:
    """An inverted index over the tokens of some documents, with BM25 weights."""

    def __init__(self, documents: list[np.ndarray]):
        self.size = len(documents)
        lengths = np.fromiter(map(len, documents), np.int64, self.size)
        tokens = np.concatenate(documents).astype(np.int64)
        keys = np.sort(tokens * self.size + np.repeat(np.arange(self.size), lengths))
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        counts = np.diff(np.concatenate([first, [len(keys)]]))
        terms, self.documents = np.divmod(keys[first], self.size)
        self.bounds = np.searchsorted(terms, np.arange(terms[-1] + 2))
        spread = np.diff(self.bounds)
        # A term in half of the documents or more has no weight and needs no entry.
        weight = np.maximum(np.log((self.size - spread + 0.5) / (spread + 0.5)), 0)
        self.useful = weight > 0
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        self.weights = weight[terms] * counts * (K1 + 1) / (counts + norm[self.documents])

    def scores(self, document: np.ndarray) -> np.ndarray:
        """BM25 of every document of the shard for the distinct tokens of one of them."""
        terms = np.unique(document)
        terms = terms[self.useful[terms]]
        starts, sizes = self.bounds[terms], self.bounds[terms + 1] - self.bounds[terms]
        ends = np.cumsum(sizes)
        entries = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return np.bincount(self.documents[entries], self.weights[entries], self.size)


def fill_windows(documents: list[np.ndarray], starts: list[int], window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows of (document, start, length); all but the last are full.

    ``starts`` says where the unused part of each document begins.
    """
    starts = list(starts)
    left = np.array([len(d) - s for d, s in zip(documents, starts)], np.int64)
    index = Shard(documents)

    def take(k: int, most: int) -> tuple[int, int, int]:
        piece = (k, starts[k], min(int(left[k]), most))
        starts[k] += piece[2]
        left[k] -= piece[2]
        return piece

    for seed in range(len(documents)):
        while left[seed] >= window:
            yield [take(seed, window)]
        if not left[seed]:
            continue
        pieces = [take(seed, window)]
        room = window - pieces[0][2]
        unused = np.flatnonzero(left)
        nearest = unused[np.argsort(-index.scores(documents[seed])[unused], kind="stable")]
        for k in nearest.tolist():
            if not room:
                break
            pieces.append(take(k, room))
            room -= pieces[-1][2]
        yield pieces


def _tokens(definition, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        kind = np.uint16 if len(encoder.tokens) <= 1 << 16 else np.uint32
        order = mix(np.arange(max(len(encoder.tokens), end_id + 1), dtype=np.uint64)).view(np.int64)
        for batch in batches:
            ids = [np.append(x, np.uint32(end_id)).astype(kind) for x in encoder.encode(batch.column(1))]
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array([int(order[x].min()) for x in ids], pa.int64()),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([x.tobytes() for x in ids], pa.binary()),
                ],
                ["doc_id", "key", "n", "ids"],
            )

    return run


def _pack(window: int, shard_tokens: int):
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        held: list[tuple[int, np.ndarray, int]] = []  # document, its ids, where the unused part begins
        size = 0

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            """Pack what is held; a window that is not full waits for the next shard."""
            nonlocal sequence, held, size
            rows, rest = [], []
            if held:
                for pieces in fill_windows([d for _, d, _ in held], [s for _, _, s in held], window):
                    if sum(n for _, _, n in pieces) < window and not last:
                        rest = [(held[k][0], held[k][1], start) for k, start, _ in pieces]
                        continue
                    offset = 0
                    for k, start, n in pieces:
                        doc, ids, _ = held[k]
                        rows.append((doc, start, n, ids[start : start + n].astype("<u4").tobytes(), len(ids), sequence, offset))
                        offset += n
                    sequence += 1
            held, size = rest, sum(len(d) - s for _, d, s in rest)
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            for k in range(0, len(rows), 1000):
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows[k : k + 1000]), kinds)], names)

        for batch in batches:
            for doc, n, ids in zip(*(batch.column(k) for k in range(3))):
                raw = ids.as_py()
                held.append((doc.as_py(), np.frombuffer(raw, f"u{len(raw) // n.as_py()}"), 0))
                size += n.as_py()
                if size >= shard_tokens:
                    yield from packed(False)
        yield from packed(True)

    return run


def pack(
    docs: DataFrame,
    vocabulary: str | None = None,
    window: int = WINDOW,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
    task_tokens: int = TASK_TOKENS,
) -> DataFrame:
    """Pieces of documents in sequences of at most ``window`` tokens.

    One row per piece: doc_id, start (the document's tokens before it), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in the
    sequence.  Every token of every document, and the ``end_id`` that closes it,
    lies in exactly one piece.  Only the last sequence of a task can be short.  A
    null or empty text is its end id alone; repeated rows are packed each; an empty
    table gives no rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(vocabulary_file(vocabulary), encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    tokens = settled(texts_of(docs).mapInArrow(_tokens(definition, end_id), "doc_id long, key long, n long, ids binary"))
    total = tokens.agg(F.sum("n")).first()[0] or 0
    dealt = tokens.repartitionByRange(max(1, -(-total // task_tokens)), "key", "doc_id").sortWithinPartitions("key", "doc_id")
    return dealt.select("doc_id", "n", "ids").mapInArrow(
        _pack(window, shard_tokens),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table packed; each piece's ids are given as a checksum."""
    return pack(read_documents(spark, base_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
