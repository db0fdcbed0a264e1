"""Scoring texts with a Katz backoff model learned from the corpus.

Level by level, a token is scored by

1. its pair with the token before: the pair's share of what follows that token,
   with small counts discounted by Good and Turing's estimate;
2. if the pair was never seen: the token's own share, times a backoff weight that
   makes all shares after the earlier token add up to one;
3. for a word beyond the ``VOCABULARY`` most frequent ones: the share of all such
   words by level 1 or 2, times the word's share among them, where unseen words
   have the share of those seen once.

Words are 64-bit hashes.  Tasks exchange packed arrays, one per task, block of
texts and bucket: first word counts, then pair counts by the earlier word.  Both
are stored as tables partitioned by bucket.  To score, the occurrences travel to
the bucket that holds their counts and only sums per document come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.tables import read_documents, settled, texts_of
from daybook.llm.words import blocks, hash_words

SYMBOLS = 1 << 18  # frequent words and the three below: sets the size of what is broadcast (4 MB)
RARE, END, BEGIN = SYMBOLS - 3, SYMBOLS - 2, SYMBOLS - 1
VOCABULARY = SYMBOLS - 3
DISCOUNTED = 5  # pair counts up to here are discounted
BUCKET_DOCUMENTS = 8192  # the number of buckets follows the number of documents
PART_TOKENS = 1 << 24  # most occurrences of a bucket that one group scores


def held_out(doc_id: int) -> bool:
    """Whether a document is kept from training."""
    return crc32(str(doc_id).encode()) % 7 == 2


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts of equal keys; the keys come out in order."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key, count = key[order], count[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    return key[first], np.add.reduceat(count, first) if len(key) else count


def _sum_buckets(kind: type) -> Callable:
    """Merge the packed counts of each bucket; rows arrive sorted by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, keys, counts, fresh = None, [], [], 0

        def done() -> pa.RecordBatch:
            key, count = _merge(keys, counts)
            return pa.record_batch(
                [pa.array([bucket], pa.int32()), pa.array([key.tobytes()], pa.binary()), pa.array([count.astype(np.int64).tobytes()], pa.binary())],
                ["bucket", "keys", "counts"],
            )

        for batch in batches:
            for b, key, count in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if b != bucket:
                    if bucket is not None:
                        yield done()
                    bucket, keys, counts, fresh = b, [], [], 0
                keys.append(np.frombuffer(key, kind))
                counts.append(np.frombuffer(count, np.uint32).astype(np.int64))
                fresh += len(keys[-1])
                if len(keys) > 1 and fresh > len(keys[0]) + (1 << 20):
                    key, count = _merge(keys, counts)
                    keys, counts, fresh = [key], [count], 0
        if bucket is not None:
            yield done()

    return run


def _bucketed(bucket: np.ndarray, buckets: int, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """The bytes of each column, dealt to buckets."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    columns = [c[order] for c in columns]
    for b, (start, end) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
        if end > start:
            yield b, [c[start:end].tobytes() for c in columns]


def _unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    key, count = np.unique(keys, return_counts=True)
    return key, count.astype(np.uint32)


def _word_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % buckets


def _count_words(buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            train = np.array([not held_out(i) for i in batch.column(0).to_pylist()], bool)
            for row, data, bounds in blocks(batch.column(1), 1 << 22):
                words, cuts = hash_words(data, bounds)
                words = words[np.repeat(train[row : row + len(cuts) - 1], np.diff(cuts))]
                key, count = _unique(words)
                rows = [(b, *packed) for b, packed in _bucketed(_word_bucket(key, buckets), buckets, key, count)]
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["bucket", "keys", "counts"])

    return run


@dataclass
class Unigrams:
    """What every task knows: the frequent words with their counts, and totals."""

    hashes: np.ndarray  # of the frequent words, in order
    counts: np.ndarray  # of the symbols: words in the order of their hashes, rare words, end, begin
    tokens: int  # training tokens, ends included
    types: int  # distinct training tokens, the end included
    rare_once: int  # rare words seen once
    discounts: np.ndarray | None = None

    def symbols(self, words: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(words), RARE, np.int64)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, at, RARE)

    @cached_property
    def shares(self) -> np.ndarray:
        """Level 2: each symbol's share of all tokens; rare words count once more, so unseen ones have a share."""
        counts = self.counts.astype(float)
        counts[RARE] += 1
        counts[BEGIN] = 0
        return counts / counts.sum()

    def rare_share(self, counts: np.ndarray) -> np.ndarray:
        """Level 3: a rare word's share of the rare words, by its count."""
        total = int(self.counts[RARE])
        unseen = min(max(self.rare_once, 1) / (total + 1), 0.5)
        return np.where(counts > 0, (1 - unseen) * counts / max(total, 1), unseen) if total else np.ones(len(counts))


def _sequences(model: Unigrams, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: document ids, word hashes (0 for ends), symbols, and the row of each token."""
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    for row, data, bounds in blocks(batch.column(1), 1 << 22):
        words, cuts = hash_words(data, bounds)
        docs = ids[row : row + len(cuts) - 1]
        tokens = np.insert(words, cuts[1:], 0)
        symbols = np.insert(model.symbols(words), cuts[1:], END)
        yield docs, tokens, symbols, np.repeat(np.arange(len(docs)), np.diff(cuts) + 1)


def _pairs(symbols: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and key of each token with the one before; a text begins after an end."""
    before = np.concatenate([[END], symbols[:-1]])
    before = np.where(before == END, BEGIN, before)
    return before % buckets, ((before // buckets) * SYMBOLS + symbols).astype(np.uint32)


def _count_pairs(known, buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, _, symbols, rows in _sequences(known.value, batch):
                bucket, pair = _pairs(symbols, buckets)
                train = np.array([not held_out(i) for i in docs.tolist()], bool)[rows]
                key, count = _unique((bucket[train].astype(np.uint64) << np.uint64(32)) | pair[train])
                out = [(b, *packed) for b, packed in _bucketed((key >> np.uint64(32)).astype(np.int64), buckets, key.astype(np.uint32), count)]
                if out:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.binary(), pa.binary()))], ["bucket", "keys", "counts"])

    return run


def good_turing(seen: np.ndarray) -> np.ndarray:
    """Factors for counts 0 .. DISCOUNTED, from the number of pairs seen 1 .. DISCOUNTED + 1 times.

    Where the estimate falls outside (0, 1), as in small corpora, half a count goes.
    """
    out = np.ones(DISCOUNTED + 1)
    n = np.concatenate([[0], seen]).astype(float)
    top = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top) if n[r] and top < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return out


class Pairs:
    """Level 1 of one bucket: pair shares and backoff weights."""

    def __init__(self, model: Unigrams, buckets: int, keys: np.ndarray, counts: np.ndarray):
        self.model, self.keys = model, keys
        before, symbol = keys // SYMBOLS, keys % SYMBOLS
        size = SYMBOLS // buckets + 1
        total = np.bincount(before, counts, size)
        factor = model.discounts[np.minimum(counts, DISCOUNTED)]
        factor[counts > DISCOUNTED] = 1
        share = factor * counts / total[before]
        left = 1 - np.bincount(before, share, size)
        unseen = 1 - np.bincount(before, model.shares[symbol], size)
        # Where no count was small, one count is given up; where all symbols were seen, none is.
        give = (left < 1e-9) & (unseen > 1e-12) & (total > 0)
        keep = np.where(give, total / (total + 1), 1.0)
        full = (unseen <= 1e-12) & (total > 0)
        keep[full] = 1 / (1 - left[full])
        self.logs = np.log10(share * keep[before])
        left = np.where(total > 0, 1 - keep * (1 - left), 1.0)
        self.backoff = np.log10(np.maximum(left, 1e-300)) - np.log10(np.where(total > 0, np.maximum(unseen, 1e-12), 1.0))

    def score(self, keys: np.ndarray) -> np.ndarray:
        """log10 of the share of each pair, backing off where it was never seen."""
        backed = self.backoff[keys // SYMBOLS] + np.log10(self.model.shares[keys % SYMBOLS])
        if not len(self.keys):
            return backed
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.logs[at], backed)


OCCURRENCES = "table int, bucket int, part int, keys binary, counts binary, rows binary, docs binary"
SUMS = "doc_id long, n_tokens long, n_known long, base double, score double"


def _list_occurrences(known, buckets: int, word_buckets: int, parts: np.ndarray) -> Callable:
    """Packed tokens by the bucket that scores them: pairs (table 0) and rare words (table 1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for batch in batches:
            for docs, tokens, symbols, rows in _sequences(known.value, batch):
                turn += 1
                bucket, pair = _pairs(symbols, buckets)
                rare = symbols == RARE
                dealt = [(0, *x) for x in _bucketed(bucket, buckets, pair, rows.astype(np.uint32))]
                dealt += [(1, *x) for x in _bucketed(_word_bucket(tokens[rare], word_buckets), word_buckets, tokens[rare], rows[rare].astype(np.uint32))]
                out = []
                for table, b, (keys, places) in dealt:
                    place = np.frombuffer(places, np.uint32)
                    present, local = np.unique(place, return_inverse=True)
                    part = turn % int(parts[table][b])
                    out.append((table, b, part, keys, None, local.astype(np.uint16 if len(present) <= 1 << 16 else np.uint32).tobytes(), docs[present].tobytes()))
                kinds = [pa.int32()] * 3 + [pa.binary()] * 4
                if out:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["table", "bucket", "part", "keys", "counts", "rows", "docs"])

    return run


def _score(known, buckets: int) -> Callable:
    """Score occurrences; the counts of a bucket arrive before them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, at, pairs = known.value, None, None
        words, seen = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for table, bucket, part, keys, counts, rows, docs in zip(*(c.to_pylist() for c in batch.columns)):
                if (table, bucket, part) != at:
                    at = table, bucket, part
                    words, seen = np.zeros(0, np.uint64), np.zeros(0, np.int64)
                    pairs = Pairs(model, buckets, np.zeros(0, np.int64), seen) if table == 0 else None
                if counts is not None:
                    seen = np.frombuffer(counts, np.int64)
                    if table == 0:
                        pairs = Pairs(model, buckets, np.frombuffer(keys, np.uint32).astype(np.int64), seen)
                    else:
                        words = np.frombuffer(keys, np.uint64)
                    continue
                ids = np.frombuffer(docs, np.int64)
                row = np.frombuffer(rows, np.uint16 if len(ids) <= 1 << 16 else np.uint32).astype(np.int64)
                if table == 0:
                    key = np.frombuffer(keys, np.uint32).astype(np.int64)
                    symbol, score = key % SYMBOLS, pairs.score(key)
                    own = symbol != RARE  # rare words are counted by the other table
                    count = model.counts[symbol]
                else:
                    key = np.frombuffer(keys, np.uint64)
                    count = np.zeros(len(key), np.int64)
                    if len(words):
                        place = np.minimum(np.searchsorted(words, key), len(words) - 1)
                        count = np.where(words[place] == key, seen[place], 0)
                    own, score = np.ones(len(key), bool), np.log10(model.rare_share(count))
                sums = [own, own & (count > 0), np.where(own, np.log10((count + 1) / (model.tokens + model.types + 1)), 0), score]
                a, b, c, d = (np.bincount(row, x, len(ids)) for x in sums)
                yield pa.record_batch([pa.array(x) for x in (ids, a.astype(np.int64), b.astype(np.int64), c, d)], ["doc_id", "n_tokens", "n_known", "base", "score"])

    return run


def _tables(counted: DataFrame, buckets: int, kind: type) -> DataFrame:
    """Counts summed into one stored row per bucket."""
    dealt = counted.repartition(buckets, "bucket").sortWithinPartitions("bucket")
    return settled(dealt.mapInArrow(_sum_buckets(kind), "bucket int, keys binary, counts binary"))


def _histogram(most: int) -> Callable:
    """How many keys of each bucket have the counts 1 .. most, how many keys and what sum of counts it has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n = np.frombuffer(counts, np.int64)
                seen = np.bincount(np.minimum(n, most + 1), minlength=most + 2)[1 : most + 1]
                yield pa.record_batch([pa.array([bucket], pa.int32()), pa.array([seen.tolist()]), pa.array([len(n)]), pa.array([int(n.sum())])], ["bucket", "seen", "keys", "total"])

    return run


def _most_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each bucket that can be among the most frequent of all."""
    for batch in batches:
        for keys, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            word, n = np.frombuffer(keys, np.int64), np.frombuffer(counts, np.int64)
            top = np.lexsort((word, -n))[:VOCABULARY]
            yield pa.record_batch([pa.array(word[top]), pa.array(n[top])], ["word", "n"])


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model of the documents that are not held out.

    Tokens are words (A-Z as a-z) and one end per text.  Returns per document:
    doc_id; held_out; n_tokens; n_known, tokens that the training documents hold;
    train_tokens; base_score, the log10 probability by single tokens with one added
    to each count; and score, that of the backoff model.  A null text counts as
    empty: its only token is the end.  Rows with a null id are left out, rows that
    share one are summed; an empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = texts_of(docs, id_col, text_col).where("doc_id IS NOT NULL")
    size = texts.count()
    buckets = 1 << int(np.clip(np.ceil(np.log2(size / BUCKET_DOCUMENTS + 1e-9)), 4, 18))
    words = _tables(texts.mapInArrow(_count_words(buckets), "bucket int, keys binary, counts binary"), buckets, np.uint64)
    parts = np.ones((2, buckets), np.int64)
    count = types = once = 0
    histogram = "bucket int, seen array<long>, keys long, total long"
    for r in words.select("bucket", "counts").mapInArrow(_histogram(1), histogram).collect():
        parts[1][r["bucket"]] = 1 + r["total"] // PART_TOKENS
        count, types, once = count + r["total"], types + r["keys"], once + r["seen"][0]
    top = words.select("keys", "counts").mapInArrow(_most_frequent, "word long, n long").orderBy(F.desc("n"), "word").limit(VOCABULARY)
    frequent = top.toPandas()
    hashes, own = frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64)
    order = np.argsort(hashes)
    ends = texts.select("doc_id").where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2).count()
    counts = np.zeros(SYMBOLS, np.int64)
    counts[: len(own)] = own[order]
    counts[RARE], counts[END] = count - own.sum(), ends
    model = Unigrams(hashes[order], counts, count + ends, types + (ends > 0), once - int((own == 1).sum()))

    known = spark.sparkContext.broadcast(model)
    pairs = _tables(texts.mapInArrow(_count_pairs(known, buckets), "bucket int, keys binary, counts binary"), buckets, np.uint32)
    seen = np.zeros(DISCOUNTED + 1, np.int64)
    for r in pairs.select("bucket", "counts").mapInArrow(_histogram(DISCOUNTED + 1), histogram).collect():
        parts[0][r["bucket"]] = 1 + r["total"] // PART_TOKENS
        seen += np.array(r["seen"])
    model.discounts = good_turing(seen)
    known = spark.sparkContext.broadcast(model)

    def stored(table: int, df: DataFrame) -> DataFrame:
        """A bucket's counts, once for each part that scores its occurrences."""
        share = F.element_at(F.array(*[F.lit(int(x)) for x in parts[table]]), F.col("bucket") + 1) if parts[table].max() > 1 else F.lit(1)
        part = F.explode(F.sequence(F.lit(0), share - 1)).alias("part")
        return df.select(F.lit(table).alias("table"), "bucket", part, "keys", "counts", F.lit(None).cast("binary").alias("rows"), F.lit(None).cast("binary").alias("docs"))

    occurrences = texts.mapInArrow(_list_occurrences(known, buckets, buckets, parts), OCCURRENCES)
    together = occurrences.union(stored(0, pairs)).union(stored(1, words))
    dealt = together.repartition(2 * buckets, "table", "bucket", "part").sortWithinPartitions("table", "bucket", "part", F.col("counts").isNull())
    sums = dealt.mapInArrow(_score(known, buckets), SUMS).groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")])
    return sums.select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model scores of the whole ``documents`` table."""
    return score_texts(read_documents(spark, base_dir))
