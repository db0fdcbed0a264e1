"""Removing passages that earlier documents hold already.

Texts are cut into units: lines and sentences, short ones joined with their neighbours and
long ones cut where their words say so.  The same words therefore make the same units in
every document, wherever a passage begins and ends.  Units are normalised (case and the
kind of white space don't count) and their digests grouped over all documents.  The
earliest occurrence of each is kept.

Where repeated units end, the words beyond are compared with those beside the kept
occurrence, so a passage is measured in words that match.  One of at least ``RUN_WORDS``
words goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.tables import read_documents, texts_of
from daybook.llm.words import RunHashes, blocks, hash_runs, word_spans
from daybook.session import settled

RUN_WORDS = 30
REACH = 3  # a unit ends at the best place among so many words on both sides
UNIT_WORDS = 16  # longest unit; only words that repeat at once leave no better place
MOST_WORDS = 64  # compared beside repeated units
HOT_SHARE = 10_000  # digests with more than 1 in so many units are joined by broadcast: fewer than that exist

TEXT = ["doc_id", "copy"]  # ``copy`` tells different texts under one id apart

_STOPS = np.isin(np.arange(256), list(b".!?"))


def unit_ends(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, last: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which words end a unit; ``last`` marks the last word of each text.

    Line ends are the best places, then sentence ends, then any; equal ones differ by the
    hash of the words beside them.
    """
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    following = np.append(starts[1:], len(data))
    rank = np.where(lines[following] > lines[ends], 1, np.where(_STOPS[data[ends - 1]], 2, 3)).astype(np.uint64)
    beside = hashes ^ (np.append(hashes[1:], np.uint64(0)) >> np.uint64(1))
    value = np.where(last, np.uint64(0), (rank << np.uint64(61)) | (beside >> np.uint64(3)))
    padded = np.concatenate([np.zeros(REACH, np.uint64), value, np.zeros(REACH, np.uint64)])
    best = np.ones(len(value), bool)
    for k in range(1, REACH + 1):
        best &= (value < padded[REACH - k :][: len(value)]) & (value <= padded[REACH + k :][: len(value)])
    return best | last


def _list_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest, text, first word and number of words of every unit."""
    for batch in batches:
        for row, data, bounds in blocks(batch.column(2)):
            starts, ends = word_spans(data, bounds)
            if not len(starts):
                continue
            cuts = np.searchsorted(starts, bounds)
            last = np.zeros(len(starts), bool)
            last[cuts[1:][np.diff(cuts) > 0] - 1] = True
            hashes = hash_runs(data, starts, ends)
            end = np.flatnonzero(unit_ends(data, starts, ends, last, hashes)) + 1
            first = np.append(0, end[:-1])
            parts = -(-(end - first) // UNIT_WORDS)
            place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            first = np.repeat(first, parts) + place * UNIT_WORDS
            end = np.minimum(first + UNIT_WORDS, np.repeat(end, parts))
            text = np.searchsorted(cuts, first, "right") - 1
            rows = pa.array(row + text)
            yield pa.record_batch(
                [
                    pa.array(RunHashes(hashes)(first, end).view(np.int64)),
                    batch.column(0).take(rows),
                    batch.column(1).take(rows),
                    pa.array((first - cuts[text]).astype(np.int32)),
                    pa.array((end - first).astype(np.int32)),
                ],
                ["digest", "doc_id", "copy", "word", "size"],
            )


def _read_beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the words before or after each place asked for, nearest first."""
    for batch in batches:
        places = batch.column(3)
        for row, data, bounds in blocks(batch.column(2)):
            starts, ends = word_spans(data, bounds)
            cuts = np.searchsorted(starts, bounds).tolist()
            hashes = (hash_runs(data, starts, ends) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            rows, asked, words = [], [], []
            for k in range(len(bounds) - 1):
                for place in places[row + k].as_py():
                    at = cuts[k] + place["at"]
                    near = hashes[at : min(at + MOST_WORDS, cuts[k + 1])] if place["after"] else hashes[max(at - MOST_WORDS, cuts[k]) : at][::-1]
                    rows.append(row + k)
                    asked.append(place)
                    words.append(near)
            found = pa.array(rows, pa.int64())
            yield pa.record_batch(
                [
                    batch.column(0).take(found),
                    batch.column(1).take(found),
                    pa.array([a["at"] for a in asked], pa.int32()),
                    pa.array([a["after"] for a in asked], pa.bool_()),
                    pa.array(words, pa.list_(pa.int32())),
                ],
                ["doc_id", "copy", "at", "after", "words"],
            )


def passages(edges: list[dict]) -> list[tuple[int, int]]:
    """First word and end of each passage that is long enough, from the ends of repeated units and how far words match there."""
    starts = sorted(e["at"] - e["more"] for e in edges if not e["after"])
    ends = sorted(e["at"] + e["more"] for e in edges if e["after"])
    out: list[tuple[int, int]] = []
    for start, end in zip(starts, ends):
        if out and start <= out[-1][1]:
            start, last = out.pop()
            end = max(end, last)
        out.append((start, end))
    return [(a, b) for a, b in out if b - a >= RUN_WORDS]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        texts, removed = batch.column(1).to_pylist(), [[] for _ in range(len(batch))]
        for row, data, bounds in blocks(batch.column(1)):
            starts, ends = word_spans(data, bounds)
            cuts = np.searchsorted(starts, bounds)
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            for k, edges in enumerate(batch.column(2).slice(row, len(bounds) - 1)):
                base, text = characters[bounds[k]], texts[row + k]
                spans = [
                    (int(characters[starts[cuts[k] + a]] - base), int(characters[ends[cuts[k] + b - 1]] - base))
                    for a, b in passages(edges.as_py() or [])
                ]
                places = [0, *(x for span in spans for x in span), len(text)]
                texts[row + k] = "".join(text[a:b] for a, b in zip(places[::2], places[1::2]))
                removed[row + k] = [{"start": a, "end": b} for a, b in spans]
        yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(removed, kind)], ["doc_id", "text", "removed"])


def repeated_units(units: DataFrame) -> DataFrame:
    """doc_id, copy, word, size and ``kept`` (doc_id, copy, word) of all units but the earliest of each digest."""
    place = F.struct(*TEXT, "word")
    first = settled(units.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("kept")).where("n > 1"))
    hot = F.col("n") > units.count() / HOT_SHARE
    frequent, rest = F.broadcast(first.where(hot)), first.where(~hot)
    found = units.join(frequent, "digest").unionByName(units.join(frequent.select("digest"), "digest", "left_anti").join(rest, "digest"))
    return found.where(place > F.col("kept")).select(*TEXT, "word", "size", "kept").distinct()


def _edges(repeated: DataFrame) -> DataFrame:
    """Where stretches of repeated units begin and end: the place, and the same place beside the kept unit."""
    order = Window.partitionBy(*TEXT).orderBy("word")
    end = F.col("word") + F.col("size")
    opens = ~F.lag(end).over(order).eqNullSafe(F.col("word"))
    closes = ~F.lead("word").over(order).eqNullSafe(end)

    def edge(after: bool, beyond):
        kept = F.struct("kept.doc_id", "kept.copy", (F.col("kept.word") + beyond).alias("at"))
        return F.struct(F.lit(after).alias("after"), (F.col("word") + beyond).alias("at"), kept.alias("kept"))

    both = F.array(F.when(F.col("opens"), edge(False, F.lit(0))), F.when(F.col("closes"), edge(True, F.col("size"))))
    return (
        repeated.withColumns({"opens": opens, "closes": closes})
        .select(*TEXT, F.explode(F.array_compact(both)).alias("e"))
        .select(*TEXT, "e.*")
    )


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, text without repeated passages, and ``removed``.

    ``removed`` lists start and end (exclusive) in characters of the original text.
    Documents rank by id, units by place; a passage that recurs within one document goes
    there too.  A passage is found if it holds a whole unit: of those with 30 words a few in
    100 don't, of those with 50 hardly any.  A null text counts as empty and loses nothing.
    Equal rows count as one occurrence; different texts under one id are documents of their
    own.  Rows without an id are left out, other columns ignored.
    """
    texts = texts_of(docs, id_col, text_col).where("doc_id IS NOT NULL").select("doc_id", F.hash("text").alias("copy"), "text")
    units = settled(texts.mapInArrow(_list_units, "digest long, doc_id long, copy int, word int, size int"))
    edges = settled(_edges(repeated_units(units)))
    asked = edges.select(*TEXT, "at", "after").union(edges.select("kept.*", "after")).groupBy(*TEXT).agg(F.collect_set(F.struct("at", "after")).alias("places"))
    beside = settled(
        texts.join(asked, TEXT)
        .select(*TEXT, "text", "places")
        .mapInArrow(_read_beside, "doc_id long, copy int, at int, after boolean, words array<int>")
        .dropDuplicates([*TEXT, "at", "after"])
    )
    kept = beside.select(F.struct(*TEXT, "at").alias("kept"), "after", F.col("words").alias("kept_words"))
    same = F.zip_with("words", "kept_words", lambda a, b: F.coalesce(a == b, F.lit(False)))
    differ = F.array_position(same, False)
    matched = (
        edges.join(beside, [*TEXT, "at", "after"])
        .join(kept, ["kept", "after"])
        .withColumn("more", F.when(differ > 0, differ - 1).otherwise(F.size(same)).cast("int"))
        .groupBy(*TEXT)
        .agg(F.collect_list(F.struct("at", "after", "more")).alias("edges"))
    )
    return texts.join(matched, TEXT, "left").select("doc_id", "text", "edges").mapInArrow(
        _cut, "doc_id long, text string, removed array<struct<start: long, end: long>>"
    )


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table without repeated passages."""
    return remove_repeated_passages(read_documents(spark, base_dir))
