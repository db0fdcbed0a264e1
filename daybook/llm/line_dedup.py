"""Removing lines that repeat an earlier line, exactly or up to a few edits.

An edit join after Li et al. (Pass-Join, 2011): a line is cut into one segment more
than the edits allowed, so a line within that distance holds at least one segment
unchanged, near its place.  Lines of about the same length are cut at the same places,
so each line is listed under a few keys only.  Lines that share a segment are candidates
if their lengths and their signatures of character pairs allow so few edits, and are
checked with a banded bit-parallel edit distance.

A line goes when the corpus holds an earlier line, by document id and place, that
is equal or within ``EDITS`` edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.jaccard_join import PERCENT, WIDTH
from daybook.llm.tables import read_documents, settled, texts_of
from daybook.llm.words import RunHashes, blocks, mix, shingle_sets

EDITS = 2
EDIT_BITS = 4  # bits of a line's signature that an edit changes at most
SIGN_WORDS = 4  # 64-bit words of a signature
LENGTHS = 16  # about so many lengths of lines are cut at the same places
LINE_CHARACTERS = 30  # shorter lines recur by nature and stay
REMEMBERED = 1 << 19  # lines that a task lists once, as long as it remembers them
BROADCAST_LINES = 1_000_000  # up to here the ids of candidates are broadcast (16 MB)


def lines_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: first row, characters, and row, start and end of each line that counts."""
    for row, data, bounds in blocks(texts):
        sizes = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        edges = sizes[bounds]
        breaks = np.flatnonzero(characters == 10)
        starts = np.concatenate([edges[:-1], breaks + 1])
        ends = np.concatenate([breaks, edges[1:]])
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], np.sort(ends)
        rows = np.concatenate([np.arange(len(edges) - 1), np.searchsorted(edges, breaks, "right") - 1])[order]
        yield row, characters, rows, starts, ends


def _numbers(rows: np.ndarray) -> np.ndarray:
    """The place of each line in its text."""
    if not len(rows):
        return rows
    first = np.concatenate([[True], rows[1:] != rows[:-1]])
    return np.arange(len(rows)) - np.maximum.accumulate(np.where(first, np.arange(len(rows)), 0))


def _hashes(characters: np.ndarray) -> RunHashes:
    return RunHashes(characters.astype(np.uint64) + np.uint64(1))


def signatures(characters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each line, which of 256 classes of character pairs occur an odd number of times.

    An edit changes at most four pairs, and so at most ``EDIT_BITS`` bits.
    """
    pairs = mix(characters[:-1].astype(np.uint64) << np.uint64(32) | characters[1:].astype(np.uint64))
    bits, word = np.uint64(1) << (pairs & np.uint64(63)), pairs >> np.uint64(6) & np.uint64(SIGN_WORDS - 1)
    signs = np.zeros((len(starts), SIGN_WORDS), np.uint64)
    for k in range(SIGN_WORDS):
        odd = np.zeros(len(pairs) + 1, np.uint64)
        np.bitwise_xor.accumulate(np.where(word == k, bits, np.uint64(0)), out=odd[1:])
        signs[:, k] = odd[ends - 1] ^ odd[starts]
    return signs.view(np.int64)


def segment_keys(runs: RunHashes, starts: np.ndarray, lengths: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """(keys, use): a row of keys for each line, and which of them count.

    Two lines within ``edits`` edits share a key.  Some segment k of the one is unchanged
    in the other, with k edits before it and at most ``edits`` - k after it.  It is measured
    from the nearer end of the line, so it moves by at most the smaller of the two numbers;
    that many characters less are hashed, at each place within the segment.  A line
    almost as long as those of the next range of lengths is also cut as they are.
    """
    step = LENGTHS + edits
    ranges = [lengths // step, (lengths + edits) // step]
    keys, use = [], []
    for again, kind in enumerate(ranges):
        size = np.maximum(kind * step - edits, LINE_CHARACTERS) // (edits + 1)
        for k in range(edits + 1):
            moves = min(k, edits - k)
            begin = starts + (k * size if k <= edits - k else lengths - (edits + 1 - k) * size)
            for move in range(moves + 1):
                found = runs(begin + move, begin + move + size - moves)
                keys.append(mix(found + (kind * (edits + 1) + k).astype(np.uint64)))
                use.append(kind != ranges[0] if again else np.ones(len(kind), bool))
    return np.stack(keys, 1), np.stack(use, 1)


def _list_lines(edits: int):
    """Every line, with its keys where this task has not listed them lately."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, characters, rows, starts, ends in lines_of(batch.column(1)):
                keep = ends - starts >= LINE_CHARACTERS
                places = _numbers(rows)[keep].astype(np.int32)
                rows, starts, ends = rows[keep], starts[keep], ends[keep]
                runs = _hashes(characters)
                digests = runs(starts, ends).view(np.int64)
                _, first = np.unique(digests, return_index=True)
                fresh = np.array([k for k in first.tolist() if int(digests[k]) not in seen], np.int64)
                if len(seen) > REMEMBERED:
                    seen.clear()
                seen.update(digests[fresh].tolist())
                keys, use = segment_keys(runs, starts, ends - starts, edits)
                use &= np.isin(np.arange(len(rows)), fresh)[:, None]
                bounds = np.concatenate([[0], np.cumsum(use.sum(1))]).astype(np.int32)
                yield pa.record_batch(
                    [
                        *(pa.array(x) for x in (digests, ids[row + rows], places, (ends - starts).astype(np.int32))),
                        pa.ListArray.from_arrays(bounds, pa.array(keys[use].view(np.int64))),
                    ],
                    ["line", "doc_id", "place", "size", "keys"],
                )

    return run


def within(a: str, b: str, edits: int) -> bool:
    """Whether two strings are at most ``edits`` edits apart.

    Only the diagonals around the main one matter.  Their cells of one column are
    bits of a few integers, which move down one row with every character of ``b``.
    """
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > edits:
        return False
    width = 2 * edits + 1
    full, top = (1 << width) - 1, 1 << (width - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(b):
        places[c] = places.get(c, 0) | 1 << (i + edits)
    # Bit k stands for row j - edits + k; rows above the first rise by nothing.
    plus, minus = (full << edits) & full, 0
    distance = edits
    for j, c in enumerate(a):
        equal = places.get(c, 0) >> j & full
        diagonal = (((equal & plus) + plus) ^ plus | equal | minus) & full
        right_plus = (minus | ~(diagonal | plus)) & full
        right_minus = diagonal & plus
        distance += not diagonal & top
        down = diagonal >> 1
        plus = (right_minus | ~(down | right_plus)) & full
        minus = down & right_plus
    # The lowest diagonal ends at row len(a) + edits; go back up to the last row of b.
    for k in range(len(a) + edits - len(b)):
        bit = top >> (k + 1) if k + 1 < width else 0
        distance += bool(minus & bit) - bool(plus & bit)
    return distance <= edits


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with its digest and signature."""
    for batch in batches:
        for _, characters, _, starts, ends in lines_of(batch.column(0)):
            keep = ends - starts >= LINE_CHARACTERS
            starts, ends = starts[keep], ends[keep]
            text = characters.tobytes().decode("utf-32-le")
            digests, first = np.unique(_hashes(characters)(starts, ends), return_index=True)
            starts, ends = starts[first], ends[first]
            lines = [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
            signs = pa.array(signatures(characters, starts, ends).ravel())
            signs = pa.ListArray.from_arrays(np.arange(len(lines) + 1, dtype=np.int32) * SIGN_WORDS, signs)
            yield pa.record_batch([pa.array(digests.view(np.int64)), pa.array(lines, pa.string()), signs], ["line", "body", "sign"])


def _check(edits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [within(a.as_py(), b.as_py(), edits) for a, b in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    return run


def repeated_lines(texts: DataFrame, edits: int = EDITS) -> DataFrame:
    """(doc_id, place, source) of every line that repeats an earlier one, which ``source`` holds."""
    lines = settled(texts.mapInArrow(_list_lines(edits), "line long, doc_id long, place int, size int, keys array<long>"))

    # Only lines that share a key with another one of about their length matter from here.
    about = Window.partitionBy("key").orderBy("size").rangeBetween(-edits, edits)
    entries = lines.select(F.explode("keys").alias("key"), "line", "size")
    entries = entries.withColumns({"lo": F.min("line").over(about), "hi": F.max("line").over(about)})
    shared = settled(entries.where("lo < hi").select("key", "line", "size").distinct())
    wanted = settled(lines.join(shared.select("line").distinct(), "line").groupBy("line").agg(F.min(F.struct("doc_id", "place")).alias("first")))
    holders = wanted.select("first.doc_id").distinct()
    small = wanted.count() <= BROADCAST_LINES
    bodies = texts.join(F.broadcast(holders) if small else holders, "doc_id", "left_semi").select("text")
    bodies = bodies.mapInArrow(_fetch, "line long, body string, sign array<long>").join(F.broadcast(wanted) if small else wanted, "line")
    # The line itself makes the order strict where rows share an id.
    at = F.struct("first.doc_id", "first.place", F.bitwise_not("line").alias("other")).alias("at")
    known = settled(bodies.dropDuplicates(["line"]).select("line", at, "sign", "body"))

    def near(pairs: DataFrame) -> DataFrame:
        """The lines ``a`` that are near an earlier line ``b``, and the first document that holds such a one."""
        a = known.select(F.col("line").alias("a"), F.col("body").alias("body_a"))
        b = known.select(F.col("line").alias("b"), F.col("at.doc_id").alias("source"), F.col("body").alias("body_b"))
        both = settled(pairs.select("a", "b").distinct()).join(a, "a").join(b, "b")
        both = both.select(F.col("a").alias("line"), "source", "body_a", "body_b")
        return settled(both.mapInArrow(_check(edits), "line long, source long").groupBy("line").agg(F.min("source").alias("source")))

    # The earliest line of each key and length meets all others: pairs grow with the lines,
    # also where many lines are alike.  Lines found to repeat need no further look-up.
    # The joins pass only pairs whose signatures allow so few edits.
    sides = settled(shared.join(known.drop("body"), "line"))
    later = sides.select("key", F.col("line").alias("a"), F.col("size").alias("size_a"), F.col("at").alias("at_a"), F.col("sign").alias("sign_a"))
    earlier = sides.select("key", F.col("line").alias("b"), F.col("size").alias("size_b"), F.col("at").alias("at_b"), F.col("sign").alias("sign_b"))
    heads = earlier.groupBy("key", "size_b").agg(F.min(F.struct("at_b", "b", "sign_b")).alias("head")).select("key", "size_b", "head.*")
    bits = " + ".join(f"bit_count(sign_a[{k}] ^ sign_b[{k}])" for k in range(SIGN_WORDS))
    alike = F.expr(f"at_b < at_a AND {bits} <= {EDIT_BITS * edits}")
    late = near(later.join(heads, (later["key"] == heads["key"]) & (later["size_a"] == heads["size_b"]) & alike))
    rest = later.join(late.select(F.col("line").alias("a")), "a", "left_anti")
    close = F.expr(f"abs(size_a - size_b) <= {edits}")
    late = late.union(near(rest.join(earlier, (rest["key"] == earlier["key"]) & close & alike)))

    again = lines.groupBy("line").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
    again = again.join(late, "line", "left").where("n > 1 OR source IS NOT NULL").select("line", "first", "source")
    marked = lines.select("line", "doc_id", "place").join(again, "line")
    return marked.where("source IS NOT NULL OR struct(doc_id, place) > first").select("doc_id", "place", F.coalesce("source", "first.doc_id").alias("source"))


def without_lines(text: Column, places: Column) -> Column:
    """A text without the lines at some places; null places stand for none."""

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(left, lambda k: F.get(lines, k)), "\n")

    # The text is split once, as the only element of an array.
    return F.when(places.isNull(), text).otherwise(F.get(F.transform(F.array(F.split(text, "\n")), rest), F.lit(0)))


def main_source(text: str, places: list[int], sources: list[int], share: float) -> int | None:
    """The document that holds more than a share of a text's characters in repeated lines."""
    lines, held = text.split("\n"), {}
    for place, source in zip(places, sources):
        held[source] = held.get(source, 0) + len(lines[place])
    best = min(held, key=lambda s: (-held[s], s))
    return best if held[best] > share * len(text) else None


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents whose text is a near duplicate of the other one."""
    for batch in batches:
        near = []
        for a, b in zip(shingle_sets(batch.column(2), WIDTH), shingle_sets(batch.column(3), WIDTH)):
            both = len(np.intersect1d(a, b, assume_unique=True))
            near.append(both > 0 and 100 * both >= PERCENT * (len(a) + len(b) - both))
        yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))


def near_copies(texts: DataFrame, marks: DataFrame, share: float) -> DataFrame:
    """Ids of the documents that are near duplicates of what stays of one earlier document.

    ``marks`` lists place and source of the repeated lines of each document.
    """

    @F.pandas_udf("long")
    def source(texts: pd.Series, places: pd.Series, sources: pd.Series) -> pd.Series:
        return pd.Series([main_source(*x, share) for x in zip(texts, places, sources)], dtype="Int64")

    marked = texts.join(marks, "doc_id").select("doc_id", source("text", "marks.place", "marks.source").alias("source"))
    pairs = settled(marked.where("source < doc_id").distinct())
    held = texts.join(pairs.select(F.col("source").alias("doc_id")).distinct(), "doc_id", "left_semi").join(marks, "doc_id", "left")
    held = held.select(F.col("doc_id").alias("source"), without_lines(F.col("text"), F.col("marks.place")).alias("rest"))
    both = texts.join(pairs, "doc_id").join(held, "source").select("doc_id", "source", "text", "rest")
    alike = settled(both.mapInArrow(_alike, "doc_id long, source long").distinct())
    # A source that stays whole itself differs from what was compared here.
    return alike.join(alike.select(F.col("doc_id").alias("source")), "source", "left_anti").select("doc_id")


def remove_repeated_lines(docs: DataFrame, edits: int = EDITS, copies: float = 1.0) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, plus ``removed``, their places from 0.

    Lines of fewer than ``LINE_CHARACTERS`` characters stay.  A document with more
    than the share ``copies`` of its characters in lines of one earlier document is
    left whole if it is a near duplicate of what stays of that one, so that a later
    step that compares documents finds it; by default there is none.  A null text
    stays null.  Rows with a null id keep their text, and of rows that share an id,
    each loses the places that any of them repeats.  Other columns stay as they are,
    but for one named ``removed``, which is replaced.
    """
    texts = texts_of(docs).where("doc_id IS NOT NULL")
    found = repeated_lines(texts, edits)
    if copies < 1:
        found = settled(found)
        marks = found.groupBy("doc_id", "place").agg(F.min("source").alias("source")).groupBy("doc_id")
        marks = marks.agg(F.collect_list(F.struct("place", "source")).alias("marks"))
        found = found.join(near_copies(texts, marks, copies), "doc_id", "left_anti")
    gone = found.groupBy("doc_id").agg(F.collect_set("place").alias("places"))

    joined = docs.join(gone, docs["doc_id"] == gone["doc_id"], "left")
    removed = F.when(docs["text"].isNotNull() & gone["places"].isNotNull(), F.array_sort(gone["places"])).otherwise(F.array().cast("array<int>"))
    kept = [without_lines(docs["text"], gone["places"]).alias("text") if c == "text" else docs[f"`{c}`"] for c in docs.columns if c != "removed"]
    return joined.select(*kept, removed.alias("removed"))


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table without repeated lines."""
    return remove_repeated_lines(read_documents(spark, base_dir).select("doc_id", "text"))
