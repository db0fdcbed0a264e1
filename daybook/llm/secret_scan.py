"""Finding and masking secrets in whole texts.

Three patterns find assigned credentials, cloud access keys and long hexadecimal
strings.  Beyond them, long strings of one character class are searched with a
sliding window whose Shannon entropy follows from character counts that change by
one character a step; windows that look random form a span, unless an allow-list
knows the string.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from math import log2

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.tables import read_documents, texts_of

KINDS = ("assign", "access", "hex", "entropy")
BASE = KINDS[:3]

_ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ASSIGN_WORDS = ("passw", "secret", "token", "key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: Per character class: candidate strings, window length, and bits per character that look random.
CLASSES = (
    (re.compile(r"[0-9A-F]{32,}"), 32, 3.2),
    (re.compile(r"(?<![A-Za-z0-9])(?=[a-z]*[0-9])[a-z0-9]{24,}(?![A-Za-z0-9])"), 24, 3.65),
    (re.compile(r"(?<![A-Za-z0-9])(?=[A-Z]*[0-9])[A-Z0-9]{24,}(?![A-Za-z0-9])"), 24, 3.6),
    (re.compile(r"[A-Za-z0-9+/_=-]{24,}"), 24, 4.0),
)

#: Strings that look random but are no secrets: UUIDs, worded slugs, words, and words with numbers.
ALLOWED = (
    re.compile(r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"),
    re.compile(r"[A-Za-z]+([-_/][A-Za-z]+)+"),
    re.compile(r"[A-Za-z]?[a-z]+"),
    re.compile(r"[0-9]*([a-z]{5,}[0-9]+)*([a-z]{5,})?"),
)

#: Alphabets and placeholders: the part of a string that holds one is no secret, what stands beside it can be.
_PLACEHOLDER = re.compile(r"(?i)abcdefghij|0123456789|qwertyuiop|example|placeholder|changeme")
_PART = re.compile(r"[^=/_-]+")

_SHARE = [0.0] + [c * log2(c) for c in range(1, 65)]


def random_spans(text: str, window: int, bits: float) -> Iterator[tuple[int, int]]:
    """Merged spans of the windows of a string with at least ``bits`` of entropy per character."""
    counts: dict[str, int] = defaultdict(int)
    total = 0.0  # sum of c * log2(c) over the counts of the window
    start = end = -1
    most = (log2(window) - bits) * window + 1e-9
    for k, new in enumerate(text):
        c = counts[new]
        counts[new] = c + 1
        total += _SHARE[c + 1] - _SHARE[c]
        if k >= window:
            old = text[k - window]
            c = counts[old]
            counts[old] = c - 1
            total += _SHARE[c - 1] - _SHARE[c]
        if k >= window - 1 and total <= most:
            if k - window + 1 > end and end >= 0:
                yield start, end
                start = -1
            if start < 0:
                start = k - window + 1
            end = k + 1
    if start >= 0:
        yield start, end


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            start, last = out.pop()
            end = max(end, last)
        out.append((start, end))
    return out


def outside(start: int, end: int, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of a span that lie in none of the taken ones, which are in order and apart."""
    k = bisect_right(taken, start, key=lambda t: t[1])
    while k < len(taken) and taken[k][0] < end:
        if start < taken[k][0]:
            yield start, taken[k][0]
        start = taken[k][1]
        k += 1
    if start < end:
        yield start, end


def without_placeholders(text: str) -> Iterator[tuple[int, str]]:
    """Start and text of what lies between the parts of a string that hold a placeholder."""
    done = 0
    if _PLACEHOLDER.search(text):
        for part in _PART.finditer(text):
            if _PLACEHOLDER.search(part[0]):
                yield done, text[done : part.start()]
                done = part.end()
    yield done, text[done:]


def spans_in(text: str, allowed: tuple[re.Pattern, ...] = ALLOWED) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of every secret in a text, in order.

    Random strings are sought in what the three patterns leave over, so a key that
    touches a checksum is found too.
    """
    found = []
    low = text.lower()
    if any(w in low for w in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    taken = merged([(a, b) for a, _, b in found])
    random = []
    for pattern, window, bits in CLASSES:
        for m in pattern.finditer(text):
            for first, last in outside(*m.span(), taken):
                for start, piece in without_placeholders(text[first:last]):
                    if not any(a.fullmatch(piece.strip("=/_-")) for a in allowed):
                        random += [(first + start + a, first + start + b) for a, b in random_spans(piece, window, bits)]
    found += [(a, 3, b) for a, b in merged(random)]  # a string can look random in two classes
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = [[(KINDS[k], a, b) for a, k, b in spans_in(t.as_py())] for t in batch.column(1)]
        rows = [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans]
        yield pa.record_batch([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) per row: kind, start and end (exclusive, in characters), by start, then kind.

    A null or empty text has no spans; repeated rows give repeated results; other
    columns are ignored.
    """
    return texts_of(docs, id_col, text_col).mapInArrow(
        _scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    )


def masked(text: str, mask: str) -> str:
    """The text with every secret, or run of overlapping ones, replaced by the mask."""
    out, done = [], 0
    for start, _, end in spans_in(text):
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join(out) + text[done:]


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with the secrets in ``text_col`` masked; null stays null."""

    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: masked(t, mask), na_action="ignore")

    return docs.withColumn(text_col, hide(F.col(f"`{text_col}`")))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of the whole ``documents`` table: counts, all spans, and a digest of the patterns' spans."""
    found = find_secrets(read_documents(spark, base_dir))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))

    def of(kind: str):
        return lambda s: F.when(s["kind"] == kind, 1)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(F.array_compact(F.transform("spans", of(k)))).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
