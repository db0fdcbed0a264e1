"""Stretches of a text that repeat the same words over and over, found by block convolution.

A run is a stretch of words in which words ``period`` apart are equal, at least
``LEAST_WORDS`` and two periods long, and not extendable.  At each dyadic scale
the text is cut into blocks, and a block of ``b`` words is compared with all
places up to ``4 * b`` words further on at once: the sum of squared differences
of two stretches is zero where they are equal, and a number-theoretic transform
gives these sums exactly, modulo a prime.  The distances found are then extended
to both sides.  A run of period p holds a whole block of p / 4 to p / 2 words and
its repeat, so no run is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.tables import texts_of
from daybook.llm.words import mix

LEAST_WORDS = 12
BLOCK_WORDS = 1 << 17  # words searched at a time, or one text if it is longer
CELLS = 1 << 19  # numbers in one round of transforms

PRIME, ROOT = 998244353, 3  # 119 * 2**23 + 1: transforms of up to 2**23 numbers
MODULI = np.array([[2147483647], [2147483629]], np.uint64)  # primes of the stretch hashes


def _twiddles(half: int, inverse: bool) -> np.ndarray:
    """Powers 0 .. half-1 of a root of unity of order ``2 * half``."""
    step = pow(ROOT, (PRIME - 1) // (2 * half), PRIME)
    step = pow(step, -1, PRIME) if inverse else step
    out = np.ones(1, np.uint64)
    while len(out) < half:
        out = np.concatenate([out, out * np.uint64(pow(step, len(out), PRIME)) % np.uint64(PRIME)])
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row; the result is in bit-reversed order."""
    p, half = np.uint64(PRIME), rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % p, (a + p - b) * _twiddles(half, False) % p], 2).reshape(len(rows), -1)
        half //= 2
    return rows


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """The rows of which ``transform`` made these."""
    p, half, size = np.uint64(PRIME), 1, rows.shape[1]
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _twiddles(half, True) % p
        rows = np.stack([(a + b) % p, (a + p - b) % p], 2).reshape(len(rows), -1)
        half *= 2
    return rows * np.uint64(pow(size, -1, PRIME)) % p


def block_repeats(values: np.ndarray, starts: np.ndarray, block: int, near: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, distances) of the blocks that occur again from ``near`` to ``4 * block - 1`` words on.

    ``values`` are numbers below ``PRIME``, one per word.  Unequal stretches are taken
    for equal about once in ``PRIME`` comparisons; equal ones are always found.
    """
    p, size, reach = np.uint64(PRIME), 4 * block, 4 * block - near
    padded = np.concatenate([values, np.zeros(2 * size, np.uint64)])
    found = [np.zeros((0, 2), np.int64)]
    rounds = max(1, CELLS // size)
    for k in range(0, len(starts), rounds):
        at = starts[k : k + rounds]
        window = padded[at[:, None] + np.arange(near, near + size)]
        pattern = np.zeros_like(window)
        pattern[:, :block] = padded[at[:, None] + np.arange(block - 1, -1, -1)]
        products = inverse_transform(transform(window) * transform(pattern) % p)[:, block - 1 : block - 1 + reach]
        squares = np.zeros((len(at), size + 1), np.uint64)
        np.cumsum(window * window % p, axis=1, out=squares[:, 1:])
        squares = squares[:, block : block + reach] - squares[:, :reach]
        own = (pattern * pattern % p).sum(1, keepdims=True)
        row, distance = np.nonzero((own + squares + np.uint64(2) * (p - products)) % p == 0)
        found.append(np.stack([at[row], distance + near], 1))
    both = np.concatenate(found)
    both = both[both.sum(1) + block <= len(values)]
    return both[:, 0], both[:, 1]


class Stretches:
    """Compares stretches of a sequence by their hashes modulo two primes."""

    def __init__(self, values: np.ndarray):
        base = mix(np.array([[1], [2]], np.uint64)) % MODULI
        powers = np.ones((2, 1), np.uint64)
        step = base
        while powers.shape[1] <= len(values):
            powers = np.concatenate([powers, powers * step % MODULI], 1)
            step = step * step % MODULI
        self._powers = powers
        self._sums = np.zeros((2, len(values) + 1), np.uint64)
        np.cumsum(values % MODULI * powers[:, : len(values)] % MODULI, axis=1, out=self._sums[:, 1:])
        self._sums %= MODULI

    def equal(self, start: np.ndarray, end: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Whether the words from start to end equal those ``distance`` further on."""
        here = (self._sums[:, end] + MODULI - self._sums[:, start]) % MODULI * self._powers[:, distance] % MODULI
        there = (self._sums[:, end + distance] + MODULI - self._sums[:, start + distance]) % MODULI
        return (here == there).all(0)


def _greatest(fits, limit: np.ndarray) -> np.ndarray:
    """For each entry the greatest length up to ``limit`` that fits, if every shorter one does."""
    length = np.zeros_like(limit)
    step = 1 << int(limit.max(initial=0)).bit_length()
    while step:
        longer = np.minimum(length + step, limit)
        length = np.where(fits(longer), longer, length)
        step //= 2
    return length


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` up to its ``last``, exclusive."""
    sizes = np.maximum(last - first, 0)
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs, by start, then period; equal words have equal numbers.

    ``longest`` bounds the length of a run.
    """
    n = len(words)
    mixed = mix(words.astype(np.uint64))
    order = np.argsort(words, kind="stable")
    again = np.full(n, n)  # words from each word to its next occurrence
    same = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    again[order[same]] = order[same + 1] - order[same]
    stretches = None
    runs = [np.zeros((0, 3), np.int64)]
    block, near = 2, 1
    while near <= longest // 2:
        # All words of a run but those of its last period return within the window.
        single = np.flatnonzero(np.concatenate([[True], again >= 4 * block, [True]])) - 1
        between = np.flatnonzero(np.diff(single) > max(near, LEAST_WORDS // 2))
        first, last = -(-(single[between] + 1) // block), single[between + 1] // block
        starts = _ranges(first, last) * block
        b, d = block_repeats(mixed % np.uint64(PRIME), starts, block, near)
        if len(b):
            by = np.lexsort((b, d))
            b, d = b[by], d[by]
            first = np.ones(len(b), bool)  # of blocks in a row with the same distance
            first[1:] = (d[1:] != d[:-1]) | (b[1:] != b[:-1] + block)
            b, d = b[first], d[first]
            stretches = stretches or Stretches(mixed)
            before = _greatest(lambda x: stretches.equal(b - x, b, d), b)
            after = _greatest(lambda x: stretches.equal(b, b + x, d), n - b - d)
            length = before + d + after
            kept = length >= np.maximum(LEAST_WORDS, 2 * d)
            runs.append(np.stack([b - before, length, d], 1)[kept])
        block, near = 2 * block, 4 * block
    # A stretch is also found at multiples of its period; the smallest counts.
    start, length, period = np.concatenate(runs).T
    by = np.lexsort((period, length, start))
    start, length, period = start[by], length[by], period[by]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[first], length[first], period[first]
    by = np.lexsort((period, start))
    return start[by], length[by], period[by]


def _runs_of_texts(texts: list[list[bytes]]) -> tuple[pa.Array, pa.Array]:
    """For each text (a list of words) its runs and the text without their repetitions."""
    numbers: dict[bytes, int] = {}
    fresh = count()
    parts, bounds = [], [0]
    for words in texts:
        parts.append(np.fromiter(map(numbers.setdefault, words, fresh), np.int64, len(words)))
        parts.append(np.array([-len(bounds)]))  # a word of its own parts each text from the next
        bounds.append(bounds[-1] + len(words) + 1)
    bounds = np.array(bounds)
    start, length, period = find_runs(np.concatenate(parts), int(np.diff(bounds).max()))
    repeated = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, start + length, -1)
    kept = np.cumsum(repeated) == 0
    owner = np.searchsorted(bounds, start, "right") - 1
    runs = pa.StructArray.from_arrays([start - bounds[owner], length, period], ["start", "length", "period"])
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    touched = set(owner.tolist())
    collapsed = [
        b" ".join(compress(words, kept[a : a + len(words)].tolist()) if k in touched else words).decode()
        for k, (words, a) in enumerate(zip(texts, bounds.tolist()))
    ]
    return pa.ListArray.from_arrays(pa.array(offsets), runs), pa.array(collapsed, pa.string())


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_words, runs and collapsed for every text.

    ``runs`` holds (start, length, period) in words, by start, then period.
    ``collapsed`` is the text with only the first period of each run left, its words
    joined by one space.  Words are parted by spaces and ASCII line and tab characters
    and compared as written.  A null or empty text has no words, no runs and an empty
    collapsed text; repeated rows give repeated results, an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(first: int, texts: list[list[bytes]]) -> pa.RecordBatch:
            ids = batch.column(0).slice(first, len(texts))
            sizes = pa.array(list(map(len, texts)), pa.int64())
            return pa.record_batch([ids, sizes, *_runs_of_texts(texts)], ["doc_id", "n_words", "runs", "collapsed"])

        for batch in batches:
            texts, held, first = [], 0, 0
            for k, text in enumerate(batch.column(1)):
                words = text.as_py().encode().split()
                if texts and held + len(words) > BLOCK_WORDS:
                    yield result(first, texts)
                    texts, held, first = [], 0, k
                texts.append(words)
                held += len(words)
            if texts:
                yield result(first, texts)

    return texts_of(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )


def run_summary(found: DataFrame) -> DataFrame:
    """Per document of ``periodic_runs``: number of runs, the longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of the smallest period.  Without
    runs its four columns are null.
    """
    longest = F.expr(
        "array_min(transform(runs, r -> struct(-r.length AS shorter, r.start AS start, r.period AS period)))"
    )
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.shorter")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-longest.shorter * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )
