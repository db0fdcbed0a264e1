"""Repeated stretches against a direct search, on made-up texts."""

from __future__ import annotations

import random

import numpy as np

from daybook.llm.periodic_runs import LEAST_WORDS, find_runs, periodic_runs, run_summary


def direct(words):
    """(start, period, length) of all runs: for each period the stretches where words equal those a period on."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(LEAST_WORDS, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, p, n) for (s, n), p in found.items())


def test_runs_of_number_sequences():
    r = random.Random(7)
    cases = [[], [1], [5] * 11, [5] * 12, [5] * 700, [bin(k).count("1") % 2 for k in range(600)], [1, 2] * 3 + [1, 2, 3] * 9]
    for _ in range(400):
        size, kinds = r.choice([13, 40, 90, 300]), r.choice([1, 2, 3, 40])
        words = [r.randrange(kinds) for _ in range(size)]
        start, period = r.randrange(size), r.randint(1, size // 2)
        cases.append([words[k] if k < start else words[start + (k - start) % period] for k in range(size)])
        cases.append(words)
    for words in cases:
        start, length, period = find_runs(np.array(words, np.int64), len(words))
        assert list(zip(start.tolist(), period.tolist(), length.tolist())) == direct(words)


def test_texts(spark):
    loop = "all work and no play\n" * 9
    texts = [None, "", " \t ", "a b c", "x " * 12, "X x " * 5, "so it goes " + loop + "the end", loop + "cut " + loop, "é é " * 30]
    rows = [(k, t, None) for k, t in enumerate(texts)] + [(6, texts[6], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = periodic_runs(docs)
    assert found.count() == len(rows)
    for row in found.collect():
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        runs = direct(words)
        assert [(x.start, x.period, x.length) for x in row.runs] == runs
        gone = {k for s, p, n in runs for k in range(s + p, s + n)}
        assert row.n_words == len(words)
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    longest = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_summary(found).collect()}
    assert longest[3] == (0, None, None, None, None)
    assert longest[6] == (1, 3, 45, 5, 9000)
    assert longest[7][1:3] == (0, 45)
    assert periodic_runs(docs.where("false")).collect() == []
