"""Bursts against an exhaustive search over short series.  The log rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

import pytest

from daybook import schemas
from daybook.operators.bursts import post_bursts

START = dt.datetime(2024, 2, 28, 20)  # the series run over the end of a leap February


def exhaustive(rows, factor, penalty):
    """Every choice of hours in a burst is tried for each post."""
    feed, out = Counter(h for _, h in rows), set()
    for post in {p for p, _ in rows}:
        own = Counter(h for p, h in rows if p == post)
        life = range(min(own), max(own) + 1)
        share = sum(own.values()) / sum(feed[h] for h in life)
        score = {h: own[h] * math.log(factor) - (factor - 1) * feed[h] * share for h in life}
        best = None
        for chosen in itertools.product((0, 1), repeat=len(life)):
            runs = [[h for h, _ in g] for k, g in itertools.groupby(zip(life, chosen), lambda x: x[1]) if k]
            total = sum(score[h] for run in runs for h in run) - penalty * len(runs)
            key = (round(-total, 9), sum(chosen), [h for h, c in zip(life, chosen) if c])
            if best is None or key < best[0]:
                best = key, runs
        for run in best[1]:
            out.add((post, run[0], run[-1], sum(own[h] for h in run), round(sum(score[h] for h in run) - penalty, 6)))
    return out


@pytest.mark.parametrize("factor, penalty", [(2.0, 1.0), (1.5, 0.3), (3.0, 5.0)])
def test_against_an_exhaustive_search(spark, factor, penalty):
    r = random.Random(int(factor * 10))
    rows = []
    for post in range(8):
        busy = {r.randrange(11) for _ in range(3)}
        for hour in range(11):
            if hour != 5:  # an hour without any event
                rows += [(post, hour)] * (r.randrange(9, 20) if hour in busy else r.choice([0, 0, 1, 2]))
    rows.append((99, 3))  # a post with a single event
    made = []
    for post, hour in rows:
        time = START + dt.timedelta(hours=hour, minutes=r.randrange(60))
        made.append((r.choice([None, 1, 2]), post, "view", time, None, None, None, time))
    broken = dt.datetime(2031, 1, 1)
    made.append((1, 0, "view", broken, None, None, None, START))
    found = post_bursts(spark.createDataFrame(made, schemas.FEED_ACTIONS), factor, penalty).collect()
    got = {(x.post_id, (x.started_at - START) // dt.timedelta(hours=1), (x.ended_at - START) // dt.timedelta(hours=1), x.events, round(x.score, 6)) for x in found}
    want = exhaustive(rows, factor, penalty)
    assert got == want
    assert want and all(x.score > 0 for x in found)
