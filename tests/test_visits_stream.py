"""Streamed visits against a plain cut of each user's events, across restarts and late rows.

All log rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from daybook import schemas
from daybook.streaming import visits as stream

START = dt.datetime(2024, 3, 1, 9)


def plain(events, gap):
    visits = []
    for user, time, in_feed in sorted(events):
        last = visits[-1] if visits else None
        if last and last[0] == user and time - last[2] <= dt.timedelta(minutes=gap):
            last[2] = time
            last[3 + (not in_feed)] += 1
        else:
            visits.append([user, time, time, int(in_feed), int(not in_feed)])
    return sorted(map(tuple, visits))


@pytest.mark.parametrize("gap", [30])
def test_visits(spark, gap, monkeypatch):
    monkeypatch.setattr(stream, "FOLD_EVERY", 2)
    r = random.Random(gap)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = []
    for part in range(3):
        arrival = START + dt.timedelta(hours=6 * part)
        for service, schema in (("feed", schemas.FEED_ACTIONS), ("msgs", schemas.MESSAGE_ACTIONS)):
            rows = []
            for _ in range(120):
                user = r.choice([None, *range(12)])
                received = arrival + dt.timedelta(minutes=r.randrange(300))
                late = r.choice([0, 0, 0, r.randrange(900)])  # late rows touch visits of earlier files
                time = received - dt.timedelta(minutes=late)
                time = r.choice([time] * 30 + [dt.datetime(1970, 1, 2), dt.datetime(2031, 6, 1)])  # broken clocks
                rows.append((user, time, received))
                if user is not None:
                    events.append((user, time, service == "feed"))
            full = [(u, 1, "view", t, None, None, None, a) if service == "feed" else (u, None, t, None, a) for u, t, a in rows]
            spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{root}/{service}/part={part}")
        stream.visits_available(spark, f"{root}/feed", f"{root}/msgs", f"{root}/out", f"{root}/ckpt", gap)
        found = stream.read_visits(spark, f"{root}/out", gap)
        assert sorted(map(tuple, found.collect())) == plain(events, gap)
    # Visits that ended long before the last arrivals have left the state.
    state = spark.read.format("statestore").option("stateVarName", "visits").load(f"{root}/ckpt")
    live = state.count()
    assert 0 < live < found.count() / 2


def test_users_share_groups(spark, monkeypatch):
    """Many users need few calls, and rows that come long after the newest ones all count."""
    monkeypatch.setattr(stream, "GROUPS", 4)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], schemas.MESSAGE_ACTIONS).write.parquet(f"{root}/msgs")
    for part, hours_before in enumerate((0, 2, 2)):
        received = START - dt.timedelta(hours=hours_before)
        rows = [(user, 1, "view", START - dt.timedelta(hours=3), None, None, None, received) for user in range(40)]
        spark.createDataFrame(rows, schemas.FEED_ACTIONS).coalesce(1).write.parquet(f"{root}/feed/part={part}")
        stream.visits_available(spark, f"{root}/feed", f"{root}/msgs", f"{root}/out", f"{root}/ckpt")
        if part == 0:
            state = spark.read.format("statestore").option("stateVarName", "visits").load(f"{root}/ckpt")
            assert state.count() == 40 and state.select("key").distinct().count() <= 4
    found = stream.read_visits(spark, f"{root}/out").select("user_id", "feed_events", "messages")
    assert sorted(map(tuple, found.collect())) == [(user, 3, 0) for user in range(40)]
