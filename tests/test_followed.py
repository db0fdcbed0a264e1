"""Stored daily user sets and first touches against the raw rows, as files land, change and go.

All log rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from daybook import schemas
from daybook.plans import followed as followed_module
from daybook.plans import jobs
from daybook.session import dataset_dir

START = dt.datetime(2024, 3, 1)
IDS = [None, 0, 1, -1, 63, 64, -64, -65, 2**63 - 1, -(2**63), *range(1000, 1040)]


def land(spark, base, r, days, n=60, name="x"):
    """Append a file of random rows on the given days to each log; returns the rows as (service, day, user)."""
    rows = []
    for service, table, schema in (("f", "feed_actions", schemas.FEED_ACTIONS), ("m", "message_actions", schemas.MESSAGE_ACTIONS)):
        times = [START + dt.timedelta(days=r.choice(days), minutes=r.randrange(1440)) for _ in range(n)]
        users = [r.choice(IDS) for _ in times]
        if service == "f":
            made = [(u, r.randrange(5), "view", t, "iOS", r.choice(["ads", "organic", None]), None, t) for u, t in zip(users, times)]
        else:
            made = [(u, 1, t, "iOS", t) for u, t in zip(users, times)]
        spark.createDataFrame(made, schema).coalesce(1).write.mode("append").parquet(f"{base}/{table}.parquet")
        rows += [(service, t.date(), u) for u, t in zip(users, times) if u is not None]
    return rows


def counted(rows, first, last):
    inside = [(s, u) for s, day, u in rows if first <= day <= last]
    return tuple(len({u for s, u in inside if s in services}) for services in ("f", "m", "fm"))


def day(k):
    return (START + dt.timedelta(days=k)).date()


RANGES = [(day(a), day(b)) for a, b in [(0, 0), (0, 3), (2, 9), (2, 9), (5, 4), (-90, -80), (-5, 40), (7, 7)]]


def check_ranges(spark, base, rows):
    found = jobs.active_users_any_range(spark, base, RANGES).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == {k: counted(rows, *k) for k in RANGES}
    assert len(found) == len(set(RANGES))


def test_user_sets_follow_the_logs(spark, monkeypatch):
    r = random.Random(11)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = land(spark, base, r, range(8))
    check_ranges(spark, base, rows)
    rows += land(spark, base, r, [2, 9], n=9)  # late rows and a new day

    read = []
    plain = followed_module._read
    monkeypatch.setattr(followed_module, "_read", lambda s, log, paths: read.append(len(paths)) or plain(s, log, paths))
    check_ranges(spark, base, rows)
    assert read == [1, 1]  # the new file of each log
    table = dataset_dir(spark, base, "daily_user_sets")
    renewed = spark.read.parquet(f"{table}/rows/v=2").select("date").distinct().collect()
    assert {x.date for x in renewed} <= {day(2), day(9)}
    check_ranges(spark, base, rows)
    assert read == [1, 1, 0, 0]

    monkeypatch.setattr(followed_module, "MOST_PARTS", 2)  # the next update merges the parts
    rows += land(spark, base, r, [3], n=5)
    check_ranges(spark, base, rows)
    rows += land(spark, base, r, [4], n=5)
    check_ranges(spark, base, rows)

    # A log that was written anew is read anew.
    spark.createDataFrame([], schemas.FEED_ACTIONS).coalesce(1).write.mode("overwrite").parquet(f"{base}/feed_actions.parquet")
    check_ranges(spark, base, [x for x in rows if x[0] == "m"])


def test_an_update_that_dies_is_done_again(spark, monkeypatch):
    r = random.Random(12)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = land(spark, base, r, range(5))
    check_ranges(spark, base, rows)
    rows += land(spark, base, r, range(5))
    monkeypatch.setattr(followed_module, "FILES", "not a schema")
    with pytest.raises(Exception):
        jobs.active_users_any_range(spark, base, RANGES)
    monkeypatch.undo()
    check_ranges(spark, base, rows)


def test_the_daily_report_reads_new_files_and_equals_full_history(spark, monkeypatch):
    r = random.Random(13)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(spark, base, r, range(9))

    def published():
        return sorted(map(tuple, jobs.app_report_run(spark, base, day(9)).select("seq", "kind", "payload").collect()))

    def from_history():
        parts = jobs.report_bundle(spark, base, day(9)).where(F.col("bundle") == "app_report")
        return sorted(map(tuple, parts.select("seq", "kind", "payload").collect()))

    first = published()
    assert first == from_history()
    land(spark, base, r, [0, 1], n=200)  # late rows: many users turn out to be older
    read = []
    plain = followed_module._read
    monkeypatch.setattr(followed_module, "_read", lambda s, log, paths: read.append(len(paths)) or plain(s, log, paths))
    second = published()
    assert read == [1]
    assert second == from_history()
    assert second != first
