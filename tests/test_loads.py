"""Batch loads, first-touch upserts and the daily-metrics upsert keep their laws."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from daybook import schemas
from daybook.operators import feed as feed_ops
from daybook.operators import quality
from daybook.plans import ingest, jobs, upsert
from daybook.sources import SchemaMismatch, read_feed, read_table
from tests.conftest import data_dir


def test_every_row_is_loaded_or_quarantined(spark):
    base = data_dir("odd")
    raw = read_feed(spark, base)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(2):
        ingest.load(raw, "feed", f"{out}/valid", f"{out}/quarantine")
    valid = ingest.read_loaded(spark, "feed", f"{out}/valid")
    rejected = ingest.read_quarantine(spark, "feed", f"{out}/quarantine")
    assert valid.count() + rejected.count() == raw.count()
    reasons = {r["reason"] for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {quality.NULL_USER, quality.BAD_ACTION, quality.BAD_TIME}
    assert valid.where(~F.col("action").isin("view", "like") | F.col("user_id").isNull()).count() == 0


def test_schema_mismatch_fails(spark):
    path = os.path.join(data_dir("sf0.001"), "message_actions.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, schemas.FEED_ACTIONS)


def test_first_touch_merge_is_idempotent(spark):
    base = data_dir("sf0.01")
    first = {(r["user_id"], r["source"]): r["start_date"] for r in jobs.first_touch_merge(spark, base).collect()}
    again = {(r["user_id"], r["source"]): r["start_date"] for r in jobs.first_touch_merge(spark, base).collect()}
    assert first == again
    archive = spark.read.parquet(os.path.join(base, "first_touch_archive.parquet")).collect()
    assert all(first[(r["user_id"], r["source"])] <= r["start_date"] for r in archive)


def test_upsert_in_steps_equals_one_run(spark):
    feed = read_feed(spark, data_dir("sf0.01"))
    stepped = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for cutoff in ["2024-02-10 00:00:00", "2024-03-01 12:00:00", "2024-03-20 00:00:00"]:
        upsert.upsert_daily_metrics(spark, feed, stepped, cutoff)
    once = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    upsert.upsert_daily_metrics(spark, feed, once, "2024-03-20 00:00:00")
    a = sorted(map(tuple, upsert.read_daily_metrics(spark, stepped).collect()))
    b = sorted(map(tuple, upsert.read_daily_metrics(spark, once).collect()))
    assert a == b and len(a) > 0


def test_upsert_after_every_arrival_equals_history(spark):
    feed = read_feed(spark, data_dir("sf0.01"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = sorted(map(tuple, upsert.upsert_daily_metrics(spark, feed, out, "2100-01-01 00:00:00").collect()))
    want = sorted(map(tuple, feed_ops.feed_daily_history(feed).collect()))
    assert got == want


def test_upsert_to_an_earlier_cutoff_equals_a_fresh_run(spark):
    feed = read_feed(spark, data_dir("sf0.001"))
    moved = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for cutoff in ["2024-03-20 00:00:00", "2024-02-20 00:00:00", "2024-03-05 00:00:00"]:
        fresh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        got = sorted(map(tuple, upsert.upsert_daily_metrics(spark, feed, moved, cutoff).collect()))
        want = sorted(map(tuple, upsert.upsert_daily_metrics(spark, feed, fresh, cutoff).collect()))
        assert got == want and got


def test_upsert_reads_changed_days_only(spark):
    days = [dt.date(2024, 2, 3), dt.date(2024, 2, 1), dt.date(2024, 2, 2), dt.date(2024, 3, 1)]
    rows = read_feed(spark, data_dir("sf0.001")).where(upsert.on_days(days))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(time,2024-02-01T00:00),LessThan(time,2024-02-04T00:00))" in plan
    assert {r["d"] for r in rows.selectExpr("to_date(time) AS d").distinct().collect()} == set(days)
    assert not read_feed(spark, data_dir("sf0.001")).where(upsert.on_days([])).count()
