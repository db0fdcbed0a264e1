"""Stream jobs over arriving files equal the batch results, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from daybook import schemas
from daybook.operators import acquisition, audience
from daybook.operators import feed as feed_ops
from daybook.operators import messages as msg_ops
from daybook.plans import ingest
from daybook.sources import read_feed, read_first_touch_archive, read_messages
from daybook.streaming import audience as s_audience
from daybook.streaming import daily as s_daily
from daybook.streaming import dedup as s_dedup
from daybook.streaming import first_touch as s_first
from daybook.streaming import ingest as s_ingest
from tests.conftest import data_dir

PARTS = 4


def land(log, landing, part):
    """Write the ``part``-th quarter of ``log`` by arrival time as a new file."""
    ranked = log.withColumn("_q", F.ntile(PARTS).over(Window.orderBy("received_at")))
    ranked.where(F.col("_q") == part + 1).drop("_q").coalesce(1).write.parquet(f"{landing}/part={part}")


@pytest.fixture(scope="module")
def logs(spark):
    base = data_dir("sf0.001")
    return read_feed(spark, base), read_messages(spark, base), read_first_touch_archive(spark, base)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def run_in_parts(logs_and_landings, run, compact=None):
    for part in range(PARTS):
        for log, landing in logs_and_landings:
            land(log, landing, part)
        run()
        if compact is not None and part == 1:
            compact()


def test_stream_ingest(spark, logs):
    feed, _, _ = logs
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_in_parts([(feed, f"{root}/in")], lambda: s_ingest.ingest_available(
        spark, "feed", f"{root}/in", f"{root}/valid", f"{root}/q", f"{root}/ckpt"))
    want, _ = ingest.quality.split_feed(feed)
    assert rows(ingest.read_loaded(spark, "feed", f"{root}/valid")) == rows(want)


def test_stream_daily_metrics(spark, logs):
    feed, msgs, _ = logs
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_in_parts([(feed, f"{root}/f")], lambda: s_daily.daily_metrics_available(
        spark, "feed", f"{root}/f", f"{root}/fo", f"{root}/fc"),
        compact=lambda: s_daily.compact(spark, "feed", f"{root}/fo"))
    assert rows(s_daily.read_daily(spark, "feed", f"{root}/fo")) == rows(feed_ops.feed_daily_history(feed))
    run_in_parts([(msgs, f"{root}/m")], lambda: s_daily.daily_metrics_available(
        spark, "messenger", f"{root}/m", f"{root}/mo", f"{root}/mc"),
        compact=lambda: s_daily.compact(spark, "messenger", f"{root}/mo"))
    assert rows(s_daily.read_daily(spark, "messenger", f"{root}/mo")) == rows(msg_ops.message_daily_history(msgs))


def test_stream_cross_service_first_touch_and_dedup(spark, logs):
    feed, msgs, archive = logs
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_in_parts([(feed, f"{root}/f"), (msgs, f"{root}/m")], lambda: (
        s_audience.cross_service_available(spark, f"{root}/f", f"{root}/m", f"{root}/co", f"{root}/cc"),
        s_first.first_touch_available(spark, f"{root}/f", f"{root}/to", f"{root}/tc"),
        s_dedup.dedup_available(spark, f"{root}/f", f"{root}/do", f"{root}/dc"),
    ), compact=lambda: s_audience.compact(spark, f"{root}/co"))
    from daybook.functions.dates import dated_rows

    want_cross = audience.cross_service_daily(dated_rows(feed), dated_rows(msgs))
    assert rows(s_audience.read_cross_service(spark, f"{root}/co")) == rows(want_cross)
    want_first = acquisition.first_touch_merge(archive, feed)
    assert rows(s_first.read_first_touch(spark, archive, f"{root}/to")) == rows(want_first)
    s_first.compact(spark, archive, f"{root}/to")
    assert rows(s_first.read_first_touch(spark, archive, f"{root}/to")) == rows(want_first)
    events = s_dedup.read_events(spark, f"{root}/do")
    want_events = feed.groupBy(*s_dedup.FEED_EVENT_COLUMNS).agg(F.min("received_at").alias("received_at"))
    assert rows(events) == rows(want_events)


class Crash(RuntimeError):
    """A failure injected by the test in the middle of a micro-batch."""


def test_crash_mid_batch_is_replayed_without_loss_or_double_count(spark, logs, monkeypatch):
    feed, _, _ = logs
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    real_write = s_daily.write_partitions
    calls = {"n": 0}

    def failing_write(df, path, partitions):
        # The per-batch state is written first; fail the day-table write of the second batch once.
        if path.endswith("/days"):
            calls["n"] += 1
            if calls["n"] == 2:
                raise Crash("injected")
        return real_write(df, path, partitions)

    monkeypatch.setattr(s_daily, "write_partitions", failing_write)
    for part in range(PARTS):
        land(feed, f"{root}/f", part)
        try:
            s_daily.daily_metrics_available(spark, "feed", f"{root}/f", f"{root}/fo", f"{root}/fc")
        except Exception as exc:
            assert "injected" in str(exc)
            # Restart from the checkpoint: the failed batch runs again.
            s_daily.daily_metrics_available(spark, "feed", f"{root}/f", f"{root}/fo", f"{root}/fc")
    assert calls["n"] > 2
    assert rows(s_daily.read_daily(spark, "feed", f"{root}/fo")) == rows(feed_ops.feed_daily_history(feed))


def test_long_backlog_is_loaded_in_several_batches(spark, monkeypatch):
    monkeypatch.setattr(s_ingest, "TASK_BYTES", 2000)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    time = dt.datetime(2024, 3, 1)
    log = spark.createDataFrame([(n, 1, "view", time, None, None, None, time) for n in range(24)], schemas.FEED_ACTIONS)
    log.repartition(12).write.parquet(f"{root}/landing")
    s_ingest.ingest_available(spark, "feed", f"{root}/landing", f"{root}/valid", f"{root}/rejected", f"{root}/ckpt")
    loaded = ingest.read_loaded(spark, "feed", f"{root}/valid")
    assert sorted(r.user_id for r in loaded.collect()) == list(range(24))
    batches = [name for name in os.listdir(f"{root}/ckpt/valid/commits") if name.isdigit()]
    assert 1 < len(batches) < 12
