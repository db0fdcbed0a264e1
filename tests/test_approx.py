"""Sketch-based estimates stay within their error bounds of the exact counts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from daybook.operators import approx, audience, overlap
from daybook.operators import feed as feed_ops
from daybook.operators import messages as msg_ops
from daybook.plans import jobs
from daybook.plans.jobs import DEFAULT_AS_OF
from daybook.sources import read_feed, read_messages
from tests.conftest import data_dir, duck


@pytest.fixture(scope="module")
def logs(spark):
    base = data_dir("sf0.1")
    return read_feed(spark, base), read_messages(spark, base)


def _within(estimate, exact, rel=0.05):
    if exact == 0:
        return estimate == 0
    return abs(estimate - exact) <= rel * exact


def test_daily_estimates(logs):
    feed, msgs = logs
    exact = {r["date"]: r for r in feed_ops.feed_activity(feed, DEFAULT_AS_OF).collect()}
    dau = {r["date"]: r["dau_estimate"] for r in approx.approx_feed_dau(feed, DEFAULT_AS_OF).collect()}
    posts = {r["date"]: r["posts_estimate"] for r in approx.approx_distinct_posts(feed, DEFAULT_AS_OF).collect()}
    assert set(dau) == set(exact) == set(posts)
    assert all(_within(dau[d], exact[d]["dau"]) for d in exact)
    assert all(_within(posts[d], exact[d]["posts"]) for d in exact)
    senders = {r["date"]: r["dau"] for r in msg_ops.message_activity(msgs, DEFAULT_AS_OF).collect()}
    est = {r["date"]: r["dau_estimate"] for r in approx.approx_message_dau(msgs, DEFAULT_AS_OF).collect()}
    assert set(est) == set(senders) and all(_within(est[d], senders[d]) for d in senders)


def test_weekly_estimates(logs):
    feed, msgs = logs
    exact = {r["date"]: r for r in audience.weekly_active_users(feed, msgs, DEFAULT_AS_OF).collect()}
    est = {r["date"]: r for r in approx.approx_weekly_active_users(feed, msgs, DEFAULT_AS_OF).collect()}
    assert set(est) == set(exact) and len(est) == 7
    for d, row in exact.items():
        assert _within(est[d]["feed_wau"], row["feed_wau"])
        assert _within(est[d]["message_wau"], row["message_wau"])
        assert _within(est[d]["app_wau"], row["app_wau"])


def test_weekly_estimates_zero_outside_data(logs):
    feed, msgs = logs
    rows = approx.approx_weekly_active_users(feed, msgs, "2023-06-01").collect()
    assert len(rows) == 7 and all(r["feed_wau"] == 0 and r["app_wau"] == 0 for r in rows)


def test_view_quantiles_rank_error(logs):
    feed, _ = logs
    from pyspark.sql import functions as F

    from daybook.functions.dates import window_rows

    per_user = (
        window_rows(feed, DEFAULT_AS_OF)
        .where(F.col("user_id").isNotNull() & (F.col("action") == "view"))
        .groupBy("date", "user_id").count()
        .collect()
    )
    values = {}
    for r in per_user:
        values.setdefault(r["date"], []).append(r["count"])
    got = approx.approx_views_per_user_quantiles(feed, DEFAULT_AS_OF).collect()
    assert {r["date"] for r in got} == set(values)
    for r in got:
        v = sorted(values[r["date"]])
        n = len(v)
        assert r["users"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == est]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_audience_overlap_is_within_its_error(spark):
    base = data_dir("sf0.01")
    con = duck(base)
    con.execute("""
        CREATE VIEW segments AS
        WITH rows AS (
          SELECT time, user_id, 'feed' AS service, os, source FROM feed_actions
          UNION ALL SELECT time, user_id, 'messenger', os, NULL FROM message_actions
        ), week AS (SELECT * FROM rows WHERE user_id IS NOT NULL AND CAST(time AS DATE) BETWEEN DATE '2024-02-26' AND DATE '2024-03-03')
        SELECT DISTINCT user_id, 'service' AS kind, service AS segment FROM week
        UNION SELECT user_id, 'platform', os FROM week WHERE os IS NOT NULL
        UNION SELECT user_id, 'channel', source FROM week WHERE source IS NOT NULL
    """)
    sets = {}
    for user, kind, segment in con.execute("SELECT * FROM segments").fetchall():
        sets.setdefault((kind, segment), set()).add(user)
    found = jobs.audience_overlap(spark, base).collect()
    names = sorted(sets)
    assert sorted((r[0], r[1], r[2], r[3]) for r in found) == sorted((*a, *b) for a in names for b in names if a < b)
    for r in found:
        a, b = sets[r.kind_a, r.segment_a], sets[r.kind_b, r.segment_b]
        assert abs(r.users_a - len(a)) <= 0.05 * len(a) and abs(r.users_b - len(b)) <= 0.05 * len(b)
        assert abs(r.both_users - len(a & b)) <= 0.05 * len(a | b)


def test_overlap_of_audiences_larger_than_a_sketch(spark):
    users = spark.range(120_000).withColumn("a", F.col("id") < 80_000).withColumn("b", F.col("id") >= 50_000)
    sketches = [
        users.where(k).agg(F.theta_sketch_agg("id", overlap.ENTRIES_LOG2).alias("users")).select(
            F.lit("2024-03-01").cast("date").alias("date"), F.lit("service").alias("kind"), F.lit(k).alias("segment"), "users"
        )
        for k in "ab"
    ]
    row = overlap.audience_overlap(sketches[0].union(sketches[1]), "2024-03-04").first()
    assert abs(row.users_a - 80_000) < 4_000 and abs(row.users_b - 70_000) < 3_500 and abs(row.both_users - 30_000) < 6_000
