"""Laws that tie the queries together, checked on the dirty data (nulls, repeats, odd values)."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from daybook.functions.dates import window_rows
from daybook.operators import acquisition, audience, growth, quality, runs
from daybook.operators import feed as feed_ops
from daybook.operators import messages as msg_ops
from daybook.plans import jobs, reports
from daybook.sources import read_feed, read_messages, read_report_runs
from tests.conftest import data_dir

AS_OF = jobs.DEFAULT_AS_OF


@pytest.fixture(scope="module")
def logs(spark):
    base = data_dir("odd")
    return read_feed(spark, base), read_messages(spark, base), read_report_runs(spark, base)


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict() for r in df.collect()}


def test_feed_day_laws(spark, logs):
    feed, msgs, _ = logs
    kpis = by(feed_ops.feed_kpis(feed, AS_OF), "date")
    act = by(feed_ops.feed_activity(feed, AS_OF), "date")
    plat = by(feed_ops.feed_platform_split(feed, AS_OF), "date")
    rows = {r["date"]: r["count"] for r in window_rows(feed, AS_OF).groupBy("date").count().collect()}
    history = by(feed_ops.feed_daily_history(feed), "date")
    hourly = feed_ops.hourly_feed_activity(feed, AS_OF).groupBy("date").agg(F.sum("views").alias("v")).collect()
    by_os = feed_ops.ctr_by_platform(feed, AS_OF).groupBy("date").agg(F.sum("views").alias("v")).collect()
    by_src = feed_ops.ctr_by_source(feed, AS_OF).groupBy("date").agg(F.sum("likes").alias("l")).collect()
    city = feed_ops.dau_by_city(feed, AS_OF).groupBy("date").agg(F.max("dau").alias("m")).collect()
    assert set(kpis) == set(act) == set(rows)
    for d, k in kpis.items():
        assert k["views"] + k["likes"] <= rows[d]
        assert {c: act[d][c] for c in k} == k
        assert act[d] == history[d]
        if d in plat:
            assert plat[d]["ios_users"] + plat[d]["android_users"] <= k["dau"]
    assert all(r["v"] == kpis[r["date"]]["views"] for r in hourly)
    assert all(r["v"] == kpis[r["date"]]["views"] for r in by_os)
    assert all(r["l"] == kpis[r["date"]]["likes"] for r in by_src)
    assert all(r["m"] <= kpis[r["date"]]["dau"] for r in city)


def test_audience_laws(spark, logs):
    feed, msgs, _ = logs
    kpis = by(feed_ops.feed_kpis(feed, AS_OF), "date")
    mact = by(msg_ops.message_activity(msgs, AS_OF), "date")
    cross = by(audience.cross_service_users(feed, msgs, AS_OF), "date")
    app = by(audience.app_audience_daily(feed, msgs, AS_OF), "date")
    for d, c in cross.items():
        assert c["active_users"] <= min(kpis[d]["dau"], mact[d]["dau"])
    for d, a in app.items():
        assert a["app_dau"] == a["feed_only"] + a["message_only"] + a["both_services"]
        assert a["both_services"] == cross.get(d, {"active_users": 0})["active_users"]
    wau = audience.weekly_active_users(feed, msgs, AS_OF).collect()
    assert len(wau) == 7
    for r in wau:
        assert max(r["feed_wau"], r["message_wau"]) <= r["app_wau"] <= r["feed_wau"] + r["message_wau"]
        if r["date"] in kpis:
            assert r["feed_wau"] >= kpis[r["date"]]["dau"]
    mau = audience.monthly_active_users(feed, msgs, AS_OF).collect()
    assert all(r["feed_stickiness"] is None or 0 <= r["feed_stickiness"] <= 1 for r in mau)
    eng = audience.user_engagement_daily(feed, msgs, AS_OF)
    senders = {r["date"]: r["count"] for r in eng.where("messages > 0").groupBy("date").count().collect()}
    assert senders == {d: r["dau"] for d, r in mact.items()}


def test_message_laws(spark, logs):
    _, msgs, _ = logs
    days = msg_ops.message_user_days(msgs).groupBy("date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("messages").alias("m")
    )
    hist = by(msg_ops.message_daily_history(msgs), "date")
    for r in days.collect():
        assert (r["n"], r["m"]) == (hist[r["date"]]["dau"], hist[r["date"]]["messages"])
    for r in msg_ops.message_activity(msgs, AS_OF).collect():
        assert r["messages"] >= r["dau"]


def test_quality_laws(spark, logs):
    feed, msgs, _ = logs
    for r in quality.duplicate_event_report(feed, msgs).collect():
        assert r["exact_copies"] <= r["repeated_rows"] < r["rows"]
    for r in quality.late_arrival_profile(feed, msgs).collect():
        assert r["late_rows"] <= r["rows"]


def test_runs_and_growth_laws(spark, logs):
    feed, msgs, run_list = logs
    board = runs.run_status_board(run_list)
    assert board.count() == run_list.select("report", "as_of").distinct().count()
    base = data_dir("odd")
    lows = {(r["service"], r["metric"]) for r in jobs.growth_alerts(spark, base, threshold=1.0).collect()}
    highs = {(r["service"], r["metric"]) for r in jobs.growth_alerts(spark, base, threshold=20.0).collect()}
    assert highs <= lows
    retention = acquisition.new_user_retention(feed).collect()
    assert all(r["retained_d1"] <= r["users"] and r["retained_d7"] <= r["users"] for r in retention)


def test_order_and_partitioning_change_nothing(spark, logs):
    feed, msgs, _ = logs
    shuffled_feed = feed.repartition(13, F.rand(7))
    shuffled_msgs = msgs.repartition(5, F.rand(3))
    a = sorted(map(tuple, reports.feed_report(feed, AS_OF).collect()))
    b = sorted(map(tuple, reports.feed_report(shuffled_feed, AS_OF).collect()))
    assert a == b
    a = sorted(map(tuple, audience.cross_service_users(feed, msgs, AS_OF).collect()))
    b = sorted(map(tuple, audience.cross_service_users(shuffled_feed, shuffled_msgs, AS_OF).collect()))
    assert a == b
    g1 = growth.day_over_day(reports.message_report(msgs, AS_OF).withColumn("as_of", F.lit(AS_OF)),
                             growth.MESSAGE_REPORT_METRICS, ["as_of"]).collect()
    g2 = growth.day_over_day(reports.message_report(shuffled_msgs, AS_OF).withColumn("as_of", F.lit(AS_OF)),
                             growth.MESSAGE_REPORT_METRICS, ["as_of"]).collect()
    assert sorted(map(tuple, g1)) == sorted(map(tuple, g2))


def test_post_days_match_history(spark, logs):
    feed, _, _ = logs
    posts = {r["date"]: r["count"] for r in feed_ops.post_daily_stats(feed).groupBy("date").count().collect()}
    hist = by(feed_ops.feed_daily_history(feed), "date")
    assert posts == {d: r["posts"] for d, r in hist.items()}
    assert min(posts) < dt.date(2000, 1, 1)


def test_long_look_back_uses_several_mask_words(spark):
    base = data_dir("sf0.01")
    feed, msgs = read_feed(spark, base), read_messages(spark, base)
    got = {r["date"]: (r["feed"], r["message"], r["app"]) for r in
           audience.rolling_active_users(feed, msgs, "2024-04-01", span=90).collect()}
    con = duckdb.connect()
    want = {}
    for d, f, m, a in con.execute(f"""
        WITH f AS (SELECT DISTINCT CAST(time AS DATE) AS date, user_id
                   FROM read_parquet('{base}/feed_actions.parquet') WHERE user_id IS NOT NULL),
             m AS (SELECT DISTINCT CAST(time AS DATE) AS date, user_id
                   FROM read_parquet('{base}/message_actions.parquet') WHERE user_id IS NOT NULL),
             d AS (SELECT CAST(g AS DATE) AS date FROM generate_series(DATE '2024-03-25', DATE '2024-03-31',
                   INTERVAL 1 DAY) t(g))
        SELECT d.date,
          (SELECT COUNT(DISTINCT user_id) FROM f WHERE f.date BETWEEN d.date - 89 AND d.date),
          (SELECT COUNT(DISTINCT user_id) FROM m WHERE m.date BETWEEN d.date - 89 AND d.date),
          (SELECT COUNT(DISTINCT user_id) FROM (SELECT * FROM f UNION ALL SELECT * FROM m) a
            WHERE a.date BETWEEN d.date - 89 AND d.date)
        FROM d""").fetchall():
        want[d] = (f, m, a)
    assert got == want
