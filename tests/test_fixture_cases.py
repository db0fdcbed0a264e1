"""Golden edge cases on the hand-made log: window bounds, gaps, shares, overlaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from daybook.operators import audience, growth
from daybook.operators import feed as feed_ops
from daybook.operators import messages as msg_ops
from daybook.plans import reports
from tests.fixtures import AS_OF, feed_df, message_df

D = dt.date


def by_date(df):
    return {r["date"]: r.asDict() for r in df.collect()}


def test_feed_kpis(spark):
    got = by_date(feed_ops.feed_kpis(feed_df(spark), AS_OF))
    assert set(got) == {D(2024, 1, 9), D(2024, 1, 8), D(2024, 1, 6), D(2024, 1, 3)}
    assert (got[D(2024, 1, 9)]["dau"], got[D(2024, 1, 9)]["views"], got[D(2024, 1, 9)]["likes"]) == (2, 3, 1)
    assert abs(got[D(2024, 1, 9)]["ctr"] - 1 / 3) < 1e-12
    assert got[D(2024, 1, 8)]["ctr"] == 0.5
    assert got[D(2024, 1, 6)]["views"] == 0 and got[D(2024, 1, 6)]["ctr"] is None
    assert got[D(2024, 1, 3)]["ctr"] == 0.0


def test_feed_report_drops_day_without_new_users(spark):
    got = by_date(reports.feed_report(feed_df(spark), AS_OF))
    assert set(got) == {D(2024, 1, 9), D(2024, 1, 8), D(2024, 1, 6)}
    d9 = got[D(2024, 1, 9)]
    assert (d9["posts"], d9["ios_users"], d9["android_users"]) == (2, 1, 1)
    assert (d9["new_users"], d9["ads_traffic"], d9["organic_traffic"]) == (2, 2, 1)
    assert (d9["android_users_p"], d9["ios_users_p"], d9["organic_traffic_p"], d9["ads_traffic_p"]) == (
        50.0, 50.0, 50.0, 100.0)
    d8 = got[D(2024, 1, 8)]
    assert (d8["ios_users"], d8["android_users"], d8["new_users"], d8["ads_traffic"]) == (1, 1, 1, 0)
    d6 = got[D(2024, 1, 6)]
    assert (d6["ios_users_p"], d6["android_users_p"], d6["ads_traffic_p"]) == (0.0, 100.0, 100.0)


def test_message_report(spark):
    got = by_date(reports.message_report(message_df(spark), AS_OF))
    assert set(got) == {D(2024, 1, 9), D(2024, 1, 8), D(2024, 1, 6)}
    assert (got[D(2024, 1, 9)]["dau"], got[D(2024, 1, 9)]["messages"]) == (2, 3)
    assert (got[D(2024, 1, 9)]["android_users_p"], got[D(2024, 1, 9)]["ios_users_p"]) == (100.0, 0.0)
    assert (got[D(2024, 1, 6)]["ios_users"], got[D(2024, 1, 6)]["ios_users_p"]) == (1, 100.0)


def test_cross_service_users(spark):
    got = by_date(audience.cross_service_users(feed_df(spark), message_df(spark), AS_OF))
    assert {d: r["active_users"] for d, r in got.items()} == {D(2024, 1, 9): 1, D(2024, 1, 8): 1}


def _growth(df, metrics):
    g = growth.day_over_day(df.withColumn("as_of", F.lit(AS_OF)), metrics, ["as_of"])
    return {r["metric"]: r.asDict() for r in g.collect()}


def test_growth_of_latest_day(spark):
    feed = _growth(reports.feed_report(feed_df(spark), AS_OF), growth.FEED_REPORT_METRICS)
    assert {m: r["growth_pct"] for m, r in feed.items()} == {
        "dau": 0.0, "views": 50.0, "likes": 0.0, "ctr": -33.33, "new_users": 100.0, "posts": 100.0}
    assert feed["ctr"]["value"] == 0.3333
    assert feed["dau"]["prev_date"] == D(2024, 1, 8)
    msgs = _growth(reports.message_report(message_df(spark), AS_OF), growth.MESSAGE_REPORT_METRICS)
    assert {m: r["growth_pct"] for m, r in msgs.items()} == {"dau": 0.0, "messages": 50.0}


def test_gap_compares_with_previous_row(spark):
    kpis = _growth(feed_ops.feed_kpis(feed_df(spark), "2024-01-09"), growth.FEED_KPI_METRICS)
    assert kpis["dau"]["date"] == D(2024, 1, 8) and kpis["dau"]["prev_date"] == D(2024, 1, 6)
    assert kpis["views"]["growth_pct"] is None and kpis["ctr"]["growth_pct"] is None


def test_single_row_and_empty_window(spark):
    one = _growth(feed_ops.feed_kpis(feed_df(spark), "2024-01-03"), growth.FEED_KPI_METRICS)
    assert one["dau"]["date"] == D(2024, 1, 2) and one["dau"]["prev_date"] is None
    assert all(r["growth_pct"] is None for r in one.values())
    empty = feed_ops.feed_kpis(feed_df(spark), "2024-02-01")
    assert empty.count() == 0 and empty.columns == ["date", "dau", "views", "likes", "ctr"]
    assert _growth(feed_ops.feed_kpis(feed_df(spark), "2024-02-01"), growth.FEED_KPI_METRICS) == {}


def test_half_even_rounding(spark):
    from daybook.functions.numeric import round_half_even

    df = spark.createDataFrame([(3.125,), (1.015,), (0.575,), (-3.125,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()] == [3.12, 1.01, 0.57, -3.12]


def test_other_platform_duplicates_and_null_users(spark):
    extra_feed = [
        (6, 15, "view", "2024-01-09 12:00:00", "Linux", "ads"),  # neither platform
        (2, 11, "view", "2024-01-08 09:00:00", "Android", "ads"),  # repeated view
        (None, 16, "view", "2024-01-09 13:00:00", "iOS", "ads"),  # no user
    ]
    extra_msgs = [(None, "2024-01-09 13:00:00", "iOS")]
    feed = feed_df(spark, extra_feed)
    msgs = message_df(spark, extra_msgs)
    kpis = by_date(feed_ops.feed_kpis(feed, AS_OF))
    plat = by_date(feed_ops.feed_platform_split(feed, AS_OF))
    assert kpis[D(2024, 1, 9)]["dau"] == 3 and kpis[D(2024, 1, 9)]["views"] == 5
    assert plat[D(2024, 1, 9)]["ios_users"] + plat[D(2024, 1, 9)]["android_users"] == 2
    assert kpis[D(2024, 1, 8)]["views"] == 3 and kpis[D(2024, 1, 8)]["dau"] == 2
    act = by_date(msg_ops.message_activity(msgs, AS_OF))
    assert (act[D(2024, 1, 9)]["dau"], act[D(2024, 1, 9)]["messages"]) == (2, 3)
    cross = by_date(audience.cross_service_users(feed, msgs, AS_OF))
    assert cross[D(2024, 1, 9)]["active_users"] == 1
