"""Approximate daily and rolling counts for cheap reports over very large logs.

Distinct counts use sketches whose size does not grow with the data:
HyperLogLog++ per day (``approx_count_distinct``) and, where days must be
merged, Apache DataSketches HLL sketches (``hll_sketch_agg`` /
``hll_union_agg``), so a 7-day count is the union of seven stored daily
sketches instead of a new pass over the raw rows.  Sketch precision is chosen
so the relative standard error is about 1%, far inside a 5% bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import day_of, time_between_days, window_bounds, window_rows
from daybook.operators.feed import is_view

# Relative standard deviation of approx_count_distinct.
DISTINCT_RSD = 0.01
# log2 of the register count of the mergeable HLL sketches (about 0.8% error).
SKETCH_LG_K = 14
# Rank accuracy of percentile_approx: the rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_feed_dau(feed: DataFrame, as_of) -> DataFrame:
    return (
        window_rows(feed, as_of)
        .groupBy("date")
        .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("dau_estimate"))
    )


def approx_message_dau(msgs: DataFrame, as_of) -> DataFrame:
    return (
        window_rows(msgs, as_of)
        .where(F.col("user_id").isNotNull())
        .groupBy("date")
        .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("dau_estimate"))
    )


def approx_distinct_posts(feed: DataFrame, as_of) -> DataFrame:
    return (
        window_rows(feed, as_of)
        .groupBy("date")
        .agg(F.approx_count_distinct("post_id", DISTINCT_RSD).cast("double").alias("posts_estimate"))
    )


def daily_user_sketches(df: DataFrame, first: dt.date, last: dt.date, service: str) -> DataFrame:
    """One mergeable HLL sketch of non-null users per day: the stored daily summary."""
    return (
        df.where(time_between_days(first, last) & F.col("user_id").isNotNull())
        .groupBy(day_of("time").alias("date"))
        .agg(F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("sketch"))
        .withColumn("service", F.lit(service))
    )


def approx_weekly_active_users(feed: DataFrame, msgs: DataFrame, as_of, span: int = 7) -> DataFrame:
    """Rolling ``span``-day active users per service and for the app, from daily sketches.

    Each daily sketch is sent to the report days whose look-back contains it
    (at most ``span`` of them) and unioned there; the app count unions both
    services' sketches.  Report days without any sketch are exactly 0.
    """
    first_report, last_report = window_bounds(as_of)
    first_day = first_report - dt.timedelta(days=span - 1)
    daily = daily_user_sketches(feed, first_day, last_report, "feed").unionByName(
        daily_user_sketches(msgs, first_day, last_report, "messenger")
    )
    targets = daily.select(
        "service",
        "sketch",
        F.explode(F.sequence(F.col("date"), F.date_add("date", span - 1))).alias("report_day"),
    ).where(F.col("report_day").between(F.lit(first_report), F.lit(last_report)))
    per_service = targets.groupBy("report_day", "service").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    estimates = per_service.groupBy("report_day").agg(
        F.max(F.when(F.col("service") == "feed", F.hll_sketch_estimate("sketch"))).alias("feed"),
        F.max(F.when(F.col("service") == "messenger", F.hll_sketch_estimate("sketch"))).alias("message"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("app"),
    )
    spark = feed.sparkSession
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_report), F.lit(last_report))).alias("date")
    )
    return spine.join(estimates, spine["date"] == estimates["report_day"], "left").select(
        "date",
        F.coalesce(F.col("feed"), F.lit(0)).cast("double").alias("feed_wau"),
        F.coalesce(F.col("message"), F.lit(0)).cast("double").alias("message_wau"),
        F.coalesce(F.col("app"), F.lit(0)).cast("double").alias("app_wau"),
    )


def approx_views_per_user_quantiles(feed: DataFrame, as_of) -> DataFrame:
    """Daily users with views, and the 50th, 90th and 99th percentile of views per user."""
    per_user = (
        window_rows(feed, as_of)
        .where(F.col("user_id").isNotNull() & is_view())
        .groupBy("date", "user_id")
        .agg(F.count(F.lit(1)).alias("v"))
    )
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        per_user.groupBy("date")
        .agg(F.count(F.lit(1)).alias("users"), q.alias("q"))
        .select(
            "date",
            "users",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )
