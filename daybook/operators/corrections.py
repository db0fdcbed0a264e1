"""Figures of past morning reports that late rows have changed since.

The report on a day runs the next morning and knows only what had arrived by then.
Both values of every metric come from one pass: each grouping counts all rows and,
beside them, the rows known in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import dated_rows
from daybook.functions.numeric import ratio
from daybook.operators.feed import is_like, is_view
from daybook.operators.messages import senders

REPORT_HOUR = 11  # the morning report runs at this hour of the next day


def _with_known(log: DataFrame) -> DataFrame:
    """Dated rows with ``known``: received by the time the report on their day ran."""
    report_time = f"CAST(date_add(date, 1) AS TIMESTAMP_NTZ) + INTERVAL '{REPORT_HOUR}' HOUR"
    return dated_rows(log).withColumn("known", F.expr(f"coalesce(received_at <= {report_time}, false)"))


def _changed(daily: DataFrame, service: str, metrics: list[str]) -> DataFrame:
    """One row per metric whose value differs; nothing was reported on a day without known rows."""
    entries = [
        F.struct(
            F.lit(m).alias("metric"),
            F.when(F.col("known_rows") > 0, F.col(f"known_{m}").cast("double")).alias("reported_value"),
            F.col(m).cast("double").alias("current_value"),
        )
        for m in metrics
    ]
    rows = daily.select(F.lit(service).alias("service"), "date", F.explode(F.array(*entries)).alias("e"))
    return rows.select("service", "date", "e.*").where(~F.col("reported_value").eqNullSafe(F.col("current_value")))


def feed_corrections(feed: DataFrame) -> DataFrame:
    rows = _with_known(feed)
    known = F.col("known")
    users = (
        rows.groupBy("date", "user_id")
        .agg(
            F.count_if(known).alias("known_rows"),
            F.count_if(is_view()).alias("views"),
            F.count_if(is_view() & known).alias("known_views"),
            F.count_if(is_like()).alias("likes"),
            F.count_if(is_like() & known).alias("known_likes"),
        )
        .groupBy("date")
        .agg(
            F.count("user_id").alias("dau"),
            F.count_if(F.col("user_id").isNotNull() & (F.col("known_rows") > 0)).alias("known_dau"),
            *(F.sum(c).alias(c) for c in ("known_rows", "views", "known_views", "likes", "known_likes")),
        )
    )
    posts = (
        rows.groupBy("date", "post_id")
        .agg(F.max("known").alias("known"))
        .groupBy("date")
        .agg(
            F.count("post_id").alias("posts"),
            F.count_if(F.col("post_id").isNotNull() & F.col("known")).alias("known_posts"),
        )
    )
    daily = (
        users.join(posts, "date")
        .withColumn("ctr", ratio("likes", "views"))
        .withColumn("known_ctr", ratio("known_likes", "known_views"))
    )
    return _changed(daily, "feed", ["dau", "posts", "views", "likes", "ctr"])


def message_corrections(msgs: DataFrame) -> DataFrame:
    daily = (
        senders(_with_known(msgs))
        .groupBy("date", "user_id")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if("known").alias("known_messages"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("dau"),
            F.count_if(F.col("known_messages") > 0).alias("known_dau"),
            F.sum("messages").alias("messages"),
            F.sum("known_messages").alias("known_messages"),
        )
        .withColumn("known_rows", F.col("known_messages"))
    )
    return _changed(daily, "messenger", ["dau", "messages"])


def report_corrections(feed: DataFrame, msgs: DataFrame) -> DataFrame:
    """(service, date, metric) whose reported and current values differ, with both values."""
    return feed_corrections(feed).unionByName(message_corrections(msgs))
