"""From viewing to liking to the first message: how far users get who have never written before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import day_of
from daybook.operators.feed import is_like, is_view

LIMIT_HOURS = 24
SPREAD = 16  # tasks that share one user's rows where these meet the first messages


def user_funnel(feed: DataFrame, msgs: DataFrame, limit_hours: int = LIMIT_HOURS) -> DataFrame:
    """Per day the users who viewed before their first message, liked within the limit, and then first wrote.

    Views after a user's first message don't count.  A like counts if it follows such a
    view by at most ``limit_hours``; a first message if a view and a like come before it,
    the view by at most ``limit_hours``.  Equal times count as in order.

    Each user's day is cut into slots no longer than the limit.  Any view and later like
    in one slot are then close enough, so a slot is told by its first and last times, and
    even an automated account leaves a few rows a day to put in order.
    """
    if limit_hours <= 0:
        raise ValueError("limit_hours must be positive")
    limit = F.expr(f"INTERVAL '{int(limit_hours)}' HOUR")
    first_messages = (
        msgs.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("time").alias("written"))
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    )
    events = feed.where(F.col("user_id").isNotNull() & (is_view() | is_like())).select(
        "user_id", "time", is_view().alias("view"), F.pmod(F.hash("time"), F.lit(SPREAD)).alias("share")
    )
    time, written = F.col("time"), F.col("written")
    view = F.col("view") & (written.isNull() | (time <= written))
    slots = (
        events.join(first_messages, ["user_id", "share"], "left")
        .groupBy("user_id", day_of("time").alias("date"), F.floor(F.hour("time") / limit_hours).alias("slot"))
        .agg(
            F.max("written").alias("written"),
            F.min(F.when(view, time)).alias("first_view"),
            F.max(F.when(view, time)).alias("last_view"),
            F.min(F.when(~F.col("view"), time)).alias("first_like"),
            F.max(F.when(~F.col("view"), time)).alias("last_like"),
            # Of the views close enough to the first message the earliest, and the last like before it.
            F.min(F.when(view & (time + limit >= written), time)).alias("near_view"),
            F.max(F.when(~F.col("view") & (time <= written), time)).alias("like_before"),
        )
    )
    by_time = Window.partitionBy("user_id").orderBy("date", "slot")
    later = by_time.rowsBetween(1, Window.unboundedFollowing)
    user = Window.partitionBy("user_id")
    liked = (F.col("last_like") >= F.col("first_view")) | (F.col("next_like") <= F.col("last_view") + limit)
    return (
        slots.withColumn("next_like", F.min("first_like").over(later))
        .withColumn("like_before", F.max("like_before").over(user))
        .where(F.col("first_view").isNotNull())
        .groupBy("date", "user_id")
        .agg(
            F.max(F.coalesce(liked, F.lit(False))).alias("liked"),
            F.max(F.coalesce(F.col("near_view") <= F.col("like_before"), F.lit(False))).alias("wrote"),
        )
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("viewers"),
            F.count_if("liked").alias("likers"),
            F.count_if("wrote").alias("new_senders"),
        )
    )
