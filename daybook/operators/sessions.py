"""Visits to the app: a user's feed and messenger events cut into sessions at long pauses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import day_of
from daybook.operators.audience import BOTH_BITS, FEED_BIT, MESSENGER_BIT
from daybook.session import spread

GAP_MINUTES = 30


def _second_of_day(ts: str) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def _micros_between(start: str, end: str) -> Column:
    """Microseconds from one wall-clock time to another, whatever the session's time zone."""
    return F.expr(
        f"datediff({end}, {start}) * 86400000000L"
        f" + (hour({end}) - hour({start})) * 3600000000L + (minute({end}) - minute({start})) * 60000000L"
        f" + CAST((extract(SECOND FROM {end}) - extract(SECOND FROM {start})) * 1000000 AS BIGINT)"
    )


def sessions(feed: DataFrame, msgs: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per session: user_id, start, end, events, services (bits as in ``presence``).

    An event more than ``gap_minutes`` after the user's previous one starts a new
    session.  Events in the same slot of ``gap_minutes`` can't be parted by such a
    pause, so each slot first becomes one row.  That leaves even an automated account
    with a few rows per day to put in order.
    """
    if gap_minutes <= 0:
        raise ValueError("gap_minutes must be positive")
    events = feed.select("user_id", "time", F.lit(FEED_BIT).alias("bit")).unionByName(
        msgs.select("user_id", "time", F.lit(MESSENGER_BIT).alias("bit"))
    )
    rows = events.count()
    slot = F.floor(_second_of_day("time") / (60 * gap_minutes))
    events = events.where(F.col("user_id").isNotNull()).select("*", day_of("time").alias("day"), slot.alias("slot"))
    slots = (
        spread(events, rows, "user_id", "day", "slot")
        .groupBy("user_id", "day", "slot")
        .agg(
            F.min("time").alias("start"),
            F.max("time").alias("end"),
            F.count(F.lit(1)).alias("events"),
            F.bit_or("bit").alias("services"),
        )
    )
    by_user = Window.partitionBy("user_id").orderBy("start")
    pause = F.expr(f"start > before + INTERVAL '{int(gap_minutes)}' MINUTE")
    return (
        spread(slots, rows, "user_id")
        .withColumn("before", F.lag("end").over(by_user))
        .withColumn("session", F.count_if(pause).over(by_user))
        .groupBy("user_id", "session")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("events").alias("events"),
            F.bit_or("services").alias("services"),
        )
        .drop("session")
    )


def app_sessions_daily(feed: DataFrame, msgs: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions per day of their first event: number, users, events, use of both services, mean length."""
    per_user = (
        sessions(feed, msgs, gap_minutes)
        .groupBy("user_id", day_of("start").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("events").alias("events"),
            F.count_if(F.col("services") == BOTH_BITS).alias("both_services"),
            F.sum(_micros_between("start", "end")).alias("micros"),
        )
    )
    return per_user.groupBy("date").agg(
        F.sum("sessions").alias("sessions"),
        F.count(F.lit(1)).alias("users"),
        F.sum("events").alias("events"),
        F.sum("both_services").alias("both_services"),
        (F.sum("micros") / F.lit(1e6) / F.sum("sessions")).alias("mean_seconds"),
    )
