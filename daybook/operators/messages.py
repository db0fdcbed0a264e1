"""Daily metrics of the messenger.

Messenger metrics ignore rows without a sender (``user_id`` NULL) entirely.
As in the feed, rows are first grouped per (day, sender), which collapses a hot
sender before the shuffle, and daily numbers are counts and sums over those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import REPORT_DAYS, as_date, dated_rows, ntz, window_bounds, window_rows
from daybook.functions.numeric import ratio
from daybook.operators.feed import ANDROID, IOS


def senders(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("user_id").isNotNull())


def sender_day_base(rows: DataFrame) -> DataFrame:
    """One row per (date, sender): greatest platform value and messages sent."""
    return senders(rows).groupBy("date", "user_id").agg(
        F.max("os").alias("os"), F.count(F.lit(1)).alias("messages")
    )


def day_totals(base: DataFrame) -> DataFrame:
    return base.groupBy("date").agg(
        F.count(F.lit(1)).alias("dau"), F.sum("messages").alias("messages")
    )


def day_platforms(base: DataFrame) -> DataFrame:
    return base.groupBy("date").agg(
        F.count_if(F.col("os") == IOS).alias("ios_users"),
        F.count_if(F.col("os") == ANDROID).alias("android_users"),
    )


def day_summary(base: DataFrame) -> DataFrame:
    """dau, messages and the platform split per day, in one aggregation."""
    return base.groupBy("date").agg(
        F.count(F.lit(1)).alias("dau"),
        F.sum("messages").alias("messages"),
        F.count_if(F.col("os") == IOS).alias("ios_users"),
        F.count_if(F.col("os") == ANDROID).alias("android_users"),
    )


def message_activity(msgs: DataFrame, as_of) -> DataFrame:
    """Daily senders (dau) and messages for the 7 days before ``as_of``."""
    return day_totals(sender_day_base(window_rows(msgs, as_of)))


def message_platform_split(msgs: DataFrame, as_of) -> DataFrame:
    """Daily iOS and Android senders, each sender-day under one platform."""
    return day_platforms(sender_day_base(window_rows(msgs, as_of)))


def message_daily_history(msgs: DataFrame) -> DataFrame:
    """Daily senders and messages over the whole log."""
    return day_totals(sender_day_base(dated_rows(msgs)))


def message_user_days(msgs: DataFrame) -> DataFrame:
    """One row per (date, sender) with platform, messages and distinct receivers."""
    return (
        senders(dated_rows(msgs))
        .groupBy("date", "user_id")
        .agg(
            F.max("os").alias("os"),
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("receiver_id").alias("receivers"),
        )
    )


def hourly_message_activity(msgs: DataFrame, as_of, days: int = REPORT_DAYS) -> DataFrame:
    """Senders and messages per (date, hour of day) in the window."""
    per_sender = (
        senders(window_rows(msgs, as_of, days))
        .withColumn("hour", F.hour("time"))
        .groupBy("date", "hour", "user_id")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    return per_sender.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("senders"), F.sum("messages").alias("messages")
    )


def messages_per_sender_daily(msgs: DataFrame, as_of) -> DataFrame:
    """Senders, messages, average and maximum messages per sender, and the top sender."""
    base = sender_day_base(window_rows(msgs, as_of))
    top = F.min_by("user_id", F.struct(-F.col("messages"), F.col("user_id")))
    return base.groupBy("date").agg(
        F.count(F.lit(1)).alias("senders"),
        F.sum("messages").alias("messages"),
        F.max("messages").alias("max_per_sender"),
        top.alias("top_sender"),
    ).select(
        "date",
        "senders",
        "messages",
        ratio("messages", "senders").alias("avg_per_sender"),
        "max_per_sender",
        "top_sender",
    )


def message_pairs_daily(msgs: DataFrame, as_of) -> DataFrame:
    """Daily reach of the messenger: senders, distinct receivers and sender-receiver pairs.

    Rows without a sender are ignored; a missing receiver counts in messages but
    in neither receivers nor pairs.  Pairs are directed (a to b differs from b
    to a).  Built from distinct (day, sender, receiver) rows, combined before
    the shuffle, so a sender with many messages to one receiver is one row.
    """
    pairs = (
        senders(window_rows(msgs, as_of))
        .groupBy("date", "user_id", "receiver_id")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    return pairs.groupBy("date").agg(
        F.count_distinct("user_id").alias("senders"),
        F.count_distinct("receiver_id").alias("receivers"),
        F.count("receiver_id").alias("pairs"),
        F.sum("messages").alias("messages"),
    )


def new_messenger_users(msgs: DataFrame, feed: DataFrame, as_of) -> DataFrame:
    """Users sending their first message ever on each window day.

    ``also_in_feed`` counts those with any feed row on or before that day.
    Rows after the window cannot change either answer, so both logs are read
    only up to the window's end; the first days still span all earlier history.
    """
    first, last = window_bounds(as_of)
    upto = F.col("time") < ntz(as_date(as_of))
    first_message = (
        senders(msgs.where(upto))
        .groupBy("user_id")
        .agg(F.to_date(F.min("time")).alias("date"))
        .where(F.col("date").between(F.lit(first), F.lit(last)))
    )
    first_feed = (
        feed.where(upto & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.to_date(F.min("time")).alias("feed_date"))
    )
    joined = first_message.join(first_feed, "user_id", "left")
    return joined.groupBy("date").agg(
        F.count(F.lit(1)).alias("new_senders"),
        F.count_if(F.col("feed_date") <= F.col("date")).alias("also_in_feed"),
    )
