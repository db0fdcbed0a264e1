"""First touch per (user, channel), new users by channel and cohort retention.

First touch is the earliest feed day of each (user_id, source) pair over the
whole history, the only metric whose cost grows with retention.  It is kept as
a stored table (``first_touch_merge``) that a run merges with new rows by
``min``, which is idempotent, so reruns and retries never move a date forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import as_date, dated_rows, ntz, window_bounds

ADS = "ads"
ORGANIC = "organic"


def first_touch(feed: DataFrame) -> DataFrame:
    """user_id, source, start_date: the first feed day of each pair, all history."""
    return (
        feed.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "source")
        .agg(F.to_date(F.min("time")).alias("start_date"))
    )


def earliest_touch(pairs: DataFrame) -> DataFrame:
    """One row per (user, channel) with its earliest date."""
    return pairs.groupBy("user_id", "source").agg(F.min("start_date").alias("start_date"))


def merge_first_touch(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored pairs merged with the feed's pairs; a date only ever moves earlier."""
    return earliest_touch(stored.select("user_id", "source", "start_date").unionByName(first_touch(feed)))


def new_users_from_pairs(pairs: DataFrame, as_of) -> DataFrame:
    """New users per start date in the window, in total and per channel.

    Pairs are unique per (user, source), so a channel's distinct users are a
    plain count of its pairs; the total counts a user new under two channels once.
    """
    first, last = window_bounds(as_of)
    return (
        pairs.where(F.col("start_date").between(F.lit(first), F.lit(last)))
        .groupBy(F.col("start_date").alias("date"))
        .agg(
            F.count_distinct("user_id").alias("new_users"),
            F.count_if(F.col("source") == ADS).alias("ads_traffic"),
            F.count_if(F.col("source") == ORGANIC).alias("organic_traffic"),
        )
    )


def before_run(feed: DataFrame, as_of) -> DataFrame:
    """Rows before the run date: later rows can't give a pair a start date in its window."""
    return feed.where(F.col("time") < ntz(as_date(as_of)))


def new_users_by_source(feed: DataFrame, as_of) -> DataFrame:
    """Daily users first seen in the window (first touch over all history)."""
    return new_users_from_pairs(first_touch(before_run(feed, as_of)), as_of)


def first_touch_merge(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """The archived first dates merged with the feed log."""
    return merge_first_touch(archive, feed)


def new_users_by_source_merged(archive: DataFrame, feed: DataFrame, as_of) -> DataFrame:
    """New users per channel when first dates come from the archive plus the log."""
    return new_users_from_pairs(merge_first_touch(archive, before_run(feed, as_of)), as_of)


def new_user_retention(feed: DataFrame) -> DataFrame:
    """Day-1 and day-7 retention of each (cohort date, channel).

    A user's cohort is its first feed day; its channel is ``ads`` if any row
    that day has source exactly ``ads``, else ``organic`` likewise, else ``other``.
    User-days are built first (partial aggregation per task), then one window
    per user finds the cohort; the grouping that follows reuses its partitioning.
    """
    user_days = (
        dated_rows(feed)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "date")
        .agg(
            F.max(
                F.when(F.col("source") == ADS, 2).when(F.col("source") == ORGANIC, 1).otherwise(0)
            ).alias("channel_rank")
        )
    )
    cohort = F.min("date").over(Window.partitionBy("user_id"))
    per_user = (
        user_days.withColumn("cohort_date", cohort)
        .where(F.datediff("date", "cohort_date").isin(0, 1, 7))
        .groupBy("user_id")
        .agg(
            F.min("cohort_date").alias("cohort_date"),
            F.max(F.when(F.col("date") == F.col("cohort_date"), F.col("channel_rank"))).alias("rank"),
            F.max(F.datediff("date", "cohort_date") == 1).alias("d1"),
            F.max(F.datediff("date", "cohort_date") == 7).alias("d7"),
        )
    )
    channel = F.when(F.col("rank") == 2, ADS).when(F.col("rank") == 1, ORGANIC).otherwise("other")
    return per_user.groupBy("cohort_date", channel.alias("channel")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if("d1").alias("retained_d1"),
        F.count_if("d7").alias("retained_d7"),
    )
