"""How long users stay with the feed, by the channel they came through.

A Kaplan-Meier estimate: users who were still active shortly before the log ends count as
at risk up to their last day, but not as lost.  Leaving them out, or counting them
as lost, would make young channels look worse than they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import day_of
from daybook.operators.acquisition import ADS, ORGANIC

QUIET_DAYS = 7
CLOCK_DAYS = 30  # a row received longer after its event time comes from a broken clock


def sound_clock():
    """Rows whose event time is plausible beside the time they were received."""
    return (F.col("time") <= F.col("received_at")) & (
        F.col("time") >= F.col("received_at") - F.expr(f"INTERVAL '{CLOCK_DAYS}' DAY")
    )


def channel_lifetime(feed: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Per channel and number of days at which users were lost: at_risk, lost and the share still active.

    A user's channel is that of the first day: ``ads`` before ``organic`` before ``other``.
    Users are lost when their last day lies more than ``quiet_days`` before the last day of
    the log.  Rows with broken clocks are left out, as they would stretch lifetimes by decades.
    """
    if quiet_days <= 0:
        raise ValueError("quiet_days must be positive")
    rank = F.when(F.col("source") == ADS, 0).when(F.col("source") == ORGANIC, 1).otherwise(2)
    user_days = (
        feed.where(F.col("user_id").isNotNull() & sound_clock())
        .groupBy("user_id", day_of("time").alias("date"))
        .agg(F.min(rank).alias("rank"))
    )
    users = user_days.groupBy("user_id").agg(F.min(F.struct("date", "rank")).alias("first"), F.max("date").alias("last"))
    end = users.agg(F.max("last").alias("end"))
    days = F.datediff("last", "first.date")
    channel = F.element_at(F.array(F.lit(ADS), F.lit(ORGANIC), F.lit("other")), F.col("first.rank") + 1)
    by_days = (
        users.crossJoin(F.broadcast(end))  # one row
        .groupBy(channel.alias("channel"), days.alias("lifetime_days"))
        .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.datediff("end", "last") > quiet_days).alias("lost"))
    )
    # At most one row per channel and day of the log from here on.
    longest_first = Window.partitionBy("channel").orderBy(F.desc("lifetime_days"))
    shortest_first = Window.partitionBy("channel").orderBy("lifetime_days")
    return (
        by_days.withColumn("at_risk", F.sum("users").over(longest_first))
        .where("lost > 0")
        .withColumn("survival", F.product(1 - F.col("lost") / F.col("at_risk")).over(shortest_first))
        .select("channel", "lifetime_days", "at_risk", "lost", "survival")
    )
