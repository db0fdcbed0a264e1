"""Exact active users of any range of days, from stored sets of users.

The users of a day are stored as bits: ids that differ only in their last six bits share
one row per day, with one 64-bit word for each service.  Sets of several days are united
by ``bit_or``, which counts nobody twice, and a user costs no more than one row per day
however scattered the ids are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import day_of

SERVICES = ("feed", "messenger")
WORD_BITS = 6


def daily_user_sets(feed: DataFrame, msgs: DataFrame) -> DataFrame:
    """date, word, feed, messenger: the users of each day with a feed row or a sent message."""
    user = F.expr(f"shiftleft(1L, CAST(user_id & {(1 << WORD_BITS) - 1} AS INT))")
    none = F.lit(0).cast("long")
    rows = feed.select("time", "user_id", user.alias("feed"), none.alias("messenger")).unionByName(
        msgs.select("time", "user_id", none.alias("feed"), user.alias("messenger"))
    )
    return _united(
        rows.where(F.col("user_id").isNotNull()).select(
            day_of("time").alias("date"), F.shiftright("user_id", WORD_BITS).alias("word"), *SERVICES
        ),
        "date",
    )


def _united(sets: DataFrame, *keys: str) -> DataFrame:
    return sets.groupBy(*keys, "word").agg(*(F.bit_or(s).alias(s) for s in SERVICES))


def merged_user_sets(sets: DataFrame) -> DataFrame:
    """One row per date and word from several parts of stored sets."""
    return _united(sets, "date")


def active_users(sets: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct users per service and of the app for each distinct (first_day, last_day), both inclusive.

    Days that belong to the same ranges are united first, so ranges that overlap don't
    multiply the stored rows.  A range without users gives zeros.
    """
    ranges = ranges.select("first_day", "last_day").distinct()
    # One row per calendar day that is stored meets the ranges.
    covered = (
        sets.select("date")
        .distinct()
        .join(ranges, F.col("date").between(F.col("first_day"), F.col("last_day")))
        .groupBy("date")
        .agg(F.sort_array(F.collect_list(F.struct("first_day", "last_day"))).alias("ranges"))
    )
    spans = covered.groupBy("ranges").agg(F.min("date").alias("span"), F.collect_list("date").alias("dates"))
    of_day = spans.select("span", F.explode("dates").alias("date"))
    by_span = _united(sets.join(of_day, "date"), "span")
    in_range = by_span.join(spans.select("span", F.explode("ranges").alias("r")), "span").select("r.*", "word", *SERVICES)
    counts = (
        _united(in_range, "first_day", "last_day")
        .groupBy("first_day", "last_day")
        .agg(
            F.sum(F.bit_count("feed")).alias("feed_users"),
            F.sum(F.bit_count("messenger")).alias("message_users"),
            F.sum(F.bit_count(F.col("feed").bitwiseOR(F.col("messenger")))).alias("app_users"),
        )
    )
    return ranges.join(counts, ["first_day", "last_day"], "left").na.fill(0)
