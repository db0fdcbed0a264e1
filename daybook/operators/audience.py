"""Audience across the two services: overlap, whole-app DAU, engagement, rolling actives.

Presence of a user in a service on a day is encoded as a bit (feed 1,
messenger 2) and combined with ``bit_or`` in one grouping over the union of
both logs.  That grouping is the only shuffle, its partial aggregation removes
repeats before the exchange, and a user-day of any size becomes one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import (
    day_of,
    time_between_days,
    window_bounds,
    window_rows,
)
from daybook.functions.numeric import ratio
from daybook.operators.feed import ANDROID, IOS, is_like, is_view

FEED_BIT = 1
MESSENGER_BIT = 2
BOTH_BITS = FEED_BIT | MESSENGER_BIT


def presence(feed_rows: DataFrame, msg_rows: DataFrame) -> DataFrame:
    """One row per (date, user_id) with ``services``: 1 feed, 2 messenger, 3 both."""
    f = feed_rows.where(F.col("user_id").isNotNull()).select(
        "date", "user_id", F.lit(FEED_BIT).alias("bit")
    )
    m = msg_rows.where(F.col("user_id").isNotNull()).select(
        "date", "user_id", F.lit(MESSENGER_BIT).alias("bit")
    )
    return f.unionByName(m).groupBy("date", "user_id").agg(F.bit_or("bit").alias("services"))


def cross_service_daily(feed_rows: DataFrame, msg_rows: DataFrame) -> DataFrame:
    """Users per day with rows in both inputs (raw rows or user-day rows alike)."""
    return (
        presence(feed_rows, msg_rows)
        .where(F.col("services") == BOTH_BITS)
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )


def cross_service_users(feed: DataFrame, msgs: DataFrame, as_of) -> DataFrame:
    """Daily users with a feed row and a sent message on the same day."""
    return cross_service_daily(window_rows(feed, as_of), window_rows(msgs, as_of))


def app_audience_daily(feed: DataFrame, msgs: DataFrame, as_of) -> DataFrame:
    """Daily app DAU split into feed-only, messenger-only and both."""
    return (
        presence(window_rows(feed, as_of), window_rows(msgs, as_of))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("app_dau"),
            F.count_if(F.col("services") == FEED_BIT).alias("feed_only"),
            F.count_if(F.col("services") == MESSENGER_BIT).alias("message_only"),
            F.count_if(F.col("services") == BOTH_BITS).alias("both_services"),
        )
    )


def user_engagement_daily(feed: DataFrame, msgs: DataFrame, as_of) -> DataFrame:
    """Per (date, user): feed views and likes and messages sent, zero when absent."""
    f = (
        window_rows(feed, as_of)
        .where(F.col("user_id").isNotNull())
        .select(
            "date",
            "user_id",
            is_view().cast("long").alias("views"),
            is_like().cast("long").alias("likes"),
            F.lit(0).cast("long").alias("messages"),
        )
    )
    m = (
        window_rows(msgs, as_of)
        .where(F.col("user_id").isNotNull())
        .select(
            "date",
            "user_id",
            F.lit(0).cast("long").alias("views"),
            F.lit(0).cast("long").alias("likes"),
            F.lit(1).cast("long").alias("messages"),
        )
    )
    return (
        f.unionByName(m)
        .groupBy("date", "user_id")
        .agg(
            F.coalesce(F.sum("views"), F.lit(0)).alias("views"),
            F.coalesce(F.sum("likes"), F.lit(0)).alias("likes"),
            F.sum("messages").alias("messages"),
        )
    )


def _multi_platform(rows: DataFrame, service: str) -> DataFrame:
    user_os = (
        rows.where(F.col("user_id").isNotNull())
        .groupBy("date", "user_id", "os")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_user = user_os.groupBy("date", "user_id").agg(
        F.count("os").alias("n_os"),
        F.max(F.col("os") == IOS).alias("has_ios"),
        F.max(F.col("os") == ANDROID).alias("has_android"),
    )
    multi = F.col("n_os") >= 2
    return per_user.groupBy("date").agg(
        F.count_if(multi).alias("multi_os_users"),
        F.count_if(multi & F.col("has_ios") & F.col("has_android")).alias("ios_and_android"),
    ).select(F.lit(service).alias("service"), "date", "multi_os_users", "ios_and_android")


def multi_platform_users(feed: DataFrame, msgs: DataFrame, as_of) -> DataFrame:
    """Daily user-days with two or more distinct platform values, per service."""
    return _multi_platform(window_rows(feed, as_of), "feed").unionByName(
        _multi_platform(window_rows(msgs, as_of), "messenger")
    )


# A day mask holds at most this many days per 64-bit word, leaving the sign bit free.
_MASK_DAYS = 62


def rolling_presence(feed: DataFrame, msgs: DataFrame, as_of, span: int, report_days: int = 7):
    """Per user, bit masks of active days over every window that a report day needs.

    Report days run from ``as_of - report_days`` to ``as_of - 1``; each looks
    back ``span`` days.  Day ``i`` of that stretch sets bit ``i % 62`` of word
    ``i // 62``.  Returns the per-user masks, the first day of the stretch and
    the number of words.
    """
    first_report, last_report = window_bounds(as_of, report_days)
    first_day = first_report - dt.timedelta(days=span - 1)
    n_days = (last_report - first_day).days + 1
    words = (n_days + _MASK_DAYS - 1) // _MASK_DAYS

    def rows(df: DataFrame, service: int) -> DataFrame:
        idx = F.datediff(day_of("time"), F.lit(first_day))
        return df.where(
            time_between_days(first_day, last_report) & F.col("user_id").isNotNull()
        ).select("user_id", F.lit(service).alias("service"), idx.alias("idx"))

    both = rows(feed, FEED_BIT).unionByName(rows(msgs, MESSENGER_BIT))
    aggs = []
    for w in range(words):
        in_word = (F.col("idx") >= w * _MASK_DAYS) & (F.col("idx") < (w + 1) * _MASK_DAYS)
        bit = F.expr(f"shiftleft(CAST(1 AS BIGINT), CAST(idx - {w * _MASK_DAYS} AS INT))")
        for service, name in ((FEED_BIT, "feed"), (MESSENGER_BIT, "message")):
            aggs.append(
                F.coalesce(
                    F.bit_or(F.when(in_word & (F.col("service") == service), bit)), F.lit(0).cast("long")
                ).alias(f"{name}_{w}")
            )
    masks = both.groupBy("user_id").agg(*aggs)
    return masks, first_day, words


def _active_in(prefix: str, lo: int, hi: int, words: int):
    """True when any day index in ``lo .. hi`` is set in the ``prefix`` masks."""
    cond = None
    for w in range(words):
        a, b = max(lo, w * _MASK_DAYS), min(hi, (w + 1) * _MASK_DAYS - 1)
        if a > b:
            continue
        bits = 0
        for i in range(a, b + 1):
            bits |= 1 << (i - w * _MASK_DAYS)
        term = (F.col(f"{prefix}_{w}").bitwiseAND(F.lit(bits).cast("long"))) != 0
        cond = term if cond is None else (cond | term)
    return cond if cond is not None else F.lit(False)


def rolling_active_users(feed: DataFrame, msgs: DataFrame, as_of, span: int, report_days: int = 7):
    """Exact distinct active users over ``span`` days ending on each report day.

    One grouping per user builds the day masks (one shuffle, combined before the
    exchange), then one global aggregation counts, for each report day, users
    with any set bit in its look-back.  Returns one row per report day with
    ``feed``, ``message``, ``app`` counts and the feed's users on the day itself.
    """
    masks, first_day, words = rolling_presence(feed, msgs, as_of, span, report_days)
    first_report, _ = window_bounds(as_of, report_days)
    offset = (first_report - first_day).days
    aggs, entries = [], []
    for k in range(report_days):
        hi = offset + k
        lo = hi - span + 1
        feed_on = _active_in("feed", lo, hi, words)
        msg_on = _active_in("message", lo, hi, words)
        day_on = _active_in("feed", hi, hi, words)
        aggs += [
            F.count_if(feed_on).alias(f"f{k}"),
            F.count_if(msg_on).alias(f"m{k}"),
            F.count_if(feed_on | msg_on).alias(f"a{k}"),
            F.count_if(day_on).alias(f"d{k}"),
        ]
        entries.append(
            F.struct(
                F.lit(first_report + dt.timedelta(days=k)).alias("date"),
                F.col(f"f{k}").alias("feed"),
                F.col(f"m{k}").alias("message"),
                F.col(f"a{k}").alias("app"),
                F.col(f"d{k}").alias("feed_day"),
            )
        )
    return masks.agg(*aggs).select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def weekly_active_users(feed: DataFrame, msgs: DataFrame, as_of) -> DataFrame:
    """Rolling 7-day active users of the feed, the messenger and the app."""
    return rolling_active_users(feed, msgs, as_of, span=7).select(
        "date",
        F.col("feed").alias("feed_wau"),
        F.col("message").alias("message_wau"),
        F.col("app").alias("app_wau"),
    )


def monthly_active_users(feed: DataFrame, msgs: DataFrame, as_of) -> DataFrame:
    """Rolling 30-day active users and the feed's stickiness (DAU / MAU)."""
    return rolling_active_users(feed, msgs, as_of, span=30).select(
        "date",
        F.col("feed").alias("feed_mau"),
        F.col("message").alias("message_mau"),
        F.col("app").alias("app_mau"),
        ratio("feed_day", "feed").alias("feed_stickiness"),
    )


def weekly_audience_flow(feed: DataFrame, msgs: DataFrame) -> DataFrame:
    """Per week from Monday: active, new, retained, returned and lost users of the app.

    One grouping per user gathers the weeks with activity, at most one entry per
    calendar week however many events there are.  A user who is missing in the week
    after an active one counts as lost in that next week.
    """
    monday = F.date_sub(F.next_day(day_of("time"), "Mon"), 7)
    both = feed.select("user_id", monday.alias("week")).unionByName(msgs.select("user_id", monday.alias("week")))
    per_user = both.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.sort_array(F.collect_set("week")).alias("weeks"))
    active = per_user.select("weeks", F.posexplode("weeks").alias("n", "week")).select(
        "week", F.get("weeks", F.col("n") - 1).alias("before"), F.get("weeks", F.col("n") + 1).alias("after")
    )
    following = F.date_add("week", 7)
    entries = active.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("week").alias("week_start"),
                    F.when(F.col("before").isNull(), "new")
                    .when(F.col("before") == F.date_sub("week", 7), "retained")
                    .otherwise("returned")
                    .alias("kind"),
                ),
                F.struct(
                    following.alias("week_start"),
                    F.when(F.col("after") == following, "stays").otherwise("lost").alias("kind"),
                ),
            )
        ).alias("e")
    ).select("e.*")
    kinds = ("new", "retained", "returned", "lost")
    return (
        entries.groupBy("week_start")
        .agg(
            F.count_if(F.col("kind").isin(*kinds[:3])).alias("active_users"),
            *(F.count_if(F.col("kind") == k).alias(f"{k}_users") for k in kinds),
        )
        .where("active_users > 0")
    )
