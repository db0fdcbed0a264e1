"""The daily tables behind the two reports, for one run date or many.

Every metric of a report is a per-day number that does not depend on the run
date, so the tables for many run dates are built from one pass over the logs:
the per-day tables are computed once and each run date picks the seven days of
its window through a small calendar join (``as_of``, ``date``).  A single run
date instead reads only its window (and, for first touch, the history before
it), with the window pushed into the Parquet scans.

Windowed tables carry an ``as_of`` column; the public single-date functions
drop it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import (
    as_date,
    dated_rows,
    ntz,
    time_between_days,
    window_bounds,
    window_calendar,
    window_rows,
)
from daybook.functions.numeric import share_pct
from daybook.operators import acquisition, audience
from daybook.operators import feed as feed_ops
from daybook.operators import messages as msg_ops

FEED_REPORT_COLUMNS = [
    "date", "dau", "posts", "views", "likes", "ctr", "ios_users", "android_users",
    "new_users", "ads_traffic", "organic_traffic",
    "android_users_p", "ios_users_p", "organic_traffic_p", "ads_traffic_p",
]
MESSAGE_REPORT_COLUMNS = [
    "date", "dau", "messages", "ios_users", "android_users", "android_users_p", "ios_users_p",
]


def with_feed_shares(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("android_users_p", share_pct("android_users", "dau"))
        .withColumn("ios_users_p", share_pct("ios_users", "dau"))
        .withColumn("organic_traffic_p", share_pct("organic_traffic", "new_users"))
        .withColumn("ads_traffic_p", share_pct("ads_traffic", "new_users"))
    )


def with_message_shares(df: DataFrame) -> DataFrame:
    return df.withColumn("android_users_p", share_pct("android_users", "dau")).withColumn(
        "ios_users_p", share_pct("ios_users", "dau")
    )


class DailyParts:
    """The per-day tables of both reports, each log aggregated once per (day, user).

    ``feed_days`` has every day with feed rows: the KPIs, posts, platform split,
    new users and shares, plus ``in_report``, true on the days the feed report
    keeps (days with users and new users; its joins are inner).  The morning
    KPIs and the feed report are both views of it.  The messenger table comes
    from one aggregation of the (day, sender) rows, and the both-services count
    from the users of the two logs.
    """

    def __init__(self, feed_rows: DataFrame, new_users: DataFrame, msg_rows: DataFrame | None):
        summary = feed_ops.day_summary(feed_ops.user_day_base(feed_rows))
        joined = summary.join(feed_ops.day_posts(feed_rows), "date", "left").join(new_users, "date", "left")
        in_report = F.col("new_users").isNotNull() & (F.col("dau") > 0)
        self.feed_days = with_feed_shares(joined).select(
            *FEED_REPORT_COLUMNS, in_report.alias("in_report")
        )
        self.totals = self.feed_days.select("date", "dau", "views", "likes", "ctr")
        self.feed_report = self.feed_days.where("in_report").select(*FEED_REPORT_COLUMNS)
        if msg_rows is None:
            self.message_report = self.cross = None
            return
        self.message_report = with_message_shares(
            msg_ops.day_summary(msg_ops.sender_day_base(msg_rows))
        ).select(*MESSAGE_REPORT_COLUMNS)
        self.cross = audience.cross_service_daily(feed_rows, msg_rows)


def feed_report_days(rows: DataFrame, new_users: DataFrame) -> DataFrame:
    """Join activity, platform split and new users on date; add percentage shares.

    The joins are inner: a day without new users is dropped with all its metrics.
    """
    return DailyParts(rows, new_users, None).feed_report


def message_report_days(rows: DataFrame) -> DataFrame:
    return with_message_shares(msg_ops.day_summary(msg_ops.sender_day_base(rows))).select(
        *MESSAGE_REPORT_COLUMNS
    )


def feed_report(feed: DataFrame, as_of) -> DataFrame:
    """The full daily feed table of the app report for the 7 days before ``as_of``."""
    return feed_report_days(
        window_rows(feed, as_of), acquisition.new_users_by_source(feed, as_of)
    )


def message_report(msgs: DataFrame, as_of) -> DataFrame:
    """The full daily messenger table of the app report."""
    return message_report_days(window_rows(msgs, as_of))


class ReportTables:
    """The four windowed tables of the reports, keyed by (as_of, date).

    Build with :meth:`for_date` (one run date, window-only scans) or
    :meth:`for_runs` (any number of run dates from one pass over the logs).
    """

    def __init__(self, runs: DataFrame, feed_days: DataFrame, messages: DataFrame | None,
                 cross: DataFrame | None):
        self.runs = runs
        self.feed_days = feed_days
        self.kpis = feed_days.select("as_of", "date", "dau", "views", "likes", "ctr")
        self.feed = feed_days.where("in_report").select("as_of", *FEED_REPORT_COLUMNS)
        self.messages = messages
        self.cross = cross

    @classmethod
    def for_date(cls, feed: DataFrame, msgs: DataFrame | None, as_of,
                 first_touch: DataFrame | None = None) -> "ReportTables":
        """Tables for one run date, reading only its window of each log.

        New users need each (user, channel)'s first day over all history.  By
        default that is computed from the feed log before ``as_of``; a deployment
        that keeps the first-touch table current (the ``first_touch`` stream, or
        ``first_touch`` written daily) passes it as ``first_touch`` so the morning
        job reads that table instead of the whole history.  It must be built from
        the same log (not merged with an archive) to give the same answer.
        """
        day = as_date(as_of)
        tag = F.lit(day).alias("as_of")
        runs = feed.sparkSession.range(1).select(tag)
        new_users = (
            acquisition.new_users_by_source(feed, day)
            if first_touch is None
            else acquisition.new_users_from_pairs(first_touch, day)
        )
        parts = DailyParts(
            window_rows(feed, day),
            new_users,
            None if msgs is None else window_rows(msgs, day),
        )
        feed_days = parts.feed_days.select(tag, *parts.feed_days.columns)
        if msgs is None:
            return cls(runs, feed_days, None, None)
        messages = parts.message_report.select(tag, *MESSAGE_REPORT_COLUMNS)
        cross = parts.cross.select(tag, "date", "active_users")
        return cls(runs, feed_days, messages, cross)

    @classmethod
    def for_runs(cls, feed: DataFrame, msgs: DataFrame | None, runs: DataFrame, span=None) -> "ReportTables":
        """Tables for every distinct ``as_of`` of ``runs``, from one pass over the logs.

        ``span`` -- the earliest and latest run date, if known -- limits the
        scans to the days the windows cover (first touch still reads all days
        before the latest run date); without it the whole log is read.
        """
        runs = runs.select("as_of").distinct()
        calendar = window_calendar(runs)
        if span is not None:
            first, _ = window_bounds(span[0])
            _, last = window_bounds(span[1])
            covered = time_between_days(first, last)
            feed_window = feed.where(covered)
            msgs_window = None if msgs is None else msgs.where(covered)
            history = feed.where(F.col("time") < ntz(as_date(span[1])))
        else:
            feed_window, msgs_window, history = feed, msgs, feed
        new_users = (
            acquisition.first_touch(history)
            .groupBy(F.col("start_date").alias("date"))
            .agg(
                F.count_distinct("user_id").alias("new_users"),
                F.count_if(F.col("source") == acquisition.ADS).alias("ads_traffic"),
                F.count_if(F.col("source") == acquisition.ORGANIC).alias("organic_traffic"),
            )
        )
        parts = DailyParts(
            dated_rows(feed_window), new_users, None if msgs_window is None else dated_rows(msgs_window)
        )

        def windowed(daily: DataFrame, columns: list[str]) -> DataFrame:
            return daily.join(calendar, "date").select("as_of", *columns)

        feed_days = windowed(parts.feed_days, parts.feed_days.columns)
        if msgs is None:
            return cls(runs, feed_days, None, None)
        messages = windowed(parts.message_report, MESSAGE_REPORT_COLUMNS)
        cross = windowed(parts.cross, ["date", "active_users"])
        return cls(runs, feed_days, messages, cross)
