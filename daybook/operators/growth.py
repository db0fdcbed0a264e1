"""Latest value and growth of daily metrics.

"Previous" is the next latest row present, not the calendar day before: a
report whose days have a gap compares across it, and exposes both dates.
Values are rounded to 4 decimals and growth to 2 (half to even); growth is
computed from the unrounded values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import as_date, dated_rows, time_between_days
from daybook.functions.numeric import growth_pct, growth_pct_sql, round_half_even_sql
from daybook.operators import feed as feed_ops
from daybook.operators import messages as msg_ops

FEED_KPI_METRICS = ["dau", "views", "likes", "ctr"]
FEED_REPORT_METRICS = ["dau", "posts", "views", "likes", "ctr", "new_users"]
MESSAGE_REPORT_METRICS = ["dau", "messages"]


def newest_first(daily: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """One row per ``keys`` with ``days``: the daily rows, newest first.

    A report window has at most seven days, so each array is small and its
    size does not grow with the data.
    """
    return daily.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("date", *columns)), asc=False).alias("days")
    )


def latest(days: str = "days"):
    return F.try_element_at(F.col(days), F.lit(1))


def previous(days: str = "days"):
    return F.try_element_at(F.col(days), F.lit(2))


def growth_entries(metrics: list[str], days: str = "days"):
    """An array of (metric, date, prev_date, value, growth_pct) for the latest day."""
    cur, prev = f"try_element_at({days}, 1)", f"try_element_at({days}, 2)"
    entries = [
        f"named_struct('metric', '{m}', 'date', {cur}.date, 'prev_date', {prev}.date, "
        f"'value', {round_half_even_sql(f'CAST({cur}.{m} AS DOUBLE)', 4)}, "
        f"'growth_pct', {growth_pct_sql(f'CAST({cur}.{m} AS DOUBLE)', f'CAST({prev}.{m} AS DOUBLE)')})"
        for m in metrics
    ]
    return F.expr(f"array({', '.join(entries)})")


def day_over_day(daily: DataFrame, metrics: list[str], keys: list[str]) -> DataFrame:
    """One row per (keys, metric): date, prev_date, value and growth_pct."""
    return (
        newest_first(daily, metrics, keys)
        .select(*keys, F.explode(growth_entries(metrics)).alias("g"))
        .select(*keys, "g.*")
    )


def week_over_week_growth(feed: DataFrame, msgs: DataFrame, as_of) -> DataFrame:
    """Every daily metric on ``as_of - 1`` against the same weekday a week earlier.

    Only the two days are read.  Always seven rows; a missing day gives NULL.
    """
    day = as_date(as_of) - dt.timedelta(days=1)
    prev = day - dt.timedelta(days=7)
    two_days = time_between_days(day, day) | time_between_days(prev, prev)

    feed_daily = feed_ops.activity_of(dated_rows(feed.where(two_days)))
    msg_daily = msg_ops.day_totals(msg_ops.sender_day_base(dated_rows(msgs.where(two_days))))

    def long_form(daily: DataFrame, service: str, metrics: list[str]) -> DataFrame:
        entries = F.array(
            *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics]
        )
        return daily.select(
            F.lit(service).alias("service"), "date", F.explode(entries).alias("e")
        ).select("service", "e.metric", "date", "e.v")

    values = long_form(feed_daily, "feed", ["dau", "posts", "views", "likes", "ctr"]).unionByName(
        long_form(msg_daily, "messenger", ["dau", "messages"])
    )
    pivoted = values.groupBy("service", "metric").agg(
        F.max(F.when(F.col("date") == F.lit(day), F.col("v"))).alias("value"),
        F.max(F.when(F.col("date") == F.lit(prev), F.col("v"))).alias("prev_value"),
    )
    spark = feed.sparkSession
    names = [("feed", m) for m in ["dau", "posts", "views", "likes", "ctr"]]
    names += [("messenger", m) for m in ["dau", "messages"]]
    spine = spark.range(1).select(
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("service"), F.lit(m).alias("metric")) for s, m in names])
        ).alias("k")
    ).select("k.*")
    return spine.join(pivoted, ["service", "metric"], "left").select(
        "service",
        "metric",
        F.lit(day).alias("date"),
        F.lit(prev).alias("prev_date"),
        "value",
        "prev_value",
        growth_pct("value", "prev_value").alias("growth_pct"),
    )
