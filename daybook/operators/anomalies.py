"""Hours of the last complete day with unusual activity for that hour of day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import as_date
from daybook.operators.feed import hourly_feed_activity
from daybook.operators.messages import hourly_message_activity

USUAL_DAYS = 7  # an odd number, so the median is one of the values
WIDTH = 3.0


def _median(values: Column) -> Column:
    return F.get(F.sort_array(values), F.lit(USUAL_DAYS // 2))


def hourly_anomalies(feed: DataFrame, msgs: DataFrame, as_of, width: float = WIDTH) -> DataFrame:
    """Metrics of ``as_of - 1`` further from their usual value than ``width`` times the usual spread.

    The usual value is the median of the same hour on the seven days before, the
    spread the median distance from it.  An hour without rows counts as 0.
    """
    if width < 0:
        raise ValueError("width must not be negative")

    def long_form(hourly: DataFrame, service: str, metrics: list[str]) -> DataFrame:
        entries = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics))
        return hourly.select(F.lit(service).alias("service"), "date", "hour", F.explode(entries).alias("e")).select(
            "service", "e.metric", "hour", "date", "e.value"
        )

    days = USUAL_DAYS + 1
    values = long_form(hourly_feed_activity(feed, as_of, days), "feed", ["users", "views", "likes"]).unionByName(
        long_form(hourly_message_activity(msgs, as_of, days), "messenger", ["senders", "messages"])
    )

    def value_on(back: int) -> Column:
        day = F.lit(as_date(as_of) - dt.timedelta(days=back))
        return F.coalesce(F.sum(F.when(F.col("date") == day, F.col("value"))), F.lit(0).cast("long"))

    return (
        values.groupBy("service", "metric", "hour")
        .agg(value_on(1).alias("value"), F.array(*(value_on(k) for k in range(2, days + 1))).alias("before"))
        .withColumn("usual", _median(F.col("before")))
        .withColumn("spread", _median(F.transform("before", lambda v: F.abs(v - F.col("usual")))))
        .where(F.abs(F.col("value") - F.col("usual")) > F.lit(float(width)) * F.col("spread"))
        .select("service", "metric", "hour", "value", "usual", "spread")
    )
