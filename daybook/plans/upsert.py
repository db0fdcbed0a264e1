"""A stored table of daily feed metrics kept correct as late rows arrive.

Each run is given a ``cutoff``: rows received at or before it are known.  The
run finds the days that received rows between the previous cutoff and this one,
reads and recomputes only those days from their known rows, replaces their
partitions and records the cutoff as a new entry of an append-only log.  Other days
are not touched.  If a run dies before recording its cutoff, the next run recomputes
a superset of the days, so the table stays right.

A cutoff may also lie before the previous one.  Each stored day carries the time its
first row was received, and days not yet known at the latest cutoff are left out.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.dates import dated_rows, day_of, time_between_days
from daybook.operators.feed import activity_of
from daybook.plans import storage
from daybook.plans.publish import write_partitions

STATE = T.StructType([T.StructField("cutoff", T.TimestampNTZType())])
DAILY = T.StructType(
    [
        T.StructField("dau", T.LongType()),
        T.StructField("posts", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("ctr", T.DoubleType()),
        T.StructField("first_received", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
    ]
)


def _ts(value) -> F.Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def previous_cutoff(spark: SparkSession, state_dir: str):
    """The cutoff of the latest recorded run, or None before the first run."""
    runs = storage.versions(spark, state_dir, key="run")
    if not runs:
        return None
    row = spark.read.schema(STATE).parquet(f"{state_dir}/run={runs[-1]}").first()
    return row["cutoff"] if row else None


def record_cutoff(spark: SparkSession, state_dir: str, cutoff) -> None:
    n = storage.versions(spark, state_dir, key="run", only_committed=False)
    target = f"{state_dir}/run={(n[-1] + 1) if n else 1}"
    spark.range(1).select(_ts(cutoff).alias("cutoff")).write.mode("errorifexists").parquet(target)


def changed_days(feed: DataFrame, previous, cutoff) -> DataFrame:
    """Days with rows received after ``previous`` and at or before ``cutoff``."""
    arrived = F.col("received_at") <= _ts(cutoff)
    if previous is not None:
        lo, hi = sorted([str(previous), str(cutoff)])
        arrived = (F.col("received_at") > _ts(lo)) & (F.col("received_at") <= _ts(hi))
    return feed.where(arrived).select(day_of("time").alias("date")).distinct()


def on_days(days: list[dt.date]) -> Column:
    """Rows of the given days, as ranges of ``time`` that the Parquet scan can skip by."""
    spans: list[list[dt.date]] = []
    for day in sorted(days):
        if spans and day - spans[-1][1] == dt.timedelta(days=1):
            spans[-1][1] = day
        else:
            spans.append([day, day])
    return reduce(Column.__or__, (time_between_days(*span) for span in spans), F.lit(False))


def upsert_daily_metrics(spark: SparkSession, feed: DataFrame, table_dir: str, cutoff) -> DataFrame:
    """Bring the stored daily metrics to ``cutoff``; return the stored table."""
    state_dir = f"{table_dir}/_cutoff"
    data_dir = f"{table_dir}/days"
    previous = previous_cutoff(spark, state_dir)
    # One row per calendar day, so the list is bounded by the days in the log.
    days = [r["date"] for r in changed_days(feed, previous, cutoff).collect()]
    known = dated_rows(feed.where(on_days(days)).where(F.col("received_at") <= _ts(cutoff)))
    first = known.groupBy("date").agg(F.min("received_at").alias("first_received"))
    recomputed = activity_of(known).join(first, "date")
    write_partitions(recomputed.select(*DAILY.fieldNames()), data_dir, ["date"])
    record_cutoff(spark, state_dir, cutoff)
    return read_daily_metrics(spark, table_dir)


def read_daily_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored days that are known at the latest recorded cutoff."""
    cutoff = previous_cutoff(spark, f"{table_dir}/_cutoff")
    stored = spark.read.schema(DAILY).parquet(f"{table_dir}/days")
    return stored.where(F.col("first_received") <= _ts(cutoff)).select("date", "dau", "posts", "views", "likes", "ctr")
