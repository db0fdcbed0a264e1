"""Hourly feed views, each hour emitted once, as soon as the watermark closes it.

Event time is ``time``.  Rows with an implausible clock (the ingest rule: after
their arrival or more than 30 days before it) are left out first, so a device
clock set years ahead cannot push the watermark past every real hour.  The
watermark trails the latest event time by ``delay``; an hour is final once the
watermark passes its end, is then written once (append mode), and rows arriving
for a closed hour are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.operators import quality
from daybook.operators.feed import is_view
from daybook.plans import storage
from daybook.streaming.arrivals import read_arrivals, run_available

DEFAULT_DELAY = "30 minutes"


def wall_clock_as_utc(column: str) -> Column:
    """A zoned timestamp that reads the wall-clock ``column`` as UTC.

    Watermarks need a zoned timestamp; reading the wall clock as UTC (rather
    than casting in the session's time zone) keeps hour windows on wall-clock
    hours whatever the session zone is.
    """
    c = F.col(column)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c), F.lit("UTC")
    )


def wall_clock_hour(column: str) -> Column:
    """The start of the wall-clock hour of ``column``, still without a zone."""
    c = F.col(column)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def start_hourly_views(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       delay: str = DEFAULT_DELAY, available_now: bool = True):
    valid, _ = quality.split_feed(read_arrivals(spark, landing_dir, schemas.FEED_ACTIONS))
    hourly = (
        valid.withColumn("event_time", wall_clock_as_utc("time"))
        .withColumn("hour_start", wall_clock_hour("time"))
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour"), "hour_start")
        .agg(F.count_if(is_view()).alias("views"))
        .select(
            "hour_start",
            (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_end"),
            "views",
        )
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        hourly.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start(f"{out_dir}/hours")
    )


def hourly_views_available(spark, landing_dir, out_dir, checkpoint_dir, delay=DEFAULT_DELAY) -> None:
    run_available([start_hourly_views(spark, landing_dir, out_dir, checkpoint_dir, delay)])


def read_hourly_views(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "hour_start timestamp_ntz, hour_end timestamp_ntz, views bigint"
    if not storage.exists(spark, f"{out_dir}/hours/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/hours")
