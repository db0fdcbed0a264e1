"""Users active in both services on the same day, kept current as both logs arrive.

The two log streams are unioned into one, tagged by service.  Each micro-batch
stores its distinct (day, user, service) keys under its batch id; the days it
touched are then recounted from the stored keys of those days, so a late row on
either side still makes its match, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.dates import day_of
from daybook.operators.audience import BOTH_BITS, FEED_BIT, MESSENGER_BIT
from daybook.plans import storage
from daybook.plans.publish import write_partitions
from daybook.streaming.arrivals import (
    compact_state,
    read_arrivals,
    run_available,
    state_rows,
    touched_days,
    write_batch,
)


def cross_service_batch(out_dir: str):
    keys_dir, days_dir = f"{out_dir}/_state/keys", f"{out_dir}/days"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keys = (
            batch.where(F.col("user_id").isNotNull())
            .select(day_of("time").alias("date"), "user_id", "bit")
            .distinct()
        )
        write_batch(keys, keys_dir, batch_id, ["date"])
        days = touched_days(keys)
        if not days:
            return
        state = state_rows(spark, keys_dir, days, batch_id)
        daily = (
            state.groupBy("date", "user_id")
            .agg(F.bit_or("bit").alias("services"))
            .where(F.col("services") == BOTH_BITS)
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("active_users"))
        )
        write_partitions(daily.select("active_users", "date"), days_dir, ["date"])

    return process


def start_cross_service(spark: SparkSession, feed_landing: str, msg_landing: str, out_dir: str,
                        checkpoint_dir: str, available_now: bool = True):
    feed = read_arrivals(spark, feed_landing, schemas.FEED_ACTIONS).select(
        "user_id", "time", F.lit(FEED_BIT).alias("bit")
    )
    msgs = read_arrivals(spark, msg_landing, schemas.MESSAGE_ACTIONS).select(
        "user_id", "time", F.lit(MESSENGER_BIT).alias("bit")
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        feed.unionByName(msgs)
        .writeStream.foreachBatch(cross_service_batch(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def cross_service_available(spark, feed_landing, msg_landing, out_dir, checkpoint_dir) -> None:
    run_available([start_cross_service(spark, feed_landing, msg_landing, out_dir, checkpoint_dir)])


def compact(spark: SparkSession, out_dir: str) -> None:
    """Fold the per-batch (day, user, service) keys into a snapshot."""
    compact_state(spark, f"{out_dir}/_state/keys", ["user_id", "bit"], [])


def read_cross_service(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "active_users bigint, date date"
    days_dir = f"{out_dir}/days"
    if not storage.exists(spark, days_dir):
        return spark.createDataFrame([], schema).select("date", "active_users")
    return spark.read.schema(schema).parquet(days_dir).select("date", "active_users")
