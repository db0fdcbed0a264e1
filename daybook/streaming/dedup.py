"""Pass on each feed event once, however late its repeated deliveries arrive.

Two rows are one event when equal in every column but ``received_at`` (NULLs
equal).  Each micro-batch keeps the earliest delivery of each of its events,
drops those already passed on (a null-safe anti join against the emitted
events of earlier batches) and stores the rest under its day and batch id.
Copies of an event share its ``time`` and so its day, so the anti join reads
only the emitted events of the days the batch touches.  The emitted events
are the only state, and a replayed batch rewrites its own set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.dates import day_of
from daybook.operators.quality import FEED_EVENT_COLUMNS
from daybook.plans import storage
from daybook.streaming.arrivals import read_arrivals, run_available, touched_days, write_batch

OUTPUT_COLUMNS = [*FEED_EVENT_COLUMNS, "received_at"]


def dedup_batch(out_dir: str):
    events_dir = f"{out_dir}/events"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = (
            batch.groupBy(*FEED_EVENT_COLUMNS)
            .agg(F.min("received_at").alias("received_at"))
            .withColumn("date", day_of("time"))
        )
        days = touched_days(fresh)
        if storage.exists(spark, events_dir) and days:
            seen = (
                spark.read.parquet(events_dir)
                .where(F.col("date").isin(days) & (F.col("batch") < F.lit(batch_id)))
                .select(*[F.col(c).alias(f"_seen_{c}") for c in FEED_EVENT_COLUMNS])
            )
            same = reduce(
                lambda a, b: a & b,
                [fresh[c].eqNullSafe(seen[f"_seen_{c}"]) for c in FEED_EVENT_COLUMNS],
            )
            fresh = fresh.join(seen, same, "left_anti")
        write_batch(fresh.select(*OUTPUT_COLUMNS, "date"), events_dir, batch_id, ["date"])

    return process


def start_dedup(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                available_now: bool = True):
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        read_arrivals(spark, landing_dir, schemas.FEED_ACTIONS)
        .writeStream.foreachBatch(dedup_batch(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def dedup_available(spark, landing_dir, out_dir, checkpoint_dir) -> None:
    run_available([start_dedup(spark, landing_dir, out_dir, checkpoint_dir)])


def read_events(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schemas.FEED_ACTIONS.fields
    )
    events_dir = f"{out_dir}/events"
    if not storage.exists(spark, events_dir):
        return spark.createDataFrame([], schema).select(*OUTPUT_COLUMNS)
    return spark.read.schema(schema + ", date date, batch bigint").parquet(events_dir).select(*OUTPUT_COLUMNS)
