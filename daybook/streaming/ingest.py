"""Continuous load of a log: the batch load's checks and quarantine, per arriving file.

Valid rows go to a date-partitioned table and rejected rows, with their
reason, to a quarantine table, each through Spark's file sink, whose commit log
in the checkpoint makes every row land exactly once across stops and restarts.
No row is dropped for arriving late: the checks look at the row alone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from daybook import schemas
from daybook.operators import quality
from daybook.streaming.arrivals import read_arrivals, run_available

# A task sorts what it has read by date before writing it, which takes about twenty times the
# space of the files.  A long backlog is therefore loaded in several micro-batches.
TASK_BYTES = 32 * 2**20


def start_ingest(
    spark: SparkSession,
    kind: str,
    landing_dir: str,
    valid_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
):
    schema = schemas.FEED_ACTIONS if kind == "feed" else schemas.MESSAGE_ACTIONS
    split = quality.split_feed if kind == "feed" else quality.split_messages
    at_once = TASK_BYTES * spark.sparkContext.defaultParallelism
    valid, rejected = split(read_arrivals(spark, landing_dir, schema, bytes_per_batch=at_once))
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    q_valid = (
        valid.writeStream.format("parquet")
        .partitionBy("date")
        .option("checkpointLocation", f"{checkpoint_dir}/valid")
        .trigger(**trigger)
        .start(valid_dir)
    )
    q_rejected = (
        rejected.writeStream.format("parquet")
        .partitionBy("date")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(**trigger)
        .start(quarantine_dir)
    )
    return [q_valid, q_rejected]


def ingest_available(spark: SparkSession, kind: str, landing_dir: str, valid_dir: str,
                     quarantine_dir: str, checkpoint_dir: str) -> None:
    """Load everything that has arrived so far, then stop."""
    run_available(start_ingest(spark, kind, landing_dir, valid_dir, quarantine_dir, checkpoint_dir))
