"""First date per (user, channel) kept current from the arriving feed log.

Spark's streaming aggregation keeps the running ``min`` per pair in its state
store and, in update mode, hands each micro-batch the pairs it changed.  Those
are upserted into the first-touch table, stored as a snapshot plus one change
set per later batch; a reader takes the ``min`` per pair, which is what an
in-place upsert would hold, and a replayed batch rewrites its own change set.
:func:`compact` folds the change sets into a new snapshot, so readers never
merge an ever-growing list of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.plans import storage
from daybook.plans.publish import write_partitions
from daybook.streaming.arrivals import read_arrivals, run_available


def first_touch_batch(out_dir: str):
    changes_dir = f"{out_dir}/changes"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_partitions(batch.withColumn("batch", F.lit(batch_id).cast("long")), changes_dir, ["batch"])

    return process


def start_first_touch(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True):
    pairs = (
        read_arrivals(spark, landing_dir, schemas.FEED_ACTIONS)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "source")
        .agg(F.to_date(F.min("time")).alias("start_date"))
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        pairs.writeStream.outputMode("update")
        .foreachBatch(first_touch_batch(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def first_touch_available(spark, landing_dir, out_dir, checkpoint_dir) -> None:
    run_available([start_first_touch(spark, landing_dir, out_dir, checkpoint_dir)])


CHANGES = "user_id bigint, source string, start_date date, batch bigint"


def _latest_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    found = storage.versions(spark, f"{out_dir}/snapshots", key="upto")
    return found[-1] if found else None


def read_first_touch(spark: SparkSession, archive: DataFrame, out_dir: str) -> DataFrame:
    """The current table: the latest snapshot (or the archive) and every later change set."""
    upto = _latest_snapshot(spark, out_dir)
    if upto is None:
        merged = archive.select("user_id", "source", "start_date")
    else:
        merged = spark.read.schema(schemas.FIRST_TOUCH).parquet(f"{out_dir}/snapshots/upto={upto}")
    changes_dir = f"{out_dir}/changes"
    if storage.exists(spark, changes_dir):
        changes = spark.read.schema(CHANGES).parquet(changes_dir)
        if upto is not None:
            changes = changes.where(F.col("batch") > F.lit(upto))
        merged = merged.unionByName(changes.select("user_id", "source", "start_date"))
    return merged.groupBy("user_id", "source").agg(F.min("start_date").alias("start_date"))


def compact(spark: SparkSession, archive: DataFrame, out_dir: str) -> None:
    """Write the current table as a snapshot named after the last batch it folds in.

    Readers keep using the previous snapshot until the new one is committed.
    Change sets committed while this runs may be folded in as well; readers
    merge them again on top of the snapshot, which ``min`` makes harmless.
    """
    changes_dir = f"{out_dir}/changes"
    if not storage.exists(spark, changes_dir):
        return
    last = spark.read.schema(CHANGES).parquet(changes_dir).agg(F.max("batch")).first()[0]
    if last is None or last == _latest_snapshot(spark, out_dir):
        return
    target = f"{out_dir}/snapshots/upto={int(last)}"
    if storage.exists(spark, target):
        return  # an earlier attempt left it unfinished; a later batch gets a new name
    read_first_touch(spark, archive, out_dir).write.mode("errorifexists").parquet(target)
