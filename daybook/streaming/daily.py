"""Daily feed and messenger metrics kept current as rows arrive, late rows included.

Exact distinct counts cannot be updated by addition, so each micro-batch stores
its compact partial state -- per (day, user) counts and per (day, post) keys --
under its batch id, then recomputes only the days it touched from the stored
state of those days and replaces their partitions of the output table.  A
replayed batch overwrites its own state and recomputes the same days, so a
stop and restart neither loses nor double counts a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.dates import day_of
from daybook.functions.numeric import ratio
from daybook.operators.feed import is_like, is_view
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


def _state(spark: SparkSession, table_dir: str, days: list, batch_id: int) -> DataFrame:
    return state_rows(spark, table_dir, days, batch_id)


def compact(spark: SparkSession, kind: str, out_dir: str) -> None:
    """Fold the per-batch state of a daily-metrics stream into snapshots."""
    if kind == "feed":
        compact_state(spark, f"{out_dir}/_state/users", ["user_id"], ["views", "likes"])
        compact_state(spark, f"{out_dir}/_state/posts", ["post_id"], [])
    else:
        compact_state(spark, f"{out_dir}/_state/senders", ["user_id"], ["messages"])


def feed_batch(out_dir: str):
    users_dir, posts_dir, days_dir = f"{out_dir}/_state/users", f"{out_dir}/_state/posts", f"{out_dir}/days"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("date", day_of("time"))
        users = rows.groupBy("date", "user_id").agg(
            F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")
        )
        posts = rows.select("date", "post_id").distinct()
        write_batch(users, users_dir, batch_id, ["date"])
        write_batch(posts, posts_dir, batch_id, ["date"])
        days = touched_days(users)
        if not days:
            return
        u = _state(spark, users_dir, days, batch_id).groupBy("date").agg(
            F.count_distinct("user_id").alias("dau"),
            F.sum("views").alias("views"),
            F.sum("likes").alias("likes"),
        )
        p = _state(spark, posts_dir, days, batch_id).groupBy("date").agg(
            F.count_distinct("post_id").alias("posts")
        )
        daily = u.join(p, "date").withColumn("ctr", ratio("likes", "views"))
        write_partitions(daily.select("dau", "posts", "views", "likes", "ctr", "date"), days_dir, ["date"])

    return process


def message_batch(out_dir: str):
    senders_dir, days_dir = f"{out_dir}/_state/senders", f"{out_dir}/days"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        senders = (
            batch.where(F.col("user_id").isNotNull())
            .withColumn("date", day_of("time"))
            .groupBy("date", "user_id")
            .agg(F.count(F.lit(1)).alias("messages"))
        )
        write_batch(senders, senders_dir, batch_id, ["date"])
        days = touched_days(senders)
        if not days:
            return
        daily = _state(spark, senders_dir, days, batch_id).groupBy("date").agg(
            F.count_distinct("user_id").alias("dau"), F.sum("messages").alias("messages")
        )
        write_partitions(daily.select("dau", "messages", "date"), days_dir, ["date"])

    return process


def start_daily_metrics(spark: SparkSession, kind: str, landing_dir: str, out_dir: str,
                        checkpoint_dir: str, available_now: bool = True):
    schema = schemas.FEED_ACTIONS if kind == "feed" else schemas.MESSAGE_ACTIONS
    process = feed_batch(out_dir) if kind == "feed" else message_batch(out_dir)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        read_arrivals(spark, landing_dir, schema)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def daily_metrics_available(spark: SparkSession, kind: str, landing_dir: str, out_dir: str,
                            checkpoint_dir: str) -> None:
    run_available([start_daily_metrics(spark, kind, landing_dir, out_dir, checkpoint_dir)])


def read_daily(spark: SparkSession, kind: str, out_dir: str) -> DataFrame:
    days_dir = f"{out_dir}/days"
    if kind == "feed":
        schema = "dau bigint, posts bigint, views bigint, likes bigint, ctr double, date date"
        cols = ["date", "dau", "posts", "views", "likes", "ctr"]
    else:
        schema = "dau bigint, messages bigint, date date"
        cols = ["date", "dau", "messages"]
    if not storage.exists(spark, days_dir):
        return spark.createDataFrame([], schema).select(*cols)
    return spark.read.schema(schema).parquet(days_dir).select(*cols)
