"""Reading a folder of arriving log files as a stream, and running streams to the end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from daybook.plans import storage
from daybook.plans.publish import write_partitions


def read_arrivals(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """The files landing in ``landing_dir`` (Parquet, any sub-folders) as a stream.

    A micro-batch takes all files that have landed, oldest first, so a job never
    falls behind; ``files_per_batch`` or ``bytes_per_batch`` sets a limit, for instance to
    spread a long backlog over several batches.  Only the declared columns are kept.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", str(bytes_per_batch))
    return reader.parquet(landing_dir).select(*schema.fieldNames())


def run_available(queries: list[StreamingQuery]) -> None:
    """Wait until every query has processed all data available when it started."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def write_batch(df: DataFrame, table_dir: str, batch_id: int, partitions: list[str]) -> None:
    """Store one micro-batch's rows under ``batch=<id>``, replacing a replay's earlier copy."""
    write_partitions(df.withColumn("batch", F.lit(batch_id).cast("long")), table_dir, [*partitions, "batch"])


def touched_days(df: DataFrame) -> list:
    """The days present in a micro-batch (one value per calendar day)."""
    return [r["date"] for r in df.select("date").distinct().collect()]


def _snapshot_root(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}_snapshots"


def latest_state_snapshot(spark: SparkSession, table_dir: str) -> int | None:
    found = storage.versions(spark, _snapshot_root(table_dir), key="upto")
    return found[-1] if found else None


def state_rows(spark: SparkSession, table_dir: str, days: list, batch_id: int) -> DataFrame:
    """Stored state of ``days`` up to ``batch_id``: the latest snapshot plus later batches.

    A snapshot folds every batch up to its number, so it and the later batches
    never hold the same batch twice.
    """
    upto = latest_state_snapshot(spark, table_dir)
    rows = spark.read.parquet(table_dir).where(F.col("date").isin(days) & (F.col("batch") <= F.lit(batch_id)))
    if upto is None:
        return rows.drop("batch")
    snap = spark.read.parquet(f"{_snapshot_root(table_dir)}/upto={upto}").where(F.col("date").isin(days))
    return snap.unionByName(rows.where(F.col("batch") > F.lit(upto)).drop("batch"))


def compact_state(spark: SparkSession, table_dir: str, keys: list[str], sums: list[str]) -> None:
    """Fold all committed batches of a state table into a snapshot partitioned by date.

    Rows are combined per ``keys`` (summing ``sums``); later batches stay on top
    of the snapshot.  Readers keep using the previous snapshot until the new one
    is committed.
    """
    if not storage.exists(spark, table_dir):
        return
    last = spark.read.parquet(table_dir).agg(F.max("batch")).first()[0]
    if last is None or last == latest_state_snapshot(spark, table_dir):
        return
    upto = int(last)
    stored = spark.read.parquet(table_dir).where(F.col("batch") <= F.lit(upto)).drop("batch")
    previous = latest_state_snapshot(spark, table_dir)
    if previous is not None:
        stored = spark.read.parquet(f"{_snapshot_root(table_dir)}/upto={previous}").unionByName(
            spark.read.parquet(table_dir)
            .where((F.col("batch") > F.lit(previous)) & (F.col("batch") <= F.lit(upto)))
            .drop("batch")
        )
    folded = stored.groupBy("date", *keys).agg(*[F.sum(c).alias(c) for c in sums]) if sums else (
        stored.select("date", *keys).distinct()
    )
    target = f"{_snapshot_root(table_dir)}/upto={upto}"
    if storage.exists(spark, target):
        return  # an earlier attempt left it unfinished; a later batch gets a new name
    folded.write.mode("errorifexists").partitionBy("date").parquet(target)
