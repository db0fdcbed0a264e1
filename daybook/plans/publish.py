"""The report table: bundle rows partitioned by (as_of, bundle).

Publishing overwrites exactly the partitions being written (dynamic partition
overwrite), so a rerun or retry for a run date replaces its rows instead of
appending, and other run dates stay as they were.  Spark's commit protocol
stages the files and moves a partition into place only when the job commits,
so a reader never sees a half-written partition, and a failed job publishes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.schemas import REPORT_BUNDLE

PARTITIONS = ["as_of", "bundle"]


def write_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def publish(rows: DataFrame, table_dir: str) -> None:
    """Write bundle rows, replacing their (as_of, bundle) partitions.

    A bundle is a handful of rows, so the rows are first grouped by partition
    key: each partition folder then gets one file, written by one task.
    """
    columns = [f.name for f in REPORT_BUNDLE.fields]
    write_partitions(rows.select(*columns).repartition(*PARTITIONS), table_dir, PARTITIONS)


def read_report_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(REPORT_BUNDLE).parquet(table_dir).select(
        *[f.name for f in REPORT_BUNDLE.fields]
    )


def published(spark: SparkSession, table_dir: str, keys: DataFrame) -> DataFrame:
    """The table's rows for the (as_of, bundle) pairs in ``keys``."""
    return read_report_table(spark, table_dir).join(
        keys.select("as_of", "bundle").distinct(), ["as_of", "bundle"], "left_semi"
    )


def published_for(spark: SparkSession, table_dir: str, as_of, bundles) -> DataFrame:
    return read_report_table(spark, table_dir).where(
        (F.col("as_of") == F.lit(as_of)) & F.col("bundle").isin(*bundles)
    )
