"""Batch loads of the raw logs into date-partitioned tables, with a quarantine.

The raw log is read with its declared schema (a mismatch fails the load), each
row is checked, valid rows go unchanged (plus ``date``) into a table
partitioned by ``date`` and invalid rows, with their reason, into a quarantine
table.  Both writes replace only the dates present in the input, so a rerun
over the same input leaves one copy of each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from daybook import schemas
from daybook.operators import quality
from daybook.plans.publish import write_partitions


def with_date(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("date", T.DateType())])


def with_reason(schema: T.StructType) -> T.StructType:
    return T.StructType(
        [*schema.fields, T.StructField("reason", T.StringType()), T.StructField("date", T.DateType())]
    )


def load(raw: DataFrame, kind: str, valid_dir: str, quarantine_dir: str) -> None:
    """Check ``raw`` and write its valid and rejected rows.

    Rows are rebalanced by ``date`` before the write, so each date's folder gets
    a few well-sized files instead of one small file from every input task that
    held a late row of it; adaptive execution splits a date too big for one task.
    """
    split = quality.split_feed if kind == "feed" else quality.split_messages
    valid, rejected = split(raw)
    write_partitions(valid.hint("rebalance", "date"), valid_dir, ["date"])
    cols = [c for c in rejected.columns if c != "date"] + ["date"]
    write_partitions(rejected.select(*cols).hint("rebalance", "date"), quarantine_dir, ["date"])


def read_loaded(spark: SparkSession, kind: str, valid_dir: str) -> DataFrame:
    declared = with_date(schemas.FEED_ACTIONS if kind == "feed" else schemas.MESSAGE_ACTIONS)
    return spark.read.schema(declared).parquet(valid_dir).select(*declared.fieldNames())


def read_quarantine(spark: SparkSession, kind: str, quarantine_dir: str) -> DataFrame:
    declared = with_reason(schemas.FEED_ACTIONS if kind == "feed" else schemas.MESSAGE_ACTIONS)
    return spark.read.schema(declared).parquet(quarantine_dir).select(*declared.fieldNames())
