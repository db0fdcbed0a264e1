"""Read the event logs straight from an analytics database over JDBC.

The database stays the system of record; Spark reads the log table in parallel
slices of ``time`` (``partitionColumn`` must be numeric, date or timestamp) and
pushes the window filter into the database's ``WHERE`` clause.  The JDBC driver
jar of the database must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from daybook import schemas
from daybook.sources.logs import check_schema


def read_jdbc_log(
    spark: SparkSession,
    url: str,
    table: str,
    declared: T.StructType,
    lower_bound: str,
    upper_bound: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` slices of ``time`` and check its schema."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", "time")
        .option("lowerBound", lower_bound)
        .option("upperBound", upper_bound)
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", "10000")
        .option("preferTimestampNTZ", "true")
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    check_schema(df.schema, declared, table)
    return df.select(*[f.name for f in declared.fields])


def read_feed_jdbc(spark: SparkSession, url: str, **kwargs) -> DataFrame:
    return read_jdbc_log(spark, url, schemas.FEED_TABLE, schemas.FEED_ACTIONS, **kwargs)


def read_messages_jdbc(spark: SparkSession, url: str, **kwargs) -> DataFrame:
    return read_jdbc_log(spark, url, schemas.MESSAGE_TABLE, schemas.MESSAGE_ACTIONS, **kwargs)
