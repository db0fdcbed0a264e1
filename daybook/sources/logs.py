"""Parquet readers that check the stored schema against the declared one.

The jobs read the logs by name under a data folder (``<dir>/<name>.parquet``).
A column with another type, or a missing column, fails the read before any job
runs, instead of surfacing later as nulls or a cast error on an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from daybook import schemas


class SchemaMismatch(ValueError):
    """The stored table does not have the declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str | list[str], declared: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` (or several), check it against ``declared``, keep the declared columns."""
    df = spark.read.parquet(*([path] if isinstance(path, str) else path))
    check_schema(df.schema, declared, str(path))
    return df.select(*[f.name for f in declared.fields])


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, schemas.FEED_TABLE), schemas.FEED_ACTIONS)


def read_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, schemas.MESSAGE_TABLE), schemas.MESSAGE_ACTIONS)


def read_first_touch_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, schemas.FIRST_TOUCH_TABLE), schemas.FIRST_TOUCH)


def read_report_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, schemas.REPORT_RUNS_TABLE), schemas.REPORT_RUNS)


def read_report_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, schemas.REPORT_DELIVERIES_TABLE), schemas.REPORT_DELIVERIES)
