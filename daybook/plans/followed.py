"""Stored summaries of the logs that read each log file once.

A summary is kept as parts.  An update summarises only the files that have landed since
the last one and adds the result as a new part, so it must be of a kind whose parts can
be merged by key (a minimum, a set of users), in any order and more than once.  Late rows
land in new files and need no care.  If a file that was read has changed or gone, the
summary starts afresh from the present files.

A part counts once the list of its files is written, after its rows.  An update that
stops earlier leaves the summary as it was, and the next one reads the same files again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daybook import schemas
from daybook.plans import storage
from daybook.sources.logs import read_table, table_path

FILES = "log string, path string, size bigint, modified bigint, since int"
MOST_PARTS = 30  # parts read side by side; the next update merges them into one

LOGS = {schemas.FEED_TABLE: schemas.FEED_ACTIONS, schemas.MESSAGE_TABLE: schemas.MESSAGE_ACTIONS}


def followed(
    spark: SparkSession,
    base_dir: str,
    table_dir: str,
    logs: list[str],
    summarise: Callable[..., DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    by_date: bool = False,
) -> DataFrame:
    """Bring the summary in ``table_dir`` up to the present files of ``logs`` and return the rows of its parts.

    ``summarise`` takes one DataFrame per log.  ``merge`` combines rows of several parts
    into one row per key; a reader that needs single rows does so too.  With ``by_date`` the parts are partitioned by their column
    ``date``, so that readers of a few days open only the files of these days.
    """
    present = {(log, *f) for log in logs for f in storage.files(spark, table_path(base_dir, log))}
    parts, seen = _live_parts(spark, table_dir)
    if not seen <= present:
        parts, seen = [], set()
    fresh = present - seen
    new = summarise(*(_read(spark, log, sorted(f[1] for f in fresh if f[0] == log)) for log in logs))
    if fresh:
        if len(parts) >= MOST_PARTS:
            new = merge(_rows(spark, table_dir, parts, new.schema).unionByName(new))
            parts, fresh = [], present
        target = storage.next_snapshot(spark, f"{table_dir}/rows")
        number = int(target.rpartition("=")[2])
        writer = new.hint("rebalance", "date").write.partitionBy("date") if by_date else new.write
        writer.mode("errorifexists").parquet(target)
        parts.append(number)
        listed = spark.createDataFrame([(*f, parts[0]) for f in fresh], FILES)
        listed.write.mode("errorifexists").parquet(f"{table_dir}/files/v={number}")
    return _rows(spark, table_dir, parts, new.schema)


def _read(spark: SparkSession, log: str, paths: list[str]) -> DataFrame:
    return read_table(spark, paths, LOGS[log]) if paths else spark.createDataFrame([], LOGS[log])


def _rows(spark: SparkSession, table_dir: str, parts: list[int], schema) -> DataFrame:
    root = f"{table_dir}/rows"
    reader = spark.read.schema(schema).option("basePath", root)
    return reader.parquet(*(f"{root}/v={n}" for n in parts)).select(*schema.fieldNames())


def _live_parts(spark: SparkSession, table_dir: str) -> tuple[list[int], set[tuple]]:
    """The parts that make up the summary, and the files they were made from."""
    listed = storage.versions(spark, f"{table_dir}/files")
    if not listed:
        return [], set()

    def files(numbers: list[int]) -> list:
        root = f"{table_dir}/files"
        reader = spark.read.schema(FILES).option("basePath", root)
        return reader.parquet(*(f"{root}/v={n}" for n in numbers)).drop("v").collect()

    first = files(listed[-1:])[0]["since"]
    parts = [n for n in listed if n >= first]
    return parts, {tuple(r)[:-1] for r in files(parts)}
