"""Session helpers: the session of the command line and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import uuid
from math import ceil

from pyspark.sql import DataFrame, SparkSession

LAYOUT = 2  # of the stored tables; raise it when a stored table changes its columns or folders

TASK_ROWS = 1_000_000  # rows that a task sorts or groups at a time in jobs that keep most rows apart


def command_session(local: str | None = None, app_name: str = "daybook") -> SparkSession:
    """The session of the command line, as submitted: its master and settings are kept.

    ``local`` asks for a session on this machine with that many cores ("*": all).
    On a cluster, jobs store tables for later sessions, so a missing
    ``spark.checkpoint.dir`` is an error there.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.sql.session.timeZone", "UTC")
    if local is not None:
        builder = builder.master(f"local[{local}]").config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    conf = spark.sparkContext.getConf()
    if not spark.sparkContext.master.startswith("local") and not conf.get("spark.checkpoint.dir", None):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Tables written by the jobs (loaded logs, the report table, stream state)
    live below it, so they survive the loss of any executor and are found
    again by later sessions.  The configured folder itself is used, not the
    per-session sub-folder Spark creates inside it for ``DataFrame.checkpoint``.
    If the setting is unset, a folder under the session's warehouse folder
    (``spark.sql.warehouse.dir``, shared storage on a cluster) is used and also
    set as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_daybook_work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def settled(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared work folder and read from there by later steps.

    Jobs that work in rounds use it: a lost executor costs one round at most, and the plan of
    a round doesn't carry what Spark knew about the rows of all rounds before.
    """
    path = f"{work_dir(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` together, in enough partitions for ``rows`` rows.

    A task's share then stays the same as the data grows.  Where ``spark.sql.shuffle.partitions``
    is enough, nothing changes, and Spark plans the shuffle itself.
    """
    partitions = ceil(rows / TASK_ROWS)
    if partitions <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(partitions, *keys)


def dataset_dir(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """A folder under the work folder that belongs to one input folder.

    Output of jobs over different inputs never mixes, and a rerun over the same
    input finds its earlier output in the same place.  ``LAYOUT`` is part of
    the path, so stored tables are found again until their layout changes.  A local
    folder may be given relative to the working directory; a URI counts as it is.
    """
    place = base_dir.rstrip("/") if "://" in base_dir else os.path.abspath(base_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return "/".join([work_dir(spark), "daybook", f"layout{LAYOUT}", tag, *parts])
