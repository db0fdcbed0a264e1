"""Small helpers for tables kept as folders of Parquet under the work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and time of change of each data file below ``path`` (or of that file)."""
    fs, p = _fs(spark, path)
    found, listing = [], fs.listFiles(p, True)
    while listing.hasNext():
        f = listing.next()
        if not f.getPath().getName().startswith(("_", ".")):
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return found


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def versions(spark: SparkSession, table_dir: str, key: str = "v", only_committed: bool = True) -> list[int]:
    """Snapshot numbers of a table stored as ``<table_dir>/<key>=<n>``.

    By default only committed snapshots count; a folder left by a write that
    died is ignored by readers (and never reused by writers).
    """
    if not exists(spark, table_dir):
        return []
    fs, p = _fs(spark, table_dir)
    found = []
    prefix = f"{key}="
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if not only_committed or committed(spark, f"{table_dir}/{name}"):
                found.append(int(name[len(prefix):]))
    return sorted(found)


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    v = versions(spark, table_dir)
    return f"{table_dir}/v={v[-1]}" if v else None


def next_snapshot(spark: SparkSession, table_dir: str) -> str:
    """A fresh snapshot folder, numbered past every existing one, committed or not."""
    v = versions(spark, table_dir, only_committed=False)
    return f"{table_dir}/v={(v[-1] + 1) if v else 1}"
