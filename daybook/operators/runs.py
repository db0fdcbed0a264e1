"""State of the requested report runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DONE = "done"
FAILED = "failed"


def latest_attempts(runs: DataFrame) -> DataFrame:
    """Per (report, as_of): attempts, the latest attempt's row and the request times.

    The latest attempt is the highest ``attempt``, ties broken by the highest
    ``run_id``.
    """
    latest = F.max(F.struct("attempt", "run_id", "status"))
    return runs.groupBy("report", "as_of").agg(
        F.count(F.lit(1)).alias("attempts"),
        latest.alias("_latest"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )


def run_status_board(runs: DataFrame) -> DataFrame:
    """Attempts, latest outcome and whether each requested (report, as_of) still needs a run."""
    return latest_attempts(runs).select(
        "report",
        "as_of",
        "attempts",
        F.col("_latest.attempt").alias("latest_attempt"),
        F.col("_latest.run_id").alias("latest_run_id"),
        F.col("_latest.status").alias("latest_status"),
        (~F.coalesce(F.col("_latest.status") == DONE, F.lit(False))).alias("needs_run"),
        "first_requested_at",
        "last_requested_at",
    )
