"""Which parts of the daily reports the chat has received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENT = "sent"
PART = ["as_of", "bundle", "seq"]


def delivered_parts(deliveries: DataFrame) -> DataFrame:
    """Per part that was sent at least once: the first time and the number of times."""
    return (
        deliveries.where(F.col("status") == SENT)
        .groupBy(*PART)
        .agg(F.min("attempted_at").alias("delivered_at"), F.count(F.lit(1)).alias("times_sent"))
    )


def undelivered_parts(parts: DataFrame, delivered: DataFrame) -> DataFrame:
    """Report parts with something to send that are not among the delivered ones."""
    return parts.where(F.col("payload").isNotNull()).join(delivered.select(*PART).distinct(), PART, "left_anti")
