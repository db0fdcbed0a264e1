"""Row checks, repeated deliveries and late arrivals.

A row of a log is valid when it has a user, a known action (feed only) and a
plausible clock: ``time`` neither after ``received_at`` nor more than 30 days
before it.  Invalid rows are kept with the first reason that applies, so every
input row is either valid or quarantined, never both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import day_of

MAX_CLOCK_LAG = "INTERVAL 30 DAYS"
NULL_USER = "null user"
BAD_ACTION = "bad action"
BAD_TIME = "bad time"
VALID_ACTIONS = ["view", "like"]


def _plausible_time() -> Column:
    received = F.col("received_at")
    ok = (F.col("time") <= received) & (F.col("time") >= received - F.expr(MAX_CLOCK_LAG))
    return F.coalesce(ok, F.lit(False))


def feed_reject_reason() -> Column:
    return (
        F.when(F.col("user_id").isNull(), F.lit(NULL_USER))
        .when(~F.coalesce(F.col("action").isin(*VALID_ACTIONS), F.lit(False)), F.lit(BAD_ACTION))
        .when(~_plausible_time(), F.lit(BAD_TIME))
    )


def message_reject_reason() -> Column:
    return F.when(F.col("user_id").isNull(), F.lit(NULL_USER)).when(
        ~_plausible_time(), F.lit(BAD_TIME)
    )


def split_rows(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """(valid rows + date, rejected rows + date + reason); values are not changed."""
    checked = df.withColumn("date", day_of("time")).withColumn("reason", reason)
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    rejected = checked.where(F.col("reason").isNotNull())
    return valid, rejected


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_rows(feed, feed_reject_reason())


def split_messages(msgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_rows(msgs, message_reject_reason())


FEED_EVENT_COLUMNS = ["user_id", "post_id", "action", "time", "os", "source", "city"]
MESSAGE_EVENT_COLUMNS = ["user_id", "receiver_id", "time", "os"]


def _event_rows(feed: DataFrame, msgs: DataFrame) -> DataFrame:
    """Both logs in one shape: log, date, the event's columns and received_at.

    Messenger rows have no post, action, source or city; those stay NULL, and
    ``log`` keeps the two logs' events apart.
    """
    f = feed.select(
        F.lit("feed").alias("log"), day_of("time").alias("date"), "user_id",
        F.col("post_id").alias("object_id"), "action", "time", "os", "source", "city", "received_at",
    )
    m = msgs.select(
        F.lit("messenger").alias("log"), day_of("time").alias("date"), "user_id",
        F.col("receiver_id").alias("object_id"), F.lit(None).cast("string").alias("action"), "time", "os",
        F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("city"), "received_at",
    )
    return f.unionByName(m)


_EVENT_KEY = ["log", "date", "user_id", "object_id", "action", "time", "os", "source", "city"]


def duplicate_event_report(feed: DataFrame, msgs: DataFrame) -> DataFrame:
    """Rows, distinct events, repeated rows and exact copies per log and day.

    Two rows are one event when equal in every column but ``received_at``
    (grouping treats NULLs as equal); exact copies also share ``received_at``.
    Both logs go through the same three groupings -- per delivery, per event,
    per day -- and each combines rows inside every task before it shuffles, so
    even an event repeated millions of times reaches the shuffle as one row per
    task rather than landing whole in one task.
    """
    rows = _event_rows(feed, msgs)
    copies = rows.groupBy(*_EVENT_KEY, "received_at").agg(F.count(F.lit(1)).alias("n"))
    events = copies.groupBy(*_EVENT_KEY).agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("exact_copies")
    )
    return events.groupBy("log", "date").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("events"),
        F.sum("exact_copies").alias("exact_copies"),
    ).select(
        "log",
        "date",
        "rows",
        "events",
        (F.col("rows") - F.col("events")).alias("repeated_rows"),
        "exact_copies",
    )


def late_arrival_profile(feed: DataFrame, msgs: DataFrame) -> DataFrame:
    """Per log and event day: rows, rows received on a later day, latest arrival."""
    rows = feed.select(F.lit("feed").alias("log"), "time", "received_at").unionByName(
        msgs.select(F.lit("messenger").alias("log"), "time", "received_at")
    )
    return (
        rows.withColumn("date", day_of("time"))
        .groupBy("log", "date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.to_date("received_at") > F.col("date")).alias("late_rows"),
            F.max("received_at").alias("last_received_at"),
        )
    )
