"""Declared schemas of the inputs and of the published report table."""

from pyspark.sql import types as T

FEED_ACTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

MESSAGE_ACTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("os", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

FIRST_TOUCH = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("start_date", T.DateType()),
    ]
)

REPORT_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("report", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

REPORT_DELIVERIES = T.StructType(
    [
        T.StructField("as_of", T.DateType()),
        T.StructField("bundle", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("attempted_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]
)

REPORT_BUNDLE = T.StructType(
    [
        T.StructField("as_of", T.DateType()),
        T.StructField("bundle", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

SERIES_COLUMNS = ["report", "panel", "kind", "series", "date", "value", "x_min", "x_max"]

# Table names of the inputs, as stored under a data folder.
FEED_TABLE = "feed_actions"
MESSAGE_TABLE = "message_actions"
FIRST_TOUCH_TABLE = "first_touch_archive"
REPORT_RUNS_TABLE = "report_runs"
REPORT_DELIVERIES_TABLE = "report_deliveries"
