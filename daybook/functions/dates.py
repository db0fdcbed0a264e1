"""Run dates, report windows and day buckets.

A report for run date ``as_of`` covers the ``days`` complete days before it:
``as_of - days`` to ``as_of - 1``, both inclusive.  The window is applied to the
raw ``time`` column as a half-open timestamp range, which Parquet receives as a
pushed filter, instead of to a derived date that would have to be computed for
every row first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_DAYS = 7


def as_date(value) -> dt.date:
    """Accept a ``date``, a ``datetime`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def window_bounds(as_of, days: int = REPORT_DAYS) -> tuple[dt.date, dt.date]:
    """First and last day of the report window of ``as_of``."""
    end = as_date(as_of)
    return end - dt.timedelta(days=days), end - dt.timedelta(days=1)


def ntz(day: dt.date) -> Column:
    """Midnight of ``day`` as a ``timestamp_ntz`` literal."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def day_of(ts: str = "time") -> Column:
    """The date part of a wall-clock timestamp, taken as stored."""
    return F.to_date(F.col(ts))


def time_between_days(first: dt.date, last: dt.date, ts: str = "time") -> Column:
    """Rows whose day lies in ``first`` .. ``last`` inclusive."""
    return (F.col(ts) >= ntz(first)) & (F.col(ts) < ntz(last + dt.timedelta(days=1)))


def window_rows(df: DataFrame, as_of, days: int = REPORT_DAYS, ts: str = "time") -> DataFrame:
    """Rows of the report window of ``as_of`` with their ``date``."""
    first, last = window_bounds(as_of, days)
    return df.where(time_between_days(first, last, ts)).withColumn("date", day_of(ts))


def dated_rows(df: DataFrame, ts: str = "time") -> DataFrame:
    """All rows with their ``date``; no window."""
    return df.withColumn("date", day_of(ts))


def window_calendar(runs: DataFrame, days: int = REPORT_DAYS) -> DataFrame:
    """One row per (as_of, date) for every day in each run's report window."""
    return runs.select(
        "as_of",
        F.explode(F.sequence(F.date_sub("as_of", days), F.date_sub("as_of", 1))).alias("date"),
    )
