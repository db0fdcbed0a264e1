"""Chart-ready series: the numbers each report panel plots.

One entry per (panel, series, date) with the unrounded value as a double and
the x-axis range of the report (``x_min``, ``x_max``), the same on every entry
of a run date.  The entries are built as one array per run date from its
daily rows (at most seven), already in (panel, series, date) order, so the
long form is an ``explode`` and the JSON payload a ``to_json`` of the same
array, with no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.growth import newest_first
from daybook.plans.reports import FEED_REPORT_COLUMNS, MESSAGE_REPORT_COLUMNS
from daybook.schemas import SERIES_COLUMNS

KEYS = ["as_of"]

FEED_KPI_PANELS = [("dau", "line", "dau"), ("likes", "line", "likes"),
                   ("views", "line", "views"), ("ctr", "line", "ctr")]
FEED_PANELS = [
    ("dau", "line", "dau"),
    ("platform", "bar", "android_users"),
    ("platform", "bar", "ios_users"),
    ("new_users", "line", "new_users"),
    ("source", "bar", "ads_traffic"),
    ("source", "bar", "organic_traffic"),
    ("views", "line", "views"),
    ("posts", "line", "posts"),
    ("likes", "line", "likes"),
    ("ctr", "line", "ctr"),
]
MESSAGE_PANELS = [
    ("dau", "line", "dau"),
    ("platform", "bar", "android_users"),
    ("platform", "bar", "ios_users"),
    ("messages", "bar", "messages"),
]
CROSS_PANELS = [("both_services", "line", "active_users")]


def x_min(days: str) -> str:
    return f"array_min(transform({days}, d -> d.date))"


def x_max(days: str) -> str:
    return f"array_max(transform({days}, d -> d.date))"


def series_entries(report: str, panels, days: str, lo: str, hi: str) -> str:
    """SQL for the entries of ``panels`` over ``days``, ordered by panel, series, date.

    ``days`` is newest first, so each panel walks it reversed (oldest first).
    """
    parts = [
        f"transform(reverse({days}), d -> named_struct("
        f"'report', '{report}', 'panel', '{panel}', 'kind', '{kind}', 'series', '{series}', "
        f"'date', d.date, 'value', CAST(d.{series} AS DOUBLE), 'x_min', {lo}, 'x_max', {hi}))"
        for panel, kind, series in sorted(panels)
    ]
    return f"flatten(array({', '.join(parts)}))"


def feed_kpi_entries(days: str = "days") -> str:
    return series_entries("feed_kpi", FEED_KPI_PANELS, days, x_min(days), x_max(days))


def feed_entries(days: str = "days") -> str:
    return series_entries("feed", FEED_PANELS, days, x_min(days), x_max(days))


def message_entries(msg_days: str, cross_days: str) -> str:
    """Messenger panels plus the both-services line; either side may be missing.

    ``both_services`` sorts before every messenger panel, so the two ordered
    parts concatenate in order.  The x range comes from the messenger rows.
    """
    assert max(p for p, _, _ in CROSS_PANELS) < min(p for p, _, _ in MESSAGE_PANELS)
    lo, hi = x_min(msg_days), x_max(msg_days)
    msg = series_entries("messenger", MESSAGE_PANELS, msg_days, lo, hi)
    cross = series_entries("messenger", CROSS_PANELS, cross_days, lo, hi)
    empty = f"filter(coalesce({cross}, {msg}), e -> false)"
    return f"concat(coalesce({cross}, {empty}), coalesce({msg}, {empty}))"


def long_form(entries: DataFrame, column: str = "entries") -> DataFrame:
    return entries.select(*KEYS, F.explode(column).alias("e")).select(
        *KEYS, *[F.col(f"e.{c}").alias(c) for c in SERIES_COLUMNS]
    )


def feed_kpi_series(kpis: DataFrame) -> DataFrame:
    """Four line panels of the morning feed report."""
    days = newest_first(kpis, ["dau", "views", "likes", "ctr"], KEYS)
    return long_form(days.select(*KEYS, F.expr(feed_kpi_entries()).alias("entries")))


def feed_series(report: DataFrame) -> DataFrame:
    """Eight panels, ten series, of the feed part of the app report."""
    days = newest_first(report, FEED_REPORT_COLUMNS[1:], KEYS)
    return long_form(days.select(*KEYS, F.expr(feed_entries()).alias("entries")))


def message_series(messages: DataFrame, cross: DataFrame) -> DataFrame:
    """Four panels of the messenger part; the x range comes from the messenger table."""
    m = newest_first(messages, MESSAGE_REPORT_COLUMNS[1:], KEYS).withColumnRenamed("days", "msg_days")
    c = newest_first(cross, ["active_users"], KEYS).withColumnRenamed("days", "cross_days")
    both = m.join(c, KEYS, "full")
    return long_form(both.select(*KEYS, F.expr(message_entries("msg_days", "cross_days")).alias("entries")))
