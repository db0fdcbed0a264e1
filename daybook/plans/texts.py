"""The report texts: the English summary of a run date's latest day.

Each text is an expression over ``days``, the run date's daily rows newest
first (see :func:`daybook.operators.growth.newest_first`): the latest row gives
values and shares, the one before it the base of growth.  Numbers are rounded
before formatting and printed with fixed formats (integers for counts, 4
decimals for CTR, 2 for growth and shares, with a percent sign); NULL prints
as ``n/a``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.numeric import growth_pct_sql, round_half_even_sql
from daybook.functions.text import fmt_count_sql, fmt_date_sql, fmt_fixed_sql, fmt_pct_sql, sql_string
from daybook.operators.growth import latest, newest_first, previous
from daybook.plans.reports import FEED_REPORT_COLUMNS, MESSAGE_REPORT_COLUMNS

KEYS = ["as_of"]
KPI_COLUMNS = ["dau", "views", "likes", "ctr"]

# A text is one SQL expression over the newest-first array ``days`` and its two
# ends, ``<days>_cur`` (the latest day) and ``<days>_prev`` (the day growth is
# measured against), which ``with_ends`` adds as columns first.


def with_ends(df: DataFrame, days: str = "days") -> DataFrame:
    """Add ``<days>_cur`` and ``<days>_prev``: the latest and the previous row of ``days``."""
    return df.withColumn(f"{days}_cur", F.try_element_at(F.col(days), F.lit(1))).withColumn(
        f"{days}_prev", F.try_element_at(F.col(days), F.lit(2))
    )


def _cur(days: str, field: str) -> str:
    return f"{days}_cur.{field}"


def _prev(days: str, field: str) -> str:
    return f"{days}_prev.{field}"


def _line(days: str, label: str, m: str, digits: int | None = None) -> str:
    value = round_half_even_sql(f"CAST({_cur(days, m)} AS DOUBLE)", 4)
    shown = fmt_count_sql(value) if digits is None else fmt_fixed_sql(value, digits)
    growth = growth_pct_sql(_cur(days, m), _prev(days, m))
    return f"concat({sql_string(label + ': ')}, {shown}, ' (', {fmt_pct_sql(growth)}, ' day over day)')"


def _share(days: str, label: str, m: str) -> str:
    return f"concat({sql_string(label)}, {fmt_pct_sql(_cur(days, m))})"


def _header(title: str, days: str) -> str:
    return f"concat({sql_string(title)}, {fmt_date_sql(_cur(days, 'date'))})"


def _footer(days: str) -> str:
    return f"concat('Growth is measured against ', {fmt_date_sql(_prev(days, 'date'))}, '.')"


def _text(days: str, lines: list[str]) -> Column:
    return F.expr(f"CASE WHEN size({days}) > 0 THEN concat_ws('\\n', {', '.join(lines)}) END")


def feed_kpi_text(days: str = "days") -> Column:
    return _text(days, [
        _header("Feed report for ", days),
        _line(days, "DAU", "dau"),
        _line(days, "Likes", "likes"),
        _line(days, "Views", "views"),
        _line(days, "CTR", "ctr", 4),
        _footer(days),
    ])


def feed_report_text(days: str = "days") -> Column:
    return _text(days, [
        _header("App report, news feed, for ", days),
        f"concat({_line(days, 'DAU', 'dau')}, {_share(days, '; iOS ', 'ios_users_p')}, "
        f"{_share(days, ', Android ', 'android_users_p')})",
        _line(days, "Posts", "posts"),
        _line(days, "Likes", "likes"),
        _line(days, "Views", "views"),
        _line(days, "CTR", "ctr", 4),
        f"concat({_line(days, 'New users', 'new_users')}, {_share(days, '; ads ', 'ads_traffic_p')}, "
        f"{_share(days, ', organic ', 'organic_traffic_p')})",
        _footer(days),
    ])


def message_report_text(days: str = "days") -> Column:
    return _text(days, [
        _header("App report, messenger, for ", days),
        f"concat({_line(days, 'DAU', 'dau')}, {_share(days, '; iOS ', 'ios_users_p')}, "
        f"{_share(days, ', Android ', 'android_users_p')})",
        _line(days, "Messages", "messages"),
        _footer(days),
    ])


def _texts(daily: DataFrame, columns: list[str], text: Column) -> DataFrame:
    return with_ends(newest_first(daily, columns, KEYS)).select(
        *KEYS,
        latest()["date"].alias("date"),
        previous()["date"].alias("prev_date"),
        text.alias("text"),
    )


def feed_kpi_texts(kpis: DataFrame) -> DataFrame:
    """as_of, date, prev_date, text of the morning feed report."""
    return _texts(kpis, KPI_COLUMNS, feed_kpi_text())


def feed_report_texts(report: DataFrame) -> DataFrame:
    """as_of, date, prev_date, text of the feed part of the app report."""
    return _texts(report, FEED_REPORT_COLUMNS[1:], feed_report_text())


def message_report_texts(report: DataFrame) -> DataFrame:
    """as_of, date, prev_date, text of the messenger part of the app report."""
    return _texts(report, MESSAGE_REPORT_COLUMNS[1:], message_report_text())
