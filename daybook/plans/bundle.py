"""Everything one daily run delivers, as ordered rows of (as_of, bundle, seq, kind, payload).

``feed_report``: 1 text (morning feed summary), 2 chart (its four panels).
``app_report``: 1 text (feed), 2 text (messenger), 3 chart (feed), 4 chart (messenger).

A chart payload is one JSON array of the series entries ordered by panel,
series and date, dates as ISO strings and NULLs as JSON null.  A part without
rows has a NULL payload.

All parts of a run date come from one row holding each report table's daily
rows as a newest-first array (at most seven entries per table), so after the
tables are built the bundle is projections only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.growth import newest_first
from daybook.plans import series, texts
from daybook.plans.reports import FEED_REPORT_COLUMNS, MESSAGE_REPORT_COLUMNS, ReportTables
from daybook.session import work_dir

FEED_BUNDLE = "feed_report"
APP_BUNDLE = "app_report"
BUNDLES = (FEED_BUNDLE, APP_BUNDLE)
FEED_KPI_COLUMNS = ["dau", "views", "likes", "ctr"]


def _json(entries: str) -> Column:
    """The entries as one JSON array (NULL fields kept), or NULL when there are none."""
    return F.expr(
        f"CASE WHEN size({entries}) > 0 THEN to_json({entries}, map('ignoreNullFields', 'false')) END"
    )


def gathered(tables: ReportTables, bundles: tuple[str, ...] = BUNDLES) -> DataFrame:
    """One row per run date: the newest-first days of every table the bundles need."""
    out = tables.runs.select("as_of").distinct()
    # The feed bundle alone needs the KPIs of the window, not the feed's whole history.
    parts = [(tables.kpis, FEED_KPI_COLUMNS, "kpi_days")]
    if APP_BUNDLE in bundles:
        parts = [
            (tables.feed_days, [*FEED_REPORT_COLUMNS[1:], "in_report"], "kpi_days"),
            (tables.messages, MESSAGE_REPORT_COLUMNS[1:], "msg_days"),
            (tables.cross, ["active_users"], "cross_days"),
        ]
    for daily, columns, name in parts:
        out = out.join(
            newest_first(daily, columns, ["as_of"]).withColumnRenamed("days", name), "as_of", "left"
        )
    if APP_BUNDLE in bundles:
        # The morning KPIs cover every feed day; the feed report only its kept days.
        out = out.withColumn("feed_days", F.filter("kpi_days", lambda d: d["in_report"]))
    for days in ("kpi_days", "feed_days", "msg_days"):
        if days in out.columns:
            out = texts.with_ends(out, days)
    return out


def layout(bundles: tuple[str, ...]) -> list[Column]:
    """(bundle, seq, kind, payload) of every delivered row, in delivery order."""
    rows = []
    if FEED_BUNDLE in bundles:
        rows += [
            (FEED_BUNDLE, 1, "text", texts.feed_kpi_text("kpi_days")),
            (FEED_BUNDLE, 2, "chart", _json(series.feed_kpi_entries("kpi_days"))),
        ]
    if APP_BUNDLE in bundles:
        rows += [
            (APP_BUNDLE, 1, "text", texts.feed_report_text("feed_days")),
            (APP_BUNDLE, 2, "text", texts.message_report_text("msg_days")),
            (APP_BUNDLE, 3, "chart", _json(series.feed_entries("feed_days"))),
            (APP_BUNDLE, 4, "chart", _json(series.message_entries("msg_days", "cross_days"))),
        ]
    return [
        F.struct(
            F.lit(b).alias("bundle"), F.lit(s).cast("int").alias("seq"),
            F.lit(k).alias("kind"), payload.alias("payload"),
        )
        for b, s, k, payload in rows
    ]


def gathered_once(tables: ReportTables, bundles: tuple[str, ...] = BUNDLES) -> DataFrame:
    """``gathered`` computed once, in one Spark job, and cut from the scans' lineage.

    One job lets the tables share their scans and user-day aggregations; the
    reliable checkpoint (in the cluster's shared checkpoint folder) keeps the
    tiny result for the texts, charts and the publish write, and survives the
    loss of an executor.
    """
    work_dir(tables.runs.sparkSession)
    return gathered(tables, bundles).checkpoint(eager=True)


def bundle_rows_from(gathered_runs: DataFrame, bundles: tuple[str, ...] = BUNDLES) -> DataFrame:
    return gathered_runs.select("as_of", F.explode(F.array(*layout(bundles))).alias("r")).select(
        "as_of", "r.bundle", "r.seq", "r.kind", "r.payload"
    )


def bundle_rows(tables: ReportTables, bundles: tuple[str, ...] = BUNDLES) -> DataFrame:
    """The delivered rows of ``bundles`` for every run date of ``tables``."""
    return bundle_rows_from(gathered(tables, bundles), bundles)


def requested_rows(gathered_runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Bundle rows for each requested (report, as_of) pair only."""
    wanted = requests.select(F.col("report").alias("bundle"), "as_of").distinct()
    return bundle_rows_from(gathered_runs).join(wanted, ["as_of", "bundle"], "left_semi")
