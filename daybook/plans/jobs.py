"""Runnable jobs: each reads the tables under a data folder and returns its result.

Every function takes the session and the folder holding the input tables
(``feed_actions.parquet``, ``message_actions.parquet``,
``first_touch_archive.parquet``, ``report_runs.parquet``, ``report_deliveries.parquet``) plus its own
parameters.  Jobs that keep state or publish write below the session's shared
work folder (``spark.checkpoint.dir``), in a sub-folder that belongs to the
input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import as_date, dated_rows, window_bounds
from daybook.operators import (
    acquisition,
    anomalies,
    approx,
    audience,
    bursts,
    communities,
    corrections,
    deliveries,
    drivers,
    forecast,
    funnel,
    growth,
    lifetime,
    overlap,
    quality,
    related,
    runs,
    sessions,
    user_sets,
)
from daybook.operators import feed as feed_ops
from daybook.operators import messages as msg_ops
from daybook.plans import bundle, ingest, publish, reports, series, storage, texts, upsert
from daybook.plans.followed import followed
from daybook.plans.reports import ReportTables
from daybook.schemas import FEED_TABLE, MESSAGE_TABLE
from daybook.session import dataset_dir
from daybook.sources import (
    read_feed,
    read_first_touch_archive,
    read_messages,
    read_report_deliveries,
    read_report_runs,
)

# Run date used when a job is called without one (the example run of the catalogue).
DEFAULT_AS_OF = "2024-03-04"
# Alert threshold, in percent, used when none is given.
DEFAULT_ALERT_THRESHOLD = 10.0
# Known-rows cutoff used by the daily-metrics upsert when none is given.
DEFAULT_CUTOFF = "2024-03-04 00:00:00"


def _drop_key(df: DataFrame) -> DataFrame:
    return df.drop("as_of")


# ---------------------------------------------------------------- feed metrics


def feed_kpis(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily feed DAU, views, likes and CTR for the 7 days before ``as_of``."""
    return feed_ops.feed_kpis(read_feed(spark, base_dir), as_of)


def feed_activity(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``feed_kpis`` plus the distinct posts acted on each day."""
    return feed_ops.feed_activity(read_feed(spark, base_dir), as_of)


def feed_platform_split(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily feed users per platform, each user-day under one platform."""
    return feed_ops.feed_platform_split(read_feed(spark, base_dir), as_of)


def feed_daily_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily feed activity (DAU, posts, views, likes, CTR) for every day of the log."""
    return feed_ops.feed_daily_history(read_feed(spark, base_dir))


def _store_by_date(spark: SparkSession, df: DataFrame, table_dir: str) -> DataFrame:
    """Write ``df`` by date as the table's next snapshot, so nothing of an earlier log stays; return it.

    Rows are rebalanced by date first, so each date gets a few files, not one per task.
    """
    target = storage.next_snapshot(spark, table_dir)
    df.hint("rebalance", "date").write.mode("errorifexists").partitionBy("date").parquet(target)
    return spark.read.schema(df.schema).parquet(target).select(*df.columns)


def feed_user_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """One stored row per (day, user) of feed activity: platform, events, views, likes, posts.

    The table is partitioned by date, the reusable base of daily feed metrics.
    """
    rows = feed_ops.feed_user_days(read_feed(spark, base_dir))
    return _store_by_date(spark, rows, dataset_dir(spark, base_dir, "feed_user_days"))


def ctr_by_platform(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily users, views, likes and CTR per stored platform value."""
    return feed_ops.ctr_by_platform(read_feed(spark, base_dir), as_of)


def ctr_by_source(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily users, views, likes and CTR per stored acquisition channel value."""
    return feed_ops.ctr_by_source(read_feed(spark, base_dir), as_of)


def post_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views, likes, reach and CTR of every post on every day it was acted on."""
    return feed_ops.post_daily_stats(read_feed(spark, base_dir))


def top_posts_daily(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The ``k`` most viewed posts of each window day, with their likes."""
    return feed_ops.top_posts_daily(read_feed(spark, base_dir), as_of, k)


def hourly_feed_activity(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feed users, views and likes per (day, hour of day) in the window."""
    return feed_ops.hourly_feed_activity(read_feed(spark, base_dir), as_of)


def dau_by_city(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily feed users per cleaned city name."""
    return feed_ops.dau_by_city(read_feed(spark, base_dir), as_of)


# ------------------------------------------------------------------ acquisition


def first_touch(spark: SparkSession, base_dir: str) -> DataFrame:
    """First feed day of each (user, channel) over the whole log."""
    return acquisition.first_touch(read_feed(spark, base_dir))


def new_users_by_source(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily users first seen in the window, in total and per channel."""
    return acquisition.new_users_by_source(read_feed(spark, base_dir), as_of)


def new_users_by_source_merged(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """New users per channel with first dates from the archive plus the log."""
    return acquisition.new_users_by_source_merged(
        read_first_touch_archive(spark, base_dir), read_feed(spark, base_dir), as_of
    )


def new_user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-1 and day-7 retention of each (cohort day, channel)."""
    return acquisition.new_user_retention(read_feed(spark, base_dir))


def first_touch_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the feed's first dates into the stored first-touch table.

    The table is kept as numbered snapshots; a run merges the latest snapshot
    (or, on the first run, the archive) with the archive and the feed log by
    ``min`` and commits the next snapshot, so a date only moves earlier and a
    rerun with the same input changes nothing.
    """
    table_dir = dataset_dir(spark, base_dir, "first_touch")
    archive = read_first_touch_archive(spark, base_dir)
    current = storage.latest_snapshot(spark, table_dir)
    stored = archive
    if current is not None:
        stored = spark.read.schema(archive.schema).parquet(current).unionByName(archive)
    merged = acquisition.merge_first_touch(stored, read_feed(spark, base_dir))
    target = storage.next_snapshot(spark, table_dir)
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.schema(archive.schema).parquet(target)


# -------------------------------------------------------------------- messenger


def message_activity(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily senders and messages for the 7 days before ``as_of``."""
    return msg_ops.message_activity(read_messages(spark, base_dir), as_of)


def message_platform_split(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily senders per platform, each sender-day under one platform."""
    return msg_ops.message_platform_split(read_messages(spark, base_dir), as_of)


def message_daily_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily senders and messages for every day of the log."""
    return msg_ops.message_daily_history(read_messages(spark, base_dir))


def message_user_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """One stored row per (day, sender): platform, messages, distinct receivers.

    The table is partitioned by date, the reusable base of daily messenger metrics.
    """
    rows = msg_ops.message_user_days(read_messages(spark, base_dir))
    return _store_by_date(spark, rows, dataset_dir(spark, base_dir, "message_user_days"))


def hourly_message_activity(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Senders and messages per (day, hour of day) in the window."""
    return msg_ops.hourly_message_activity(read_messages(spark, base_dir), as_of)


def messages_per_sender_daily(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily senders, messages, average and maximum per sender, and the top sender."""
    return msg_ops.messages_per_sender_daily(read_messages(spark, base_dir), as_of)


def message_pairs_daily(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily senders, distinct receivers, sender-receiver pairs and messages."""
    return msg_ops.message_pairs_daily(read_messages(spark, base_dir), as_of)


def new_messenger_users(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Users sending their first message ever on each window day, and those already in the feed."""
    return msg_ops.new_messenger_users(read_messages(spark, base_dir), read_feed(spark, base_dir), as_of)


# --------------------------------------------------------------------- audience


def cross_service_users(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily users active in both the feed and the messenger."""
    return audience.cross_service_users(read_feed(spark, base_dir), read_messages(spark, base_dir), as_of)


def app_audience_daily(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily app DAU split into feed-only, messenger-only and both."""
    return audience.app_audience_daily(read_feed(spark, base_dir), read_messages(spark, base_dir), as_of)


def user_engagement_daily(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per (day, user): feed views and likes and messages sent."""
    return audience.user_engagement_daily(
        read_feed(spark, base_dir), read_messages(spark, base_dir), as_of
    )


def multi_platform_users(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily user-days seen on two or more platform values, per service."""
    return audience.multi_platform_users(read_feed(spark, base_dir), read_messages(spark, base_dir), as_of)


def weekly_active_users(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rolling 7-day active users of the feed, the messenger and the app."""
    return audience.weekly_active_users(read_feed(spark, base_dir), read_messages(spark, base_dir), as_of)


def monthly_active_users(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rolling 30-day active users and the feed's stickiness (DAU / MAU)."""
    return audience.monthly_active_users(read_feed(spark, base_dir), read_messages(spark, base_dir), as_of)


def weekly_audience_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each week's app users split into new, retained and returned, and those lost since the week before."""
    return audience.weekly_audience_flow(read_feed(spark, base_dir), read_messages(spark, base_dir))


def app_sessions_daily(spark: SparkSession, base_dir: str, gap_minutes: int = sessions.GAP_MINUTES) -> DataFrame:
    """Visits to the app per day: number, users, events, use of both services and mean length."""
    return sessions.app_sessions_daily(read_feed(spark, base_dir), read_messages(spark, base_dir), gap_minutes)


def usual_ranges(as_of) -> list[tuple]:
    """The last day, week and month before ``as_of``, the whole log, and a range that ends before it starts."""
    (last, _), (week, _), (month, _) = (window_bounds(as_of, days) for days in (1, 7, 30))
    return [(last, last), (week, last), (month, last), (as_date("1970-01-01"), as_date("2999-12-31")), (last, week)]


def active_users_any_range(spark: SparkSession, base_dir: str, ranges=None) -> DataFrame:
    """Exact active users per service and of the app for any (first_day, last_day), from stored daily sets.

    Files that have landed in the logs since the last call are added to the stored sets
    first; the ranges are answered from these alone.  By default: ``usual_ranges``.
    """
    sets = followed(
        spark, base_dir, dataset_dir(spark, base_dir, "daily_user_sets"), [FEED_TABLE, MESSAGE_TABLE],
        user_sets.daily_user_sets, user_sets.merged_user_sets, by_date=True,
    )
    pairs = [(as_date(a), as_date(b)) for a, b in (usual_ranges(DEFAULT_AS_OF) if ranges is None else ranges)]
    return user_sets.active_users(sets, spark.createDataFrame(pairs, "first_day date, last_day date"))


def user_funnel(spark: SparkSession, base_dir: str, limit_hours: int = funnel.LIMIT_HOURS) -> DataFrame:
    """Feed users per day who have never written: those who view, then like, then send their first message."""
    return funnel.user_funnel(read_feed(spark, base_dir), read_messages(spark, base_dir), limit_hours)


def kpi_change_drivers(
    spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, min_percent: float = drivers.MIN_PERCENT
) -> DataFrame:
    """Platforms, channels and cities, alone or combined, that drove the last day's change in feed DAU and CTR."""
    return drivers.kpi_change_drivers(read_feed(spark, base_dir), as_of, min_percent)


def audience_overlap(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Users that any two audiences of the last 7 days share, by service, platform and channel (about 1% error).

    Estimated from one stored sketch per segment and day; log files that have landed since
    the last call are summarised first.
    """
    sketches = followed(
        spark, base_dir, dataset_dir(spark, base_dir, "segment_sketches"), [FEED_TABLE, MESSAGE_TABLE],
        overlap.segment_sketches, lambda parts: overlap.merged_sketches(parts, "date"), by_date=True,
    )
    return overlap.audience_overlap(sketches, as_of)


def channel_lifetime(spark: SparkSession, base_dir: str, quiet_days: int = lifetime.QUIET_DAYS) -> DataFrame:
    """Share of each channel's users still active after each number of days."""
    return lifetime.channel_lifetime(read_feed(spark, base_dir), quiet_days)


def post_bursts(
    spark: SparkSession, base_dir: str, factor: float = bursts.FACTOR, penalty: float = bursts.PENALTY
) -> DataFrame:
    """Periods in which a post drew far more attention than its usual share of the feed."""
    return bursts.post_bursts(read_feed(spark, base_dir), factor, penalty)


def related_posts(spark: SparkSession, base_dir: str, k: int = 10, min_similarity: float = 0.2) -> DataFrame:
    """For each post, the posts that drew the most similar audience."""
    return related.related_posts(read_feed(spark, base_dir), k, min_similarity)


def messenger_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of users who mostly write to each other: each user's community and its size."""
    return communities.messenger_communities(read_messages(spark, base_dir))


def kpi_forecast(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Expected value and range of each daily feed and messenger metric for the week from ``as_of`` on."""
    return forecast.kpi_forecast(read_feed(spark, base_dir), read_messages(spark, base_dir), as_of)


def hourly_anomalies(
    spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, width: float = anomalies.WIDTH
) -> DataFrame:
    """Hours of the last complete day whose activity left its usual range for that hour."""
    return anomalies.hourly_anomalies(read_feed(spark, base_dir), read_messages(spark, base_dir), as_of, width)


# ---------------------------------------------------------------------- approx


def approx_feed_dau(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily feed DAU estimated with a HyperLogLog++ sketch (about 1% error)."""
    return approx.approx_feed_dau(read_feed(spark, base_dir), as_of)


def approx_message_dau(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily messenger senders estimated with a HyperLogLog++ sketch."""
    return approx.approx_message_dau(read_messages(spark, base_dir), as_of)


def approx_distinct_posts(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily distinct posts acted on, estimated with a HyperLogLog++ sketch."""
    return approx.approx_distinct_posts(read_feed(spark, base_dir), as_of)


def approx_weekly_active_users(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rolling 7-day active users estimated by merging daily HLL sketches."""
    return approx.approx_weekly_active_users(
        read_feed(spark, base_dir), read_messages(spark, base_dir), as_of
    )


def approx_views_per_user_quantiles(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily median, 90th and 99th percentile of views per active user."""
    return approx.approx_views_per_user_quantiles(read_feed(spark, base_dir), as_of)


# --------------------------------------------------------------- report tables


def feed_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The app report's daily feed table: activity, platforms, new users and shares."""
    return reports.feed_report(read_feed(spark, base_dir), as_of)


def message_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The app report's daily messenger table: senders, messages, platforms and shares."""
    return reports.message_report(read_messages(spark, base_dir), as_of)


def _tables(
    spark: SparkSession, base_dir: str, as_of, with_messages: bool = True, first_touch: DataFrame | None = None
) -> ReportTables:
    msgs = read_messages(spark, base_dir) if with_messages else None
    return ReportTables.for_date(read_feed(spark, base_dir), msgs, as_of, first_touch)


def _kept_first_touch(spark: SparkSession, base_dir: str) -> DataFrame:
    """First feed day of each (user, channel), kept by the daily jobs: only files that have landed since are read."""
    pairs = followed(
        spark, base_dir, dataset_dir(spark, base_dir, "kept_first_touch"), [FEED_TABLE],
        acquisition.first_touch, acquisition.earliest_touch,
    )
    return acquisition.earliest_touch(pairs)


def feed_kpi_growth(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest value and day-over-day growth of each morning-report KPI."""
    t = _tables(spark, base_dir, as_of, with_messages=False)
    return _drop_key(growth.day_over_day(t.kpis, growth.FEED_KPI_METRICS, ["as_of"]))


def feed_report_growth(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest value and day-over-day growth of the six feed metrics of the app report."""
    t = _tables(spark, base_dir, as_of, with_messages=False)
    return _drop_key(growth.day_over_day(t.feed, growth.FEED_REPORT_METRICS, ["as_of"]))


def message_report_growth(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest value and day-over-day growth of messenger senders and messages."""
    msgs = reports.message_report(read_messages(spark, base_dir), as_of).withColumn(
        "as_of", F.lit(as_date(as_of))
    )
    return _drop_key(growth.day_over_day(msgs, growth.MESSAGE_REPORT_METRICS, ["as_of"]))


def week_over_week_growth(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each daily metric on the last complete day against the same weekday a week before."""
    return growth.week_over_week_growth(read_feed(spark, base_dir), read_messages(spark, base_dir), as_of)


def growth_alerts(
    spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, threshold: float = DEFAULT_ALERT_THRESHOLD
) -> DataFrame:
    """App-report metrics whose day-over-day growth is at least ``threshold`` percent."""
    if threshold is None or threshold < 0:
        raise ValueError("threshold must be a non-negative percentage")
    t = _tables(spark, base_dir, as_of)
    rows = (
        growth.day_over_day(t.feed, growth.FEED_REPORT_METRICS, ["as_of"])
        .withColumn("service", F.lit("feed"))
        .unionByName(
            growth.day_over_day(t.messages, growth.MESSAGE_REPORT_METRICS, ["as_of"]).withColumn(
                "service", F.lit("messenger")
            )
        )
    )
    return rows.where(F.abs("growth_pct") >= F.lit(float(threshold))).select(
        "service", "metric", "date", "prev_date", "value", "growth_pct"
    )


# ------------------------------------------------------------ texts and charts


def feed_kpi_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Text of the morning feed report for ``as_of``."""
    return _drop_key(texts.feed_kpi_texts(_tables(spark, base_dir, as_of, False).kpis))


def feed_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feed text of the app report for ``as_of``."""
    return _drop_key(texts.feed_report_texts(_tables(spark, base_dir, as_of, False).feed))


def message_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Messenger text of the app report for ``as_of``."""
    msgs = reports.message_report(read_messages(spark, base_dir), as_of).withColumn(
        "as_of", F.lit(as_date(as_of))
    )
    return _drop_key(texts.message_report_texts(msgs))


def feed_kpi_summary_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The morning feed text for every run date of the log, from one pass over it.

    The run dates are the mornings after each day with feed rows (broken-clock
    days included); each text covers the 7 days before its run date.
    """
    feed = read_feed(spark, base_dir)
    run_dates = dated_rows(feed).select(F.date_add("date", 1).alias("as_of")).distinct()
    tables = ReportTables.for_runs(feed, None, run_dates)
    return texts.feed_kpi_texts(tables.kpis)


def feed_kpi_series(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Chart data of the morning feed report: four line panels."""
    return _drop_key(series.feed_kpi_series(_tables(spark, base_dir, as_of, False).kpis))


def feed_series(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Chart data of the feed part of the app report: eight panels, ten series."""
    return _drop_key(series.feed_series(_tables(spark, base_dir, as_of, False).feed))


def message_series(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Chart data of the messenger part of the app report: four panels."""
    t = _tables(spark, base_dir, as_of)
    return _drop_key(series.message_series(t.messages, t.cross))


def report_bundle(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Everything one run date delivers: texts and chart payloads of both reports."""
    return bundle.bundle_rows_from(bundle.gathered_once(_tables(spark, base_dir, as_of)))


# ------------------------------------------------------------------ publishing


def report_table_dir(spark: SparkSession, base_dir: str) -> str:
    return dataset_dir(spark, base_dir, "reports")


def _publish_date(spark: SparkSession, base_dir: str, as_of, bundles: tuple[str, ...]) -> DataFrame:
    day = as_date(as_of)
    app = bundle.APP_BUNDLE in bundles  # the only report with new users and messages
    kept = _kept_first_touch(spark, base_dir) if app else None
    tables = _tables(spark, base_dir, day, with_messages=app, first_touch=kept)
    rows = bundle.bundle_rows_from(bundle.gathered_once(tables, bundles), bundles)
    table_dir = report_table_dir(spark, base_dir)
    publish.publish(rows, table_dir)
    return publish.published_for(spark, table_dir, day, bundles)


def report_publish(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish both bundles of ``as_of``, replacing earlier output for that date."""
    return _publish_date(spark, base_dir, as_of, bundle.BUNDLES)


def feed_report_run(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The daily feed report job: KPIs, text and chart data, published for ``as_of``."""
    return _publish_date(spark, base_dir, as_of, (bundle.FEED_BUNDLE,))


def app_report_run(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The daily app report job: feed and messenger tables, texts and chart data."""
    return _publish_date(spark, base_dir, as_of, (bundle.APP_BUNDLE,))


def daily_report_entry(
    spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, reports=bundle.BUNDLES
) -> DataFrame:
    """What the scheduler calls each morning: build and publish the named reports.

    Arguments are checked before any data is read.  All requested reports are
    written by one Spark job, so a failure publishes none of them.
    """
    if as_of is None:
        raise ValueError("as_of is required")
    day = as_date(as_of)
    names = tuple(reports)
    unknown = sorted(set(names) - set(bundle.BUNDLES))
    if unknown or not names:
        raise ValueError(f"unknown report names: {unknown or names}")
    wanted = tuple(b for b in bundle.BUNDLES if b in names)
    return _publish_date(spark, base_dir, day, wanted)


def _requested_parts(spark: SparkSession, base_dir: str, requests: DataFrame) -> DataFrame:
    """The bundle rows of distinct (report, as_of) pairs, built in one pass over the logs."""
    feed = read_feed(spark, base_dir)
    msgs = read_messages(spark, base_dir)
    # Two dates from the (small) run list bound the scans to the covered days.
    bounds = requests.agg(F.min("as_of").alias("lo"), F.max("as_of").alias("hi")).first()
    span = None if bounds["lo"] is None else (bounds["lo"], bounds["hi"])
    if span is None:  # nothing requested: read no log
        feed, msgs = feed.where(F.lit(False)), msgs.where(F.lit(False))
    tables = ReportTables.for_runs(feed, msgs, requests, span)
    return bundle.requested_rows(bundle.gathered_once(tables), requests)


def _publish_requests(spark: SparkSession, base_dir: str, requests: DataFrame) -> DataFrame:
    requests = requests.select("report", "as_of").distinct()
    rows = _requested_parts(spark, base_dir, requests)
    table_dir = report_table_dir(spark, base_dir)
    publish.publish(rows, table_dir)
    keys = requests.select(F.col("report").alias("bundle"), "as_of")
    return publish.published(spark, table_dir, keys)


def report_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and publish every (report, as_of) of the run list in one pass over the logs."""
    return _publish_requests(spark, base_dir, read_report_runs(spark, base_dir))


def report_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild and publish only the pairs whose latest attempt did not finish.

    Each restarted pair gets a new attempt recorded in the job's attempt log, as
    done or, when publishing raised an error, as failed.  The log is partitioned by
    (report, as_of), so a second restart replaces the record instead of adding another.
    """
    run_list = read_report_runs(spark, base_dir)
    board = runs.run_status_board(run_list).where("needs_run")

    def record(status: str) -> None:
        attempts = board.select(
            "report",
            "as_of",
            (F.col("latest_attempt") + 1).alias("attempt"),
            F.col("latest_run_id").alias("restarts_run_id"),
            F.lit(status).alias("status"),
        )
        publish.write_partitions(attempts, dataset_dir(spark, base_dir, "restart_attempts"), ["report", "as_of"])

    try:
        out = _publish_requests(spark, base_dir, board.select("report", "as_of"))
    except Exception:
        record(runs.FAILED)
        raise
    record(runs.DONE)
    return out


def run_status_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts, latest outcome and whether each requested report still needs a run."""
    return runs.run_status_board(read_report_runs(spark, base_dir))


def report_delivery_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report parts the chat has received: when first, and how many times."""
    return deliveries.delivered_parts(read_report_deliveries(spark, base_dir))


def _sent_parts_dir(spark: SparkSession, base_dir: str) -> str:
    return dataset_dir(spark, base_dir, "sent_parts")


def mark_sent(spark: SparkSession, base_dir: str, parts: DataFrame) -> None:
    """Record report parts (as_of, bundle, seq) as sent, so that ``report_resend`` leaves them out."""
    parts.select(*deliveries.PART).write.mode("append").parquet(_sent_parts_dir(spark, base_dir))


def report_resend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parts of the requested reports that the chat has not received yet.

    A part counts as received when the delivery table has it as sent or the sender
    marked it with ``mark_sent``.  Published reports are not touched.
    """
    requests = read_report_runs(spark, base_dir).select("report", "as_of").distinct()
    delivered = report_delivery_log(spark, base_dir).select(*deliveries.PART)
    marked = _sent_parts_dir(spark, base_dir)
    if storage.committed(spark, marked):
        delivered = delivered.union(spark.read.parquet(marked).select(*deliveries.PART))
    return deliveries.undelivered_parts(_requested_parts(spark, base_dir, requests), delivered)


def report_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Figures of past morning reports that late rows have changed: the value then and now."""
    return corrections.report_corrections(read_feed(spark, base_dir), read_messages(spark, base_dir))


# ---------------------------------------------------------------- data quality


def _ingest(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    raw = read_feed(spark, base_dir) if kind == "feed" else read_messages(spark, base_dir)
    # Each load is a snapshot of its own: rows that left the log, or failed since, don't linger.
    valid_dir = storage.next_snapshot(spark, dataset_dir(spark, base_dir, f"{kind}_loaded"))
    quarantine_dir = storage.next_snapshot(spark, dataset_dir(spark, base_dir, f"{kind}_quarantine"))
    ingest.load(raw, kind, valid_dir, quarantine_dir)
    return ingest.read_loaded(spark, kind, valid_dir)


def feed_actions_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the feed log, store valid rows by date and quarantine the rest."""
    return _ingest(spark, base_dir, "feed")


def message_actions_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the messenger log, store valid rows by date and quarantine the rest."""
    return _ingest(spark, base_dir, "messenger")


def duplicate_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct events, repeats and exact copies per log and day."""
    return quality.duplicate_event_report(read_feed(spark, base_dir), read_messages(spark, base_dir))


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per log and event day, rows received on a later day, latest arrival."""
    return quality.late_arrival_profile(read_feed(spark, base_dir), read_messages(spark, base_dir))


def daily_metrics_upsert(spark: SparkSession, base_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Bring the stored daily feed metrics up to ``cutoff`` (rows received by then)."""
    table_dir = dataset_dir(spark, base_dir, "daily_metrics")
    return upsert.upsert_daily_metrics(spark, read_feed(spark, base_dir), table_dir, cutoff)
