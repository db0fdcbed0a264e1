"""Report texts, chart payloads, bundles and publishing."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from daybook.plans import bundle, jobs, series
from daybook.plans.reports import ReportTables
from daybook.sources import read_feed, read_messages, read_report_runs
from tests.conftest import data_dir

@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_kpi_text_lists_formatted_numbers(spark, base):
    growth = {r["metric"]: r for r in jobs.feed_kpi_growth(spark, base).collect()}
    (row,) = jobs.feed_kpi_summary(spark, base).collect()
    text = row["text"]
    assert row["date"] == growth["dau"]["date"] and row["prev_date"] == growth["dau"]["prev_date"]
    expected = [
        f"{int(growth['dau']['value'])}", f"{growth['dau']['growth_pct']:.2f}%",
        f"{int(growth['likes']['value'])}", f"{growth['likes']['growth_pct']:.2f}%",
        f"{int(growth['views']['value'])}", f"{growth['views']['growth_pct']:.2f}%",
        f"{growth['ctr']['value']:.4f}", f"{growth['ctr']['growth_pct']:.2f}%",
    ]
    pos = 0
    for piece in expected:
        i = text.find(piece, pos)
        assert i >= 0, (piece, text)
        pos = i + len(piece)
    assert str(row["date"]) in text and str(row["prev_date"]) in text
    assert "E-" not in text and "e-" not in text


def test_feed_and_message_texts_have_shares(spark, base):
    (feed,) = jobs.feed_summary(spark, base).collect()
    (report,) = [r for r in jobs.feed_report(spark, base).collect() if r["date"] == feed["date"]]
    for col in ["ios_users_p", "android_users_p", "ads_traffic_p", "organic_traffic_p"]:
        assert f"{report[col]:.2f}%" in feed["text"]
    (msg,) = jobs.message_summary(spark, base).collect()
    assert "messages" in msg["text"].lower() and re.search(r"\d+\.\d\d%", msg["text"])


def test_chart_payload_round_trips(spark, base):
    rows = {(r["bundle"], r["seq"]): r for r in jobs.report_bundle(spark, base).collect()}
    assert sorted(rows) == [("app_report", 1), ("app_report", 2), ("app_report", 3), ("app_report", 4),
                            ("feed_report", 1), ("feed_report", 2)]
    checks = {
        ("feed_report", 2): jobs.feed_kpi_series(spark, base),
        ("app_report", 3): jobs.feed_series(spark, base),
        ("app_report", 4): jobs.message_series(spark, base),
    }
    for key, frame in checks.items():
        payload = json.loads(rows[key]["payload"])
        want = sorted(
            ([r.asDict() for r in frame.collect()]),
            key=lambda r: (r["panel"], r["series"], r["date"]),
        )
        for r in want:
            for c in ("date", "x_min", "x_max"):
                r[c] = None if r[c] is None else r[c].isoformat()
        assert payload == want


def test_bundle_for_dates_without_data_has_null_payloads(spark, base):
    rows = bundle.bundle_rows(ReportTables.for_date(read_feed(spark, base), read_messages(spark, base), "2024-04-20"))
    got = rows.collect()
    assert len(got) == 6 and all(r["payload"] is None for r in got)


@pytest.mark.parametrize("span", [None, (dt.date(2024, 1, 15), dt.date(2024, 4, 20))])
def test_backfill_equals_single_runs(spark, base, span):
    feed, msgs = read_feed(spark, base), read_messages(spark, base)
    runs = read_report_runs(spark, base)
    many = bundle.bundle_rows(ReportTables.for_runs(feed, msgs, runs, span))
    dates = [dt.date(2024, 2, 2), dt.date(2024, 2, 29), dt.date(2024, 3, 4), dt.date(2024, 4, 1), dt.date(2024, 4, 20)]
    many = {(r["as_of"], r["bundle"], r["seq"]): r["payload"] for r in many.where(F.col("as_of").isin(dates)).collect()}
    for d in dates:
        one = bundle.bundle_rows(ReportTables.for_date(feed, msgs, d)).collect()
        for r in one:
            assert many[(d, r["bundle"], r["seq"])] == r["payload"], (d, r["bundle"], r["seq"])


def test_publish_replaces_and_keeps_other_dates(spark, base):
    first = jobs.report_publish(spark, base, as_of="2024-03-01").collect()
    jobs.report_publish(spark, base, as_of="2024-03-02").collect()
    again = jobs.report_publish(spark, base, as_of="2024-03-01").collect()
    assert len(first) == 6 and sorted(map(tuple, first)) == sorted(map(tuple, again))
    from daybook.plans import publish

    table = publish.read_report_table(spark, jobs.report_table_dir(spark, base))
    counts = {r["as_of"]: r["count"] for r in table.groupBy("as_of").count().collect()}
    assert counts[dt.date(2024, 3, 1)] == 6 and counts[dt.date(2024, 3, 2)] == 6


def test_entry_checks_names_before_reading(spark):
    with pytest.raises(ValueError):
        jobs.daily_report_entry(spark, "/nonexistent/folder", as_of="2024-03-04", reports=["weekly"])
    with pytest.raises(ValueError):
        jobs.daily_report_entry(spark, "/nonexistent/folder", as_of=None)


def test_restart_is_subset_of_backfill(spark, base):
    restart = {(r["as_of"], r["bundle"], r["seq"]): r["payload"] for r in jobs.report_restart(spark, base).collect()}
    board = jobs.run_status_board(spark, base).where("needs_run").collect()
    assert {(r["as_of"], r["report"]) for r in board} == {(k[0], k[1]) for k in restart}
    backfill = {(r["as_of"], r["bundle"], r["seq"]): r["payload"] for r in jobs.report_backfill(spark, base).collect()}
    assert set(restart) <= set(backfill)
    assert all(backfill[k] == v for k, v in restart.items())
    pairs = {(k[0], k[1]) for k in backfill}
    assert len(backfill) == sum(2 if b == "feed_report" else 4 for _, b in pairs)


def test_series_panels(spark, base):
    rows = jobs.feed_series(spark, base).collect()
    days = {r["date"] for r in rows}
    assert len(rows) == 10 * len(days)
    assert {(r["panel"], r["series"], r["kind"]) for r in rows} == {(p, s, k) for p, k, s in series.FEED_PANELS}


def test_summary_history_equals_single_runs(spark, base):
    history = {r["as_of"]: r for r in jobs.feed_kpi_summary_history(spark, base).collect()}
    for day in [dt.date(2024, 2, 2), dt.date(2024, 3, 4), dt.date(2024, 4, 1)]:
        (one,) = jobs.feed_kpi_summary(spark, base, as_of=day).collect()
        assert history[day]["text"] == one["text"] and history[day]["date"] == one["date"]
    assert dt.date(1970, 1, 2) in history


def test_stored_first_touch_gives_the_same_report(spark, base):
    from daybook.operators import acquisition

    feed, msgs = read_feed(spark, base), read_messages(spark, base)
    stored = acquisition.first_touch(feed).checkpoint(eager=True)
    a = bundle.bundle_rows(ReportTables.for_date(feed, msgs, "2024-03-04")).collect()
    b = bundle.bundle_rows(ReportTables.for_date(feed, msgs, "2024-03-04", first_touch=stored)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_entry_with_one_report_publishes_only_it(spark, base):
    first = jobs.daily_report_entry(spark, base, as_of="2024-03-05", reports=["feed_report"]).collect()
    again = jobs.daily_report_entry(spark, base, as_of="2024-03-05", reports=["feed_report"]).collect()
    assert sorted((r["bundle"], r["seq"]) for r in first) == [("feed_report", 1), ("feed_report", 2)]
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert all(r["payload"] is not None for r in first)


def test_restart_records_one_new_attempt_per_pair(spark, base):
    from daybook.session import dataset_dir

    jobs.report_restart(spark, base).collect()
    jobs.report_restart(spark, base).collect()
    attempts = spark.read.parquet(dataset_dir(spark, base, "restart_attempts")).collect()
    board = {(r["report"], r["as_of"]): r for r in jobs.run_status_board(spark, base).where("needs_run").collect()}
    assert len(attempts) == len(board)
    for r in attempts:
        latest = board[(r["report"], r["as_of"])]
        assert r["attempt"] == latest["latest_attempt"] + 1 and r["status"] == "done"


def test_a_failed_restart_is_recorded_as_failed(spark, base, monkeypatch):
    from daybook.session import dataset_dir

    def broken(*args):
        raise RuntimeError("disk full")

    with monkeypatch.context() as m:
        m.setattr(jobs.publish, "publish", broken)
        with pytest.raises(RuntimeError, match="disk full"):
            jobs.report_restart(spark, base)
    attempts = spark.read.parquet(dataset_dir(spark, base, "restart_attempts"))
    assert {r["status"] for r in attempts.select("status").distinct().collect()} == {"failed"}
