"""The watermarked hourly stream emits each closed hour once and drops rows that come too late."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from daybook import schemas
from daybook.streaming import hourly


def t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def rows(spec):
    """(user, action, event time, arrival time) -> feed rows; made up for the test."""
    return [(u, 1, a, t(ev), "iOS", "ads", None, t(rc)) for u, a, ev, rc in spec]



@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_closed_hours_are_final_and_late_rows_dropped(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        _run_and_check(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _run_and_check(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    first = rows([
        (1, "view", "2024-03-01 10:05:00", "2024-03-01 10:05:01"),
        (2, "view", "2024-03-01 10:59:59", "2024-03-01 11:00:00"),
        (3, "like", "2024-03-01 10:30:00", "2024-03-01 10:30:00"),
        (4, "view", "2024-03-01 11:10:00", "2024-03-01 11:10:00"),
    ])
    second = rows([
        (5, "view", "2024-03-01 13:00:00", "2024-03-01 13:00:00"),  # moves the watermark past 11:00-12:00
        (6, "view", "2024-03-01 12:40:00", "2024-03-01 13:01:00"),  # late but its hour is still open
    ])
    third = rows([
        (7, "view", "2024-03-01 10:20:00", "2024-03-01 13:05:00"),  # its hour closed long ago: dropped
        (8, "view", "2024-03-01 15:00:00", "2024-03-01 15:00:00"),  # closes 12:00-13:00 and 13:00-14:00
    ])
    for i, batch in enumerate([first, second, third]):
        spark.createDataFrame(batch, schemas.FEED_ACTIONS).coalesce(1).write.parquet(f"{landing}/part={i}")
        hourly.hourly_views_available(spark, landing, out, ckpt, delay="30 minutes")
    got = {r["hour_start"]: r["views"] for r in hourly.read_hourly_views(spark, out).collect()}
    assert got == {
        t("2024-03-01 10:00:00"): 2,
        t("2024-03-01 11:00:00"): 1,
        t("2024-03-01 12:00:00"): 1,
        t("2024-03-01 13:00:00"): 1,
    }
