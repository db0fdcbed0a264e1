"""The forecast on held-out days, and its defined results for short series.  Made-up series and log rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook import schemas
from daybook.operators.forecast import expected, kpi_forecast
from daybook.operators.messages import message_daily_history
from daybook.plans import jobs
from daybook.sources import read_feed, read_messages
from tests.conftest import data_dir


def test_a_weekly_pattern_with_growth():
    day = np.arange(42)
    weekly = np.array([1, 1, 1, 1, 1.2, 1.5, 1.4])
    series = (100 + 2 * day) * weekly[day % 7]
    told = expected(series[:35], 7)
    assert np.abs(told / series[35:] - 1).max() < 0.12
    assert np.isnan(expected(series[:13])).all()
    series[[3, 20, 30]] = np.nan
    assert not np.isnan(expected(series[:35])).any()
    assert expected(np.zeros(30))[0] == 0


@pytest.mark.parametrize("folder, as_of", [("sf0.01", "2024-03-04"), ("sf0.01", "2024-03-20"), ("odd", "2024-03-12")])
def test_held_out_days(spark, folder, as_of):
    base = data_dir(folder)
    found = jobs.kpi_forecast(spark, base, as_of).toPandas()
    assert len(found) == 49 and not found.isna().any().any()
    assert ((found["low"] <= found["value"]) & (found["value"] <= found["high"])).all()
    tested = found.drop_duplicates(["service", "metric"])
    assert len(tested) == 7 and (tested["model_error"] < tested["naive_error"]).sum() >= 4
    # The naive error, from the history itself.
    daily = {r.date: r.dau for r in message_daily_history(read_messages(spark, base)).collect()}
    days = [dt.date.fromisoformat(as_of) - dt.timedelta(days=k) for k in range(1, 15)]
    naive = np.mean([abs(daily[d] - daily[d - dt.timedelta(days=7)]) for d in days])
    senders = tested[(tested["service"] == "messenger") & (tested["metric"] == "dau")]
    assert senders["naive_error"].item() == pytest.approx(naive)


def test_later_days_have_no_effect_and_short_series_none(spark):
    base = data_dir("sf0.001")
    feed, msgs = read_feed(spark, base), read_messages(spark, base)
    before = F.col("time") < F.lit("2024-03-04").cast("timestamp_ntz")
    one, two = (
        sorted(map(tuple, kpi_forecast(f, m, "2024-03-04").collect())) for f, m in ((feed, msgs), (feed.where(before), msgs.where(before)))
    )
    assert one == two
    short = kpi_forecast(feed, spark.createDataFrame([], schemas.MESSAGE_ACTIONS), "2024-02-10").collect()
    assert len(short) == 49 and all(x is None for r in short for x in tuple(r)[3:])
