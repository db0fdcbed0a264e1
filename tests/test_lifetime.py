"""Survival by channel, worked by hand.  The log rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from daybook import schemas
from daybook.operators.lifetime import channel_lifetime


def log(spark, rows):
    """Rows of (user, day of March, source[, days until received])."""
    made = []
    for user, day, source, *late in rows:
        time = dt.datetime(2024, 3, 1, 8) + dt.timedelta(days=day - 1)
        made.append((user, 1, "view", time, "iOS", source, None, time + dt.timedelta(days=late[0] if late else 0)))
    return spark.createDataFrame(made, schemas.FEED_ACTIONS)


def test_a_table_worked_by_hand(spark):
    rows = [
        (1, 1, "ads"), (1, 3, "organic"),  # lost after 2 days
        (2, 1, "organic"), (2, 1, "ads"), (2, 3, "ads"),  # ads on the first day; lost after 2 days
        (3, 2, "ads"), (3, 6, "ads"), (3, 6, "ads"),  # lost after 4 days; a repeated row
        (4, 10, "ads"), (4, 20, "ads"),  # still active: at risk up to day 10, never lost
        (5, 19, "ads"),  # still active after 0 days
        (6, 4, None),  # lost on its first day, through another channel
        (7, 13, "organic"),  # exactly seven quiet days: still active
        (None, 1, "ads"), (8, 1, "ads", 40), (8, 25, "ads", -1),  # no user, broken clocks
    ]
    found = {(r[0], r[1]): tuple(r)[2:] for r in channel_lifetime(log(spark, rows)).collect()}
    assert found == {
        ("ads", 2): (4, 2, 0.5),
        ("ads", 4): (2, 1, 0.25),
        ("other", 0): (1, 1, 0.0),
    }


def test_empty_log_and_bad_parameter(spark):
    assert channel_lifetime(log(spark, [])).collect() == []
    with pytest.raises(ValueError):
        channel_lifetime(log(spark, []), 0)
