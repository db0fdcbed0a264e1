"""The funnel against a plain search over made-up events."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from daybook import schemas
from daybook.operators.funnel import user_funnel

START = dt.datetime(2024, 3, 1)


def plain(feed, msgs, hours):
    limit = dt.timedelta(hours=hours)
    written = {}
    for user, time in msgs:
        written[user] = min(time, written.get(user, time))
    days = defaultdict(lambda: (set(), set(), set()))
    for user, action, time in feed:
        if user is None or action != "view" or (user in written and time > written[user]):
            continue
        viewers, likers, senders = days[time.date()]
        viewers.add(user)
        for other, kind, at in feed:
            if other == user and kind == "like" and time <= at <= time + limit:
                likers.add(user)
                if user in written and at <= written[user] <= time + limit:
                    senders.add(user)
    return {(d, *map(len, sets)) for d, sets in days.items()}


@pytest.mark.parametrize("hours", [1, 5, 7, 24, 30, 100])
def test_against_a_plain_search(spark, hours):
    r = random.Random(hours)

    def time():  # coarse, so that many events share a time
        return START + dt.timedelta(minutes=30 * r.randrange(48 * 6))

    feed = [(r.choice([None, *range(60)]), r.choice(["view", "view", "like", "Like", None]), time()) for _ in range(700)]
    feed += [(99, r.choice(["view", "like"]), time()) for _ in range(300)]  # an automated account
    feed += feed[:50]
    msgs = [(r.choice([None, *range(0, 60, 2), 99]), time()) for _ in range(45)]
    found = user_funnel(
        spark.createDataFrame([(u, 1, a, t, None, None, None, t) for u, a, t in feed], schemas.FEED_ACTIONS),
        spark.createDataFrame([(u, None, t, None, t) for u, t in msgs], schemas.MESSAGE_ACTIONS),
        hours,
    )
    want = plain(feed, [m for m in msgs if m[0] is not None], hours)
    assert {tuple(x) for x in found.collect()} == want
    assert any(x[3] for x in want)


def test_limit_must_be_positive(spark):
    with pytest.raises(ValueError):
        user_funnel(spark.createDataFrame([], schemas.FEED_ACTIONS), spark.createDataFrame([], schemas.MESSAGE_ACTIONS), 0)
