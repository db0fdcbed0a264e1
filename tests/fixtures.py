"""A small hand-made feed and messenger log covering the edge cases of the daily metrics.

Run date 2024-01-10, so the window is 2024-01-03 .. 2024-01-09.  The rows are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from daybook import schemas

AS_OF = "2024-01-10"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


# user_id, post_id, action, time, os, source  (what each row is for)
FEED_ROWS = [
    (1, 10, "view", "2024-01-02 23:59:59", "iOS", "organic"),  # before the window, sets first touch
    (1, 10, "view", "2024-01-03 00:00:00", "iOS", "organic"),  # lower bound; a day with no new user
    (2, 10, "like", "2024-01-06 12:00:00", "Android", "ads"),  # a day with no views
    (2, 11, "view", "2024-01-08 09:00:00", "Android", "ads"),  # returning user
    (3, 11, "view", "2024-01-08 10:00:00", "Android", "organic"),  # new user
    (3, 11, "like", "2024-01-08 10:01:00", "iOS", "organic"),  # second platform that day
    (1, 12, "view", "2024-01-09 08:00:00", "iOS", "ads"),  # old user under a new source
    (4, 12, "view", "2024-01-09 09:00:00", "Android", "ads"),  # new user
    (4, 13, "view", "2024-01-09 09:05:00", "Android", "organic"),  # second source that day
    (4, 13, "like", "2024-01-09 23:59:59", "Android", "organic"),  # upper bound
    (5, 14, "view", "2024-01-10 00:00:00", "iOS", "ads"),  # the run date is excluded
]

# user_id, time, os
MESSAGE_ROWS = [
    (2, "2024-01-01 10:00:00", "Android"),  # before the window
    (5, "2024-01-06 10:00:00", "iOS"),  # a day with no overlap
    (3, "2024-01-08 11:00:00", "iOS"),  # in both services
    (4, "2024-01-08 12:00:00", "Android"),  # in the feed on another day only
    (4, "2024-01-09 10:00:00", "Android"),  # in both services
    (4, "2024-01-09 10:05:00", "Android"),  # join fan-out
    (2, "2024-01-09 11:00:00", "Android"),  # messenger only that day
]


def feed_df(spark, extra=()):
    rows = [
        (u, p, a, ts(t), o, s, None, ts(t)) for u, p, a, t, o, s in [*FEED_ROWS, *extra]
    ]
    return spark.createDataFrame(rows, schemas.FEED_ACTIONS)


def message_df(spark, extra=()):
    rows = [(u, None, ts(t), o, ts(t)) for u, t, o in [*MESSAGE_ROWS, *extra]]
    return spark.createDataFrame(rows, schemas.MESSAGE_ACTIONS)
