"""Periods in which a post drew far more attention than its usual share of the feed.

A post is either in its usual state or in a burst, in which it draws ``factor`` times its
usual share.  Each hour favours one of the two by the ratio of their likelihoods, and every
burst costs a penalty, so single busy hours don't count.  The best series of states is found
by dynamic programming over the hours in which the post was acted on; a quiet hour always
speaks against a burst, so those between two such hours are summed from running totals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.lifetime import sound_clock

FACTOR = 2.0
PENALTY = 5.0


def _best_bursts(factor: float, penalty: float):
    # Built inside a function so the body travels with the task by value and the
    # Python workers do not need this package installed.
    gain = math.log(factor)

    def bursts(hours: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, float]]:
        """(first hour, last hour, events, score) of each burst.

        ``hours`` holds, for each hour with events: its number, the post's events, the feed's
        events in it and up to its end.
        """
        share = sum(h[1] for h in hours) / (hours[-1][3] - hours[0][3] + hours[0][2])
        cost = (factor - 1) * share
        # A state is (total, minus its hours in bursts); greater is better, and of equals the earlier one.
        usual, burst, back = (0.0, 0), None, []
        for k, (hour, events, feed, total) in enumerate(hours):
            own = events * gain - cost * feed
            opened = (usual[0] + own - penalty, usual[1] - 1)
            kept = None
            if burst:
                between = cost * (total - feed - hours[k - 1][3])
                kept = (burst[0] + own - between, burst[1] - (hour - hours[k - 1][0]))
            extends = kept is not None and kept >= opened
            burst = kept if extends else opened
            ends = burst > usual
            usual = burst if ends else usual
            back.append((extends, ends))
        found, k = [], len(hours) - 1
        while k >= 0:
            if not back[k][1]:
                k -= 1
                continue
            last = k
            while back[k][0]:
                k -= 1
            events = sum(h[1] for h in hours[k : last + 1])
            feed = hours[last][3] - hours[k][3] + hours[k][2]
            found.append((hours[k][0], hours[last][0], events, events * gain - cost * feed - penalty))
            k -= 1
        return found[::-1]

    return bursts


def post_bursts(feed: DataFrame, factor: float = FACTOR, penalty: float = PENALTY) -> DataFrame:
    """One row per burst: post_id, start of its first and last hour, the post's events in it, and its score.

    Rows with broken clocks are left out; repeated rows count.  A post's usual share is that
    of all feed rows between its first and last hour.
    """
    if factor <= 1 or penalty <= 0:
        raise ValueError("factor must be above 1 and penalty positive")
    hour = (F.datediff(F.to_date("time"), F.lit("1970-01-01").cast("date")) * 24 + F.hour("time")).alias("hour")
    counts = feed.where(sound_clock()).groupBy("post_id", hour).agg(F.count(F.lit(1)).alias("events"))
    # One row per hour of the log, so the running total is small work for one task.
    of_feed = counts.groupBy("hour").agg(F.sum("events").alias("feed"))
    of_feed = of_feed.withColumn("total", F.sum("feed").over(Window.orderBy("hour")))
    posts = (
        counts.join(of_feed, "hour")
        .groupBy("post_id")
        .agg(F.sort_array(F.collect_list(F.struct("hour", "events", "feed", "total"))).alias("hours"))
    )
    best = _best_bursts(factor, penalty)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (post, *burst)
                for post, hours in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for burst in best([(h["hour"], h["events"], h["feed"], h["total"]) for h in hours])
            ]
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.float64())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.record_batch(columns, ["post_id", "first", "last", "events", "score"])

    found = posts.mapInArrow(run, "post_id long, first int, last int, events long, score double")

    def start_of(name: str) -> str:
        return f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, {name})"

    return found.select(
        "post_id", F.expr(start_of("first")).alias("started_at"), F.expr(start_of("last")).alias("ended_at"), "events", "score"
    )
