"""Which platforms, channels and cities drove the last day's change in the feed's DAU and CTR.

A segment fixes one to three of a user's platform, channel and city.  Its contribution
says how much of the whole change comes from it; the contributions of all values of one
attribute, with those of users that lack it, add up to the change.  For CTR the part due to a
changed rate inside the segment is kept apart from the part due to its changed share of
the views.

Only few segments are large enough to matter.  A city whose users, views and likes could
not reach the threshold on any day can't do so in a narrower segment either, so such
cities are dropped before the combinations are counted.  At most a few hundred divided by
the threshold in percent are left, however many the log has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import as_date, window_rows
from daybook.functions.numeric import ratio
from daybook.functions.text import UNKNOWN_CITY, clean_city
from daybook.operators.feed import is_like, is_view

ATTRIBUTES = ("platform", "channel", "city")
MIN_PERCENT = 1.0
_SUMS = ("users_0", "users_1", "views_0", "views_1", "likes_0", "likes_1")


def _user_days(feed: DataFrame, as_of) -> DataFrame:
    """Each user of the two days before ``as_of`` with one platform, channel and city, and views and likes.

    Of several values the greatest by code point counts.  Rows without a user have none.
    """
    known = F.col("user_id").isNotNull()
    by_city = (
        window_rows(feed, as_of, days=2)
        .groupBy("date", "user_id", F.when(known, F.col("city")).alias("raw_city"))
        .agg(
            F.max(F.when(known, F.col("os"))).alias("platform"),
            F.max(F.when(known, F.col("source"))).alias("channel"),
            F.count_if(is_view()).alias("views"),
            F.count_if(is_like()).alias("likes"),
        )
    )
    names = by_city.select("raw_city").where("raw_city IS NOT NULL").distinct()
    names = names.withColumn("city", F.nullif(clean_city("raw_city"), F.lit(UNKNOWN_CITY)))
    return (
        by_city.join(names, "raw_city", "left")
        .groupBy("date", "user_id")
        .agg(*(F.max(a).alias(a) for a in ATTRIBUTES), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    )


def _totals_of(combinations: DataFrame) -> DataFrame:
    """One row with the sums of both days, named ``all_*``; no row unless both days have events."""
    return combinations.agg(
        *(F.sum(s).alias(f"all_{s}") for s in _SUMS), F.sum("rows_0").alias("rows_0"), F.sum("rows_1").alias("rows_1")
    ).where("rows_0 > 0 AND rows_1 > 0").drop("rows_0", "rows_1")


def _rates() -> dict[str, Column]:
    """Of a segment beside ``all_*``: its CTR and its share of the views on both days, and the whole CTR."""
    out = {}
    for day in "01":
        out[f"r{day}"] = ratio(f"likes_{day}", f"views_{day}")
        out[f"w{day}"] = ratio(f"views_{day}", f"all_views_{day}")
        out[f"part{day}"] = ratio(f"likes_{day}", f"all_views_{day}")
        out[f"R{day}"] = ratio(f"all_likes_{day}", f"all_views_{day}")
    return out


def segment_changes(feed: DataFrame, as_of, min_percent: float = MIN_PERCENT, prune: bool = True) -> DataFrame:
    """Contributions of all segments above the threshold; ``prune`` drops small cities first, which changes nothing."""
    last = as_date(as_of) - dt.timedelta(days=1)
    day = {"0": F.col("date") < F.lit(last), "1": F.col("date") == F.lit(last)}
    combinations = (
        _user_days(feed, as_of)
        .groupBy(*ATTRIBUTES)
        .agg(
            *(F.count(F.when(day[d], F.col("user_id"))).alias(f"users_{d}") for d in day),
            *(F.coalesce(F.sum(F.when(day[d], F.col(c))), F.lit(0)).alias(f"{c}_{d}") for c in ("views", "likes") for d in day),
            *(F.count_if(day[d]).alias(f"rows_{d}") for d in day),
        )
    )
    totals = _totals_of(combinations)
    users_limit = F.col("all_users_0") * (min_percent / 100)
    ctr_limit = ratio("all_likes_0", "all_views_0") * (min_percent / 100)
    rates = _rates()
    if prune:
        most = rates["part0"] + rates["part1"] + (rates["R0"] + rates["R1"]) / 2 * (rates["w0"] + rates["w1"])
        large = (
            combinations.where("city IS NOT NULL")
            .groupBy("city")
            .agg(*(F.sum(s).alias(s) for s in _SUMS))
            .crossJoin(F.broadcast(totals))  # one row
            .where((F.greatest("users_0", "users_1") > users_limit) | (most > ctr_limit))
            .select("city", F.col("city").alias("large_city"))
        )
        combinations = combinations.join(large, "city", "left").withColumn("city", F.col("large_city"))
    fixed = [F.grouping(a) == 0 for a in ATTRIBUTES]
    segments = (
        combinations.cube(*ATTRIBUTES)
        .agg(*(F.sum(s).alias(s) for s in _SUMS), *(f.alias(f"by_{a}") for a, f in zip(ATTRIBUTES, fixed)))
        .where(" AND ".join(f"by_{a} = ({a} IS NOT NULL)" for a in ATTRIBUTES))
        .where(" OR ".join(f"by_{a}" for a in ATTRIBUTES))
        .crossJoin(F.broadcast(totals))
    )
    no_effect = F.lit(None).cast("double")
    moved = rates["part1"] - rates["part0"] - (rates["R0"] + rates["R1"]) / 2 * (rates["w1"] - rates["w0"])
    rate = F.coalesce((rates["w0"] + rates["w1"]) / 2 * (rates["r1"] - rates["r0"]), F.lit(0.0))
    users = (F.col("users_1") - F.col("users_0")).cast("double")
    metrics = F.array(
        F.struct(F.lit("dau").alias("metric"), users.alias("contribution"), no_effect.alias("rate_effect"), users_limit.alias("least")),
        F.struct(F.lit("ctr").alias("metric"), moved.alias("contribution"), rate.alias("rate_effect"), ctr_limit.alias("least")),
    )
    return (
        segments.select(*ATTRIBUTES, F.explode(metrics).alias("m"))
        .select("m.*", *ATTRIBUTES)
        .where(F.abs("contribution") > F.col("least"))
        .drop("least")
    )


def kpi_change_drivers(feed: DataFrame, as_of, min_percent: float = MIN_PERCENT, prune: bool = True) -> DataFrame:
    """The narrowest segments that contribute more than ``min_percent`` of the earlier day's DAU or CTR.

    Compares the two days before ``as_of``; a metric that one of them lacks has no rows.
    """
    if min_percent < 0:
        raise ValueError("min_percent must not be negative")
    found = segment_changes(feed, as_of, min_percent, prune)
    # Every wider segment around one that qualifies: some, but not all, of its attributes.
    wider = [
        F.struct(*((F.col(a) if kept >> k & 1 else F.lit(None).cast("string")).alias(a) for k, a in enumerate(ATTRIBUTES)))
        for kept in range(1, 7)
    ]
    own = F.struct(*ATTRIBUTES)
    around = found.select("metric", own.alias("own"), F.explode(F.array(*wider)).alias("s")).where("s <> own")
    around = around.select(F.col("metric").alias("in_metric"), *(F.col(f"s.{a}").alias(f"in_{a}") for a in ATTRIBUTES)).distinct()
    same = F.col("metric") == F.col("in_metric")
    for a in ATTRIBUTES:
        same &= F.col(a).eqNullSafe(F.col(f"in_{a}"))
    names = F.concat_ws("+", *(F.when(F.col(a).isNotNull(), F.lit(a)) for a in ATTRIBUTES))
    return found.join(around, same, "left_anti").select(
        "metric",
        names.alias("attributes"),
        *ATTRIBUTES,
        "contribution",
        "rate_effect",
        (F.col("contribution") - F.col("rate_effect")).alias("mix_effect"),
    )
