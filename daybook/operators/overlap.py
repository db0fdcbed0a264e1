"""How many users two audiences share, estimated from small stored summaries.

Every day each segment (a service, a platform or a channel) leaves one theta sketch of its
users.  Sketches of several days are united, and two of them intersected, without going
back to the log.  With 16,384 entries a sketch is exact for smaller audiences and off by less
than 3% of the users in either for larger ones, in all but one of some thousand cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import day_of, window_bounds
from daybook.session import settled

ENTRIES_LOG2 = 14


def segment_sketches(feed: DataFrame, msgs: DataFrame) -> DataFrame:
    """date, kind, segment, users: a sketch of each segment's users per day."""

    def rows(df: DataFrame, service: str, source) -> DataFrame:
        return df.where(F.col("user_id").isNotNull()).select(
            day_of("time").alias("date"), "user_id", F.lit(service).alias("service"), "os", source.alias("source")
        )

    both = rows(feed, "feed", F.col("source")).unionByName(rows(msgs, "messenger", F.lit(None).cast("string")))
    # Repeats go before each row is counted under its three segments.
    segments = F.array(
        F.struct(F.lit("service").alias("kind"), F.col("service").alias("segment")),
        F.struct(F.lit("platform").alias("kind"), F.col("os").alias("segment")),
        F.struct(F.lit("channel").alias("kind"), F.col("source").alias("segment")),
    )
    return (
        both.distinct()
        .select("date", "user_id", F.explode(segments).alias("s"))
        .select("date", "user_id", "s.*")
        .where(F.col("segment").isNotNull())
        .groupBy("date", "kind", "segment")
        .agg(F.theta_sketch_agg("user_id", ENTRIES_LOG2).alias("users"))
    )


def merged_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """One sketch per segment (and per column of ``keys``) from several parts or days."""
    return sketches.groupBy(*keys, "kind", "segment").agg(F.theta_union_agg("users", ENTRIES_LOG2).alias("users"))


def audience_overlap(sketches: DataFrame, as_of) -> DataFrame:
    """Estimated users of every two segments of the 7 days before ``as_of``, and of both at once.

    ``a`` is the segment whose kind, then name, comes first by code point.
    """
    first, last = window_bounds(as_of)
    # One row per segment, stored: every pair is then a step over a few small files.
    segments = settled(merged_sketches(sketches.where(F.col("date").between(F.lit(first), F.lit(last)))))
    a, b = (segments.select(*(F.col(c).alias(f"{c}_{side}") for c in segments.columns)) for side in "ab")
    in_order = F.struct("kind_a", "segment_a") < F.struct("kind_b", "segment_b")
    estimate = {name: F.theta_sketch_estimate(s).cast("double") for name, s in {
        "users_a": F.col("users_a"), "users_b": F.col("users_b"), "both_users": F.theta_intersection("users_a", "users_b"),
    }.items()}
    return a.join(b, in_order).select(
        "kind_a", "segment_a", "kind_b", "segment_b", *(v.alias(name) for name, v in estimate.items())
    )
