"""Posts that drew similar audiences, as a basis for recommendations.

Each audience is summarised by min-hashes: two posts share any one of them with a
probability equal to their similarity.  Posts that share several are compared exactly.

Accounts that act on almost every post would put all of these into one bucket.  A bucket
that is too full is therefore divided by further min-hashes, and what is alike even then
by chance.  Posts alike through such an account alone are the more similar the fewer other
users they have, so each post of a full bucket also meets the smallest audiences there.
The pairs to compare thus grow with the number of posts, not with its square.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.session import settled

BUCKET_POSTS = 100  # most posts of a bucket that are all compared with one another
DEPTH = 4  # min-hashes that may divide a bucket
AUDIENCE = ["users", "x", "y"]  # size and two digests: equal for equal audiences only


def _signatures(audience: DataFrame, hashes: int) -> DataFrame:
    """Per post: size and digests of its audience, and the min-hashes."""
    return audience.groupBy("post_id").agg(
        F.count("*").alias("users"),
        F.bit_xor(F.xxhash64("user_id")).alias("x"),
        F.bit_xor(F.xxhash64("user_id", F.lit("y"))).alias("y"),
        F.array(*(F.min(F.xxhash64("user_id", F.lit(k))) for k in range(hashes))).alias("least"),
    )


def _keys(posts: DataFrame, hashes: int) -> DataFrame:
    """post (users, post_id), k, b1, b2, ..: the buckets of each post, from coarse to fine, for each min-hash."""
    each = posts.select(F.struct("users", "post_id").alias("post"), "least", F.explode(F.sequence(F.lit(0), F.lit(hashes - 1))).alias("k"))
    finer = (F.xxhash64("k", *(F.get("least", (F.col("k") + i) % hashes) for i in range(d))).alias(f"b{d}") for d in range(1, DEPTH + 1))
    return each.select("post", "k", *finer)


def _candidates(posts: DataFrame, hashes: int) -> DataFrame:
    """a, b, depth: posts (users, post_id) that share a bucket, the smaller audience first."""
    rest = keys = _keys(posts, hashes)
    found, fulls = [], []
    # The first bucket that is not too full; where every depth is, the deepest one is cut into parts.
    for depth in range(1, DEPTH + 1):
        bucket = F.col(f"b{depth}").alias("bucket")
        full = settled(rest.groupBy(bucket).agg(F.count("*").alias("n")).where(F.col("n") > BUCKET_POSTS))
        fulls.append(full)
        placed = rest.withColumn("bucket", bucket)
        found.append(placed.join(full, "bucket", "left_anti").select("post", F.lit(depth).alias("depth"), "bucket", F.lit(0).cast("long").alias("part")))
        rest = placed.join(full, "bucket").drop("bucket", "n") if depth < DEPTH else placed.join(full, "bucket")
    part = F.pmod(F.xxhash64("post", "k"), F.ceil(F.col("n") / BUCKET_POSTS))
    found.append(rest.select("post", F.lit(DEPTH).alias("depth"), "bucket", part.alias("part")))
    buckets = settled(reduce(DataFrame.union, found))
    a, b = (buckets.withColumnRenamed("post", side) for side in "ab")
    near = a.join(b, ["depth", "bucket", "part"]).where(F.col("a") < F.col("b")).select("a", "b", "depth")

    crowd = settled(keys.withColumnRenamed("b1", "bucket").join(fulls[0], "bucket").select("bucket", F.col("post").alias("b")))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("b"))
    smallest = crowd.withColumn("place", place).where(F.col("place") <= BUCKET_POSTS).select("bucket", F.col("b").alias("a"))
    return near.union(smallest.join(crowd, "bucket").where(F.col("a") < F.col("b")).select("a", "b", F.lit(1).alias("depth")))


def _similar(audience: DataFrame, posts: DataFrame, min_similarity: float, hashes: int) -> DataFrame:
    """a, b, similarity of posts with different audiences, each pair once."""
    pairs = (
        _candidates(posts, hashes)
        .where(F.col("a.users") >= min_similarity * F.col("b.users"))
        .groupBy("a", "b")
        .agg(F.sum("depth").alias("shared"))
        .where(F.col("shared") >= max(1, int(min_similarity * hashes / 2)))
        .select(F.col("a.post_id").alias("a"), F.col("b.post_id").alias("b"), (F.col("a.users") + F.col("b.users")).alias("users"))
    )
    # The smaller audience is looked up in the larger one.
    both = (
        pairs.join(audience.select(F.col("post_id").alias("a"), "user_id"), "a")
        .join(audience.select(F.col("post_id").alias("b"), "user_id"), ["b", "user_id"])
        .groupBy("a", "b", "users")
        .agg(F.count("*").alias("both"))
    )
    return both.select("a", "b", (F.col("both") / (F.col("users") - F.col("both"))).alias("similarity")).where(
        F.col("similarity") >= min_similarity
    )


def related_posts(feed: DataFrame, k: int = 10, min_similarity: float = 0.2) -> DataFrame:
    """post_id, related_id, similarity: up to ``k`` posts with the most similar audience.

    An audience is the distinct users with any row for the post.  Similarity is the number
    of users in both audiences over those in either; it is exact, and never below
    ``min_similarity``.  Some related posts may be missed: at the least similarity allowed
    about 3 in 100, fewer above it.  Posts without a known user have no row.
    """
    if k < 1 or not 0 < min_similarity <= 1:
        raise ValueError("k must be positive and min_similarity above 0, up to 1")
    hashes = max(32, ceil(6.4 / min_similarity))
    audience = settled(feed.select("post_id", "user_id").dropna().distinct())
    posts = settled(_signatures(audience, hashes))

    # Posts with the same audience are compared once; k + 1 of them are enough for any answer.
    place = F.row_number().over(Window.partitionBy(*AUDIENCE).orderBy("post_id"))
    shown = settled(posts.select(*AUDIENCE, "post_id", place.alias("place")).where(F.col("place") <= k + 1))
    first = shown.where("place = 1").select(*AUDIENCE, F.col("post_id").alias("first"))
    alike = shown.join(first, AUDIENCE).select("first", F.col("post_id").alias("related_id"))
    named = posts.select("post_id", *AUDIENCE).join(first, AUDIENCE).select("post_id", "first")

    links = settled(_similar(audience, posts.join(first.select(F.col("first").alias("post_id")), "post_id"), min_similarity, hashes))
    directed = links.select(F.col("a").alias("first"), F.col("b").alias("other"), "similarity").union(links.select("b", "a", "similarity"))
    best = F.row_number().over(Window.partitionBy("first").orderBy(F.desc("similarity"), "other"))
    directed = directed.withColumn("n", best).where(F.col("n") <= k)
    others = directed.join(alike.withColumnRenamed("first", "other"), "other").select("first", "related_id", "similarity")
    answers = others.union(alike.withColumn("similarity", F.lit(1.0)))

    rank = F.row_number().over(Window.partitionBy("post_id").orderBy(F.desc("similarity"), "related_id"))
    return (
        named.join(answers, "first")
        .where("post_id <> related_id")
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("post_id", "related_id", "similarity")
    )
