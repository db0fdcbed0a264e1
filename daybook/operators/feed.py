"""Daily metrics of the news feed.

The feed log is the largest input, with one automated account holding a large
share of the rows.  Every metric here is therefore computed in two levels:
first per (day, user) -- a grouping whose partial aggregation runs before the
shuffle, so a hot account collapses to one row per task -- and then per day
over the much smaller user-day rows.  Exact distinct users become a plain
count of user-day rows, and no aggregate needs Spark's ``Expand`` of the input.

Counting rules shared by all operators: ``views`` and ``likes`` count rows
whose ``action`` is exactly ``'view'`` or ``'like'`` (repeats count every time,
null users included); ``dau`` counts distinct non-null ``user_id``; ``ctr`` is
``likes / views`` unrounded, NULL when there are no views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import REPORT_DAYS, dated_rows, window_rows
from daybook.functions.numeric import ratio
from daybook.functions.text import clean_city

IOS = "iOS"
ANDROID = "Android"
VIEW = "view"
LIKE = "like"


def is_view():
    return F.col("action") == VIEW


def is_like():
    return F.col("action") == LIKE


def user_day_base(rows: DataFrame) -> DataFrame:
    """One row per (date, user_id), the null user included as its own group.

    ``os`` is the greatest non-null platform value of the user that day by code
    point, so a user on both ``iOS`` and ``Android`` counts as ``iOS``.
    """
    return rows.groupBy("date", "user_id").agg(
        F.max("os").alias("os"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_view()).alias("views"),
        F.count_if(is_like()).alias("likes"),
    )


def day_totals(base: DataFrame) -> DataFrame:
    """dau, views, likes and ctr per day from the user-day rows."""
    return base.groupBy("date").agg(
        F.count("user_id").alias("dau"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
    ).withColumn("ctr", ratio("likes", "views"))


def day_summary(base: DataFrame) -> DataFrame:
    """dau, views, likes, ctr and the platform split per day, in one aggregation.

    Platform counts take only user-days with a user; ``dau`` is 0 on a day
    whose rows all lack one.
    """
    known = F.col("user_id").isNotNull()
    return base.groupBy("date").agg(
        F.count("user_id").alias("dau"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        F.count_if(known & (F.col("os") == IOS)).alias("ios_users"),
        F.count_if(known & (F.col("os") == ANDROID)).alias("android_users"),
    ).withColumn("ctr", ratio("likes", "views"))


def day_posts(rows: DataFrame) -> DataFrame:
    """Distinct posts acted on per day, whatever the action or user."""
    return rows.groupBy("date").agg(F.count_distinct("post_id").alias("posts"))


def day_platforms(base: DataFrame) -> DataFrame:
    """Users per platform per day, each user-day under its one platform."""
    return (
        base.where(F.col("user_id").isNotNull())
        .groupBy("date")
        .agg(
            F.count_if(F.col("os") == IOS).alias("ios_users"),
            F.count_if(F.col("os") == ANDROID).alias("android_users"),
        )
    )


def activity_of(rows: DataFrame) -> DataFrame:
    """date, dau, posts, views, likes, ctr for the days present in ``rows``."""
    totals = day_totals(user_day_base(rows))
    return totals.join(day_posts(rows), "date").select(
        "date", "dau", "posts", "views", "likes", "ctr"
    )


def feed_kpis(feed: DataFrame, as_of) -> DataFrame:
    """Daily DAU, views, likes and CTR for the 7 days before ``as_of``."""
    return day_totals(user_day_base(window_rows(feed, as_of))).select(
        "date", "dau", "views", "likes", "ctr"
    )


def feed_activity(feed: DataFrame, as_of) -> DataFrame:
    """``feed_kpis`` plus the distinct posts acted on each day."""
    return activity_of(window_rows(feed, as_of))


def feed_platform_split(feed: DataFrame, as_of) -> DataFrame:
    """Daily iOS and Android users for the 7 days before ``as_of``."""
    return day_platforms(user_day_base(window_rows(feed, as_of)))


def feed_daily_history(feed: DataFrame) -> DataFrame:
    """``feed_activity`` for every day of the log, broken clocks included."""
    return activity_of(dated_rows(feed))


def feed_user_days(feed: DataFrame) -> DataFrame:
    """One row per (date, non-null user) with platform, events, views, likes, posts."""
    return (
        dated_rows(feed)
        .where(F.col("user_id").isNotNull())
        .groupBy("date", "user_id")
        .agg(
            F.max("os").alias("os"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(is_view()).alias("views"),
            F.count_if(is_like()).alias("likes"),
            F.count_distinct("post_id").alias("posts"),
        )
    )


def ctr_by(feed: DataFrame, as_of, column: str) -> DataFrame:
    """Daily users, views, likes and CTR per stored value of ``column`` (NULL is a value)."""
    per_user = (
        window_rows(feed, as_of)
        .groupBy("date", column, "user_id")
        .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
    )
    return (
        per_user.groupBy("date", column)
        .agg(
            F.count("user_id").alias("users"),
            F.sum("views").alias("views"),
            F.sum("likes").alias("likes"),
        )
        .withColumn("ctr", ratio("likes", "views"))
    )


def ctr_by_platform(feed: DataFrame, as_of) -> DataFrame:
    return ctr_by(feed, as_of, "os")


def ctr_by_source(feed: DataFrame, as_of) -> DataFrame:
    return ctr_by(feed, as_of, "source")


def post_daily_stats(feed: DataFrame) -> DataFrame:
    """Views, likes, reach (distinct users) and CTR of every post on every day it was acted on."""
    per_user = (
        dated_rows(feed)
        .groupBy("date", "post_id", "user_id")
        .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
    )
    return (
        per_user.groupBy("date", "post_id")
        .agg(
            F.sum("views").alias("views"),
            F.sum("likes").alias("likes"),
            F.count("user_id").alias("users"),
        )
        .withColumn("ctr", ratio("likes", "views"))
    )


def top_posts_daily(feed: DataFrame, as_of, k: int = 10) -> DataFrame:
    """The ``k`` most viewed posts of each window day, ties to the smaller post_id.

    ``row_number() <= k`` lets Spark cut each day to ``k`` rows inside every
    task before the shuffle (a window group limit), so a day's posts are never
    gathered in one task.
    """
    per_post = (
        window_rows(feed, as_of)
        .groupBy("date", "post_id")
        .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
        .where(F.col("views") > 0)
    )
    order = Window.partitionBy("date").orderBy(F.col("views").desc(), F.col("post_id").asc())
    return (
        per_post.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("date", "rank", "post_id", "views", "likes")
    )


def hourly_feed_activity(feed: DataFrame, as_of, days: int = REPORT_DAYS) -> DataFrame:
    """Users, views and likes per (date, hour of day) in the window."""
    per_user = (
        window_rows(feed, as_of, days)
        .withColumn("hour", F.hour("time"))
        .groupBy("date", "hour", "user_id")
        .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
    )
    return per_user.groupBy("date", "hour").agg(
        F.count("user_id").alias("users"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
    )


def dau_by_city(feed: DataFrame, as_of) -> DataFrame:
    """Daily distinct users per cleaned city.

    Cleaning needs Unicode normalisation, which has no built-in Spark function,
    so the small Python helper runs once per distinct raw city value rather
    than once per row, and the cleaned names join back to the user-days.
    """
    user_cities = (
        window_rows(feed, as_of)
        .where(F.col("user_id").isNotNull())
        .select("date", "city", "user_id")
        .distinct()
    )
    names = (
        user_cities.select(F.col("city").alias("raw_city"))
        .distinct()
        .withColumn("clean", clean_city(F.col("raw_city")))
    )
    return (
        user_cities.join(names, user_cities["city"].eqNullSafe(names["raw_city"]))
        .groupBy("date", F.col("clean").alias("city"))
        .agg(F.count_distinct("user_id").alias("dau"))
    )
