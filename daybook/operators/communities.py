"""Groups of messenger users who mostly write to each other.

The grouping aims at high modularity: much of the messages' weight inside groups, beyond
what the members' activity alone would give.  It is found level by level.  Starting with every
user alone, users move in rounds to the neighbouring group that gains most; when few still
move, each group becomes one vertex of a smaller graph and the rounds start again.  At the
end single users move once more between the groups found.
Every round is a few joins and groupings over links.  These stay where they are stored, in
buckets by one end, and meet there what is known of that user; what comes out is combined
before it is shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.session import settled, work_dir

ROUNDS = 16  # at most, per level
FEW = 0.01  # share of moving vertices at which a level ends


def links_of(msgs: DataFrame) -> DataFrame:
    """a, b, w: messages between each two users, in both directions; every link is listed from both ends."""
    pairs = (
        msgs.where("user_id <> receiver_id")
        .groupBy(F.least("user_id", "receiver_id").alias("a"), F.greatest("user_id", "receiver_id").alias("b"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    return _both_ways(pairs)


def _by_neighbour(links: DataFrame) -> DataFrame:
    """The links, stored once in buckets of ``b``, so that no later join on it shuffles them."""
    spark = links.sparkSession
    name, buckets = f"links_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = links.repartition(buckets, "b").write.bucketBy(buckets, "b").format("parquet")
    stored.option("path", f"{work_dir(spark)}/steps/{name}").saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name goes: the files lie outside the warehouse's own tables
    return table


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Links listed once (a, b, ...), listed from both ends."""
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), *pairs.columns[2:]))


def _moved(links: DataFrame, nodes: DataFrame, whole: float, turn: int) -> DataFrame:
    """Nodes (v, weight, group) after a round in which about half of them may move.

    Two neighbours that are both alone could swap places forever, so of these only the one
    with the greater number moves.  Links of vertices that stay put are left out before the
    joins, and a neighbour brings along what is known of its group.
    """

    def may_move(v: str) -> Column:
        return F.pmod(F.xxhash64(v, F.lit(turn)), F.lit(2)) == 0

    groups = nodes.groupBy("group").agg(F.sum("weight").alias("total"), (F.count(F.lit(1)) > 1).alias("shared"))
    placed = nodes.join(groups, "group")
    target = placed.select(
        F.col("v").alias("b"), F.col("group").alias("to"), F.col("total").alias("to_total"), F.col("shared").alias("to_shared")
    )
    near = (
        links.where(may_move("a"))
        .join(target, "b")
        .groupBy(F.col("a").alias("v"), "to")
        .agg(F.sum("w").alias("w"), F.max("to_total").alias("to_total"), F.max("to_shared").alias("to_shared"))
    )
    may_join = F.col("shared") | F.col("to_shared") | (F.col("to") < F.col("group"))
    stays = F.col("to") == F.col("group")
    gain = F.col("w") - F.col("weight") * (F.col("to_total") - F.when(stays, F.col("weight")).otherwise(0)) / whole
    choices = (
        near.join(placed.where(may_move("v")), "v")
        .where(stays | may_join)
        .groupBy("v")
        .agg(
            F.max(F.when(~stays, F.struct(gain.alias("gain"), (-F.col("to")).alias("minus_to")))).alias("best"),
            F.max(F.when(stays, gain)).alias("now"),
            F.first("weight").alias("weight"),
            F.first("total").alias("total"),
        )
    )
    # Without a link into its own group a vertex gains nothing there but its share of the total.
    now = F.coalesce("now", -F.col("weight") * (F.col("total") - F.col("weight")) / whole)
    movers = choices.where(F.col("best.gain") > now + 1e-9).select("v", (-F.col("best.minus_to")).alias("next"))
    return nodes.join(movers, "v", "left").select(
        "v", "weight", F.coalesce("next", "group").alias("group"), F.col("next").isNotNull().alias("moved")
    )


def _level(links: DataFrame, nodes: DataFrame, whole: float) -> DataFrame:
    """Move vertices (v, weight, group) between groups until few still gain by it."""
    count = nodes.count()
    quiet = 0
    for turn in range(ROUNDS):
        nodes = settled(_moved(links, nodes.select("v", "weight", "group"), whole, turn))
        quiet = quiet + 1 if nodes.where("moved").count() <= FEW * count else 0
        if quiet == 2:  # both halves have come to rest
            break
    return nodes.select("v", "weight", "group")


def _connected(links: DataFrame, groups: DataFrame) -> DataFrame:
    """(v, group) with each group cut into its connected parts, named by their smallest member."""
    of = groups.select(F.col("v").alias("a"), F.col("group").alias("group_a"))
    other = groups.select(F.col("v").alias("b"), F.col("group").alias("group_b"))
    inner = links.where("a < b").select("a", "b").join(other, "b").join(of, "a").where("group_a = group_b").select("a", "b")
    inner = _by_neighbour(_both_ways(settled(inner)))
    parts = groups.select("v", F.col("v").alias("part"))
    while True:
        near = inner.join(parts.select(F.col("v").alias("b"), "part"), "b").groupBy(F.col("a").alias("v")).agg(F.min("part").alias("near"))
        lower = parts.join(near, "v", "left").select("v", "part", F.least("part", "near").alias("next"))
        # Follow the name found one step further, which halves the rounds that long chains need.
        named = lower.select(F.col("v").alias("next"), F.col("next").alias("further"))
        parts = settled(
            lower.join(named, "next").select("v", F.least("next", "further").alias("part"), (F.least("next", "further") < F.col("part")).alias("changed"))
        )
        if parts.where("changed").isEmpty():
            return parts.select("v", F.col("part").alias("group"))
        parts = parts.select("v", "part")


def messenger_communities(msgs: DataFrame) -> DataFrame:
    """user_id, community (its smallest user_id) and size for every user with a link to another.

    Rows without a sender or receiver, and messages to oneself, make no link.
    """
    first = links = _by_neighbour(links_of(msgs))
    users = nodes = settled(links.groupBy(F.col("a").alias("v")).agg(F.sum("w").alias("weight")))
    whole = nodes.agg(F.sum("weight")).first()[0] or 1.0
    members = nodes.select("v", F.col("v").alias("group"))
    while True:
        moved = _level(links, nodes.withColumn("group", F.col("v")), whole)
        step = moved.select(F.col("v").alias("group"), F.col("group").alias("wider"))
        members = settled(members.join(step, "group").select("v", F.col("wider").alias("group")))
        smaller = settled(moved.groupBy(F.col("group").alias("v")).agg(F.sum("weight").alias("weight")))
        if smaller.count() == nodes.count():
            break
        a, b = (moved.select(F.col("v").alias(end), F.col("group").alias(f"group_{end}")) for end in "ab")
        joined = links.where("a < b").join(b, "b").join(a, "a").where("group_a <> group_b")
        ends = F.least("group_a", "group_b").alias("a"), F.greatest("group_a", "group_b").alias("b")
        links = _by_neighbour(_both_ways(settled(joined.groupBy(*ends).agg(F.sum("w").alias("w")))))
        nodes = smaller
    parts = _connected(first, _level(first, users.join(members, "v"), whole).select("v", "group"))
    sizes = parts.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    return parts.join(sizes, "group").select(F.col("v").alias("user_id"), F.col("group").alias("community"), "size")
