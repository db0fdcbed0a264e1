"""Filtering captured pages by dated domain lists.

A list changes over time: entries add a domain or take it off again.  Each capture
is judged by the entries that were active when it was fetched, so a later change
of the list does not rewrite the past.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_ENTRIES = 500_000  # up to here the intervals are broadcast


def domain_name(name: Column) -> Column:
    """A domain in lower case without white space around it and closing dots; null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(name, r"^\s+|[\s.]+$", "")), F.lit(""))


def host_of(url: Column) -> Column:
    """The domain name that a URL leads to, without user and port; null if there is none."""
    return domain_name(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]+)", 1))


def parent_domains(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(domain, since, until) from entries (domain, listed_at, listed): until is exclusive, null if open.

    An entry holds until the next one for its domain.  Where one moment has several,
    taking off wins.  Entries with a null in any of the three columns, or without a
    name, have no effect.
    """
    moments = (
        entries.select(domain_name(F.col("domain")).alias("domain"), "listed_at", "listed")
        .where("domain IS NOT NULL AND listed_at IS NOT NULL AND listed IS NOT NULL")
        .groupBy("domain", "listed_at")
        .agg(F.min("listed").alias("listed"))
    )
    following = F.lead("listed_at").over(Window.partitionBy("domain").orderBy("listed_at"))
    return moments.withColumn("until", following).where("listed").select("domain", F.col("listed_at").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (with url and fetched_at) plus ``blocked_by`` and ``blocked``.

    blocked_by is the longest listed domain at or above the capture's host that was
    active at fetched_at, else null.  Captures without a host or fetch time are not
    blocked.  Every row and column stays, repeated rows too; columns named like the
    two added ones are replaced.
    """
    intervals = validity_intervals(entries)
    if intervals.count() <= BROADCAST_ENTRIES:
        intervals = F.broadcast(intervals)
    rows = captures.drop("blocked", "blocked_by")
    host = host_of(F.col("url"))
    # Each host and moment is judged once, however many captures share them.
    asked = rows.select(host.alias("host"), F.col("fetched_at").alias("at")).where("host IS NOT NULL AND at IS NOT NULL").distinct()
    found = (
        asked.select("host", "at", F.explode(parent_domains(F.col("host"))).alias("domain"))
        .join(intervals, "domain")
        .where("at >= since AND (until IS NULL OR at < until)")
        .groupBy("host", "at")
        .agg(F.max_by("domain", F.length("domain")).alias("blocked_by"))
    )
    same = (host == found["host"]) & (rows["fetched_at"] == found["at"])
    return rows.join(found, same, "left").select(*(rows[f"`{c}`"] for c in rows.columns), "blocked_by", F.col("blocked_by").isNotNull().alias("blocked"))
