"""Planted circles of messenger users are found.  The messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from daybook import schemas
from daybook.operators import communities
from daybook.operators.communities import messenger_communities

TIME = dt.datetime(2024, 3, 1)


def test_planted_circles(spark):
    r = random.Random(4)
    circles = [range(k * 100, k * 100 + 12) for k in range(5)]
    pairs = [(r.choice(c), r.choice(c)) for c in circles for _ in range(150)]
    pairs += [(-7, u) for c in circles for u in c]  # an automated account writes to everybody once
    pairs += [(900, 901), (901, 902), (902, 903)]  # a chain apart from all others
    pairs += [(None, 5), (5, None), (950, 950)]  # no links
    msgs = spark.createDataFrame([(a, TIME, "iOS", b, TIME) for a, b in pairs], "user_id long, time timestamp_ntz, os string, receiver_id long, received_at timestamp_ntz")
    rows = messenger_communities(msgs.select(*schemas.MESSAGE_ACTIONS.fieldNames())).collect()
    found = {x.user_id: x.community for x in rows}
    linked = {u for a, b in pairs if None not in (a, b) and a != b for u in (a, b)}
    assert found.keys() == linked and len(rows) == len(linked)
    members = defaultdict(set)
    for user, community in found.items():
        members[community].add(user)
    for circle in circles:
        assert len({found[u] for u in circle if u in found}) == 1
    assert len({found[c[0]] for c in circles}) == len(circles)
    assert all(min(m) == c for c, m in members.items())
    assert {x.community: x.size for x in rows} == Counter(found.values())
    # Every community hangs together through links among its own members.
    for group in members.values():
        reached, ahead = set(), [min(group)]
        while ahead:
            user = ahead.pop()
            if user not in reached:
                reached.add(user)
                ahead += [b if a == user else a for a, b in pairs if user in (a, b) and {a, b} <= group]
        assert reached == group


def test_no_links(spark):
    assert messenger_communities(spark.createDataFrame([(1, 1, TIME, None, TIME)], schemas.MESSAGE_ACTIONS)).collect() == []


def test_rounds_leave_the_links_in_place(spark, monkeypatch):
    """Only what is known of the users is shuffled to meet the links, also where it's too large to broadcast."""
    level, shuffles = communities._level, []

    def watched(links, nodes, whole):
        plan = links.join(nodes.withColumnRenamed("v", "b"), "b")._jdf.queryExecution().executedPlan().toString()
        shuffles.append(plan.count("Exchange hashpartitioning"))
        return level(links, nodes, whole)

    monkeypatch.setattr(communities, "_level", watched)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = [(1, 2), (2, 3), (1, 3), (3, 11), (11, 12), (12, 13), (11, 13)]
        msgs = spark.createDataFrame(pairs, "user_id long, receiver_id long")
        found = {x.user_id: (x.community, x.size) for x in messenger_communities(msgs).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert found == {u: (1, 3) for u in (1, 2, 3)} | {u: (11, 3) for u in (11, 12, 13)}
    assert len(shuffles) > 1 and set(shuffles[:-1]) == {1}  # the last level joins its users first
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("links_")]
