"""Related posts against a comparison of all pairs.  The log rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from daybook import schemas
from daybook.operators import related
from daybook.operators.related import related_posts
from daybook.sources import read_feed
from tests.conftest import data_dir


def log(spark, rows):
    time = dt.datetime(2024, 3, 1)
    return spark.createDataFrame([(u, p, "view", time, "iOS", "ads", None, time) for u, p in rows], schemas.FEED_ACTIONS)


def hit_share(found, rows, k, least):
    """Checks every row found; returns the share of the exact answer that was found."""
    audiences = defaultdict(set)
    for user, post in rows:
        if user is not None:
            audiences[post].add(user)
    got = defaultdict(dict)
    for r in found:
        assert r.related_id not in got[r.post_id] and r.related_id != r.post_id
        got[r.post_id][r.related_id] = r.similarity
    hits = total = 0
    for post, users in audiences.items():
        all_ = {p: len(users & u) / len(users | u) for p, u in audiences.items() if p != post}
        best = sorted((s for s in all_.values() if s >= least), reverse=True)[:k]
        assert len(got[post]) <= k
        assert all(s >= least and s == pytest.approx(all_[p]) for p, s in got[post].items())
        total += len(best)
        hits += sum(s >= best[-1] - 1e-12 for s in got[post].values()) if best else 0
    return hits / total


def test_planted_audiences(spark, monkeypatch):
    monkeypatch.setattr(related, "BUCKET_POSTS", 20)
    r = random.Random(2)
    rows = []
    for post in range(240):
        group = post // 8  # eight posts share most of their users
        rows += [(group * 100 + r.randrange(40), post) for _ in range(40)]
        rows += [(-1, post), (None, post)]  # one account acts on every post
    rows += [(-1, post) for post in range(1000, 1060)]  # the same audience: that account alone
    rows += [(u, post) for post in range(2000, 2060) for u in (-1, *range(post * 10, post * 10 + 1 + post % 7))]  # alike only through it
    rows += [(None, 3000)]
    found = related_posts(log(spark, rows + rows[:500]), k=5).collect()
    assert hit_share(found, rows, 5, 0.2) >= 0.95


def test_logged_posts(spark):
    feed = read_feed(spark, data_dir("sf0.001"))
    rows = [tuple(r) for r in feed.select("user_id", "post_id").collect()]
    assert hit_share(related_posts(feed).collect(), rows, 10, 0.2) >= 0.9


def test_one_row_per_post_and_min_hash(spark):
    audience = spark.createDataFrame([(post, user) for post in range(5) for user in range(3)], "post_id long, user_id long")
    assert related._keys(related._signatures(audience, 32), 32).count() == 5 * 32


def test_empty_log_and_bad_parameters(spark):
    assert related_posts(log(spark, [])).collect() == []
    for k, least in ((0, 0.2), (3, 0), (3, 1.5)):
        with pytest.raises(ValueError):
            related_posts(log(spark, []), k, least)
