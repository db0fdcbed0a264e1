"""Change drivers: a case worked by hand, sums over segments, and small cities dropped without effect.

All log rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from daybook import schemas
from daybook.operators.drivers import kpi_change_drivers, segment_changes
from daybook.operators.feed import feed_kpis

AS_OF = "2024-03-10"


def log(spark, rows):
    """Rows of (day of March, user, action, os, source, city)."""
    full = [(u, 1, a, dt.datetime(2024, 3, d, 12), o, s, c, dt.datetime(2024, 3, d, 12)) for d, u, a, o, s, c in rows]
    return spark.createDataFrame(full, schemas.FEED_ACTIONS)


def random_rows(r, lack=True):
    cities = ["Riga", " riga ", "OSLO", *(f"town {k}" for k in range(60)), *([None, "unknown"] if lack else [])]
    rows = []
    for day, users in ((8, 300), (9, 360)):
        for user in range(users):
            os, source = r.choice(["iOS", "Android", *([None] if lack else [])]), r.choice(["ads", "organic"])
            city = r.choice(cities[:3]) if r.random() < 0.5 else r.choice(cities)
            rows += [(day, user, r.choice(["view", "view", "view", "like"]), os, source, city) for _ in range(r.randint(1, 5))]
    return rows + ([(9, None, "view", "iOS", "ads", "Riga")] * 7 if lack else [])


def test_a_case_worked_by_hand(spark):
    rows = [(8, u, "view", "iOS", "ads", "Riga") for u in range(10)] + [(8, u, "view", "Android", "organic", "Oslo") for u in range(10, 20)]
    rows += [(9, u, "view", "iOS", "ads", "Riga") for u in range(10)] + [(9, u, "view", "Android", "organic", " OSLO") for u in range(10, 15)]
    rows += [(8, 0, "like", "iOS", "ads", "Riga"), (9, 0, "like", "iOS", "ads", "Riga")]
    found = {(r.metric, r.attributes): r for r in kpi_change_drivers(log(spark, rows), AS_OF).collect()}
    # Five Android users of Oslo left; the likes stayed, so CTR rose from 1/20 to 1/15.
    assert set(found) == {("dau", "platform+channel+city"), ("ctr", "platform+channel+city")}
    lost = found["dau", "platform+channel+city"]
    assert (lost.platform, lost.channel, lost.city, lost.contribution, lost.rate_effect) == ("Android", "organic", "oslo", -5.0, None)
    ctr = [r for r in kpi_change_drivers(log(spark, rows), AS_OF).where("metric = 'ctr'").collect()]
    assert sum(r.contribution for r in ctr) == pytest.approx(1 / 15 - 1 / 20)
    assert all(r.rate_effect == 0 for r in ctr)  # no segment's own rate changed


def test_parts_add_up_to_the_change(spark):
    feed = log(spark, random_rows(random.Random(3), lack=False))
    days = {r.date.day: r for r in feed_kpis(feed, AS_OF).collect()}
    parts = segment_changes(feed, AS_OF, min_percent=0).toPandas()
    ctr = parts[parts["metric"] == "ctr"]
    for one in ("platform", "channel", "city"):
        others = [a for a in ("platform", "channel", "city") if a != one]
        alone = ctr[ctr[one].notna() & ctr[others].isna().all(axis=1)]
        assert alone["contribution"].sum() == pytest.approx(days[9].ctr - days[8].ctr)
    users = parts[(parts["metric"] == "dau") & parts["city"].notna() & parts["platform"].isna() & parts["channel"].isna()]
    assert users["contribution"].sum() == days[9].dau - days[8].dau


@pytest.mark.parametrize("min_percent", [0, 0.5, 1, 5])
def test_dropping_small_cities_changes_nothing(spark, min_percent):
    feed = log(spark, random_rows(random.Random(5)))
    pruned, every = (
        sorted(map(repr, kpi_change_drivers(feed, AS_OF, min_percent, prune).collect())) for prune in (True, False)
    )
    assert pruned == every and pruned


def test_a_missing_day_has_no_drivers(spark):
    assert kpi_change_drivers(log(spark, [(9, 1, "view", "iOS", "ads", "Riga")]), AS_OF).collect() == []
