"""Reports over several days against plain Python loops over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from statistics import median

import pyarrow.parquet as pq
import pytest

from daybook import session
from daybook.operators import sessions
from daybook.plans import jobs
from daybook.sources import read_feed, read_messages
from tests.conftest import data_dir

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def logs():
    """All rows of both logs and of the delivery log, as dictionaries."""
    return {
        name: pq.read_table(f"{data_dir('odd')}/{name}.parquet").to_pylist()
        for name in ("feed_actions", "message_actions", "report_deliveries")
    }


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_weekly_audience_flow(spark, logs):
    weeks = defaultdict(set)
    for r in logs["feed_actions"] + logs["message_actions"]:
        if r["user_id"] is not None:
            day = r["time"].date()
            weeks[day - day.weekday() * DAY].add(r["user_id"])
    want, seen = [], set()
    for week in sorted(weeks):
        now, before = weeks[week], weeks.get(week - 7 * DAY, set())
        want.append((week, len(now), len(now - seen), len(now & before), len((now & seen) - before), len(before - now)))
        seen |= now
    assert rows(jobs.weekly_audience_flow(spark, data_dir("odd"))) == sorted(want, key=repr)


def test_app_sessions_daily(spark, logs):
    events = sorted(
        (r["user_id"], r["time"], service)
        for service, name in (("feed", "feed_actions"), ("messenger", "message_actions"))
        for r in logs[name]
        if r["user_id"] is not None
    )
    visits = []
    for user, time, service in events:
        if not visits or visits[-1][0] != user or time - visits[-1][2] > dt.timedelta(minutes=30):
            visits.append([user, time, time, 0, set()])
        visits[-1][2] = time
        visits[-1][3] += 1
        visits[-1][4].add(service)
    days = defaultdict(list)
    for visit in visits:
        days[visit[1].date()].append(visit)
    found = {r.date: r for r in jobs.app_sessions_daily(spark, data_dir("odd")).collect()}
    assert found.keys() == days.keys()
    for day, own in days.items():
        seconds = sum((v[2] - v[1]).total_seconds() for v in own) / len(own)
        counts = (len(own), len({v[0] for v in own}), sum(v[3] for v in own), sum(len(v[4]) == 2 for v in own))
        r = found[day]
        assert (r.sessions, r.users, r.events, r.both_services) == counts
        assert r.mean_seconds == pytest.approx(seconds)


def test_daily_visits_of_a_large_log_use_more_tasks(spark, monkeypatch):
    few = sessions.sessions(read_feed(spark, data_dir("odd")), read_messages(spark, data_dir("odd")))
    want = rows(few)
    monkeypatch.setattr(session, "TASK_ROWS", 2000)
    many = sessions.sessions(read_feed(spark, data_dir("odd")), read_messages(spark, data_dir("odd")))
    assert many.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rows(many) == want


def test_hourly_anomalies(spark, logs):
    as_of = dt.date(2024, 3, 4)
    users, counts = defaultdict(set), Counter()
    for service, name in (("feed", "feed_actions"), ("messenger", "message_actions")):
        for r in logs[name]:
            at = (r["time"].date(), r["time"].hour)
            known = r["user_id"] is not None
            if known:
                users[service, at].add(r["user_id"])
            if service == "messenger":
                counts["messages", at] += known
            elif r["action"] in ("view", "like"):
                counts[r["action"] + "s", at] += 1
    want = []
    for hour in range(24):
        for service, metric in (("feed", "users"), ("feed", "views"), ("feed", "likes"), ("messenger", "senders"), ("messenger", "messages")):
            def value(back):
                at = (as_of - back * DAY, hour)
                return len(users[service, at]) if metric in ("users", "senders") else counts[metric, at]

            before = [value(k) for k in range(2, 9)]
            usual = median(before)
            spread = median(abs(v - usual) for v in before)
            if abs(value(1) - usual) > 3 * spread:
                want.append((service, metric, hour, value(1), usual, spread))
    assert want
    assert rows(jobs.hourly_anomalies(spark, data_dir("odd"), as_of)) == sorted(want, key=repr)


def test_report_corrections(spark, logs):
    def metrics(own, service):
        users = len({r["user_id"] for r in own} - {None})
        if service == "messenger":
            sent = sum(r["user_id"] is not None for r in own)
            return {"dau": users, "messages": sent} if sent else {}
        if not own:
            return {}
        views, likes = (sum(r["action"] == a for r in own) for a in ("view", "like"))
        return {"dau": users, "posts": len({r["post_id"] for r in own}), "views": views, "likes": likes, "ctr": likes / views if views else None}

    want = {}
    for service, name in (("feed", "feed_actions"), ("messenger", "message_actions")):
        days = defaultdict(list)
        for r in logs[name]:
            days[r["time"].date()].append(r)
        for day, own in days.items():
            run = dt.datetime.combine(day + DAY, dt.time(11))
            then, now = metrics([r for r in own if r["received_at"] <= run], service), metrics(own, service)
            for metric in now:
                if then.get(metric) != now[metric]:
                    want[service, day, metric] = (then.get(metric), now[metric])
    found = {(r.service, r.date, r.metric): (r.reported_value, r.current_value) for r in jobs.report_corrections(spark, data_dir("odd")).collect()}
    assert found.keys() == want.keys() and want
    for key, values in found.items():
        assert values == pytest.approx(want[key])


def test_report_delivery_log(spark, logs):
    sent = defaultdict(list)
    for r in logs["report_deliveries"]:
        if r["status"] == "sent":
            sent[r["as_of"], r["bundle"], r["seq"]].append(r["attempted_at"])
    want = [(*part, min(times), len(times)) for part, times in sent.items()]
    assert rows(jobs.report_delivery_log(spark, data_dir("odd"))) == sorted(want, key=repr)
