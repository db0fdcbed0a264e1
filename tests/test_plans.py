"""Physical plans: window filters reach the scans, no Python or cartesian steps in the hot path."""

from __future__ import annotations

import pytest

from daybook.plans import jobs
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["feed_kpis", "feed_report", "message_report", "cross_service_users",
                                  "weekly_active_users", "hourly_feed_activity", "ctr_by_platform"])
def test_window_filters_are_pushed_to_parquet(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scans_read_only_needed_columns(spark):
    text = plan(jobs.feed_kpis(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<user_id:bigint,action:string,time:timestamp_ntz>" in text


def test_top_posts_limit_runs_before_shuffle(spark):
    text = plan(jobs.top_posts_daily(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in text


def _partial_before_exchange(text: str, function: str) -> bool:
    """The plan has ``partial_<function>`` in an aggregate below a hash exchange."""
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if f"partial_{function}" in line:
            return any("Exchange hashpartitioning" in above for above in lines[:i])
    return False


@pytest.mark.parametrize(
    "name, function",
    [
        ("feed_kpis", "count"),
        ("feed_report", "max"),
        ("cross_service_users", "bit_or"),
        ("weekly_active_users", "bit_or"),
        ("first_touch", "min"),
        ("duplicate_event_report", "count"),
        ("post_daily_stats", "count"),
    ],
)
def test_hot_keys_combine_before_the_shuffle(spark, name, function):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert _partial_before_exchange(text, function), text
