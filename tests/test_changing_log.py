"""Stored results follow the log: a rebuild equals a first run over the same rows."""

from __future__ import annotations

import pytest

from daybook.__main__ import catalogue
from daybook.plans import jobs
from daybook.session import command_session, dataset_dir
from tests.conftest import data_dir


def _copy(spark, target: str, condition: str) -> None:
    for log in ("feed_actions", "message_actions"):
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{log}.parquet").where(condition)
        rows.write.mode("overwrite").parquet(f"{target}/{log}.parquet")


@pytest.mark.parametrize("name", ["feed_user_days", "message_user_days", "feed_actions_ingest", "message_actions_ingest"])
def test_rebuild_forgets_rows_that_left_the_log(spark, tmp_path, name):
    job, base = getattr(jobs, name), str(tmp_path / "log")
    for number, condition in enumerate(["true", "time < '2024-02-20'", "false"]):
        _copy(spark, base, condition)
        fresh = str(tmp_path / f"fresh{number}")
        _copy(spark, fresh, condition)
        assert sorted(map(str, job(spark, base).collect())) == sorted(map(str, job(spark, fresh).collect()))


def test_a_uri_has_one_folder_from_any_working_directory(spark, tmp_path, monkeypatch):
    here = dataset_dir(spark, "hdfs://store/logs", "reports")
    monkeypatch.chdir(tmp_path)
    assert dataset_dir(spark, "hdfs://store/logs/", "reports") == here


def test_command_line_keeps_the_submitted_session(spark):
    before = spark.sparkContext.master, spark.conf.get("spark.sql.shuffle.partitions")
    session = command_session()
    assert (session.sparkContext.master, session.conf.get("spark.sql.shuffle.partitions")) == before
    assert "feed_kpis" in catalogue()


def test_feed_report_reads_the_window_only(spark):
    from daybook.plans import bundle
    from daybook.plans.jobs import _tables

    tables = _tables(spark, data_dir("sf0.001"), "2024-03-04", with_messages=False)
    plan = bundle.gathered(tables, (bundle.FEED_BUNDLE,))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("feed_actions") + plan.count("Relation [") == 1
    assert "2024-02-26" in plan and "2024-03-04" in plan
