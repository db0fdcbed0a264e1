"""Resending reports: only parts that were never delivered, and none twice."""

from __future__ import annotations

import pytest

from daybook.plans import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_resend_leaves_out_delivered_and_marked_parts(spark, folder):
    base = data_dir(folder)
    key = lambda r: (r["as_of"], r["bundle"], r["seq"])
    published = {tuple(r) for r in jobs.report_backfill(spark, base).collect()}
    delivered = {key(r) for r in jobs.report_delivery_log(spark, base).collect()}
    pending = jobs.report_resend(spark, base).collect()
    assert {tuple(r) for r in pending} == {r for r in published if r[4] is not None and r[:3] not in delivered}
    assert pending

    one = spark.createDataFrame([key(pending[0])], "as_of date, bundle string, seq int")
    jobs.mark_sent(spark, base, one)
    assert {key(r) for r in jobs.report_resend(spark, base).collect()} == {key(r) for r in pending[1:]}
