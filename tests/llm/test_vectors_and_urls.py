"""Neighbour search against brute force, and list entries that change over time."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from daybook.llm.neighbours import nearest_neighbours
from daybook.llm.url_filter import judge_captures


def test_neighbours(spark):
    r = np.random.default_rng(4)
    points = r.normal(size=(400, 8)).round(2)
    points[50:90] = points[50]
    rows = [(k, v.tolist()) for k, v in enumerate(points)]
    rows += [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0, 2.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, k=5)
    got = {}
    for x in found.orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append((x.vec_id, x.score))
    assert set(got) == set(range(0, 400, 50))
    for q, near in got.items():
        distance = np.sqrt(((points - points[q]) ** 2).sum(1))
        order = [k for k in np.lexsort((np.arange(400), distance)).tolist() if k != q][:5]
        assert [k for k, _ in near] == order
        assert np.allclose([s for _, s in near], distance[order])


def test_no_usable_vectors(spark):
    assert nearest_neighbours(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"), F.lit(True)).collect() == []


def test_vectors_of_one_component(spark):
    rows = [(k, [float(x)]) for k, x in enumerate((1, 2, 4, 8, 8, 0))]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 3, k=3)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(3, 1, 4, 0.0), (3, 2, 2, 4.0), (3, 3, 1, 6.0)]


def test_captures_are_judged_by_the_list_of_their_day(spark):
    def day(n):
        return datetime(2024, 1, n)

    entries = [("bad.example", day(5), True), ("bad.example", day(9), False), ("Sub.ok.example", day(1), True), (None, day(1), True), ("x.example", None, True),
               ("dot.example.", day(1), True), (" . ", day(1), True)]
    captures = [
        (1, "http://bad.example/a", day(4)), (2, "https://u@www.BAD.example:8080/", day(5)), (3, "http://bad.example", day(9)),
        (4, "http://sub.ok.example/?q", day(2)), (5, "http://ok.example", day(2)), (6, None, day(2)), (7, "nonsense", day(2)),
        (8, "http://notbad.example", day(6)), (9, "http://bad.example", None), (2, "https://u@www.BAD.example:8080/", day(5)),
        (10, "http://dot.example./", day(2)), (11, "http://a@b:c@dot.example/x@ok.example", day(2)), (12, "http://ok.example/@dot.example", day(2)),
    ]
    out = judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp_ntz"),
        spark.createDataFrame(entries, "domain string, listed_at timestamp_ntz, listed boolean"),
    )
    assert sorted(r.page_id for r in out.where("blocked").collect()) == [2, 2, 4, 10, 11]
    assert out.count() == len(captures)
