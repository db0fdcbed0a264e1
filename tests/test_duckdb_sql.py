"""Every query with DuckDB SQL returns the same rows as DuckDB does for that SQL."""

from __future__ import annotations

import pytest

from daybook import duckdb_sql
from daybook.plans import jobs
from tests.conftest import assert_same, data_dir, duck

PARAMS = {
    "as_of": jobs.DEFAULT_AS_OF,
    "k": 10,
    "threshold": jobs.DEFAULT_ALERT_THRESHOLD,
    "cutoff": jobs.DEFAULT_CUTOFF,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", duckdb_sql.names())
def test_query_matches_duckdb_sql(spark, name, folder):
    base = data_dir(folder)
    job = getattr(jobs, name)
    assert_same(job(spark, base), duck(base), duckdb_sql.render(name, **PARAMS))
