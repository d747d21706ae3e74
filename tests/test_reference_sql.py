"""Every relational job equals its reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import pytest

from flowsight import jobs
from flowsight.plans.reference_sql import SQL_DIR, reference_queries
from flowsight.testing import compare_frames, duckdb_views

CASES = sorted(reference_queries(SQL_DIR))


@pytest.fixture(scope="module")
def con(small_dir):
    return duckdb_views(small_dir)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, small_dir, con, name):
    got = getattr(jobs, name)(spark, small_dir).toPandas()
    ref = con.execute(reference_queries(SQL_DIR)[name]).df()
    assert compare_frames(got, ref) == []
