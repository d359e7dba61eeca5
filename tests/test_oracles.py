"""Each job with a SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from reelhouse import jobs
from reelhouse.oracles import oracle_queries
from tests.conftest import assert_same_rows, data_dir, duck_views

ORACLES = oracle_queries()


SCALES = os.environ.get("ORACLE_SCALES", "sf0.01,odd").split(",")


@pytest.fixture(scope="module")
def ducks():
    cons = {s: duck_views(s) for s in SCALES}
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, ducks, name, scale):
    duck = ducks[scale]
    job = getattr(jobs, name)
    df = job(spark, data_dir(scale))
    actual = [tuple(r) for r in df.collect()]
    rel = duck.sql(ORACLES[name])
    assert list(df.columns) == list(rel.columns)
    expected = [tuple(r) for r in rel.fetchall()]
    assert_same_rows(actual, expected)
