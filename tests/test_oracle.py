"""Every job that has a SQL restatement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from reelmetrics import jobs
from reelmetrics.operators import sql as oracle
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", oracle.available())
def test_matches_sql(spark, folder_mid, name):
    df = jobs.JOBS[name](spark, folder_mid)
    assert_same(df, duck(folder_mid), oracle.statement(name))


@pytest.mark.parametrize("name", oracle.available())
def test_matches_sql_on_odd_rows(spark, folder_odd, name):
    df = jobs.JOBS[name](spark, folder_odd)
    assert_same(df, duck(folder_odd), oracle.statement(name))
