"""Every report that has a reference SQL statement returns the same rows on Spark."""

import pytest

from tests.compare import assert_same_rows
from tickstar import jobs
from tickstar.reference_sql import all_reference_sql

# Reports that return estimates: their SQL states the exact answer and the
# estimate must stay within the report's stated error.
ESTIMATES = {"approx_distinct_contracts", "contracts_by_period"}

CASES = sorted((n, s) for n, s in all_reference_sql().items() if n not in ESTIMATES)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_small_scale(spark, small_dir, name, sql):
    job = getattr(jobs, name)
    assert_same_rows(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, sql):
    job = getattr(jobs, name)
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_contracts_of_any_period_within_five_percent(spark, request, data):
    from tests.compare import duckdb_rows

    folder = request.getfixturevalue(data)
    exact = {r[:2]: r[2] for r in duckdb_rows(all_reference_sql()["contracts_by_period"], folder)[1]}
    got = {tuple(r)[:2]: r["contracts"] for r in jobs.contracts_by_period(spark, folder).collect()}
    assert set(got) == set(exact) and all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
