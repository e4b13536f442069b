"""Every job with reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import os

import pytest

from jobs_index import job
from oracle import differences, duckdb_over
from tripmart.jobs.reference_sql import reference_sql

NAMES = sorted(reference_sql())

# Jobs whose only fixed parameter ties them to the full tables (a page
# past row 1000, a cap of 100000) still run on the small odd tables.


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duckdb_over(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duckdb_over(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_at_sf001(spark, sf001, duck_sf001, name):
    assert differences(job(name)(spark, sf001), duck_sf001, reference_sql()[name]) == []


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_odd_rows(spark, odd_dir, duck_odd, name):
    if not os.path.exists(f"{odd_dir}/landed_trips.parquet"):
        pytest.skip("no odd tables")
    assert differences(job(name)(spark, odd_dir), duck_odd, reference_sql()[name]) == []
