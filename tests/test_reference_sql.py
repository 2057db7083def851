"""Every job with reference SQL returns exactly the rows its SQL states."""

import os

import pytest

from parcelwise.jobs import reports, warehouse
from parcelwise.plans import reference_sql
from tests.compare import assert_same_rows, duckdb_views

SQL = reference_sql()


def job(name):
    for module in (warehouse, reports):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, small_dir, name):
    got = job(name)(spark, small_dir).toPandas()
    expected = duckdb_views(small_dir).execute(SQL[name]).df()
    assert_same_rows(got, expected[list(got.columns)])
