"""Every job with reference SQL returns what the SQL states, on the clean
small tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from compare import assert_same, duckdb_result
from conftest import data_dir
from pitwall.plans import catalog
from pitwall.plans.reference_sql import SQL_BY_JOB
from pitwall.streaming import jobs as live


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(SQL_BY_JOB))
def test_job_matches_sql(spark, name, folder):
    base = data_dir(folder)
    expected = duckdb_result(base, SQL_BY_JOB[name])
    job = getattr(catalog, name, None) or getattr(live, name)
    got = job(spark, base)
    assert_same(got, expected)
