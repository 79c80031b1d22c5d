"""Every report with reference SQL returns the same rows as the SQL, on clean and on odd data."""

import pytest

from compare import diff_rows, duck_query
from tillpoint import jobs
from tillpoint.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_sql_small_scale(spark, sf_small, name):
    got = getattr(jobs, name)(spark, sf_small).toPandas()
    want = duck_query(REFERENCE_SQL[name], sf_small)
    assert diff_rows(got, want) == ""


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_sql_odd_rows(spark, odd_dir, name):
    got = getattr(jobs, name)(spark, odd_dir).toPandas()
    want = duck_query(REFERENCE_SQL[name], odd_dir)
    assert diff_rows(got, want) == ""
