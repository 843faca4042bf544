"""Every job that has a SQL statement of its result must agree with it."""

import pytest

from storelens import jobs
from storelens.sql_specs import spec_names
from tests.compare import assert_same

NAMES = [n for n in spec_names() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf_mid, name):
    assert_same(getattr(jobs, name)(spark, sf_mid), name, sf_mid)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), name, odd_dir)
