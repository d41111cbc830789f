"""Check that every job with a reference SQL query matches that query on the sample data."""

import pytest

from ordermill.reference_sql import reference_sql
from tests.support.compare import JOBS_WITH_SQL, assert_same_rows, run_ahead, run_sql


@pytest.fixture(scope="module")
def results(request, spark, data_root):
    data_dir = str(data_root / "sf0.01")

    def run_job_and_reference(name):
        return JOBS_WITH_SQL[name](spark, data_dir).toArrow(), run_sql(
            reference_sql(name), data_dir
        )

    with run_ahead(request, run_job_and_reference) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, name):
    actual, expected = results[name].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
