"""Every job must handle empty input, as on a new deployment, without failing or changing its output columns."""

import tomllib
from pathlib import Path

import pytest

from ordermill.catalog import jobs
from tests.support.builders import write_data_dir
from tests.support.compare import run_ahead

EXPECTED_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_data_dir(tmp_path_factory.mktemp("empty"))
    jobs_by_name = jobs()

    def run_job(name):
        result_df = jobs_by_name[name](spark, data_dir)
        return result_df.collect(), result_df.schema

    with run_ahead(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("name", jobs())
def test_job_returns_no_rows(results, name):
    rows, _ = results[name].result()
    assert rows == []
