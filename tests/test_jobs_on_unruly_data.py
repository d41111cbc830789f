"""The jobs equal their SQL on dirty data too, by the ways of large data and across restarts.

Streams get the shuffled feed in three parts and are restarted for each, so late messages, copies
and versions of a row fall into different batches.
"""

import pytest

from ordermill.reference_sql import reference_sql
from ordermill.streaming import ingest, monitors
from tests.support.builders import append_to_feed
from tests.support.compare import JOBS_WITH_SQL, assert_same_rows, run_ahead, run_sql
from tests.support.unruly import write_fuzz_data


@pytest.fixture(scope="module")
def results(request, spark, as_if_large, tmp_path_factory):
    root = tmp_path_factory.mktemp("unruly")
    whole, _ = write_fuzz_data(root / "whole")

    def in_parts(job, folder):
        data_dir, rest = write_fuzz_data(folder / "data", feed_share=1 / 3)
        for part in (rest[::2], rest[1::2]):
            job(spark, data_dir, str(folder / "out"))
            append_to_feed(data_dir, part)
        return job(spark, data_dir, str(folder / "out"))

    def run(name):
        job = JOBS_WITH_SQL[name]
        is_stream = job.__module__ in (ingest.__name__, monitors.__name__)
        result = in_parts(job, root / name) if is_stream else job(spark, whole)
        return result.toArrow(), run_sql(reference_sql(name), whole)

    with run_ahead(request, run) as started:
        yield started


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_equals_its_sql(results, name):
    actual, expected = results[name].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
