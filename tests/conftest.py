from __future__ import annotations

import os
from pathlib import Path

import pytest

from ordermill.operators import graphs, ordered, repeats, skew
from ordermill.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Thousands of small queries fill the JVM's default code cache, which disables the JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results are in UTC regardless of the session time zone. This zone has a DST transition during the feed.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = build_session("ordermill-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Force large-data code paths on small inputs by disabling auto-broadcast and lowering size and skew thresholds."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf_key, "-1")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "HOT_ROWS", 4)
        patch.setattr(skew, "LANE_ROWS", 4)
        patch.setattr(skew, "SIZING_BITS", 0)
        patch.setattr(skew, "MAX_LITERALS", 2)
        patch.setattr(skew, "MAX_RANGES", 3)
        patch.setattr(ordered, "SLICE_ROWS", 5)
        patch.setattr(ordered, "SAMPLES_PER_SLICE", 3)
        patch.setattr(repeats, "BITMAP_WORDS", 2)
        patch.setattr(graphs, "MAX_STRIDE_PATHS", 40)
        yield
    spark.conf.unset(conf_key)
