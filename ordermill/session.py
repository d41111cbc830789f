"""Spark session configuration and helpers for concurrent actions and caching."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These settings do not affect results; the jobs also run in an externally created session.
TUNING = {
    # Envelopes compress about 20x, so even a small file is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Lets a task write to all five table directories concurrently instead of sorting its envelopes first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch needs more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JIT does not compile larger methods, which whole-stage codegen would produce for dozens of columns.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The default INT96 timestamp encoding has no statistics, which prevents data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # IN filters with up to this many order numbers skip Parquet pages by value, not just by min/max range.
    "spark.sql.parquet.pushdown.inFilterThreshold": "200",
}


def build_session(
    app_name: str = "ordermill",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name).config(
        map={**TUNING, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that short ones don't leave the cluster idle.

    They inherit the caller's job group, so stopping a stream cancels them. All actions finish
    before the first exception is re-raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse and unpersist it on exit. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
