"""Intermediate tables on shared cluster storage that truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from ordermill.storage import scratch_folder, stage, write_table

Materializer = Callable[[DataFrame], DataFrame]

# Several copies of each Arrow batch for Python are held off-heap, which adds up at Spark's default of 64 MB.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
# Also delete shuffle files as each query ends, so a multi-step job only needs disk space for its largest step.
LOW_RESOURCE_SETTINGS = {
    **SMALL_BATCH_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# At this limit Spark skips its per-row batch size check. Batches of fixed-width rows are still bounded by row count.
UNLIMITED_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to a scratch table and returns that table.

    ``LOW_RESOURCE_SETTINGS`` apply within the block. On exit, the settings are restored and the tables deleted.
    """
    table_ids = count()
    with configured(spark, LOW_RESOURCE_SETTINGS), scratch_folder(spark) as folder:
        yield lambda df: write_table(df, f"{folder}/{next(table_ids)}")


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Eagerly compute a narrow result under ``SMALL_BATCH_SETTINGS``. A lazy one would use the caller's settings."""
    with configured(df.sparkSession, SMALL_BATCH_SETTINGS):
        return stage(df)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` within the block and restore the session's previous values on exit."""
    previous = {name: spark.conf.get(name) for name in settings}
    configure(spark, settings)
    try:
        yield
    finally:
        configure(spark, previous)


def configure(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)
