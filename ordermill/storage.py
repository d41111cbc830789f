"""Helpers for managing directories on shared storage, writing tables and estimating table sizes.

PySpark has no API for directory listings or size estimates, so this module calls the JVM. No other module does.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# A Spark local property, inherited by the threads of ``run_concurrently``.
_STAGING_FOLDER_KEY = "ordermill.briefFolder"

# Maximum open file writers per task, and the size of the row group that each one buffers.
MAX_CONCURRENT_WRITERS = 32
OPEN_ROW_GROUP_BYTES = 16 << 20
_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def shared_folder(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return _local_fallback_folder().name


@cache
def _local_fallback_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary directory for local mode. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="ordermill-", ignore_cleanup_errors=True)


def output_folder(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        str(out_dir)
        if out_dir
        else f"{shared_folder(spark)}/ordermill/{label}-{uuid.uuid4().hex}"
    )


def temporary_path(spark: SparkSession) -> str:
    """Return a unique shared path, deleted when the enclosing ``brief_staging`` (or else the application) exits."""
    if staging_dir := spark.sparkContext.getLocalProperty(_STAGING_FOLDER_KEY):
        return f"{staging_dir}/{uuid.uuid4().hex}"
    path = output_folder(spark, None, "staged")
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return f"{path}/content"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a scratch directory under the shared directory and delete it recursively on exit."""
    path = output_folder(spark, None, "scratch")
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def brief_staging(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged within this context on exit, so that they don't accumulate in long-running jobs."""
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_STAGING_FOLDER_KEY)
    with scratch_folder(spark) as staging_dir:
        sc.setLocalProperty(_STAGING_FOLDER_KEY, staging_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_STAGING_FOLDER_KEY, previous_dir)


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that fails if the path exists. Envelopes use zstd, which cuts their size to a quarter."""
    writer = rows.write.format("parquet")
    return (
        writer.option("compression", "zstd") if "msg_value" in rows.columns else writer
    )


def statistics_only_for(columns: Sequence[str]) -> dict[str, bool]:
    """Return Parquet options limiting statistics to ``columns``. On wide tables they take a quarter of write time."""
    overrides = {
        f"parquet.column.statistics.enabled#{column}": True for column in columns
    }
    return {
        "parquet.column.statistics.enabled": False,
        "parquet.size.statistics.enabled": False,
        **overrides,
    }


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and return a DataFrame that reads it back.

    ``partition_by`` is meant for low-cardinality columns. Rows are written to their partitions without sorting.
    """
    writer = parquet_writer(rows)
    if partition_by:
        with _allow_concurrent_writers(rows.sparkSession):
            writer.option("parquet.block.size", OPEN_ROW_GROUP_BYTES).partitionBy(
                *partition_by
            ).save(path)
    else:
        writer.save(path)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(rows.columns) if partition_by else written_df


@contextmanager
def _allow_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers, so that tasks don't buffer all rows to sort them by partition."""
    previous_limit = spark.conf.get(_CONCURRENT_WRITERS_SETTING)
    spark.conf.set(
        _CONCURRENT_WRITERS_SETTING, max(int(previous_limit), MAX_CONCURRENT_WRITERS)
    )
    try:
        yield
    finally:
        spark.conf.set(_CONCURRENT_WRITERS_SETTING, previous_limit)


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` for plans that read them repeatedly or iterate on them.

    Unlike a cache, the staged table survives executor loss, has a known size and supports
    column pruning. It is written to a ``temporary_path``.
    """
    return write_table(rows, temporary_path(rows.sparkSession), partition_by)


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def is_small(rows: DataFrame) -> bool:
    """Return whether the total size of the input files of ``rows`` is within the broadcast threshold.

    The optimizer's estimate shrinks with every pruned column, so it badly underestimates narrow
    projections of wide tables. Inputs of unknown size count as large. Doesn't trigger a Spark job.
    """
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        inputs.apply(index).stats().sizeInBytes() for index in range(inputs.size())
    )
    return sum(map(int, sizes)) <= broadcast_limit(rows.sparkSession)


def would_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark would broadcast ``rows`` in a join, based on its size estimate. Doesn't trigger a job."""
    return int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= broadcast_limit(rows.sparkSession)


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a directory, which must not already exist, and return its fully qualified URI."""
    file_system, hadoop_path = _resolve(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
