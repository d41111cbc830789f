"""Archived envelopes: UTF-8 text files with one JSON envelope per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived lines as feed rows. Partition, offset and arrival time aren't archived, so they are null."""
    return spark.read.text(path).select(
        col("value").alias("msg_value"),
        lit(None).cast("bigint").alias("partition_id"),
        lit(None).cast("bigint").alias("msg_offset"),
        lit(None).cast("timestamp").alias("arrived_at"),
    )
