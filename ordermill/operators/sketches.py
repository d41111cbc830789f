"""Approximate distinct counts for many groups at once.

Spark's built-in sketches either fall back to sort-based aggregation above 128 groups per task, or keep
over a thousand buffer columns. This one uses two plain aggregations, so it stays in whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, xxhash64

from ordermill.functions.values import zero_if_null

# The relative standard error is at most 1 / sqrt(BUCKETS), or 0.8 percent.
BUCKETS = 1 << 14


def estimate_distinct(
    rows: DataFrame, group_columns: Sequence[str], value: Column
) -> DataFrame:
    """Estimate each group's non-null distinct count (``approx_distinct``) and flag whether it ``is_constant``.

    Each value is hashed to a bucket and to a point between 0 and 1, and each bucket keeps its
    minimum. The intervals below the minima are known to be empty, so the number of minima divided by
    the total length searched estimates the overall density. A task shuffles at most ``BUCKETS`` rows per group.
    """
    value_hash = col("hashed")
    buckets = (
        rows.withColumn("hashed", when(value.isNotNull(), xxhash64(value)))
        .groupBy(*group_columns, value_hash.bitwiseAND(BUCKETS - 1))
        .agg(F.min(value_hash).alias("lowest"), F.max(value_hash).alias("highest"))
    )
    num_occupied = count("lowest")
    searched_length = zero_if_null(F.sum(col("lowest") / 2.0**64 + 0.5)) + (
        BUCKETS - num_occupied
    )
    return buckets.groupBy(*group_columns).agg(
        F.round(BUCKETS * num_occupied / searched_length)
        .cast("bigint")
        .alias("approx_distinct"),
        F.min("lowest").eqNullSafe(F.max("highest")).alias("is_constant"),
    )
