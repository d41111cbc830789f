"""Feed metrics: change volume, replication lag and refresh cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    split,
    unix_micros,
    unix_millis,
    unix_seconds,
)

from ordermill.functions.times import (
    MICROS_PER_SECOND,
    utc_date,
    window_end,
    window_start,
)
from ordermill.model import ARRIVAL_ORDER, MESSAGE_ID_COLUMNS, ROW_ID_COLUMNS
from ordermill.operators.messages import parse_changes
from ordermill.sources.tables import read_feed

# 2**14 HyperLogLog buckets give a standard error of 0.8 percent in at most 16 KB per sketch.
SKETCH_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
# Number of keys tracked by the frequent-items sketch per potential hot row.
TRACKED_PER_HOT_ROW = 60


def approx_changed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of changed orders per day and table, with a daily rollup over ``ALL`` tables."""
    sketches = (
        parse_changes(read_feed(spark, data_dir))
        .groupBy(utc_date("arrived_at").alias("arrival_day"), "src_table")
        .agg(hll_sketch_agg("ebeln", SKETCH_BITS).alias("sketch"))
    )
    return (
        sketches.withColumn("src_table", explode(array("src_table", lit("ALL"))))
        .groupBy("arrival_day", "src_table")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_orders"))
    )


def approx_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag from source commit to arrival, per day and table."""
    percentiles = (50, 95, 99)
    lag = (unix_millis("arrived_at") - unix_millis("commit_time")).alias("lag")
    quantiles = percentile_approx(
        "lag", [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    return (
        parse_changes(read_feed(spark, data_dir))
        .filter(col("commit_time").isNotNull())
        .select(
            *MESSAGE_ID_COLUMNS,
            utc_date("arrived_at").alias("arrival_day"),
            "src_table",
            lag,
        )
        .distinct()
        .groupBy("arrival_day", "src_table")
        .agg(
            count("*").alias("changes"),
            *(
                quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
            F.max("lag").alias("max_lag_ms"),
        )
    )


def approx_hot_rows(spark: SparkSession, data_dir: str, one_in: int = 200) -> DataFrame:
    """Find mirror rows that receive at least ``1 / one_in`` of all upserts. Messages are not deduplicated.

    Each task emits one frequent-items sketch. The sketch never undercounts, so no hot row is missed, and it
    overcounts by less than 5% of the threshold.
    """
    sketch = expr(
        f"approx_top_k(concat(src_table, '|', row_key), {2 * one_in}, {TRACKED_PER_HOT_ROW * one_in})"
    )
    table, key = (
        split("item", r"\|", 2)[index].alias(name)
        for index, name in enumerate(ROW_ID_COLUMNS)
    )
    return (
        parse_changes(read_feed(spark, data_dir))
        .agg(sketch.alias("frequent"), count("*").alias("total_upserts"))
        .select(inline("frequent"), "total_upserts")
        .filter(col("count") * one_in >= col("total_upserts"))
        .select(table, key, col("count").alias("approx_upserts"), "total_upserts")
    )


def window_length_savings(
    spark: SparkSession,
    data_dir: str,
    window_lengths: Sequence[int] = (1, 15, 60, 300, 3600),
) -> DataFrame:
    """Compare the refresh count and added latency for each of ``window_lengths``, given in seconds."""
    arrival_second = window_start("arrived_at", 1)
    per_second_stats = (
        parse_changes(read_feed(spark, data_dir))
        .select(*ARRIVAL_ORDER, "ebeln")
        .distinct()
        .groupBy(arrival_second.alias("second"), "ebeln")
        .agg(
            count("*").alias("changes"),
            F.sum(unix_micros("arrived_at") - unix_micros(arrival_second)).alias(
                "micros_in"
            ),
        )
    )
    end_time = window_end("second", col("window_seconds"))
    wait_seconds = (unix_seconds(end_time) - unix_seconds("second")) * col(
        "changes"
    ) - col("micros_in") / MICROS_PER_SECOND
    sum_exprs = [F.sum("changes").alias("changes"), F.sum("waited").alias("waited")]
    return (
        per_second_stats.withColumn(
            "window_seconds", explode(lit(list(window_lengths)))
        )
        .withColumns({"end": end_time, "waited": wait_seconds})
        .groupBy("window_seconds", "end")
        .agg(*sum_exprs, count_distinct("ebeln").alias("orders"))
        .groupBy("window_seconds")
        .agg(
            *sum_exprs,
            F.sum("orders").alias("refreshes"),
            count("*").alias("busy_windows"),
            F.max("orders").alias("peak_orders"),
        )
        .withColumn("mean_wait_seconds", col("waited") / col("changes"))
        .drop("waited")
    )
