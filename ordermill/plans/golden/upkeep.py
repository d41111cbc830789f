"""Refresh cost and data freshness reports for the golden table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from ordermill.functions.times import timestamp_literal, window_start
from ordermill.functions.values import zero_if_null
from ordermill.model import REFRESH_SECONDS
from ordermill.operators.messages import parse_changes
from ordermill.operators.offsets import unconfirmed
from ordermill.operators.tallies import message_count, partial_message_counts
from ordermill.plans.feed.integrity import consumer_positions
from ordermill.plans.golden.items import golden_exclusion_reasons
from ordermill.sources.tables import read_feed


def golden_refresh_cost(
    spark: SparkSession, data_dir: str, window_seconds: int = REFRESH_SECONDS
) -> DataFrame:
    """Count the golden rows recomputed for each changed order, to show which orders drive the job's load.

    A refresh compares the whole order regardless of change size, and a sink without change detection would
    rewrite it. Row counts come from the mirror tables, so orders that exist only in the feed have zero cost.
    """
    window = window_start("arrived_at", window_seconds).alias("window")
    activity = (
        partial_message_counts(
            parse_changes(read_feed(spark, data_dir)), "ebeln", window
        )
        .groupBy("ebeln")
        .agg(
            message_count().alias("changes"),
            count_distinct("window").alias("refreshes"),
        )
    )
    rows_rewritten = col("refreshes") * col("golden_rows")
    return _with_golden_row_count(activity, data_dir).withColumn(
        "rows_rewritten", rows_rewritten
    )


def golden_orders_behind(
    spark: SparkSession,
    data_dir: str,
    consumer_group: str = "golden_job",
    as_of: datetime | str = "2024-03-14",
    job_dir: str | None = None,
) -> DataFrame:
    """Return the orders whose golden rows may have been out of date at ``as_of`` due to pending changes.

    A change is pending if it has arrived and the consumer group's committed offset has not passed it; see
    ``consumer_positions`` for ``job_dir``. Only pending messages are parsed. ``golden_rows`` is the
    order's golden row count based on the mirror tables.
    """
    positions = consumer_positions(spark, data_dir, as_of, job_dir).filter(
        col("consumer_group") == consumer_group
    )
    pending = unconfirmed(
        read_feed(spark, data_dir).filter(col("arrived_at") < timestamp_literal(as_of)),
        positions,
    )
    orders = (
        partial_message_counts(parse_changes(pending), "ebeln")
        .groupBy("ebeln")
        .agg(
            message_count().alias("waiting_changes"),
            F.min("first_at").alias("behind_since"),
        )
    )
    return _with_golden_row_count(orders, data_dir)


def _with_golden_row_count(orders: DataFrame, data_dir: str) -> DataFrame:
    """Add each order's golden row count, computed without materializing the rows."""
    items = golden_exclusion_reasons(orders.sparkSession, data_dir)
    row_counts = items.groupBy("ebeln").agg(F.sum("golden_rows").alias("golden_rows"))
    return orders.join(row_counts, "ebeln", "left").withColumn(
        "golden_rows", zero_if_null("golden_rows")
    )
