"""Detect hours in which feed volume deviates from its seasonal baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    sqrt,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from ordermill.functions.times import SECONDS_PER_HOUR, add_seconds
from ordermill.functions.values import is_true, zero_if_null
from ordermill.operators.messages import is_routed, parse_messages
from ordermill.operators.tallies import message_count, partial_message_counts
from ordermill.sources.tables import read_feed
from ordermill.storage import stage

# An hour is flagged if it is at least this many standard deviations from the baseline...
MIN_SCORE = 5.0
# ...and its ratio of actual to expected messages is at most QUIET_RATIO or at least BUSY_RATIO.
QUIET_RATIO, BUSY_RATIO = 0.25, 1.75
# A stall can be detected without a baseline: at least MIN_HELD_UP of the hour's changes must have been
# delayed by HELD_UP_SECONDS or more.
MIN_HELD_UP, HELD_UP_SECONDS = 10, 600
# A day is active if it has at least RUNNING_SHARE of a typical day's messages. Gaps of up to MAX_SILENT_DAYS
# between active days are evaluated too, but excluded from the baseline. Messages on other days are ignored.
RUNNING_SHARE, MAX_SILENT_DAYS = 0.02, 7
# 90% of a normal distribution lies within this many standard deviations of the mean.
_Z_SCORE_90 = 1.645


def feed_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly message counts, per table and for ``ALL``, with a daily and weekly seasonal baseline.

    Returns one row per table and hour while the feed was active, including hours with no messages.
    ``anomaly`` classifies the cause using the number of changes the source committed in that hour:

    * ``stall``: few of the committed changes arrived, so replication stalled.
    * ``outage``: few arrived and few were committed.
    * ``catch_up``: many arrived, but they were committed at other times.
    * ``mass_change``: many arrived and many were committed.
    """
    hourly_counts = _with_expected_counts(_hourly_counts(read_feed(spark, data_dir)))
    expected = col("expected")
    arrived = col("messages")
    committed = col("committed")
    deviation = _anscombe_transform(arrived) - _anscombe_transform(expected)
    # Messages arrive in whole transactions, so counts are overdispersed relative to independent events.
    p90_deviation = percentile(when(col("ran"), F.abs(deviation)), 0.9).over(
        Window.partitionBy("src_table")
    )
    score, delayed = col("score"), col("held_up")
    low_threshold = expected * QUIET_RATIO
    high_threshold = expected * BUSY_RATIO
    is_low_volume = (score <= -MIN_SCORE) & (arrived <= low_threshold)
    anomaly = (
        when((delayed >= MIN_HELD_UP) & (arrived <= delayed * QUIET_RATIO), "stall")
        .when(
            is_low_volume & col("is_whole_hour"),
            when(committed > low_threshold, "stall").otherwise("outage"),
        )
        .when(
            (score >= MIN_SCORE) & (arrived >= high_threshold),
            when(committed > (expected + arrived) / 2, "mass_change").otherwise(
                "catch_up"
            ),
        )
    )
    return hourly_counts.withColumn(
        "score", deviation / greatest(p90_deviation / _Z_SCORE_90, lit(1.0))
    ).select(
        "src_table",
        timestamp_seconds(col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
        arrived,
        committed,
        F.round(expected, 2).alias("expected"),
        F.round(score, 2).alias("score"),
        anomaly.isNotNull().alias("is_anomaly"),
        anomaly.alias("anomaly"),
    )


def _hourly_counts(feed: DataFrame) -> DataFrame:
    """Count arrivals, commits and delayed commits of routed messages for every evaluated hour.

    The result has six rows per hour, regardless of feed volume.
    """
    arrival, commit = (
        floor(unix_seconds(column) / SECONDS_PER_HOUR)
        for column in ("arrived_at", "commit_time")
    )
    is_delayed = col("arrived_at") >= add_seconds("commit_time", HELD_UP_SECONDS)
    messages = parse_messages(feed).filter(is_routed())
    counts = stage(
        partial_message_counts(
            messages,
            "src_table",
            arrival.alias("arrival"),
            commit.alias("commit"),
            is_delayed.alias("is_held_up"),
        )
        .groupBy("src_table", "arrival", "commit")
        .agg(
            message_count().alias("messages"),
            message_count(col("is_held_up")).alias("held_up"),
        )
        .withColumn("src_table", explode(array("src_table", lit("ALL"))))
    )

    def sum_by_hour(hour_column: str, **sum_columns: str) -> DataFrame:
        hourly = counts.groupBy("src_table", col(hour_column).alias("hour"))
        return hourly.agg(
            *(F.sum(column).alias(name) for name, column in sum_columns.items())
        )

    join_keys = ["src_table", "hour"]
    return (
        _evaluated_hours(counts.filter("src_table = 'ALL'"))
        .withColumn("tables", counts.agg(collect_set("src_table")).scalar())
        .withColumn("src_table", explode("tables"))
        .join(sum_by_hour("arrival", messages="messages"), join_keys, "left")
        .join(
            sum_by_hour("commit", committed="messages", held_up="held_up"),
            join_keys,
            "left",
        )
        .fillna(0, ["messages", "committed", "held_up"])
    )


def _evaluated_hours(counts: DataFrame) -> DataFrame:
    """Generate every ``hour`` from the first to the last arrival of each active period; ``ran`` flags active days."""
    daily_counts = counts.groupBy(floor(col("arrival") / 24).alias("day")).agg(
        F.sum("messages").alias("messages"),
        F.min("arrival").alias("first"),
        F.max("arrival").alias("last"),
    )
    # Weight the median daily volume by message count so that nearly empty days don't skew it.
    typical_volume = daily_counts.agg(
        percentile("messages", 0.5, col("messages"))
    ).scalar()
    active_days = daily_counts.withColumn("typical", typical_volume).filter(
        col("messages") >= RUNNING_SHARE * col("typical")
    )
    day_window = Window.partitionBy("typical").orderBy("day")
    day = col("day")
    hour = col("hour")
    resume_hour = when(
        lead(day).over(day_window) - day <= MAX_SILENT_DAYS + 1,
        lead("first").over(day_window),
    )
    is_continuation = is_true(day - lag(day).over(day_window) <= MAX_SILENT_DAYS + 1)
    return (
        active_days.withColumns({"resumes": resume_hour, "continues": is_continuation})
        .withColumn(
            "hour", explode(sequence("first", coalesce(col("resumes") - 1, "last")))
        )
        .select(
            hour,
            is_true(floor(hour / 24).isin(day, floor(col("resumes") / 24))).alias(
                "ran"
            ),
            expr(
                "(continues OR hour > first) AND (resumes IS NOT NULL OR hour < last)"
            ).alias("is_whole_hour"),
        )
    )


def _with_expected_counts(hourly_counts: DataFrame) -> DataFrame:
    """Add the ``expected`` count: an hour-of-day level multiplied by a day-of-week factor.

    Both are estimated from active days, with counts capped near their median so that bursts don't
    inflate the baseline.
    """
    hour_window = Window.partitionBy("src_table", pmod("hour", lit(24)))
    weekday_window = Window.partitionBy(
        "src_table", pmod(floor(col("hour") / 24), lit(7))
    )
    is_active = col("ran")
    median = F.median(when(is_active, col("messages"))).over(hour_window)
    weekday_factor = try_divide(
        F.sum("capped").over(weekday_window),
        F.sum(when(is_active, col("level"))).over(weekday_window),
    )
    return (
        hourly_counts.withColumn(
            "capped",
            when(is_active, least("messages", 1.25 * median + 3 * sqrt(median + 1))),
        )
        .withColumn("level", avg("capped").over(hour_window))
        .withColumn("expected", zero_if_null(col("level") * weekday_factor))
    )


def _anscombe_transform(count: Column) -> Column:
    """Apply the Anscombe transform, which stabilizes the variance of Poisson counts at about 1."""
    return 2 * sqrt(count + 0.375)
