"""Helpers for running streams in micro-batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import pairwise
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.times import timestamp_literal
from ordermill.settings import Settings, folder_settings
from ordermill.sinks.keyed_table import KeyedTable
from ordermill.sources.streams import TopicFeed
from ordermill.storage import brief_staging, output_folder

# Takes a micro-batch and an idempotency token that is stable across replays of that batch.
BatchWriter = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Period:
    """An arrival-time interval ``[start, end)``. Each interval and ``reader`` pair has its own checkpoint."""

    start: datetime | str | None = None
    end: datetime | str | None = None
    reader: str | None = None

    def holds(self) -> Column:
        arrived_at = col("arrived_at")
        start_filter = (
            arrived_at >= timestamp_literal(self.start) if self.start else lit(True)
        )
        return (
            start_filter & (arrived_at < timestamp_literal(self.end))
            if self.end
            else start_filter
        )

    @property
    def progress_folder(self) -> str:
        parts = {"of": self.reader, "from": self.start, "until": self.end}
        suffix = "".join(f" {label} {value}" for label, value in parts.items() if value)
        return re.sub(r"\W+", "-", f"progress{suffix}")


ALL_TIME = Period()


def split_into_periods(boundaries: Sequence[datetime | str]) -> list[Period]:
    """Split the unbounded time range into periods at ``boundaries``, which must be in ascending order."""
    return [Period(start, end) for start, end in pairwise([None, *boundaries, None])]


def start(
    stream: DataFrame,
    batch_writer: BatchWriter,
    settings: Settings,
    compacting: Sequence[KeyedTable] = (),
    period: Period = ALL_TIME,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Run one micro-batch per refresh window, resuming from the checkpoint in ``output_dir``.

    The idempotency token includes the query ID, which is tied to the checkpoint, so a stream started
    from scratch is never mistaken for a replay. The tables in ``compacting`` are compacted round-robin,
    so each batch runs at most one compaction.
    """
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with brief_staging(spark):
            batch_writer(batch, f"{query_id}.{batch_id}")
        if compacting:
            compacting[batch_id % len(compacting)].compact(settings.compact_after)

    filtered = stream if period == ALL_TIME else stream.filter(period.holds())
    trigger = (
        {"availableNow": True}
        if until_caught_up
        else {"processingTime": f"{settings.window_seconds} seconds"}
    )
    checkpoint_dir = f"{settings.output_dir}/{period.progress_folder}"
    return (
        filtered.writeStream.foreachBatch(write_batch)
        .trigger(**trigger)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def catch_up(
    stream: DataFrame,
    batch_writer: BatchWriter,
    settings: Settings,
    compacting: Sequence[KeyedTable] = (),
    period: Period = ALL_TIME,
) -> None:
    """Process all currently available data without waiting between batches, then stop."""
    start(
        stream, batch_writer, settings, compacting, period, until_caught_up=True
    ).awaitTermination()


def settings_for(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings_file: str | Path | None = None,
) -> Settings:
    """Build settings for a job that reads ``data_dir`` and writes to ``out_dir`` or a new directory."""
    return folder_settings(
        data_dir, output_folder(spark, out_dir, "stream"), settings_file
    )


def isolate_stream_settings(settings: Settings, name: str) -> Settings:
    """Derive settings from the main job's for an additional stream, with its own directory and Kafka consumer group."""
    feed = settings.feed
    if isinstance(feed, TopicFeed):
        feed = replace(feed, consumer_group=f"{feed.consumer_group}-{name}")
    return replace(settings, feed=feed, output_dir=f"{settings.output_dir}/{name}")
