"""Task-level I/O and memory metrics collected from a Spark event log."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class TaskPeaks:
    """Per-task maximums, in bytes, of input plus shuffle read, shuffle write and peak execution memory."""

    read: int
    shuffled: int
    memory: int


def measure_task_peaks(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> TaskPeaks:
    """Run ``action`` and return its peak task metrics. Events are logged to ``log_dir``, which must not exist."""
    return TaskPeaks(
        *map(max, zip(*map(_task_sizes, _collect_task_metrics(spark, log_dir, action))))
    )


def rows_read(spark: SparkSession, log_dir: Path, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows read from files. Events are logged to ``log_dir``, which must not exist."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in _collect_task_metrics(spark, log_dir, action)
    )


def _collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    log_dir.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open(encoding="utf-8") as events:
        return [
            event["Task Metrics"]
            for event in map(json.loads, events)
            if "Task Metrics" in event
        ]


def _task_sizes(task: dict) -> tuple[int, int, int]:
    shuffle_read = task["Shuffle Read Metrics"]
    bytes_read = (
        task["Input Metrics"]["Bytes Read"]
        + shuffle_read["Local Bytes Read"]
        + shuffle_read["Remote Bytes Read"]
    )
    return (
        bytes_read,
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"],
        task["Peak Execution Memory"],
    )
