"""Streaming sources for the change feed: a Kafka topic or retained files. Both produce the same schema."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.sources.tables import FEED_SCHEMA
from ordermill.storage import is_file

BATCH_BYTES_PER_CORE = 64 << 20
MESSAGES_PER_TASK = 10_000
_LATEST_OFFSET = -1


@dataclass(frozen=True)
class FileFeed:
    """A source of Parquet files matching ``FEED_SCHEMA``. New files are picked up as they land."""

    path: str
    max_batch_bytes: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        path = self.path
        if is_file(spark, path):
            # The file source requires a directory or a glob, so convert a single file path to a glob.
            parent_dir, separator, file_name = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        cores = spark.sparkContext.defaultParallelism
        return (
            spark.readStream.schema(FEED_SCHEMA)
            .option(
                "maxBytesPerTrigger",
                self.max_batch_bytes or cores * BATCH_BYTES_PER_CORE,
            )
            # By default a file restored with a week-old modification time is silently skipped.
            .option("maxFileAge", "3650d")
            .parquet(path)
        )


@dataclass(frozen=True)
class TopicFeed:
    """A Kafka topic source. Requires Spark's Kafka connector on the classpath.

    Reading always resumes from the checkpoint if there is one. Otherwise each partition starts from
    its entry in ``start_offsets``, which should hold the consumer group's committed offsets, or else
    from the latest offset. ``client_options``, such as SASL settings, are passed to the Kafka client.
    """

    bootstrap_servers: str
    topic: str
    consumer_group: str
    security_protocol: str = "SASL_PLAINTEXT"
    max_in_flight: int = 1_000_000
    partition_count: int | None = None
    start_offsets: Mapping[int, int] = field(default_factory=dict)
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        return {
            **{f"kafka.{name}": value for name, value in self.client_options.items()},
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.group.id": self.consumer_group,
            "kafka.security.protocol": self.security_protocol,
            "subscribe": self.topic,
            "startingOffsets": self._starting_offsets(),
            # Each micro-batch is committed before the next is read, so its size limits the in-flight messages.
            "maxOffsetsPerTrigger": str(self.max_in_flight),
            # Split skewed Kafka partitions, which would otherwise each be parsed by a single task.
            "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_topic_records(
            spark.readStream.format("kafka").options(**self.options()).load()
        )

    def _starting_offsets(self) -> str:
        if not self.start_offsets:
            return "latest"
        if not self.partition_count:
            raise ValueError(
                "Starting from committed offsets needs the topic's partition_count."
            )
        partitions = range(self.partition_count)
        return json.dumps(
            {
                self.topic: {
                    partition: self.start_offsets.get(partition, _LATEST_OFFSET)
                    for partition in partitions
                }
            }
        )


def from_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the feed schema."""
    return kafka_df.select(
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
    )
