"""Readers for the input tables, each stored in the data directory as a ``<name>.parquet`` file or directory.

Schemas are explicit rather than inferred, so opening a table doesn't trigger a Spark job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.envelope import build_string_schema
from ordermill.model import LOOKUPS, SourceTable

FEED = "change_feed"
FIELD_CONFIG = "field_config"
OFFSET_COMMITS = "offset_commits"

FEED_SCHEMA = (
    "msg_key string, msg_value string, topic string, "
    "partition_id bigint, msg_offset bigint, arrived_at timestamp"
)
COMMITS_SCHEMA = (
    "commit_id bigint, consumer_group string, partition_id bigint, "
    "next_offset bigint, committed_at timestamp"
)
_REQUESTS_SCHEMA = "request_id bigint, ebeln string, requested_at timestamp"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name.lower()}.parquet"


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retained change feed."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, FEED))


def read_mirror(
    spark: SparkSession, data_dir: str, table: SourceTable, *extra_columns: str
) -> DataFrame:
    """Read a mirror's snapshot from before the feed, with the columns of ``table`` and any ``extra_columns``."""
    schema = table.with_columns(*extra_columns).schema()
    return spark.read.schema(schema).parquet(table_path(data_dir, table.name))


def read_mirrors(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[SourceTable],
    row_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Return mirrors keyed by table name, optionally applying ``row_filter`` to each."""
    mirrors = {table.name: read_mirror(spark, data_dir, table) for table in tables}
    return (
        {name: row_filter(df) for name, df in mirrors.items()}
        if row_filter
        else mirrors
    )


def read_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    def read_lookup(name: str, *columns: str) -> DataFrame:
        return spark.read.schema(build_string_schema(columns)).parquet(
            table_path(data_dir, name)
        )

    return {
        lookup.name: read_lookup(
            lookup.name, lookup.code, "spras", lookup.text, "mandt"
        )
        for lookup in LOOKUPS
    }


def read_offset_commits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMMITS_SCHEMA).parquet(path)


def read_refresh_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(_REQUESTS_SCHEMA).parquet(
        table_path(data_dir, "refresh_requests")
    )
