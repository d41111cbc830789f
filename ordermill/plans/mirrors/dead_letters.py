"""Repair, replay and report on dead-lettered messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.types import DataType

from ordermill.functions.columns import any_of
from ordermill.functions.values import as_typed, normalize_notation, is_invalid
from ordermill.model import (
    ARRIVAL_ORDER,
    BAD_VALUE,
    MESSAGE_ID_COLUMNS,
    QUANTITY_TYPE,
    ROW_ID_COLUMNS,
    STORED,
    TABLES,
    SourceTable,
)
from ordermill.operators.images import flatten, parse_whole_messages
from ordermill.operators.messages import (
    image_value,
    is_stored,
    parse_messages,
    per_table,
)
from ordermill.operators.repeats import split_by_key_bitmap, deduplicate_messages
from ordermill.operators.skew import spread_join
from ordermill.session import run_concurrently
from ordermill.sinks.stores import DeadLetters, Mirror
from ordermill.sources.layouts import full_width_tables
from ordermill.sources.tables import FIELD_CONFIG, read_feed, table_path
from ordermill.storage import output_folder, stage


def dead_letter_repair_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair dead letters by normalizing their number and date formats, then replay them.

    Each is ``applied`` to the mirrors in ``out_dir``, ``superseded`` by a later message for its row,
    or ``unrepairable`` and kept as a dead letter. Applied rows retain their original arrival order,
    so they cannot overwrite newer data.
    """
    output_root = output_folder(spark, out_dir, "repaired")
    tables = full_width_tables(
        spark, [t for t in TABLES if t.typed], table_path(data_dir, FIELD_CONFIG)
    )
    stored_df, failed_df = _split_stored_and_failed(spark, data_dir)
    dead_letters = parse_whole_messages(failed_df.drop(*ROW_ID_COLUMNS), tables)
    dead_letters = stage(
        dead_letters.withColumn(
            "repaired", ~per_table(tables, _is_invalid_after_repair)
        )
    )

    arrival = struct(*ARRIVAL_ORDER)
    is_repaired = col("repaired")
    valid_df = stored_df.unionByName(
        dead_letters.filter(is_repaired).select(stored_df.columns)
    )
    latest_arrivals = valid_df.groupBy(*ROW_ID_COLUMNS).agg(
        F.max(arrival).alias("latest")
    )
    replay_status = (
        when(~is_repaired, "unrepairable")
        .when(arrival < col("latest"), "superseded")
        .otherwise("applied")
    )
    classified_df = stage(
        spread_join(
            dead_letters, latest_arrivals, ROW_ID_COLUMNS, "left", by=MESSAGE_ID_COLUMNS
        ).withColumn("result", replay_status)
    )

    def replay(table: SourceTable) -> None:
        Mirror(spark, output_root, table).upsert(
            flatten(classified_df.filter("result = 'applied'"), table, _repaired_value)
        )

    write_unrepairable = partial(
        DeadLetters(spark, output_root).add, classified_df.filter(~is_repaired)
    )
    run_concurrently(
        spark, [write_unrepairable, *(partial(replay, table) for table in tables)]
    )
    quantity = when(is_repaired, _repaired_value(image_value("menge"), QUANTITY_TYPE))
    return classified_df.select(
        *MESSAGE_ID_COLUMNS, *ROW_ID_COLUMNS, "result", quantity.alias("menge")
    )


def dead_letter_open_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows whose mirror copy is stale because their latest messages all failed."""
    stored_df, failed_df = _split_stored_and_failed(spark, data_dir)
    arrival = struct(*ARRIVAL_ORDER)
    last_stored_df = stored_df.groupBy(*ROW_ID_COLUMNS).agg(
        F.max(arrival).alias("last_stored")
    )
    return (
        spread_join(
            failed_df.drop("msg_value"),
            last_stored_df,
            ROW_ID_COLUMNS,
            "left",
            by=MESSAGE_ID_COLUMNS,
        )
        .filter(col("last_stored").isNull() | (arrival > col("last_stored")))
        .groupBy(*ROW_ID_COLUMNS)
        .agg(
            count("*").alias("open_failures"),
            F.min("arrived_at").alias("failing_since"),
            F.max("last_stored.arrived_at").alias("last_stored_at"),
        )
    )


def _split_stored_and_failed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the feed into stored messages and those with an invalid value, in a single scan.

    Both have row ID and arrival columns. Failed messages are deduplicated and include their payload.
    Stored messages for rows that never failed are pruned as far as possible without a shuffle.
    """
    parsed_df = parse_messages(read_feed(spark, data_dir)).filter(
        col("outcome").isin(STORED, BAD_VALUE)
    )
    payload = col("msg_value")
    messages = stage(
        parsed_df.select(
            *ROW_ID_COLUMNS,
            *ARRIVAL_ORDER,
            when(~is_stored(), payload).alias("msg_value"),
        )
    )
    failed_df = messages.filter(payload.isNotNull())
    stored_df, _ = split_by_key_bitmap(
        messages.filter(payload.isNull()).drop(payload),
        failed_df.select(*ROW_ID_COLUMNS),
    )
    return stored_df, deduplicate_messages(failed_df)


def _repaired_value(text: Column, kind: DataType) -> Column:
    return as_typed(normalize_notation(text, kind), kind)


def _is_invalid_after_repair(table: SourceTable) -> Column:
    return any_of(
        is_invalid(normalize_notation(image_value(name), data_type), data_type)
        for name, data_type in table.typed
    )
