"""Routing, flattening and validating the messages of a retained feed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from ordermill import model
from ordermill.functions.values import is_not_blank, is_invalid
from ordermill.model import (
    MESSAGE_ID_COLUMNS,
    SCHEDULE,
    TABLE_NAMES,
    TABLES,
    SourceTable,
    field_of,
)
from ordermill.operators.images import (
    VALUES,
    flatten,
    parse_whole_changes,
    parse_whole_messages,
)
from ordermill.operators.messages import (
    image_value,
    is_routed,
    is_stored,
    may_name_unknown_table,
    parse_headers,
    parse_messages,
    per_table,
    normalize_table_name,
)
from ordermill.operators.repeats import deduplicate_messages, deduplicate_feed
from ordermill.sources.layouts import configured_tables, read_field_lists
from ordermill.sources.tables import FIELD_CONFIG, read_feed, table_path
from ordermill.storage import output_folder, write_table


def route_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw messages partitioned by source table to ``routed/src_table=<name>``."""
    feed = read_feed(spark, data_dir)
    routed = parse_headers(feed).filter(is_routed()).select("src_table", *feed.columns)
    return write_table(
        routed,
        f"{output_folder(spark, out_dir, 'feed')}/routed",
        partition_by=["src_table"],
    )


def unroutable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages from unknown tables, suggesting a known table if the normalized name matches one."""
    unroutable = parse_headers(
        read_feed(spark, data_dir).filter(may_name_unknown_table())
    ).filter(~is_routed())
    normalized_name = normalize_table_name(col("src_table"))
    likely_table = when(normalized_name.isin(*TABLE_NAMES), normalized_name).alias(
        "likely_table"
    )
    return deduplicate_messages(
        unroutable.select(*MESSAGE_ID_COLUMNS, "src_table", likely_table, "msg_value")
    )


def parse_envelope_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed headers of every well-formed message as an audit index of the feed."""
    return (
        parse_headers(read_feed(spark, data_dir))
        .select(
            *MESSAGE_ID_COLUMNS,
            "magic",
            "msg_type",
            "src_table",
            "ebeln",
            "operation",
            "change_sequence",
            "commit_time",
            "stream_position",
            "transaction_id",
            "has_before",
        )
        .distinct()
    )


def project_configured_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each routed message to the values of its table's configured fields, in their order.

    Absent fields are null, and fields that aren't configured are left out. A name that is listed
    twice appears twice.
    """
    field_lists = read_field_lists(spark, table_path(data_dir, FIELD_CONFIG))
    tables = [
        replace(table, configured=tuple(field_lists[table.name])) for table in TABLES
    ]
    messages = parse_whole_messages(
        deduplicate_feed(read_feed(spark, data_dir)), tables
    )
    return messages.filter(is_routed()).select(*MESSAGE_ID_COLUMNS, "src_table", VALUES)


def parse_schedule_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of every schedule line as a flat, typed log with all configured fields."""
    output_table = SCHEDULE.with_columns("uzeit", "anzsn")
    (table,) = (
        table.carrying(output_table.configured)
        for table in configured_tables(spark, data_dir, [SCHEDULE])
    )
    changes = parse_whole_changes(deduplicate_feed(read_feed(spark, data_dir)), [table])
    change_log = write_table(
        flatten(changes, table),
        f"{output_folder(spark, out_dir, 'feed')}/schedule_changes",
    )
    return change_log.select(
        *MESSAGE_ID_COLUMNS, "operation", "change_sequence", *output_table.fields
    )


def validation_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field validation error that prevents a routed message from being stored, with the raw value."""

    def build_check(column: str, failure_condition: Column, error_code: str) -> Column:
        return struct(
            lit(field_of(column)).alias("field_name"),
            when(failure_condition, error_code).alias("problem"),
            image_value(column).alias("raw_value"),
        )

    def build_table_checks(table: SourceTable) -> Column:
        key_checks = (
            build_check(name, ~is_not_blank(image_value(name)), model.MISSING_KEY)
            for name in table.key
        )
        type_checks = (
            build_check(
                name,
                is_invalid(image_value(name), dtype),
                "bad_date" if dtype == model.DATE_TYPE else "bad_number",
            )
            for name, dtype in table.typed
        )
        return array(*key_checks, *type_checks)

    return (
        parse_messages(read_feed(spark, data_dir))
        .filter(is_routed() & ~is_stored())
        .select(
            *MESSAGE_ID_COLUMNS,
            "src_table",
            inline(per_table(TABLES, build_table_checks)),
        )
        .filter(col("problem").isNotNull())
        .select(*MESSAGE_ID_COLUMNS, "field_name", "src_table", "problem", "raw_value")
        .distinct()
    )
