"""Reconciliation and referential integrity checks for the mirror tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    bool_and,
    col,
    count,
    get,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from ordermill.functions.columns import (
    nested_literal,
    diff_column_names,
    to_string_array,
)
from ordermill.functions.values import as_typed
from ordermill.model import (
    ARRIVAL_ORDER,
    HEADERS,
    HISTORY,
    ITEM_KEY,
    ITEMS,
    MESSAGE_ID_COLUMNS,
    ROW_ID_COLUMNS,
    SCHEDULE,
    SHIPPING,
    TABLES,
    SourceTable,
)
from ordermill.operators.images import VALUES, parse_whole_changes
from ordermill.operators.messages import parse_changes, per_table, row_key
from ordermill.operators.mirrors import row_id, union_all
from ordermill.operators.repeats import fetch_messages, split_by_key_bitmap
from ordermill.operators.skew import last_per_key, spread_join
from ordermill.sources.layouts import full_width_tables
from ordermill.sources.tables import read_feed, read_mirror
from ordermill.storage import stage

# Metadata columns populated by the replication process.
_REPLICATION_COLUMNS = ("att_rep_time", "src_table")


def mirror_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the feed's net effect on each row it touches: insert, update or unchanged.

    Each row's latest change is compared with the mirror, ignoring replication metadata columns.
    Keys are matched first, so full rows are shuffled only where both sides have the key.
    """
    feed = read_feed(spark, data_dir)
    tables = full_width_tables(spark, seed_dir=data_dir)
    latest_arrival = F.max(struct(*ARRIVAL_ORDER)).alias("last")
    changes = parse_changes(feed).select(*ROW_ID_COLUMNS, *ARRIVAL_ORDER).distinct()
    changed_keys = stage(
        changes.groupBy(*ROW_ID_COLUMNS).agg(
            latest_arrival, count("*").alias("changes")
        )
    )

    mirror_keys = union_all(
        read_mirror(spark, data_dir, table).select(*row_id(table)) for table in TABLES
    )
    matched_changes = changed_keys.join(
        mirror_keys, list(ROW_ID_COLUMNS), "left_semi"
    ).select("last.*")
    feed_values = parse_whole_changes(
        fetch_messages(feed, matched_changes), tables
    ).select(*ROW_ID_COLUMNS, *ARRIVAL_ORDER, VALUES)

    def read_mirror_values(table: SourceTable) -> DataFrame:
        mirror_df = read_mirror(spark, data_dir, table).withColumn(
            "row_key", row_key(table.key)
        )
        mirror_df, _ = split_by_key_bitmap(mirror_df, changed_keys.select("row_key"))
        return mirror_df.select(
            *row_id(table), to_string_array(table.fields).alias("given")
        )

    is_new = col("given").isNull()
    changed_columns = when(is_new, array()).otherwise(
        sort_array(per_table(tables, _changed_columns))
    )
    net_effect = (
        when(is_new, "insert")
        .when(size("changed_columns") > 0, "update")
        .otherwise("unchanged")
    )
    return (
        union_all(
            [changed_keys, feed_values, union_all(map(read_mirror_values, tables))]
        )
        .groupBy(*ROW_ID_COLUMNS)
        .agg(
            F.max("changes").alias("changes"),
            max_by(VALUES, struct(*ARRIVAL_ORDER)).alias("sent"),
            any_value("given", True).alias("given"),
        )
        .filter(col("changes").isNotNull())
        .withColumn("changed_columns", changed_columns)
        .select(
            *ROW_ID_COLUMNS,
            net_effect.alias("net_effect"),
            "changed_columns",
            "changes",
        )
    )


def _changed_columns(table: SourceTable) -> Column:
    """Return the names of columns that differ between the ``given`` (mirror) and ``sent`` (feed) arrays.

    Typed columns are compared by value and all others as strings. Replication metadata is ignored.
    """
    columns = list(table.fields)
    ignored_columns = [lit(column) for column in _REPLICATION_COLUMNS]
    for column, data_type in table.typed:
        mirror_value, feed_value = (
            as_typed(get(side, columns.index(column)), data_type)
            for side in ("given", "sent")
        )
        ignored_columns.append(when(mirror_value.eqNullSafe(feed_value), column))
    changed_columns = diff_column_names(
        nested_literal(columns, "array<string>"), "given", "sent"
    )
    return array_except(changed_columns, array(*ignored_columns))


def mirror_order_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mirror rows that are stale because an out-of-order change arrived last."""
    sequence = col("change_sequence")
    changes = parse_changes(read_feed(spark, data_dir)).select(
        *ROW_ID_COLUMNS, sequence, *ARRIVAL_ORDER
    )
    versions = stage(
        last_per_key(changes, [*ROW_ID_COLUMNS, "change_sequence"], ARRIVAL_ORDER)
    )
    stale_rows = (
        versions.groupBy(*ROW_ID_COLUMNS)
        .agg(
            F.max(struct(*ARRIVAL_ORDER, sequence.alias("held_sequence"))).alias(
                "held"
            ),
            F.max(sequence).alias("newest_sequence"),
        )
        .select(*ROW_ID_COLUMNS, "held.*", "newest_sequence")
        .filter(col("held_sequence") < col("newest_sequence"))
    )
    return (
        spread_join(
            versions.select(*ROW_ID_COLUMNS, sequence),
            stale_rows,
            ROW_ID_COLUMNS,
            by=["change_sequence"],
        )
        .filter(sequence > col("held_sequence"))
        .groupBy(
            *ROW_ID_COLUMNS, *MESSAGE_ID_COLUMNS, "held_sequence", "newest_sequence"
        )
        .agg(count("*").alias("versions_behind"))
    )


def mirror_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mirror rows whose parent order header or order item is missing."""
    child_rows = union_all(
        read_mirror(spark, data_dir, table).select(*row_id(table), *ITEM_KEY)
        for table in (ITEMS, SCHEDULE, SHIPPING, HISTORY)
    )
    headers = read_mirror(spark, data_dir, HEADERS).select(
        "ebeln", lit(True).alias("has_header")
    )
    # Check parents once per item key, then join only the few orphaned keys back to their rows.
    item_keys = child_rows.groupBy(ITEM_KEY).agg(
        bool_and(col("src_table") != ITEMS.name).alias("item_missing")
    )
    orphan_keys = (
        spread_join(item_keys, headers, ["ebeln"], "left", by=ITEM_KEY)
        .select(
            *ITEM_KEY,
            col("has_header").isNull().alias("header_missing"),
            "item_missing",
        )
        .filter(col("header_missing") | col("item_missing"))
    )
    return spread_join(
        child_rows, stage(orphan_keys), ITEM_KEY, by=ROW_ID_COLUMNS
    ).drop(*ITEM_KEY)
