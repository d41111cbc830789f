"""Delete handling, column backfills, point-in-time snapshots and version history for the mirror tables."""

from __future__ import annotations

from datetime import datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from ordermill.functions.times import timestamp_literal
from ordermill.model import HEADERS, HISTORY, ITEMS, SEQUENCE_ORDER, SHIPPING, column_of
from ordermill.operators.images import parse_whole_changes
from ordermill.operators.messages import is_delete, parse_changes
from ordermill.operators.mirrors import apply_changes, to_mirror_rows, union_all
from ordermill.operators.ordered import (
    following,
    previous,
    add_window_measures,
    sum_before,
)
from ordermill.settings import folder_settings
from ordermill.sinks.stores import Mirror
from ordermill.sources.layouts import full_width_tables
from ordermill.sources.tables import FIELD_CONFIG, read_feed, read_mirror, table_path
from ordermill.storage import output_folder, write_table

WITH_COLD_CHAIN = resources.files(__package__) / "with_cold_chain.toml"


def history_mirror_with_deletes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the history mirror, in sequence order.

    Deletes are stored as tombstones, so late-arriving older changes cannot restore a deleted row.
    """
    (table,) = full_width_tables(
        spark, [HISTORY], table_path(data_dir, FIELD_CONFIG), data_dir
    )
    output_root = output_folder(spark, out_dir, "mirrors")
    mirror = Mirror(
        spark, output_root, table, data_dir, SEQUENCE_ORDER, apply_deletes=True
    )
    mirror.apply(parse_whole_changes(read_feed(spark, data_dir), [table]))
    return mirror.read(
        [*HISTORY.key, "bewtp", "bwart", "menge", "budat", "att_rep_time"]
    )


def mirror_add_column_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Add the ``mirrors.fields.EKPO`` columns to the item mirror and backfill them from the retained feed.

    The default settings add ``ZZ_COLD_CHAIN``. To evolve a streaming job's mirror in place, stop the job
    and pass its settings. Existing files are not rewritten and return null for the new columns.
    """
    output_root = output_folder(spark, out_dir, "mirrors")
    settings = folder_settings(data_dir, output_root, settings_file or WITH_COLD_CHAIN)
    item_tables = [table for table in settings.tables if table.name == ITEMS.name]
    (table,) = full_width_tables(
        spark, item_tables, settings.field_config, settings.seed_dir, settings.fields
    )
    mirror = Mirror(
        spark,
        settings.output_dir,
        table,
        settings.seed_dir,
        settings.order,
        settings.apply_deletes,
    )
    mirror.apply(parse_whole_changes(read_feed(spark, data_dir), [table]))
    return mirror.read(
        dict.fromkeys(
            [*table.key, "matnr", "menge", *map(column_of, settings.fields[ITEMS.name])]
        )
    )


def shipping_mirror_as_of(
    spark: SparkSession, data_dir: str, moment: datetime | str = "2024-03-11"
) -> DataFrame:
    """Return the shipping mirror as of ``moment``, with the arrival time of each row's latest change."""
    table = SHIPPING.with_columns("vstel", "lprio", "route", "vsbed", "att_rep_time")
    feed_as_of = read_feed(spark, data_dir).filter(
        col("arrived_at") < timestamp_literal(moment)
    )
    snapshot = apply_changes(
        read_mirror(spark, data_dir, table), parse_changes(feed_as_of, [table]), table
    )
    return snapshot.select(*table.fields, col("arrived_at").alias("changed_at"))


def header_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of order headers, with a validity interval for each version.

    Changes are applied in sequence order and start a new version only if they alter a tracked column.
    """
    tracked_columns = ["bsart", "loekz", "lifnr", "waers", "reswk", "frgke"]
    table = HEADERS.with_columns(*tracked_columns)
    state_columns = [*tracked_columns, "is_deleted"]
    changes = parse_changes(read_feed(spark, data_dir), [table]).filter(
        col("change_sequence").isNotNull()
    )
    states = union_all(
        [to_mirror_rows(changes, table).distinct(), read_mirror(spark, data_dir, table)]
    ).select(
        "ebeln",
        *tracked_columns,
        is_delete().alias("is_deleted"),
        "commit_time",
        *SEQUENCE_ORDER,
    )
    state_changes = (
        add_window_measures(
            states, HEADERS.key, SEQUENCE_ORDER, before=previous(*state_columns)
        )
        .filter(~struct(*state_columns).eqNullSafe(col("before")))
        .drop("before")
    )
    versions = add_window_measures(
        state_changes,
        HEADERS.key,
        SEQUENCE_ORDER,
        earlier=sum_before(lit(1)),
        successor=following("commit_time"),
    )
    history = versions.select(
        "ebeln",
        (col("earlier") + 1).cast("int").alias("version_no"),
        *state_columns,
        col("change_sequence").alias("from_sequence"),
        col("commit_time").alias("valid_from"),
        col("successor.commit_time").alias("valid_to"),
        col("successor").isNull().alias("is_current"),
    )
    return write_table(
        history, f"{output_folder(spark, out_dir, 'mirrors')}/header_history"
    )
