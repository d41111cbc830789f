"""Recovery of unroutable messages with malformed table names, and onboarding of new tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, greatest, lit, struct, when

from ordermill.functions.columns import nested_literal, to_string_array
from ordermill.model import ARRIVAL_ORDER, MESSAGE_ID_COLUMNS, ROW_ID_COLUMNS
from ordermill.operators.images import field_usage, parse_whole_messages
from ordermill.operators.messages import (
    is_dead_letter,
    is_stored,
    is_unroutable,
    may_contain_any,
)
from ordermill.operators.mirrors import row_id, union_all
from ordermill.operators.skew import build_key_filter, spread_join
from ordermill.session import run_concurrently
from ordermill.sinks.stores import FieldLists, Mirror, mirror_overview
from ordermill.sources.tables import read_feed
from ordermill.storage import stage
from ordermill.streaming.job import GoldenJob, MirrorJob
from ordermill.streaming.runner import (
    split_into_periods,
    isolate_stream_settings,
    settings_for,
)

ONBOARDING_SETTINGS = resources.files(__package__) / "onboarding.toml"


def unroutable_recovery_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Run the full pipeline, which retains all unroutable messages, then recover those with malformed table names."""
    job = GoldenJob(spark, settings_for(spark, data_dir, out_dir, settings_file))
    job.catch_up()
    return recover_unroutable(job)


def recover_unroutable(job: GoldenJob) -> DataFrame:
    """Reprocess a stopped job's unroutable messages after normalizing case and spaces in their table names.

    Each message gets a ``result``: ``unknown_table``, ``missing_key`` or ``bad_value``, of which the last
    two become dead letters; ``superseded`` by a later message for its row; or ``applied``, in which case
    its order is refreshed. Recovery is idempotent and does not re-read the feed.
    """
    mirrors = job.mirrors.values()
    unroutable = job.unroutable.read().drop("src_table")
    messages = stage(
        parse_whole_messages(
            unroutable, [mirror.table for mirror in mirrors], tidy=True
        )
    )
    valid = messages.filter(is_stored())
    arrival = struct(*ARRIVAL_ORDER)
    order_filter = build_key_filter(valid.select("ebeln").distinct())
    existing = mirror_overview(
        mirrors, [*ARRIVAL_ORDER, "att_rep_time"], order_filter
    ).select(
        *ROW_ID_COLUMNS,
        arrival.alias("held"),
        col("att_rep_time").alias("mirror_rep_time"),
    )
    latest = (
        valid.groupBy(*ROW_ID_COLUMNS)
        .agg(F.max(arrival).alias("latest"))
        .join(existing, list(ROW_ID_COLUMNS), "left")
    )
    is_latest = arrival == greatest("latest", "held")
    result = (
        when(~is_stored(), col("outcome"))
        .when(is_latest, "applied")
        .otherwise("superseded")
    )
    with_latest = spread_join(
        valid, stage(latest), ROW_ID_COLUMNS, by=MESSAGE_ID_COLUMNS
    )
    classified = stage(
        union_all([with_latest, messages.filter(~is_stored())]).withColumn(
            "result", result
        )
    )

    applied = classified.filter("result = 'applied'")
    pending = applied.filter(~arrival.eqNullSafe(col("held")))
    targets = [
        job.mirrors[name]
        for (name,) in pending.select("src_table").distinct().collect()
    ]
    writes = [partial(_upsert_changes, mirror, pending) for mirror in targets]
    dead_letters = classified.filter(is_dead_letter()).join(
        job.dead_letters.read(MESSAGE_ID_COLUMNS), list(MESSAGE_ID_COLUMNS), "left_anti"
    )
    run_concurrently(
        job.spark,
        (
            writes
            if dead_letters.isEmpty()
            else [*writes, partial(job.dead_letters.add, dead_letters)]
        ),
    )
    job.refresh(applied)

    stored = classified.filter(is_stored())
    if timestamped_mirrors := [
        mirror for mirror in targets if "att_rep_time" in mirror.schema.names
    ]:
        # Only rows just written can have a new timestamp. Read them back, as a delete or higher sequence may supersede them.
        rep_times = mirror_overview(
            timestamped_mirrors, ["att_rep_time"], order_filter, upserted=True
        )
        rep_time = when(col("held") >= col("latest"), col("mirror_rep_time")).otherwise(
            col("att_rep_time")
        )
        stored = spread_join(
            stored, rep_times, ROW_ID_COLUMNS, "left", by=MESSAGE_ID_COLUMNS
        ).withColumn("mirror_rep_time", rep_time)
    target_table = when(~is_unroutable(), col("src_table")).alias("target_table")
    return union_all([stored, classified.filter(~is_stored()).drop("row_key")]).select(
        *MESSAGE_ID_COLUMNS,
        "msg_value",
        target_table,
        "result",
        "row_key",
        "mirror_rep_time",
    )


def _upsert_changes(mirror: Mirror, changes: DataFrame) -> None:
    mirror.upsert(
        mirror.rows_of(changes).withColumn("src_table", lit(mirror.table.name))
    )


def mirror_onboard_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings_file: str | None = None,
    cutover_time: datetime | str = "2024-03-11",
) -> DataFrame:
    """Create mirrors for the tables added in the settings, which declare only their keys and typed fields.

    Other fields are inferred from messages before ``cutover_time``; the field lists are written once and
    never updated. Earlier messages are backfilled and the rest are streamed. The main job can then continue
    with the same settings. Returns each row with its latest message ID, its typed columns and its
    ``other_fields`` sorted by name.
    """
    settings = settings_for(
        spark, data_dir, out_dir, settings_file or ONBOARDING_SETTINGS
    )
    if not settings.added_tables:
        raise ValueError("The settings name no table under mirrors.added.")
    backfill_period, live_period = split_into_periods([cutover_time])
    field_lists = FieldLists(spark, settings.output_dir)
    if new_tables := [
        table.name
        for table in field_lists.widen(settings.added_tables)
        if not table.configured
    ]:
        history = read_feed(spark, data_dir).filter(
            backfill_period.holds() & may_contain_any(new_tables)
        )
        field_lists.upsert(
            field_usage(history)
            .filter(col("src_table").isin(new_tables))
            .select(field_lists.schema.names)
        )
    # Commit offsets under a separate consumer group, since they don't reflect progress on the other tables.
    isolated_settings = isolate_stream_settings(settings, "onboarding")
    group = f"{settings.consumer_group}-onboarding"
    job = _AddedTablesJob(
        spark,
        replace(
            settings,
            feed=isolated_settings.feed,
            consumer_group=group,
            tables=(),
            field_config=None,
        ),
    )
    for period in (backfill_period, live_period):
        job.catch_up(replace(period, reader=group))
    typed_columns = dict.fromkeys(
        column for table in settings.added_tables for column, _ in table.typed
    )
    return union_all(map(_describe_mirror, job.mirrors.values())).select(
        *ROW_ID_COLUMNS, *typed_columns, *MESSAGE_ID_COLUMNS, "other_fields"
    )


class _AddedTablesJob(MirrorJob):
    """A mirror job that processes only messages for its own tables, leaving the rest to the main job."""

    def _parse(self, df: DataFrame) -> DataFrame:
        return (
            super()
            ._parse(df.filter(may_contain_any(self.mirrors)))
            .filter(col("src_table").isin(*self.mirrors))
        )


def _describe_mirror(mirror: Mirror) -> DataFrame:
    table = mirror.table
    other_columns = dict(
        sorted(
            (name, column)
            for column, name in table.fields.items()
            if name not in table.checked_fields
        )
    )
    names = nested_literal(list(other_columns), "array<string>")
    values = to_string_array(other_columns.values()).cast("array<string>")
    fields = arrays_zip(names.alias("field_name"), values.alias("field_value"))
    return mirror.read().select(
        *row_id(table),
        *dict(table.typed),
        *MESSAGE_ID_COLUMNS,
        fields.alias("other_fields"),
    )
