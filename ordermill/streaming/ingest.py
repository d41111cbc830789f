"""Streams that write mirrors, dead letters and golden rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, desc, lit
from pyspark.sql.types import StructType

from ordermill.model import (
    ARRIVAL_ORDER,
    MESSAGE_ID_COLUMNS,
    ROW_ID_COLUMNS,
    SCHEDULE,
    SEQUENCE_ORDER,
)
from ordermill.operators.images import parse_whole_changes
from ordermill.operators.messages import is_dead_letter, parse_changes, parse_messages
from ordermill.operators.offsets import (
    committed_offsets,
    from_start_position,
    may_be_unread,
)
from ordermill.operators.repeats import find_duplicate_keys, split_by_key_bitmap
from ordermill.operators.skew import first_per_key, build_key_filter
from ordermill.settings import REPLACE
from ordermill.sinks.keyed_table import KeyedTable
from ordermill.sinks.stores import ConsumedOffsets, DeadLetters, Mirror, mirror_overview
from ordermill.sources.layouts import full_width_tables
from ordermill.sources.tables import OFFSET_COMMITS, read_offset_commits, table_path
from ordermill.storage import stage
from ordermill.streaming.job import GoldenJob, MirrorJob
from ordermill.streaming.runner import catch_up, isolate_stream_settings, settings_for


def cdc_to_golden_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Run the full pipeline over the feed and return the current golden rows of the changed orders.

    Changes are applied in arrival order, regardless of operation. Golden rows that no longer qualify
    remain in the output table, since upserts never delete, but are not returned.
    """
    job = GoldenJob(spark, settings_for(spark, data_dir, out_dir, settings_file))
    job.catch_up()
    return job.golden.current_rows()


def golden_replace_orders_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Keep the golden table consistent with a full rebuild, handling late changes and deletes.

    Changes are ordered by source sequence, deletes remove mirror rows, and all golden rows of each
    changed order are replaced, so no stale rows remain.
    """
    settings = settings_for(spark, data_dir, out_dir, settings_file)
    job = GoldenJob(
        spark,
        replace(
            settings, order=SEQUENCE_ORDER, apply_deletes=True, golden_mode=REPLACE
        ),
    )
    if job.golden.is_new():
        job.rebuild()
    job.catch_up()
    return job.golden.rows()


def cdc_mirror_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Sync the five mirrors with the feed and return each row with its source message ID."""
    job = MirrorJob(spark, settings_for(spark, data_dir, out_dir, settings_file))
    job.catch_up()
    return mirror_overview(
        job.mirrors.values(), ["att_rep_time", "menge", *MESSAGE_ID_COLUMNS]
    )


def cdc_dead_letter_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Write messages that cannot be stored to the dead-letter table, with the failure reason and raw payload."""
    settings = isolate_stream_settings(
        settings_for(spark, data_dir, out_dir, settings_file), "failures"
    )
    dead_letters = DeadLetters(spark, settings.output_dir)
    failed = parse_messages(settings.feed.read(spark)).filter(is_dead_letter())
    catch_up(failed, dead_letters.add, settings, compacting=[dead_letters])
    return dead_letters.read(DeadLetters.COLUMNS)


def schedule_mirror_by_sequence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Maintain the schedule-line mirror, resolving late and duplicate changes by source sequence."""
    settings = isolate_stream_settings(
        settings_for(spark, data_dir, out_dir, settings_file), "by_sequence"
    )
    (table,) = full_width_tables(
        spark, [SCHEDULE], settings.field_config, settings.seed_dir
    )
    mirror = Mirror(
        spark, settings.output_dir, table, settings.seed_dir, SEQUENCE_ORDER
    )
    changes = parse_whole_changes(settings.feed.read(spark), [table]).drop("msg_value")
    catch_up(changes, mirror.apply, settings, compacting=[mirror])
    return mirror.read([*SCHEDULE.fields, "uzeit", "att_rep_time", "change_sequence"])


def feed_deduplicate_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Deduplicate source changes, regardless of how often or how late they are redelivered.

    Duplicates share a table, row key and sequence; the first to arrive is kept, with its raw payload.
    The output table serves as the deduplication state, so the state never expires and survives restarts.
    """
    settings = isolate_stream_settings(
        settings_for(spark, data_dir, out_dir, settings_file), "deduplicated"
    )
    columns = [*MESSAGE_ID_COLUMNS, "arrived_at", *ROW_ID_COLUMNS, "change_sequence"]
    # Changes without a sequence can only be deduplicated by message ID.
    change_id = coalesce("change_sequence", concat_ws(":", *MESSAGE_ID_COLUMNS)).alias(
        "change_id"
    )
    changes = parse_changes(settings.feed.read(spark)).select(
        *columns, change_id, "msg_key", "msg_value", "topic"
    )
    path = f"{settings.output_dir}/changes"
    key = ["change_id", *ROW_ID_COLUMNS]
    output_table = KeyedTable(
        spark, path, changes.schema, key, version=ARRIVAL_ORDER, keep_first=True
    )
    catch_up(
        changes,
        partial(_upsert_first_occurrences, output_table),
        settings,
        compacting=[output_table],
    )
    return output_table.read(columns)


def _upsert_first_occurrences(kept: KeyedTable, batch: DataFrame, token: str) -> None:
    """Upsert the first occurrence of each change. Payloads are shuffled only for changes with duplicates."""
    existing = kept.upserted([*kept.key, *ARRIVAL_ORDER]).withColumn(
        "is_kept", lit(True)
    )
    # Staged payloads are compressed, unlike cached ones, and key-only scans don't read them.
    changes = stage(batch)
    # Sequences increase over time, so the scan skips files outside the batch's sequence range.
    existing_matches = build_key_filter(changes.select("change_id").distinct())(
        existing
    )
    candidates = changes.unionByName(existing_matches, allowMissingColumns=True)
    possible_duplicates, unique = split_by_key_bitmap(
        candidates, find_duplicate_keys(candidates, kept.key)
    )
    deduplicated = first_per_key(
        possible_duplicates, kept.key, [*ARRIVAL_ORDER, desc("is_kept")]
    )
    kept.upsert(
        unique.unionByName(deduplicated).filter("is_kept IS NULL").drop("is_kept"),
        token,
    )


def cdc_resume_from_commits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings_file: str | None = None,
    restart_time: datetime | str = "2024-03-14",
) -> DataFrame:
    """Resume from the consumer group's committed offsets as of ``restart_time`` and return the consumed messages.

    Partitions without a commit start from their latest message. The consumed offsets are recorded.
    """
    settings = isolate_stream_settings(
        settings_for(spark, data_dir, out_dir, settings_file), "resumed"
    )
    commits = read_offset_commits(
        spark, settings.offset_commits or table_path(data_dir, OFFSET_COMMITS)
    )
    group_commits = commits.filter(col("consumer_group") == settings.consumer_group)
    start_offsets = stage(committed_offsets(group_commits, before=restart_time))
    schema = StructType.fromDDL(
        "partition_id bigint, msg_offset bigint, start_mode string, outcome string"
    )
    consumed = KeyedTable(
        spark, f"{settings.output_dir}/consumed", schema, MESSAGE_ID_COLUMNS
    )
    offset_store = ConsumedOffsets(spark, settings.output_dir)

    def write_batch(batch: DataFrame, token: str) -> None:
        messages = parse_messages(
            from_start_position(batch, start_offsets, restart_time)
        )
        commit = consumed.upsert(messages.select(*schema.names).distinct(), token)
        offset_store.record(consumed.written_by(commit), settings.consumer_group, token)

    unread = settings.feed.read(spark).filter(
        may_be_unread(start_offsets, restart_time)
    )
    catch_up(unread, write_batch, settings, compacting=[consumed, offset_store])
    return consumed.read()
