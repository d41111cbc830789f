"""Feed completeness and ordering checks, and consumer lag reporting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_max,
    array_remove,
    col,
    collect_set,
    concat,
    explode,
    inline,
    lit,
    md5,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from ordermill.functions.columns import diff_column_names
from ordermill.functions.times import timestamp_literal
from ordermill.functions.values import zero_if_null
from ordermill.model import (
    ARRIVAL_ORDER,
    MESSAGE_ID_COLUMNS,
    REPLICATION_TIME_FIELD,
    ROW_ID_COLUMNS,
    SEQUENCE_ORDER,
    SourceTable,
)
from ordermill.operators.images import (
    BEFORE_VALUES,
    VALUES,
    field_names,
    parse_whole_changes,
)
from ordermill.operators.messages import is_update_with_before, parse_changes, per_table
from ordermill.operators.offsets import committed_offsets
from ordermill.operators.ordered import max_before, previous, add_window_measures
from ordermill.operators.repeats import fetch_messages
from ordermill.operators.skew import first_per_key, spread_join
from ordermill.operators.tallies import message_count, partial_message_counts
from ordermill.sinks.stores import ConsumedOffsets
from ordermill.sources.layouts import configured_tables
from ordermill.sources.tables import (
    OFFSET_COMMITS,
    read_feed,
    read_offset_commits,
    table_path,
)
from ordermill.storage import stage

_VERSION = (*ROW_ID_COLUMNS, "change_sequence")


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that arrive after a newer change to the same row and would overwrite it."""
    sequence = col("change_sequence")
    arrival = struct(*ARRIVAL_ORDER)
    sequenced_changes = parse_changes(read_feed(spark, data_dir)).filter(
        sequence.isNotNull()
    )
    changes = stage(
        sequenced_changes.select(*ROW_ID_COLUMNS, *SEQUENCE_ORDER).distinct()
    )
    first_arrivals = changes.groupBy(*_VERSION).agg(F.min(arrival).alias("first_sent"))
    late_changes = add_window_measures(
        changes, ROW_ID_COLUMNS, ARRIVAL_ORDER, newer_sequence=max_before(sequence)
    ).filter(sequence < col("newer_sequence"))
    return spread_join(
        late_changes, first_arrivals, _VERSION, by=MESSAGE_ID_COLUMNS, sized_by=changes
    ).select(
        *MESSAGE_ID_COLUMNS,
        *_VERSION,
        "newer_sequence",
        (col("first_sent") < arrival).alias("is_resend"),
    )


def before_image_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates whose before-image differs from the previous after-image, indicating a missing change.

    Images are compared by hash first. Only mismatched pairs are fetched again and compared
    field by field, ignoring the replication timestamp and fields that are null on either side.
    """
    feed = read_feed(spark, data_dir)
    tables = configured_tables(spark, data_dir)
    mismatches = stage(_find_image_mismatches(feed, tables))
    candidates = mismatches.select(*_VERSION, "previous_sequence", inline("messages"))
    images = parse_whole_changes(
        fetch_messages(feed, candidates), tables, with_before=True
    )

    is_update = col("is_update")
    differing_fields = diff_column_names(
        field_names(tables), "left", "started_from", nulls_differ=False
    )
    # Force a sort-merge join: compression makes Spark underestimate envelopes that are too large to broadcast.
    return (
        candidates.join(
            images.select(*MESSAGE_ID_COLUMNS, VALUES, BEFORE_VALUES).hint("merge"),
            list(MESSAGE_ID_COLUMNS),
        )
        .groupBy(*_VERSION, "previous_sequence")
        .agg(
            any_value(when(~is_update, col(VALUES)), True).alias("left"),
            any_value(when(is_update, col(BEFORE_VALUES)), True).alias("started_from"),
        )
        .withColumn(
            "differing_fields",
            sort_array(array_remove(differing_fields, REPLICATION_TIME_FIELD)),
        )
        .filter(size("differing_fields") > 0)
        .drop("left", "started_from")
    )


def _find_image_mismatches(feed: DataFrame, tables: Sequence[SourceTable]) -> DataFrame:
    """Find updates whose before-image hash differs from the previous after-image hash, with both IDs in ``messages``."""

    def hash_image(values_column: str) -> Column:
        def drop_replication_time(table: SourceTable) -> Column:
            names = (*table.configured, REPLICATION_TIME_FIELD)
            time_index = names.index(REPLICATION_TIME_FIELD)
            return concat(
                F.slice(values_column, 1, time_index),
                F.slice(values_column, time_index + 2, len(names)),
            )

        return unhex(md5(to_json(per_table(tables, drop_replication_time))))

    changes = (
        parse_whole_changes(feed, tables, with_before=True)
        .filter(col("change_sequence").isNotNull())
        .select(
            *ROW_ID_COLUMNS,
            *SEQUENCE_ORDER,
            hash_image(VALUES).alias("leaves"),
            when(is_update_with_before(), hash_image(BEFORE_VALUES)).alias(
                "starts_from"
            ),
        )
    )
    first_arrivals = first_per_key(changes, _VERSION, ARRIVAL_ORDER)
    previous_change = previous("change_sequence", "leaves", *MESSAGE_ID_COLUMNS)
    update_message = struct(*MESSAGE_ID_COLUMNS, lit(True).alias("is_update"))
    previous_message = struct(
        "before.partition_id", "before.msg_offset", lit(False).alias("is_update")
    )
    return (
        add_window_measures(
            first_arrivals, ROW_ID_COLUMNS, ["change_sequence"], before=previous_change
        )
        .filter(col("starts_from") != col("before.leaves"))
        .select(
            *_VERSION,
            col("before.change_sequence").alias("previous_sequence"),
            array(update_message, previous_message).alias("messages"),
        )
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges between consecutive messages in each partition."""
    offsets = read_feed(spark, data_dir).select(*ARRIVAL_ORDER).distinct()
    gap_start = col("before.msg_offset") + 1
    gap_end = col("msg_offset")
    return (
        add_window_measures(
            offsets, ["partition_id"], ["msg_offset"], before=previous("msg_offset")
        )
        .filter(gap_start < gap_end)
        .select(
            "partition_id",
            gap_start.alias("first_missing"),
            (gap_end - 1).alias("last_missing"),
            (gap_end - gap_start).alias("missing_count"),
            col("arrived_at").alias("resumed_at"),
        )
    )


def consumer_positions(
    spark: SparkSession, data_dir: str, as_of: datetime | str, job_dir: str | None
) -> DataFrame:
    """Return each group's offsets at ``as_of`` from ``offset_commits``, or a job's current offsets from ``job_dir``."""
    if job_dir:
        return stage(committed_offsets(ConsumedOffsets(spark, job_dir).read()))
    return stage(
        committed_offsets(
            read_offset_commits(spark, table_path(data_dir, OFFSET_COMMITS)),
            before=as_of,
        )
    )


def consumer_lag(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | str = "2024-03-14",
    job_dir: str | None = None,
) -> DataFrame:
    """Report the count and oldest arrival time of pending messages per consumer group and partition at ``as_of``.

    If ``job_dir``, the output directory of a running or stopped job, is given, that job's commits are used. Each
    partition is counted once, in offset ranges bounded by the groups' committed offsets, rather than once per group.
    """
    positions = consumer_positions(spark, data_dir, as_of, job_dir)
    boundaries = positions.groupBy("partition_id").agg(
        collect_set("committed_offset").alias("marks")
    )
    messages = (
        read_feed(spark, data_dir)
        .filter(col("arrived_at") < timestamp_literal(as_of))
        .select(*ARRIVAL_ORDER)
    )
    range_start = array_max(
        F.filter("marks", lambda offset: offset <= col("msg_offset"))
    ).alias("stretch")
    range_counts = (
        partial_message_counts(
            spread_join(
                messages, boundaries, ["partition_id"], "left", by=["msg_offset"]
            ),
            range_start,
        )
        .groupBy("partition_id", "stretch")
        .agg(message_count().alias("messages"), F.min("first_at").alias("first_at"))
    )
    groups = positions.agg(collect_set("consumer_group")).scalar()
    is_pending = col("committed_offset").isNull() | (
        col("stretch") >= col("committed_offset")
    )
    return (
        range_counts.withColumn("groups", groups)
        .withColumn("consumer_group", explode("groups"))
        .join(positions, ["consumer_group", "partition_id"], "left")
        .groupBy("consumer_group", "partition_id", "committed_offset")
        .agg(
            zero_if_null(F.sum(when(is_pending, col("messages")))).alias("waiting"),
            F.min(when(is_pending, col("first_at"))).alias("oldest_waiting_at"),
        )
    )
