"""Streams that monitor the feed for order change activity and message outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_count,
    bit_or,
    bool_or,
    col,
    concat_ws,
    count_distinct,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    transform,
    unix_micros,
    unix_seconds,
    when,
)

from ordermill.functions.columns import select_by_key
from ordermill.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    to_epoch_day,
    add_seconds,
    window_end,
    window_start,
)
from ordermill.model import (
    ARRIVAL_ORDER,
    HEADERS,
    INSERT,
    ITEMS,
    MESSAGE_ID_COLUMNS,
    TABLE_NAMES,
    column_of,
)
from ordermill.operators.messages import (
    image_value,
    is_routed,
    is_stored,
    parse_changes,
    parse_messages,
)
from ordermill.operators.mirrors import union_all
from ordermill.operators.ordered import (
    last_before,
    max_before,
    add_window_measures,
    sum_before,
)
from ordermill.operators.skew import build_key_filter
from ordermill.operators.tallies import message_count, partial_message_counts
from ordermill.sinks.keyed_table import TOMBSTONE, KeyedTable
from ordermill.storage import stage
from ordermill.streaming.runner import catch_up, isolate_stream_settings, settings_for
from ordermill.streaming.views import MaintainedView


def changed_order_windows_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Return the distinct orders changed in each arrival window. These keys trigger a refresh."""
    settings = isolate_stream_settings(
        settings_for(spark, data_dir, out_dir, settings_file), "arrival_windows"
    )
    window_seconds = settings.window_seconds
    key = column_of(settings.key_field)
    orders = (
        parse_messages(settings.feed.read(spark), fields=[settings.key_field])
        .filter(is_stored())
        .select(
            window_start("arrived_at", window_seconds).alias("window_start"),
            window_end("arrived_at", window_seconds).alias("window_end"),
            col("image")[settings.key_field].alias(key),
        )
    )
    windows = KeyedTable(
        spark, f"{settings.output_dir}/result", orders.schema, orders.columns
    )
    catch_up(
        orders,
        lambda batch, token: windows.upsert(batch.distinct(), token),
        settings,
        [windows],
    )
    return windows.read()


def message_outcome_counts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Count all feed rows by hour, table and outcome, so that the totals reconcile with the input."""
    settings = isolate_stream_settings(
        settings_for(spark, data_dir, out_dir, settings_file), "outcome_counts"
    )
    key = ["hour_start", "src_table", "outcome"]
    messages = parse_messages(settings.feed.read(spark)).select(
        window_start("arrived_at", SECONDS_PER_HOUR).alias("hour_start"),
        when(is_routed(), col("src_table")).otherwise("OTHER").alias("src_table"),
        "outcome",
        *ARRIVAL_ORDER,
    )

    def build_report(partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy(*key).agg(
            F.sum("rows_read").alias("rows_read"), message_count().alias("messages")
        )

    view = MaintainedView(
        lambda batch: partial_message_counts(batch, *key),
        build_report,
        key,
        scope="hour_start",
    )
    return view.catch_up(messages, settings)


def event_time_order_windows_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings_file: str | None = None,
    grace_seconds: int = 600,
) -> DataFrame:
    """Count on-time and late changes per order and source commit-time window.

    A change is late if it arrives more than ``grace_seconds`` after its window has ended.
    """
    settings = isolate_stream_settings(
        settings_for(spark, data_dir, out_dir, settings_file), "commit_windows"
    )
    key = ["window_start", "ebeln"]
    deadline = add_seconds(
        window_end("commit_time", settings.window_seconds), grace_seconds
    )
    changes = (
        parse_changes(settings.feed.read(spark))
        .filter(col("commit_time").isNotNull())
        .select(
            window_start("commit_time", settings.window_seconds).alias("window_start"),
            "ebeln",
            (col("arrived_at") > deadline).alias("is_late"),
            *ARRIVAL_ORDER,
        )
    )

    def build_report(partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy(*key).agg(
            message_count(~col("is_late")).alias("on_time_changes"),
            message_count(col("is_late")).alias("late_changes"),
        )

    view = MaintainedView(
        lambda batch: partial_message_counts(batch, *key, "is_late"),
        build_report,
        key,
        scope="window_start",
    )
    return view.catch_up(changes, settings)


def order_change_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings_file: str | None = None,
    gap_seconds: int = 300,
) -> DataFrame:
    """Sessionize each order's changes, starting a new session after a gap of more than ``gap_seconds``.

    Changes are pre-aggregated into panes of ``gap_seconds``, which are too short to contain a session gap.
    Each batch recomputes only its own panes and merges the deltas into the stored sessions within the gap.
    """
    settings = isolate_stream_settings(
        settings_for(spark, data_dir, out_dir, settings_file), "sessions"
    )
    changes = parse_changes(settings.feed.read(spark)).select(
        "ebeln",
        "src_table",
        _time_order_key(window_start("arrived_at", gap_seconds)).alias("pane"),
        *ARRIVAL_ORDER,
    )
    time_bounds = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    table_mask = bit_or("tables").alias("tables")
    key = ["ebeln", "first_at"]

    def aggregate_panes(partial_counts: DataFrame) -> DataFrame:
        return (
            partial_counts.groupBy("ebeln", "pane")
            .agg(*time_bounds, message_count().alias("changes"), table_mask)
            .drop("pane")
        )

    def sessionize(intervals: DataFrame) -> DataFrame:
        session_start, *aggregates = (
            *time_bounds,
            F.sum("changes").alias("changes"),
            table_mask,
        )
        by_start = intervals.groupBy(key).agg(*aggregates)
        with_previous_end = add_window_measures(
            by_start, ["ebeln"], ["first_at"], reached=max_before(col("last_at"))
        )
        gap_flag = when(
            col("first_at") > add_seconds("reached", gap_seconds), 1
        ).otherwise(0)
        with_gap_count = add_window_measures(
            with_previous_end, ["ebeln"], ["first_at"], pauses=sum_before(gap_flag)
        )
        session_id = (col("pauses") + gap_flag).alias("session")
        return (
            with_gap_count.groupBy("ebeln", session_id)
            .agg(session_start, *aggregates)
            .drop("session")
        )

    def build_session_upserts(
        sessions: KeyedTable, before: DataFrame, after: DataFrame
    ) -> DataFrame:
        def explode_by_day(intervals: DataFrame, margin: int) -> DataFrame:
            day_bounds = (
                to_epoch_day(add_seconds(column, shift))
                for column, shift in (("first_at", -margin), ("last_at", margin))
            )
            return intervals.withColumn("day", explode(sequence(*day_bounds)))

        updated_panes = stage(aggregate_panes(after))
        sessions_by_day = explode_by_day(
            sessions.read(
                only=build_key_filter(updated_panes.select("ebeln").distinct())
            ),
            0,
        )
        panes_by_day = explode_by_day(updated_panes, gap_seconds).select(
            struct("*").alias("pane")
        )
        join_conditions = [
            col("ebeln") == col("pane.ebeln"),
            col("day") == col("pane.day"),
            col("first_at") <= add_seconds("pane.last_at", gap_seconds),
            col("pane.first_at") <= add_seconds("last_at", gap_seconds),
        ]
        affected = (
            sessions_by_day.join(panes_by_day, join_conditions, "left_semi")
            .drop("day")
            .distinct()
        )
        merged = sessionize(
            union_all(
                [
                    affected,
                    updated_panes,
                    aggregate_panes(before).withColumn("changes", -col("changes")),
                ]
            )
        )
        return union_all(
            [merged, affected.select(key).withColumn(TOMBSTONE, lit(True))]
        )

    table_bit = select_by_key(
        col("src_table"), {name: lit(1 << bit) for bit, name in enumerate(TABLE_NAMES)}
    )
    view = MaintainedView(
        lambda batch: partial_message_counts(
            batch, "ebeln", "pane", table_bit.alias("tables")
        ),
        lambda partial_counts: sessionize(aggregate_panes(partial_counts)),
        key,
        scope="pane",
        revise=build_session_upserts,
    )
    return (
        view.catch_up(changes, settings)
        .withColumn("table_count", bit_count("tables"))
        .drop("tables")
    )


def _time_order_key(timestamp: Column) -> Column:
    """Build a string key from a timestamp and order number. It sorts by time, so scans skip older digest files."""
    return concat_ws("|", unix_seconds(timestamp), "ebeln")


def transaction_summary_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Summarize source transactions and flag those that a refresh could see partially applied."""
    settings = isolate_stream_settings(
        settings_for(spark, data_dir, out_dir, settings_file), "transactions"
    )
    group_columns = ["transaction_id", "src_table", "stored_order"]
    messages = (
        parse_messages(settings.feed.read(spark))
        .filter(is_routed() & col("transaction_id").isNotNull())
        .withColumn("stored_order", when(is_stored(), col("ebeln")))
        .select(*group_columns, *ARRIVAL_ORDER)
    )

    def build_report(partial_counts: DataFrame) -> DataFrame:
        affected_tables = (
            when(bool_or(col("src_table") == name), name)
            for name in sorted(TABLE_NAMES)
        )
        first_window, last_window = (
            window_start(column, settings.window_seconds)
            for column in ("first_at", "last_at")
        )
        return (
            partial_counts.groupBy("transaction_id")
            .agg(
                message_count().alias("messages"),
                message_count(col("stored_order").isNull()).alias("failed_messages"),
                count_distinct("stored_order").alias("order_count"),
                array_compact(array(*affected_tables)).alias("src_tables"),
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
            )
            .withColumn("spans_windows", first_window != last_window)
        )

    view = MaintainedView(
        lambda batch: partial_message_counts(batch, *group_columns),
        build_report,
        ["transaction_id"],
        "transaction_id",
    )
    return view.catch_up(messages, settings)


def hot_orders_sliding_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings_file: str | None = None,
    hours: int = 6,
    top: int = 5,
) -> DataFrame:
    """Return the ``top`` orders by change count in each window of ``hours`` hours, sliding on the hour."""
    settings = isolate_stream_settings(
        settings_for(spark, data_dir, out_dir, settings_file), "hot_orders"
    )
    changes = parse_changes(settings.feed.read(spark)).select("ebeln", *ARRIVAL_ORDER)
    window_starts = array(
        *(add_seconds("hour", -offset * SECONDS_PER_HOUR) for offset in range(hours))
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        """Compute hourly partial counts, replicated to each day on which a window containing that hour starts."""
        days = array_distinct(
            transform(window_starts, lambda start: window_start(start, SECONDS_PER_DAY))
        )
        return partial_message_counts(
            batch, "ebeln", window_start("arrived_at", SECONDS_PER_HOUR).alias("hour")
        ).withColumn("day", explode(days))

    def build_report(partial_counts: DataFrame) -> DataFrame:
        def count_per_window(count_column: str, *group_columns: str) -> DataFrame:
            return (
                partial_counts.groupBy("day", "hour", *group_columns)
                .agg(message_count().alias(count_column))
                .withColumn("window_start", explode(window_starts))
                .filter(window_start("window_start", SECONDS_PER_DAY) == col("day"))
                .groupBy("window_start", *group_columns)
                .agg(F.sum(count_column).alias(count_column))
            )

        counts = count_per_window("changes", "ebeln")
        totals = count_per_window("window_changes")
        rank_window = Window.partitionBy("window_start").orderBy(
            desc("changes"), "ebeln"
        )
        # Each task keeps only its local top N rows per window before the ranking shuffle.
        top_orders = counts.withColumn(
            "rank_no", row_number().over(rank_window)
        ).filter(col("rank_no") <= top)
        return top_orders.join(totals, "window_start").select(
            "window_start", "rank_no", "ebeln", "changes", "window_changes"
        )

    view = MaintainedView(
        aggregate_batch, build_report, ["window_start", "rank_no"], scope="day"
    )
    return view.catch_up(changes, settings)


def item_header_arrival_join_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings_file: str | None = None,
    reach_seconds: int = 60,
) -> DataFrame:
    """Join each inserted item to the first header insert of its order within ``reach_seconds``.

    Unmatched items are retained. An interval join would match every item to every header in range;
    a forward as-of lookup from the start of the item's range needs only one sort. Each batch recomputes
    only the (order, hour) buckets in which it has rows.
    """
    settings = isolate_stream_settings(
        settings_for(spark, data_dir, out_dir, settings_file), "item_headers"
    )
    inserts = (
        parse_changes(settings.feed.read(spark), [HEADERS.with_columns("bsart"), ITEMS])
        .filter(col("operation") == INSERT)
        .select(
            *ARRIVAL_ORDER,
            "ebeln",
            (col("src_table") == ITEMS.name).alias("is_item"),
            *(image_value(column).alias(column) for column in ("ebelp", "bsart")),
        )
    )
    # Bucket items by arrival hour, and replicate each header to every hour that could contain a matching item.
    tolerance = when(col("is_item"), 0).otherwise(reach_seconds)
    first_hour, last_hour = (
        unix_seconds(
            window_start(add_seconds("arrived_at", sign * tolerance), SECONDS_PER_HOUR)
        )
        for sign in (-1, 1)
    )
    bucketed = inserts.withColumn(
        "hour", explode(sequence(first_hour, last_hour, lit(SECONDS_PER_HOUR)))
    )
    inserts = bucketed.withColumn("hour", _time_order_key(timestamp_seconds("hour")))

    def build_report(df: DataFrame) -> DataFrame:
        is_item = col("is_item")
        arrived_at = col("arrived_at")
        lookup_time = when(is_item, add_seconds(arrived_at, -reach_seconds)).otherwise(
            arrived_at
        )
        # In reverse arrival order, the last header before an item is the earliest one in its range.
        reverse_sort_key = struct(
            (-unix_micros(lookup_time)).alias("time"),
            is_item,
            *((-col(c)).alias(c) for c in MESSAGE_ID_COLUMNS),
        )
        header = last_before(when(~is_item, struct("bsart", arrived_at)))
        with_header = add_window_measures(
            df.withColumn("backwards", reverse_sort_key),
            ["hour"],
            ["backwards"],
            header=header,
        )
        matched_header = when(
            col("header.arrived_at") <= add_seconds(arrived_at, reach_seconds),
            col("header"),
        )
        return with_header.filter(is_item).select(
            *MESSAGE_ID_COLUMNS,
            *ITEMS.key,
            matched_header["bsart"].alias("bsart"),
            matched_header["arrived_at"].alias("header_at"),
            (arrived_at < matched_header["arrived_at"]).alias("item_first"),
        )

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.distinct()

    view = MaintainedView(
        deduplicate, build_report, MESSAGE_ID_COLUMNS, scope="hour", merge=deduplicate
    )
    return view.catch_up(inserts, settings)
