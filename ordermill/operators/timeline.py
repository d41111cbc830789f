"""Compute the golden table's history from version intervals rather than by replaying the feed.

Time is bucketed into ticks, such as days or refresh windows. Changes are reduced to one version per row
and tick before sorting, so a window partition here never holds more rows than there are ticks, even
for a hot row or order. Validity intervals run from ``tick`` (inclusive) to ``until`` (exclusive).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from ordermill.functions.times import to_epoch_day, window_end
from ordermill.functions.values import is_true, zero_if_null
from ordermill.model import (
    ARRIVAL_ORDER,
    HEADERS,
    HISTORY,
    ITEMS,
    ROW_ID_COLUMNS,
    SCHEDULE,
    SHIPPING,
    SourceTable,
)
from ordermill.operators.golden import (
    ELIGIBILITY_SOURCES,
    GOLDEN_SOURCES,
    DataFramesByName,
    GoldenInputs,
    build_golden_rows,
    get_column_mapping,
    is_delivery,
    is_transfer,
)
from ordermill.operators.mirrors import row_id, to_mirror_rows, union_all
from ordermill.operators.ordered import (
    last_before,
    max_before,
    previous,
    add_window_measures,
    sum_before,
)
from ordermill.operators.skew import last_per_key, spread_join
from ordermill.session import run_concurrently
from ordermill.storage import stage

# Sentinel ticks for initial snapshot rows and for the end of open intervals.
BEGINNING, FOREVER = -(1 << 62), 1 << 62

_DOCUMENT = (*ITEMS.key, "belnr")


def build_row_versions(
    snapshot: DataFrame, changes: DataFrame, table: SourceTable, tick: Column
) -> DataFrame:
    """Return each mirror row's initial version and its latest version in every tick that changed it."""
    rows = union_all(
        [
            to_mirror_rows(changes, table).withColumn("tick", tick),
            snapshot.withColumn("tick", lit(BEGINNING)),
        ]
    )
    return last_per_key(rows, [*table.key, "tick"], ARRIVAL_ORDER).select(
        *table.fields, "tick"
    )


def replay_refreshes(
    snapshots: DataFramesByName,
    changes: DataFrame,
    lookups: DataFramesByName,
    window_seconds: int,
) -> DataFrame:
    """Compute the golden table that would result from upserting the changed orders after every window.

    A golden row is last written in its order's last refresh at which both header and delivery
    qualify; items and lines are never removed. That refresh is found per delivery document, and
    the row is built from the versions valid at that time, which is returned as ``refreshed_at``.
    """
    tick = unix_micros(window_end("arrived_at", window_seconds))
    versions = {
        t.name: build_row_versions(snapshots[t.name], changes, t, tick)
        for t in GOLDEN_SOURCES
    }
    writes = stage(
        _last_writes(
            changes.select("ebeln", tick.alias("tick")),
            versions[HEADERS.name],
            versions[HISTORY.name],
        )
    )
    items = writes.select(*ITEMS.key, "tick").distinct()
    line_keys = union_all(
        [snapshots[SCHEDULE.name], to_mirror_rows(changes, SCHEDULE)]
    ).select(*SCHEDULE.key)
    lines = spread_join(line_keys.distinct(), items, ITEMS.key, by=SCHEDULE.key)
    inputs = GoldenInputs(
        headers=_as_of(
            versions[HEADERS.name],
            writes.select("ebeln", "tick").distinct(),
            HEADERS.key,
        ),
        items=_as_of(versions[ITEMS.name], items, ITEMS.key),
        shipping=_as_of(versions[SHIPPING.name], items, SHIPPING.key),
        lines=_as_of(versions[SCHEDULE.name], lines, SCHEDULE.key),
        deliveries=writes,
    )
    golden = build_golden_rows(
        _stage_parts(inputs), lookups, _join_same_tick, carry=["tick"]
    )
    return golden.withColumn("refreshed_at", timestamp_micros("tick")).drop("tick")


def _last_writes(
    refreshes: DataFrame, headers: DataFrame, history: DataFrame
) -> DataFrame:
    """For each delivery document, find the last ``tick`` in its order's ``refreshes`` at which it produces rows."""
    ticks = refreshes.withColumn("tick", explode(array("tick", lit(FOREVER))))
    header_states = headers.select(
        "ebeln", "tick", is_true(is_transfer()).alias("qualifies")
    )
    events = (
        union_all([ticks, header_states])
        .groupBy("ebeln", "tick")
        .agg(F.max("qualifies").alias("qualifies"))
    )
    events = add_window_measures(
        events, HEADERS.key, ["tick"], qualified=last_before(col("qualifies"))
    )
    write_tick = when(
        coalesce("qualifies", "qualified") & (col("tick") > BEGINNING), col("tick")
    )
    # A delivery interval ends at a refresh or stays open, so every interval end has a matching row here.
    last_write_before = add_window_measures(
        events, HEADERS.key, ["tick"], written=max_before(write_tick)
    ).select("ebeln", col("tick").alias("until"), "written")
    delivery_intervals = stage(_delivery_intervals(history))
    return (
        spread_join(
            delivery_intervals, last_write_before, ["ebeln", "until"], by=HISTORY.key
        )
        .filter(col("written") >= col("tick"))
        .groupBy(*_DOCUMENT)
        .agg(F.max("written").alias("tick"))
    )


def daily_history(
    snapshots: DataFramesByName, changes: DataFrame, lookups: DataFramesByName
) -> DataFrame:
    """Build an SCD Type 2 history of end-of-day golden rows, valid from ``first_day`` through ``last_day``.

    Each input is split into maximal intervals of unchanged values. Every bound of their intersections is a
    real change in one input, so the intersections are also maximal and the wide rows need no merging.
    """
    day = to_epoch_day("arrived_at")
    first_day, last_day = changes.agg(F.min(day), F.max(day)).first()
    versions = {
        t.name: build_row_versions(snapshots[t.name], changes, t, day)
        for t in GOLDEN_SOURCES
    }

    def build_intervals(table: SourceTable, table_versions: DataFrame) -> DataFrame:
        return _constant_intervals(
            table_versions, table.key, list(get_column_mapping(table.name))
        )

    # Shipping data is optional, so every item starts with an empty shipping version.
    item_keys = union_all(
        [snapshots[ITEMS.name], to_mirror_rows(changes, ITEMS)]
    ).select(*ITEMS.key)
    empty_shipping = item_keys.distinct().withColumn("tick", lit(BEGINNING - 1))

    inputs = GoldenInputs(
        headers=build_intervals(HEADERS, versions[HEADERS.name])
        .filter(is_transfer() & lit(first_day is not None))
        .withColumns(
            {
                "tick": greatest("tick", lit(first_day)),
                "until": least("until", lit(last_day) + 1),
            }
        ),
        items=build_intervals(ITEMS, versions[ITEMS.name]),
        shipping=build_intervals(
            SHIPPING, union_all([versions[SHIPPING.name], empty_shipping])
        ),
        lines=build_intervals(SCHEDULE, versions[SCHEDULE.name]),
        deliveries=_document_runs(versions[HISTORY.name]),
    )
    golden = build_golden_rows(
        _stage_parts(inputs), lookups, _join_overlapping, carry=["tick", "until"]
    )
    day_bounds = {"first_day": col("tick"), "last_day": col("until") - 1}
    return golden.withColumns(
        {
            name: date_from_unix_date(epoch_day.try_cast("int"))
            for name, epoch_day in day_bounds.items()
        }
    ).drop("tick", "until")


def _document_runs(history: DataFrame) -> DataFrame:
    """Return the intervals during which at least one row of a document is a delivery."""
    documents = (
        _delivery_intervals(history)
        .select(*_DOCUMENT, expr("stack(2, tick, 1, until, -1) AS (tick, step)"))
        .groupBy(*_DOCUMENT, "tick")
        .agg(F.sum("step").alias("step"))
        .withColumn("present", F.sum("step").over(_tick_window(_DOCUMENT)) > 0)
    )
    return _constant_intervals(documents, _DOCUMENT, ["present"]).filter("present")


def find_first_appearances(
    snapshots: DataFramesByName, changes: DataFrame
) -> DataFrame:
    """For each changed order with no initial golden rows, find the change that produces its first one.

    Each change becomes a delta to two counts per order: qualifying headers, and deliveries of
    items that exist and have a schedule line. The order appears when both are positive, so two
    window passes avoid rerunning the golden query after every change.
    """
    states = stage(_row_states(snapshots, changes))
    arrivals = states.filter(col("at.arrived_at").isNotNull()).select(
        "ebeln", "at", "src_table", lit(1).alias("changes")
    )
    counters = ("headers", "deliveries", "changes")
    events = (
        union_all([_count_deltas(states), arrivals])
        .groupBy("ebeln", "at")
        .agg(
            F.max("src_table").alias("src_table"),
            *(zero_if_null(F.sum(c)).alias(c) for c in counters),
        )
    )
    running_totals = add_window_measures(
        events,
        ["ebeln"],
        ["at"],
        **{f"earlier_{c}": sum_before(col(c)) for c in counters},
    ).withColumns({c: col(c) + col(f"earlier_{c}") for c in counters})

    is_eligible = (col("headers") > 0) & (col("deliveries") > 0)
    first_appearance = F.min(
        when(is_eligible, struct("changes", "at.arrived_at", "src_table"))
    )
    return (
        running_totals.groupBy("ebeln")
        .agg(
            F.min("at.arrived_at").alias("first_change_at"),
            first_appearance.alias("first"),
        )
        .filter(
            col("first_change_at").isNotNull() & ~col("first.changes").eqNullSafe(0)
        )
        .select(
            "ebeln",
            "first_change_at",
            col("first.arrived_at").alias("completed_at"),
            col("first.src_table").alias("completed_by"),
            col("first.changes").alias("changes_needed"),
        )
    )


def _row_states(snapshots: DataFramesByName, changes: DataFrame) -> DataFrame:
    """Return all changes and qualifying snapshot rows, with arrival order (``at``) and eligibility (``counts``)."""
    conditions = {
        HEADERS.name: is_true(is_transfer()),
        HISTORY.name: is_true(is_delivery()),
    }
    states = union_all(
        union_all([to_mirror_rows(changes, table), snapshots[table.name]]).select(
            *row_id(table),
            *table.key[:2],
            struct(*ARRIVAL_ORDER).alias("at"),
            conditions.get(table.name, lit(True)).cast("int").alias("counts"),
        )
        for table in ELIGIBILITY_SOURCES
    )
    return states.filter(
        col("at.arrived_at").isNotNull() | (col("counts") == 1)
    ).distinct()


def _count_deltas(states: DataFrame) -> DataFrame:
    """Return the events that increment or decrement an order's count of qualifying ``headers`` or ``deliveries``."""

    def is_from(*tables: SourceTable) -> Column:
        return col("src_table").isin([table.name for table in tables])

    item_at, line_at = (
        F.min(when(is_from(table), col("at"))) for table in (ITEMS, SCHEDULE)
    )
    ready_times = (
        states.filter(is_from(ITEMS, SCHEDULE))
        .groupBy(*ITEMS.key)
        .agg(
            when(
                item_at.isNotNull() & line_at.isNotNull(), greatest(item_at, line_at)
            ).alias("ready_at")
        )
    )
    # A delivery only counts once its item exists and has a schedule line.
    relevant_states = spread_join(
        states.filter(is_from(HEADERS, HISTORY)),
        ready_times,
        ITEMS.key,
        "left",
        by=["row_key", "at"],
    )
    relevant_states = relevant_states.filter(
        is_from(HEADERS) | col("ready_at").isNotNull()
    )
    delta = col("counts") - zero_if_null("before.counts")
    return (
        add_window_measures(
            relevant_states, ROW_ID_COLUMNS, ["at"], before=previous("counts")
        )
        .filter(delta != 0)
        .select(
            "ebeln",
            greatest("at", "ready_at").alias("at"),
            when(is_from(HEADERS), delta).alias("headers"),
            when(is_from(HISTORY), delta).alias("deliveries"),
        )
    )


def _stage_parts(inputs: GoldenInputs) -> GoldenInputs:
    """Materialize the inputs that the joins scan for hot keys, so each is computed only once."""
    names = ("items", "lines", "deliveries")
    staging_jobs = (partial(stage, getattr(inputs, name)) for name in names)
    return replace(
        inputs,
        **dict(zip(names, run_concurrently(inputs.items.sparkSession, staging_jobs))),
    )


def _delivery_intervals(history: DataFrame) -> DataFrame:
    """Return the intervals during which each history row is a delivery."""
    return (
        _with_interval_end(history, HISTORY.key)
        .filter(is_delivery())
        .select(*HISTORY.key, "tick", "until")
    )


def _tick_window(key: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key).orderBy("tick")


def _with_interval_end(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        "until", lead("tick", default=FOREVER).over(_tick_window(key))
    )


def _constant_intervals(
    rows: DataFrame, key: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive versions with equal ``value_columns`` into intervals."""
    state = struct(*value_columns)
    flagged = rows.withColumn(
        "repeats", state.eqNullSafe(lag(state).over(_tick_window(key)))
    )
    return _with_interval_end(flagged.filter(~col("repeats")).drop("repeats"), key)


def _as_of(
    versions: DataFrame, lookup_ticks: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the version valid as of each ``(key, tick)`` in ``lookup_ticks``, if one existed by then."""
    values = struct(
        *(column for column in versions.columns if column not in (*key, "tick"))
    )
    combined = union_all(
        [
            versions.select(*key, "tick", values.alias("version")),
            lookup_ticks.withColumn("wanted", lit(True)),
        ]
    )
    latest_version = last("version", ignorenulls=True).over(
        Window.partitionBy(*key).orderBy("tick", "wanted")
    )
    return (
        combined.withColumn("version", latest_version)
        .filter(col("wanted") & col("version").isNotNull())
        .select(*key, "tick", "version.*")
    )


def _join_same_tick(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    by: Sequence[str],
) -> DataFrame:
    return spread_join(many, few, [*keys, "tick"], how, by=by)


def _join_overlapping(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    by: Sequence[str],
) -> DataFrame:
    other = few.withColumnsRenamed({"tick": "other_tick", "until": "other_until"})
    return (
        spread_join(many, other, keys, how, by=by)
        .withColumns(
            {
                "tick": greatest("tick", "other_tick"),
                "until": least("until", "other_until"),
            }
        )
        .filter(col("tick") < col("until"))
        .drop("other_tick", "other_until")
    )
