"""Replaying a retained feed against the golden table to derive changes, history and refresh cost."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, to_json

from ordermill.functions.times import timestamp_literal
from ordermill.model import (
    ARRIVAL_ORDER,
    MESSAGE_ID_COLUMNS,
    PROVENANCE_COLUMNS,
    REFRESH_SECONDS,
    ROW_ID_COLUMNS,
    SEQUENCE_ORDER,
    SourceTable,
)
from ordermill.operators import timeline
from ordermill.operators.golden import (
    ELIGIBILITY_SOURCES,
    GOLDEN_KEY,
    GOLDEN_SOURCES,
    change_set,
    golden_rows,
)
from ordermill.operators.messages import image_value, parse_changes, per_table
from ordermill.operators.mirrors import apply_changes, row_id, union_all
from ordermill.operators.ordered import previous, add_window_measures
from ordermill.operators.skew import KeyFilter, build_key_filter
from ordermill.session import run_concurrently
from ordermill.sinks.golden_table import GoldenTable
from ordermill.sources.derived import initial_golden_rows
from ordermill.sources.tables import read_feed, read_lookups, read_mirrors
from ordermill.storage import output_folder, stage, write_table


def golden_upsert_keep_stale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the golden table, upsert the orders changed by the feed, and flag stale rows.

    Upserts never delete rows. If a row of a changed order no longer qualifies,
    it keeps its old values and ``is_stale`` is set to true.
    """
    golden = GoldenTable(spark, output_folder(spark, out_dir, "golden"))
    changes, _ = run_concurrently(
        spark,
        [
            lambda: _stage_changes(spark, data_dir),
            lambda: golden.rebuild(initial_golden_rows(spark, data_dir)),
        ],
    )
    key_filter = _changed_orders_filter(changes)
    golden.refresh(
        _golden_rows_after_changes(spark, data_dir, changes, key_filter), key_filter
    )
    return golden.rows_with_staleness()


def golden_change_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the golden rows that the feed inserts, updates or deletes, with their changed columns.

    The ``change_set`` output also contains each row's new values. Only changed orders are compared.
    """
    changes = _stage_changes(spark, data_dir)
    key_filter = _changed_orders_filter(changes)
    old_rows = initial_golden_rows(spark, data_dir, key_filter)
    new_rows = _golden_rows_after_changes(spark, data_dir, changes, key_filter)
    golden_changes = write_table(
        change_set(old_rows, new_rows),
        f"{output_folder(spark, out_dir, 'golden')}/change_set",
    )
    return golden_changes.select(*GOLDEN_KEY, "change_type", "changed_columns")


def golden_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime | str = "2024-03-11"
) -> DataFrame:
    """Return a point-in-time snapshot of the golden rows at ``as_of``, for period-end reporting.

    Changes are filtered by source commit time, regardless of arrival time. They are applied in sequence
    order, and deletes remove rows.
    """
    changes = _stage_changes(spark, data_dir).filter(
        col("commit_time") < timestamp_literal(as_of)
    )
    return _golden_rows_after_changes(
        spark, data_dir, changes, order=SEQUENCE_ORDER, apply_deletes=True
    )


def golden_window_replay(
    spark: SparkSession, data_dir: str, window_seconds: int = REFRESH_SECONDS
) -> DataFrame:
    """Simulate a refresh after every arrival window and return the resulting golden table, including stale rows."""
    changes = _stage_changes(spark, data_dir)
    initial_mirrors = read_mirrors(
        spark, data_dir, GOLDEN_SOURCES, _changed_orders_filter(changes)
    )
    return timeline.replay_refreshes(
        initial_mirrors, changes, read_lookups(spark, data_dir), window_seconds
    )


def golden_daily_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the golden table's history at end-of-day grain, so that reports can be rerun for any day."""
    initial_mirrors = read_mirrors(spark, data_dir, GOLDEN_SOURCES)
    lookups = read_lookups(spark, data_dir)
    history = timeline.daily_history(
        initial_mirrors, _stage_changes(spark, data_dir), lookups
    )
    return write_table(
        history, f"{output_folder(spark, out_dir, 'golden')}/daily_history"
    )


def golden_first_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the elapsed time and change count from each order's first change to its first golden row."""
    changes = _stage_changes(spark, data_dir, ELIGIBILITY_SOURCES)
    initial_mirrors = read_mirrors(
        spark, data_dir, ELIGIBILITY_SOURCES, _changed_orders_filter(changes)
    )
    return timeline.find_first_appearances(initial_mirrors, changes)


def golden_relevant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each change that requires a refresh because it inserts a row or modifies a golden input column."""

    def serialize_inputs(
        table: SourceTable, get_value: Callable[[str], Column]
    ) -> Column:
        """Serialize a row's golden input columns to JSON, normalized so that equal typed values match."""
        types = dict(table.typed)
        inputs = (column for column in table.fields if column not in table.key)
        return to_json(
            array(
                *(
                    get_value(c).try_cast(types.get(c, "string")).cast("string")
                    for c in inputs
                )
            )
        )

    change_inputs = per_table(
        GOLDEN_SOURCES, lambda table: serialize_inputs(table, image_value)
    )
    changes = parse_changes(read_feed(spark, data_dir), GOLDEN_SOURCES)
    changes = stage(
        changes.select(
            *ROW_ID_COLUMNS, change_inputs.alias("watched"), "ebeln", *ARRIVAL_ORDER
        ).distinct()
    )
    mirrors = read_mirrors(
        spark, data_dir, GOLDEN_SOURCES, _changed_orders_filter(changes)
    )
    initial_rows = union_all(
        mirrors[t.name].select(*row_id(t), serialize_inputs(t, col).alias("watched"))
        for t in GOLDEN_SOURCES
    )
    row_versions = union_all(
        [
            changes,
            initial_rows.join(
                changes.select(*ROW_ID_COLUMNS).distinct(),
                list(ROW_ID_COLUMNS),
                "left_semi",
            ),
        ]
    )
    with_previous = add_window_measures(
        row_versions, ROW_ID_COLUMNS, ARRIVAL_ORDER, replaced=previous("watched")
    )
    needs_refresh = ~col("watched").eqNullSafe(col("replaced.watched"))
    return with_previous.filter(col("arrived_at").isNotNull()).select(
        *MESSAGE_ID_COLUMNS, "src_table", "ebeln", needs_refresh.alias("needs_refresh")
    )


def _stage_changes(
    spark: SparkSession, data_dir: str, tables: Sequence[SourceTable] = GOLDEN_SOURCES
) -> DataFrame:
    """Parse the feed once for all five source tables and stage the changes with only the fields of ``tables``."""
    changes = parse_changes(read_feed(spark, data_dir), tables)
    return stage(changes.select("src_table", "ebeln", "image", *PROVENANCE_COLUMNS))


def _changed_orders_filter(changes: DataFrame) -> KeyFilter:
    return build_key_filter(stage(changes.select("ebeln").distinct()))


def _golden_rows_after_changes(
    spark: SparkSession,
    data_dir: str,
    changes: DataFrame,
    key_filter: KeyFilter | None = None,
    order: Sequence[str] = ARRIVAL_ORDER,
    apply_deletes: bool = False,
) -> DataFrame:
    initial_mirrors = read_mirrors(spark, data_dir, GOLDEN_SOURCES, key_filter)
    mirrors = {
        t.name: apply_changes(initial_mirrors[t.name], changes, t, order, apply_deletes)
        for t in GOLDEN_SOURCES
    }
    return golden_rows(mirrors, read_lookups(spark, data_dir))
