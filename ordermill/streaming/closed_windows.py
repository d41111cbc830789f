"""Changed orders by event-time window, for append-only consumers.

The reports in ``monitors`` update their rows when messages arrive late. This stream writes each row
once, after the watermark closes its window, so its state stays bounded and its output is final.
Spark's built-in watermark would drop late data. Instead, open windows are stored in a state table
and late changes are routed to a separate table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from ordermill.functions.columns import collect_as_literal
from ordermill.functions.times import add_seconds, window_end, window_start
from ordermill.functions.values import is_true
from ordermill.model import ARRIVAL_ORDER, MESSAGE_ID_COLUMNS
from ordermill.operators.messages import parse_changes
from ordermill.session import cached
from ordermill.sinks.keyed_table import KeyedTable
from ordermill.streaming.runner import catch_up, isolate_stream_settings, settings_for

_WINDOW = ["window_start", "window_end", "ebeln"]


def closed_order_windows_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings_file: str | None = None,
    grace_seconds: int = 600,
) -> DataFrame:
    """Append the changed orders of each closed commit-time window, with a watermark delay of ``grace_seconds``.

    Every change goes to one of three tables under ``closed_windows``: the returned ``result``, with the
    arrival time of each row's last change; ``open``, which carries windows over to the next batch; or
    ``late``, if an earlier batch closed its window. A commit time that is null or after the arrival time
    falls back to the arrival time, since clock skew could otherwise close windows prematurely.
    """
    settings = isolate_stream_settings(
        settings_for(spark, data_dir, out_dir, settings_file), "closed_windows"
    )
    changed_at = least("commit_time", "arrived_at")
    root = settings.output_dir
    changes = parse_changes(settings.feed.read(spark)).select(
        window_start(changed_at, settings.window_seconds).alias("window_start"),
        window_end(changed_at, settings.window_seconds).alias("window_end"),
        "ebeln",
        changed_at.alias("changed_at"),
        *ARRIVAL_ORDER,
    )
    window_schema = changes.drop(*MESSAGE_ID_COLUMNS).schema
    result_table, state_table = (
        KeyedTable(spark, f"{root}/{name}", window_schema, _WINDOW)
        for name in ("result", "open")
    )
    late_table = KeyedTable(spark, f"{root}/late", changes.schema, MESSAGE_ID_COLUMNS)

    def is_behind_watermark(windows: DataFrame) -> Column:
        """Return a predicate for windows closed by the watermark, derived from the latest change in ``windows``.

        That change's own window is still open, so the watermark can be recovered from the state table.
        """
        _, latest = collect_as_literal(windows.agg(F.max("changed_at").alias("at")))
        return is_true(col("window_end") <= add_seconds(latest["at"], -grace_seconds))

    def write_batch(batch: DataFrame, token: str) -> None:
        if state_table.log.find(token):
            return
        open_windows = state_table.read()
        is_late = is_behind_watermark(open_windows)
        with cached(batch.distinct()) as deduplicated:
            late_table.upsert(deduplicated.filter(is_late), token)
            grouped = open_windows.unionByName(
                deduplicated.filter(~is_late).drop(*MESSAGE_ID_COLUMNS)
            ).groupBy(_WINDOW)
            windows = grouped.agg(
                *(
                    F.max(column).alias(column)
                    for column in ("changed_at", "arrived_at")
                )
            )
            is_closed = is_behind_watermark(windows)
            result_table.upsert(windows.filter(is_closed), token)
            state_table.replace_all(windows.filter(~is_closed), token)

    catch_up(changes, write_batch, settings, compacting=[result_table, late_table])
    return result_table.read().select(*_WINDOW, col("arrived_at").alias("complete_at"))
