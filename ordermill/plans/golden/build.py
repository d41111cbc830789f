"""Building and refreshing the golden table from the current state of the mirror tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc

from ordermill.functions.columns import select_by_key
from ordermill.functions.values import is_not_blank
from ordermill.model import (
    ARRIVAL_ORDER,
    ENGLISH,
    HEADERS,
    HISTORY,
    ITEMS,
    LOOKUPS,
    Lookup,
    field_of,
)
from ordermill.operators.golden import (
    ELIGIBILITY_SOURCES,
    GOLDEN_KEY,
    get_column_mapping,
    get_failed_orders,
    is_transfer,
    validate_orders,
    with_lookup_texts,
)
from ordermill.operators.messages import image_value, may_contain_any, parse_messages
from ordermill.operators.skew import last_per_key, build_key_filter
from ordermill.session import run_concurrently
from ordermill.sinks.commit_log import COMMIT, CommitLog
from ordermill.sinks.golden_table import GoldenTable
from ordermill.sinks.stores import LookupTable
from ordermill.sources.derived import initial_golden_rows
from ordermill.sources.tables import (
    read_feed,
    read_mirror,
    read_mirrors,
    read_refresh_requests,
)
from ordermill.storage import output_folder, stage

logger = logging.getLogger(__name__)


def golden_full_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the golden table for all orders, atomically replacing any previous build."""
    golden = GoldenTable(spark, output_folder(spark, out_dir, "golden"))
    golden.rebuild(initial_golden_rows(spark, data_dir))
    return golden.rows()


def golden_refresh_requested_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the golden rows of the orders in ``refresh_requests``, leaving all others unchanged."""
    golden = GoldenTable(spark, output_folder(spark, out_dir, "golden"))
    key_filter = build_key_filter(
        read_refresh_requests(spark, data_dir).select("ebeln").distinct()
    )
    golden.refresh(initial_golden_rows(spark, data_dir, key_filter), key_filter)
    return golden.rows()


def golden_single_order(
    spark: SparkSession, data_dir: str, order: str | None = None
) -> DataFrame:
    """Return the golden rows of one order, defaulting to the stock transfer with the most history rows."""
    if order is None:
        transfers = read_mirror(spark, data_dir, HEADERS, "bsart").filter(is_transfer())
        history_counts = read_mirror(spark, data_dir, HISTORY).groupBy("ebeln").count()
        top_order = (
            transfers.join(history_counts, "ebeln")
            .orderBy(desc("count"), "ebeln")
            .select("ebeln")
            .first()
        )
        order = top_order.ebeln if top_order else None
    return initial_golden_rows(
        spark, data_dir, lambda df: df.filter(col("ebeln") == order)
    )


def golden_refresh_failed_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh each order atomically and return its refresh status.

    If any golden row's line amount divides by zero, the order keeps its existing rows and is not retried.
    Each run appends its results to ``refresh_log``, where failed orders can be looked up.
    """
    out_dir = output_folder(spark, out_dir, "golden")
    refresh_log = CommitLog(spark, f"{out_dir}/refresh_log")
    order_results = validate_orders(read_mirrors(spark, data_dir, ELIGIBILITY_SOURCES))
    order_results = refresh_log.read(
        order_results.schema, [refresh_log.write(order_results)]
    ).drop(COMMIT)
    if skipped_count := get_failed_orders(order_results).count():
        logger.error(
            "Skipped %d orders that divide by zero; %s names each",
            skipped_count,
            refresh_log.path,
        )
    GoldenTable(spark, out_dir).refresh(
        initial_golden_rows(spark, data_dir), skipped=get_failed_orders(order_results)
    )
    return order_results


def golden_lookup_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Propagate lookup text changes from the feed to the golden table and return the affected rows.

    A text update does not change any order, so the regular refresh misses it. The updates are
    upserted under ``lookups`` for use by later runs and the streaming job. The golden table is
    built first if it does not exist in ``out_dir``. Stale rows are left unchanged.
    """
    out_dir = output_folder(spark, out_dir, "golden")
    golden = GoldenTable(spark, out_dir)

    def build_if_missing() -> None:
        if golden.is_new():
            golden.rebuild(initial_golden_rows(spark, data_dir))

    _, lookups = run_concurrently(
        spark,
        [build_if_missing, lambda: _write_updated_lookups(spark, data_dir, out_dir)],
    )
    code_columns = {
        lookup.code: col(get_column_mapping(ITEMS.name)[lookup.code])
        for lookup in LOOKUPS
    }
    text_columns = {
        get_column_mapping(lookup.name)[lookup.text]: col(lookup.text)
        for lookup in LOOKUPS
    }
    affected_rows = (
        with_lookup_texts(
            golden.read().filter("NOT is_stale").withColumns(code_columns),
            lookups,
            by=GOLDEN_KEY,
        )
        .filter(array(*text_columns) != array(*text_columns.values()))
        .withColumns(text_columns)
    )
    commit = golden.upsert(affected_rows.select(*golden.schema.names))
    return golden.written_by(commit).select(*GOLDEN_KEY, *text_columns)


def _write_updated_lookups(
    spark: SparkSession, data_dir: str, out_dir: str
) -> dict[str, DataFrame]:
    """Upsert the latest English text in the feed for each code and return the updated lookup tables."""
    columns = [
        "spras",
        "mandt",
        *(name for lookup in LOOKUPS for name in (lookup.code, lookup.text)),
    ]
    feed = read_feed(spark, data_dir).filter(
        may_contain_any(lookup.name for lookup in LOOKUPS)
    )
    src_table = col("src_table")
    updates = stage(
        parse_messages(feed, fields=map(field_of, columns))
        .select(
            src_table,
            select_by_key(
                src_table, {lookup.name: image_value(lookup.code) for lookup in LOOKUPS}
            ).alias("code"),
            select_by_key(
                src_table, {lookup.name: image_value(lookup.text) for lookup in LOOKUPS}
            ).alias("text"),
            *(image_value(column).alias(column) for column in ("spras", "mandt")),
            *ARRIVAL_ORDER,
        )
        .filter(is_not_blank(col("code")) & (col("spras") == ENGLISH))
    )

    def upsert_lookup(lookup: Lookup) -> tuple[str, DataFrame]:
        lookup_updates = updates.filter(src_table == lookup.name).withColumnsRenamed(
            {"code": lookup.code, "text": lookup.text}
        )
        lookup_table = LookupTable(spark, out_dir, lookup, data_dir)
        lookup_table.upsert(
            last_per_key(lookup_updates, lookup_table.key, ARRIVAL_ORDER).select(
                lookup_table.schema.names
            )
        )
        return lookup.name, lookup_table.read()

    return dict(
        run_concurrently(spark, (partial(upsert_lookup, lookup) for lookup in LOOKUPS))
    )
