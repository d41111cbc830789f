"""Individual steps of the golden query, used to explain how each order item is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from ordermill.functions.values import is_not_blank, is_true, zero_if_null, sum_quantity
from ordermill.model import (
    ENGLISH,
    HEADERS,
    HISTORY,
    ITEM_KEY,
    ITEMS,
    LOOKUPS,
    SCHEDULE,
    SHIPPING,
    Lookup,
)
from ordermill.operators.golden import (
    is_delivery,
    is_delivery_event,
    is_transfer,
    line_amount,
    unit_price,
    with_lookup_texts,
)
from ordermill.operators.mirrors import union_all
from ordermill.operators.skew import spread_join
from ordermill.sources.derived import transfer_items
from ordermill.sources.tables import read_lookups, read_mirror
from ordermill.storage import output_folder, stage


def transfer_schedule_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stock transfer schedule lines with item and header data, regardless of delivery status."""
    items = transfer_items(
        spark, data_dir, "matnr", "werks", "menge"
    ).withColumnRenamed("menge", "item_qty")
    schedule_lines = read_mirror(spark, data_dir, SCHEDULE).withColumnRenamed(
        "menge", "sched_qty"
    )
    return spread_join(schedule_lines, items, ITEM_KEY, by=["etenr"]).select(
        *SCHEDULE.key,
        "bsart",
        "reswk",
        "matnr",
        "werks",
        "item_qty",
        "eindt",
        "sched_qty",
        "wemng",
    )


def item_shipping_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every item with its shipping data and the English texts of its two lookup codes, where available."""
    items = with_lookup_texts(
        read_mirror(spark, data_dir, ITEMS, "bstae", "evers"),
        read_lookups(spark, data_dir),
    )
    shipping = read_mirror(spark, data_dir, SHIPPING, "lprio", "vsbed").withColumn(
        "found", lit(True)
    )
    has_shipping = col("found").isNotNull().alias("has_shipping")
    return items.join(shipping, ITEM_KEY, "left").select(
        *ITEM_KEY, "bstae", "evers", has_shipping, "lprio", "vsbed", "bsbez", "evtxt"
    )


def item_price_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's unit price and rounded line amount without failing on zero or null quantities."""
    price, quantity = col("netpr"), col("menge")
    return read_mirror(spark, data_dir, ITEMS).select(
        *ITEM_KEY,
        quantity,
        price,
        unit_price(price, quantity).alias("net_price_unit_amt"),
        line_amount(price, quantity).alias("line_amount"),
    )


def item_delivery_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each item's join fan-out between deliveries and schedule lines, and its actual delivered quantity.

    Both sides are aggregated before the join, so the cross product is counted without being materialized.
    """
    deliveries = (
        read_mirror(spark, data_dir, HISTORY, "bewtp")
        .filter(is_delivery())
        .groupBy(ITEM_KEY)
        .agg(
            count("*").alias("delivery_rows"),
            count_distinct("belnr").alias("delivery_docs"),
            sum_quantity("menge").alias("delivered_qty"),
        )
    )
    delivery_row_count = col("delivery_rows")
    line_count = zero_if_null("schedule_lines")
    return (
        deliveries.join(read_mirror(spark, data_dir, ITEMS), ITEM_KEY, "left_semi")
        .join(_line_counts(spark, data_dir), ITEM_KEY, "left")
        .withColumns(
            {
                "schedule_lines": line_count,
                "joined_rows": delivery_row_count * line_count,
                "collapsed_rows": (delivery_row_count - col("delivery_docs"))
                * line_count,
            }
        )
    )


def golden_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's first matching exclusion reason, or its golden row count if it is included."""
    headers = read_mirror(spark, data_dir, HEADERS, "bsart").select(
        "ebeln", is_true(is_transfer()).alias("is_transfer")
    )
    history = (
        read_mirror(spark, data_dir, HISTORY, "bewtp")
        .groupBy(ITEM_KEY)
        .agg(
            count_if(is_delivery_event()).alias("delivery_events"),
            count_distinct(when(is_delivery(), col("belnr"))).alias("delivery_docs"),
        )
    )
    reason = (
        when(col("is_transfer").isNull(), "no_header")
        .when(~col("is_transfer"), "order_type")
        .when(col("schedule_lines").isNull(), "no_schedule")
        .when(col("delivery_events").isNull(), "no_history")
        .when(col("delivery_events") == 0, "no_delivery")
        .when(col("delivery_docs") == 0, "zero_quantity")
        .otherwise("included")
    )
    row_count = when(
        reason == "included", col("schedule_lines") * col("delivery_docs")
    ).otherwise(0)
    return (
        spread_join(
            read_mirror(spark, data_dir, ITEMS), headers, ["ebeln"], "left", by=ITEM_KEY
        )
        .join(_line_counts(spark, data_dir), ITEM_KEY, "left")
        .join(history, ITEM_KEY, "left")
        .select(*ITEM_KEY, reason.alias("reason"), row_count.alias("golden_rows"))
    )


def lookup_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup codes used by items that have no English text, with counts of the affected items and orders."""
    lookups = read_lookups(spark, data_dir)

    def check_coverage(lookup: Lookup) -> DataFrame:
        code = col(lookup.code)
        is_english = col("spras") == ENGLISH
        usage = (
            read_mirror(spark, data_dir, ITEMS, lookup.code)
            .filter(is_not_blank(code))
            .groupBy(code)
            .agg(
                count("*").alias("item_count"),
                count_distinct("ebeln").alias("order_count"),
            )
        )
        coverage = (
            lookups[lookup.name]
            .groupBy(code)
            .agg(
                bool_or(is_english).alias("has_english"),
                bool_or(is_english & is_not_blank(col(lookup.text))).alias("has_text"),
            )
        )
        gap_type = (
            when(col("has_english").isNull(), "unknown_code")
            .when(~col("has_english"), "no_english")
            .when(~col("has_text"), "empty_text")
        )
        return usage.join(coverage, lookup.code, "left").select(
            lit(lookup.name.lower()).alias("lookup_name"),
            code.alias("code"),
            gap_type.alias("gap"),
            "item_count",
            "order_count",
        )

    return union_all(map(check_coverage, LOOKUPS)).filter(col("gap").isNotNull())


def order_nested_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each order as a nested JSON document of header, items and schedule lines, and return the orders.

    Order history can grow without bound, so it is included only as a count per item.
    """
    schedules = (
        read_mirror(spark, data_dir, SCHEDULE)
        .groupBy(ITEM_KEY)
        .agg(
            sort_array(collect_list(struct("etenr", "eindt", "menge"))).alias(
                "schedule"
            )
        )
    )
    deliveries = (
        read_mirror(spark, data_dir, HISTORY, "bewtp")
        .filter(is_delivery())
        .groupBy(ITEM_KEY)
        .agg(count_distinct("belnr").alias("delivery_docs"))
    )
    item_struct = struct(
        "ebelp",
        "matnr",
        "menge",
        zero_if_null("delivery_docs").alias("delivery_docs"),
        coalesce("schedule", array()).alias("schedule"),
    )
    items = (
        read_mirror(spark, data_dir, ITEMS, "matnr")
        .join(schedules, ITEM_KEY, "left")
        .join(deliveries, ITEM_KEY, "left")
        .groupBy("ebeln")
        .agg(sort_array(collect_list(item_struct)).alias("order_items"))
    )
    orders = stage(
        read_mirror(spark, data_dir, HEADERS, "bsart", "reswk")
        .join(items, "ebeln", "left")
        .select(
            "ebeln",
            "bsart",
            "reswk",
            coalesce("order_items", array()).alias("order_items"),
        )
    )
    orders.write.json(
        f"{output_folder(spark, out_dir, 'export')}/orders", ignoreNullFields=False
    )
    return orders


def _line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_mirror(spark, data_dir, SCHEDULE)
        .groupBy(ITEM_KEY)
        .agg(count("*").alias("schedule_lines"))
    )
