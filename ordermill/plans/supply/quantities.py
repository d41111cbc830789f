"""Reports on open transfers, stock in transit, receipt allocation and delivery date slippage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    grouping,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from ordermill.functions.values import (
    is_not_blank,
    zero_if_null,
    sum_quantity,
    nullify_placeholder_date,
)
from ordermill.model import (
    GOODS_ISSUE,
    GOODS_RECEIPT,
    HISTORY,
    ITEM_KEY,
    QUANTITY_TYPE,
    SCHEDULE,
    SEQUENCE_ORDER,
)
from ordermill.operators.golden import is_delivery
from ordermill.operators.messages import is_delete, parse_changes
from ordermill.operators.mirrors import to_mirror_rows, union_all
from ordermill.operators.ordered import previous, add_window_measures, sum_before
from ordermill.operators.skew import spread_join
from ordermill.sources.derived import transfer_items
from ordermill.sources.tables import read_feed, read_mirror
from ordermill.storage import stage

# The debit/credit indicator that marks a reversal for each event type.
_REVERSAL_INDICATORS = {GOODS_ISSUE: "S", GOODS_RECEIPT: "H"}


def open_transfer_rollup(
    spark: SparkSession, data_dir: str, today: date | str = "2024-03-04"
) -> DataFrame:
    """Roll up scheduled, open and overdue quantities of the golden records by lane, supplying plant and unit.

    Deleted orders and items are excluded. Items are semi-joined to their deliveries, which avoids
    fan-out across documents and counts each schedule line once.
    """
    delivered_item_keys = (
        read_mirror(spark, data_dir, HISTORY, "bewtp")
        .filter(is_delivery())
        .select(ITEM_KEY)
        .distinct()
    )
    items = (
        transfer_items(spark, data_dir, "meins", "werks", "loekz")
        .filter(~is_not_blank(col("order_loekz")) & ~is_not_blank(col("loekz")))
        .join(delivered_item_keys, ITEM_KEY, "left_semi")
        .withColumnsRenamed(
            {"meins": "uom", "reswk": "ship_plant", "werks": "recv_plant"}
        )
    )
    open_quantity = greatest(zero_if_null("menge") - zero_if_null("wemng"), lit(0))
    is_overdue = nullify_placeholder_date(col("eindt")) < lit(today).cast("date")
    rollup_level = when(grouping("ship_plant") == 1, "unit").when(
        grouping("recv_plant") == 1, "plant"
    )
    group_columns = ["uom", "ship_plant", "recv_plant"]
    return (
        spread_join(
            read_mirror(spark, data_dir, SCHEDULE), items, ITEM_KEY, by=["etenr"]
        )
        .groupingSets(
            [group_columns, group_columns[:2], group_columns[:1]], *group_columns
        )
        .agg(
            rollup_level.otherwise("lane").alias("total_level"),
            count("*").alias("line_count"),
            sum_quantity("menge").alias("scheduled_qty"),
            sum_quantity(open_quantity).alias("open_qty"),
            sum_quantity(when(is_overdue, open_quantity)).alias("overdue_qty"),
        )
        .select(
            "total_level",
            *group_columns,
            "line_count",
            "scheduled_qty",
            "open_qty",
            "overdue_qty",
        )
    )


def stock_in_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute goods issued by the supplying plant minus goods received, per receiving plant and material."""
    group_columns = ["werks", "matnr", "meins"]
    return (
        _net_movements(spark, data_dir, issued=GOODS_ISSUE, received=GOODS_RECEIPT)
        .join(transfer_items(spark, data_dir, *group_columns), ITEM_KEY)
        .groupBy(group_columns)
        .agg(
            sum_quantity("issued").alias("issued_qty"),
            sum_quantity("received").alias("received_qty"),
        )
        .withColumn(
            "in_transit_qty",
            (col("issued_qty") - col("received_qty")).cast("decimal(23,3)"),
        )
    )


def schedule_receipt_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each item's receipts to its schedule lines, earliest due first, and reconcile with the mirror."""
    required_quantity = col("need")
    schedule_lines = read_mirror(spark, data_dir, SCHEDULE).withColumns(
        {"need": greatest("menge", lit(0)), "undated": col("eindt").isNull()}
    )
    cumulative_demand = add_window_measures(
        schedule_lines,
        ITEM_KEY,
        ["undated", "eindt", "etenr"],
        needed_earlier=sum_before(required_quantity),
    )
    receipts = _net_movements(spark, data_dir, received=GOODS_RECEIPT)
    allocated_quantity = least(
        required_quantity, greatest(col("received") - col("needed_earlier"), lit(0))
    )
    return spread_join(
        cumulative_demand,
        receipts,
        ITEM_KEY,
        "left",
        by=["etenr"],
        sized_by=schedule_lines,
    ).select(
        *SCHEDULE.key,
        allocated_quantity.cast(QUANTITY_TYPE).alias("allocated_qty"),
        (required_quantity - allocated_quantity).cast(QUANTITY_TYPE).alias("open_qty"),
        (allocated_quantity == zero_if_null("wemng")).alias("matches_mirror"),
    )


def delivery_date_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and by how many days each schedule line's due date changed.

    Changes are read from the feed because the mirror does not retain previous due dates.
    """
    changes = parse_changes(read_feed(spark, data_dir), [SCHEDULE]).filter(
        col("change_sequence").isNotNull() & ~is_delete()
    )
    due_date = col("eindt")
    sort_key = struct(*SEQUENCE_ORDER)
    feed_dates = stage(
        to_mirror_rows(changes, SCHEDULE)
        .select(*SCHEDULE.key, due_date, *SEQUENCE_ORDER)
        .distinct()
    )
    mirror_dates = read_mirror(spark, data_dir, SCHEDULE).select(
        *SCHEDULE.key, due_date
    )
    baseline_dates = mirror_dates.join(
        feed_dates.select(*SCHEDULE.key).distinct(), list(SCHEDULE.key), "left_semi"
    )
    date_history = union_all([feed_dates, baseline_dates]).filter(
        nullify_placeholder_date(due_date).isNotNull()
    )
    return (
        add_window_measures(
            date_history, SCHEDULE.key, SEQUENCE_ORDER, before=previous("eindt")
        )
        .groupBy(*SCHEDULE.key)
        .agg(
            min_by(due_date, sort_key).alias("first_date"),
            max_by(due_date, sort_key).alias("last_date"),
            count_if(due_date != col("before.eindt")).alias("moves"),
            count_if(due_date > col("before.eindt")).alias("postponements"),
        )
        .filter(col("moves") > 0)
        .withColumn("slip_days", datediff("last_date", "first_date"))
    )


def _net_movements(spark: SparkSession, data_dir: str, **event_types: str) -> DataFrame:
    """Sum quantities per item, net of reversals, with one column for each of ``event_types``.

    Items without any of these events are omitted.
    """

    def sum_net_quantity(event_type: str) -> Column:
        signed_quantity = when(
            col("shkzg") == _REVERSAL_INDICATORS[event_type], -col("menge")
        ).otherwise(col("menge"))
        return sum_quantity(when(col("vgabe") == event_type, signed_quantity))

    return (
        read_mirror(spark, data_dir, HISTORY, "shkzg")
        .filter(col("vgabe").isin(*event_types.values()))
        .groupBy(ITEM_KEY)
        .agg(
            *(
                sum_net_quantity(event_type).alias(name)
                for name, event_type in event_types.items()
            )
        )
    )
