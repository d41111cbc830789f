"""The golden record: one row per item, schedule line and delivery document of a stock transfer."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from ordermill import model
from ordermill.model import (
    HEADERS,
    HISTORY,
    ITEMS,
    SCHEDULE,
    SHIPPING,
    Lookup,
    SourceTable,
)
from ordermill.operators.skew import spread_join

# DataFrames keyed by source table name, such as "EKPO" or "T163M".
DataFramesByName = Mapping[str, DataFrame]

# Columns copied to the golden table, in output order: (golden name, source table, source column).
COLUMN_MAPPINGS = (
    ("po_doc", "EKPO", "ebeln"),
    ("po_doc_item_num", "EKPO", "ebelp"),
    ("delv_doc", "EKBE", "belnr"),
    ("po_line_delete_ind", "EKPO", "loekz"),
    ("po_line_mod_date", "EKPO", "aedat"),
    ("mtrl", "EKPO", "matnr"),
    ("recv_plant", "EKPO", "werks"),
    ("sto_line_stor_loc", "EKPO", "lgort"),
    ("po_line_qty", "EKPO", "menge"),
    ("po_line_qty_uom", "EKPO", "meins"),
    ("po_line_net_price_amt_uom", "EKPO", "bprme"),
    ("po_line_net_price_amt", "EKPO", "netpr"),
    ("po_line_complete_ind", "EKPO", "elikz"),
    ("po_line_cat", "EKPO", "pstyp"),
    ("delv_doc_ship_instructions", "EKPO", "evers"),
    ("sto_ship_instrn", "T027B", "evtxt"),
    ("confirmation_control_key", "EKPO", "bstae"),
    ("sto_ship_descr", "T163M", "bsbez"),
    ("sto_line_final_delv_ind", "EKPO", "eglkz"),
    ("sto_line_part_delv_ind", "EKPO", "kztlf"),
    ("po_line_sched_line_item", "EKET", "etenr"),
    ("po_line_sched_delv_date", "EKET", "eindt"),
    ("po_line_sched_qty", "EKET", "menge"),
    ("po_line_sched_delv_qty", "EKET", "wemng"),
    ("po_line_sched_delv_time", "EKET", "uzeit"),
    ("sto_line_delv_priority", "EKPV", "lprio"),
    ("sto_line_ship_condition", "EKPV", "vsbed"),
    ("po_type", "EKKO", "bsart"),
    ("po_delete_ind", "EKKO", "loekz"),
    ("po_create_date", "EKKO", "aedat"),
    ("po_create_userid", "EKKO", "ernam"),
    ("vend_name1", "EKKO", "lifnr"),
    ("po_crn", "EKKO", "waers"),
    ("po_doc_date", "EKKO", "bedat"),
    ("ship_plant", "EKKO", "reswk"),
)
MAPPED_COLUMN_NAMES = tuple(name for name, _, _ in COLUMN_MAPPINGS)
GOLDEN_KEY = ("po_doc", "po_doc_item_num", "delv_doc", "po_line_sched_line_item")
UNIT_PRICE = "net_price_unit_amt"
LINE_AMOUNT = "sto_line_sched_line_net_price_amt"
GOLDEN_COLUMNS = (*MAPPED_COLUMN_NAMES, UNIT_PRICE, LINE_AMOUNT)


def get_column_mapping(source: str) -> dict[str, str]:
    """Return the mapping of source to golden column names for one source table."""
    return {column: name for name, table, column in COLUMN_MAPPINGS if table == source}


# The five source tables, pruned to the columns that determine whether a golden row exists.
ELIGIBILITY_SOURCES = (
    HEADERS.with_columns("bsart"),
    ITEMS,
    SCHEDULE,
    SHIPPING,
    HISTORY.with_columns("bewtp"),
)
# The same tables with every column that a golden row depends on.
GOLDEN_SOURCES = tuple(
    table.with_columns(*get_column_mapping(table.name)) for table in ELIGIBILITY_SOURCES
)


def is_transfer() -> Column:
    """Match order headers that are stock transfers."""
    return col("bsart").isin(*model.TRANSFER_TYPES)


def is_delivery_event() -> Column:
    """Match history rows that are delivery events, regardless of quantity."""
    return (col("bewtp") == model.DELIVERY_CATEGORY) & (col("vgabe") == model.DELIVERY)


def is_delivery() -> Column:
    """Match history rows that are delivery events with a nonzero quantity."""
    return is_delivery_event() & (col("menge") != 0)


def has_eligible_key(source: SourceTable) -> Column:
    """Match every row that golden rows depend on. Only the key is tested, so all row versions get the same result."""
    return col("vgabe") == model.DELIVERY if source.name == HISTORY.name else lit(True)


def unit_price(price: Column, quantity: Column) -> Column:
    return when(quantity == 0, 0.0).otherwise(
        price.cast("double") / quantity.cast("double")
    )


def line_amount(price: Column, quantity: Column) -> Column:
    """Return quantity times unit price, rounded, or null where the unit price is undefined.

    The quantity cancels out. Omitting it prevents floating-point error from changing how an exact half rounds.
    """
    return when(quantity != 0, F.round(price, 0).cast("bigint"))


def with_lookup_text(
    df: DataFrame, lookup: Lookup, lookup_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the English lookup text for each row's code, or null if there is no match."""
    english_texts = lookup_df.filter(col("spras") == model.ENGLISH).select(
        lookup.code, lookup.text
    )
    return spread_join(df, english_texts, [lookup.code], "left", by=by)


def with_lookup_texts(
    df: DataFrame, lookups: DataFramesByName, by: Sequence[str] = ITEMS.key
) -> DataFrame:
    for lookup in model.LOOKUPS:
        df = with_lookup_text(df, lookup, lookups[lookup.name], by)
    return df


@dataclass(frozen=True)
class GoldenInputs:
    """Rows eligible for the golden table, one DataFrame per source, with source column names."""

    headers: DataFrame
    items: DataFrame
    shipping: DataFrame
    lines: DataFrame
    deliveries: DataFrame


def golden_rows(mirrors: DataFramesByName, lookups: DataFramesByName) -> DataFrame:
    """Build golden rows from the mirror tables, one per golden key."""
    deliveries = mirrors[HISTORY.name].filter(is_delivery())
    inputs = GoldenInputs(
        headers=mirrors[HEADERS.name].filter(is_transfer()),
        items=mirrors[ITEMS.name],
        shipping=mirrors[SHIPPING.name],
        lines=mirrors[SCHEDULE.name],
        # Deduplicate delivery documents before the join so the wide result has no duplicates.
        deliveries=deliveries.select(*ITEMS.key, "belnr").distinct(),
    )
    return build_golden_rows(inputs, lookups)


def build_golden_rows(
    inputs: GoldenInputs,
    lookups: DataFramesByName,
    join: Callable[..., DataFrame] = spread_join,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Join the inputs into golden rows.

    The only many-to-many join, deliveries with schedule lines, runs last so its output is never
    shuffled. For temporal inputs, list the time columns in ``carry`` and pass a ``join`` with the
    signature of ``spread_join`` that also matches on them.
    """

    def select_mapped(
        df: DataFrame, keys: Sequence[str], *sources: SourceTable | Lookup
    ) -> DataFrame:
        renames = (
            pair
            for source in sources
            for pair in get_column_mapping(source.name).items()
        )
        return df.selectExpr(
            *keys,
            *carry,
            *(f"{old} AS {new}" for old, new in renames if old not in keys),
        )

    item_key = ITEMS.key
    items = select_mapped(
        with_lookup_texts(inputs.items, lookups), item_key, ITEMS, *model.LOOKUPS
    )
    items = join(
        items,
        select_mapped(inputs.headers, HEADERS.key, HEADERS),
        HEADERS.key,
        by=item_key,
    )
    items = join(
        items,
        select_mapped(inputs.shipping, item_key, SHIPPING),
        item_key,
        "left",
        by=(),
    )
    lines = join(
        select_mapped(inputs.lines, item_key, SCHEDULE),
        items,
        item_key,
        by=["po_line_sched_line_item"],
    )
    golden = join(
        select_mapped(inputs.deliveries, item_key, HISTORY),
        lines,
        item_key,
        by=["delv_doc"],
    )

    price = col("po_line_net_price_amt")
    quantity = col("po_line_qty")
    amounts = {
        UNIT_PRICE: unit_price(price, quantity),
        LINE_AMOUNT: line_amount(price, quantity),
    }
    golden = golden.withColumns(amounts).withColumnsRenamed(
        dict(zip(item_key, GOLDEN_KEY))
    )
    return golden.selectExpr(*GOLDEN_COLUMNS, *carry)


def change_set(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return changed golden keys with their new values, ``change_type`` and, for updates, ``changed_columns``."""
    value_columns = sorted(set(MAPPED_COLUMN_NAMES) - set(GOLDEN_KEY))
    before = old.selectExpr(*GOLDEN_KEY, f"struct({', '.join(value_columns)}) AS old")
    diff_sql = ", ".join(
        f"IF(old.{name} <=> {name}, NULL, '{name}')" for name in value_columns
    )
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("is_new"), "update")
        .otherwise("delete")
    )
    return (
        before.join(new.withColumn("is_new", lit(True)), list(GOLDEN_KEY), "full")
        .withColumns(
            {"change_type": change_type, "names": expr(f"concat_ws(',', {diff_sql})")}
        )
        .filter("change_type != 'update' OR names != ''")
        .withColumn(
            "changed_columns",
            expr("IF(change_type = 'update', split(names, ','), array())"),
        )
        .drop("old", "is_new", "names")
    )


def compute_upserts(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return the upserts that sync the ``stored`` golden rows, which include ``is_stale``, with ``current``.

    These are current rows whose stored version is missing, stale or different, plus newly stale stored rows.
    """
    value_columns = [name for name in GOLDEN_COLUMNS if name not in GOLDEN_KEY]
    old, new = (
        df.selectExpr(
            *GOLDEN_KEY, f"struct({', '.join(value_columns)}, is_stale) AS {side}"
        )
        for df, side in (
            (stored, "old"),
            (current.withColumn("is_stale", lit(False)), "new"),
        )
    )
    return (
        old.join(new, list(GOLDEN_KEY), "full")
        .filter("IF(new IS NULL, NOT old.is_stale, old IS DISTINCT FROM new)")
        .selectExpr(
            *GOLDEN_KEY, "coalesce(new, old) AS revised", "new IS NULL AS is_stale"
        )
        .selectExpr(
            *(
                name if name in GOLDEN_KEY else f"revised.{name}"
                for name in GOLDEN_COLUMNS
            ),
            "is_stale",
        )
    )


def validate_orders(mirrors: DataFramesByName) -> DataFrame:
    """Validate each order that has golden rows. The whole order fails if any line amount divides by zero.

    An item's row count is its schedule lines times its deliveries, so the rows need not be materialized.
    """
    item_key = list(ITEMS.key)
    line_counts = (
        mirrors[SCHEDULE.name].groupBy(item_key).agg(count("*").alias("lines"))
    )
    deliveries = mirrors[HISTORY.name].filter(is_delivery())
    delivery_counts = deliveries.groupBy(item_key).agg(
        count_distinct("belnr").alias("documents")
    )
    orders = (
        mirrors[ITEMS.name]
        .join(line_counts, item_key)
        .join(delivery_counts, item_key)
        .groupBy("ebeln")
        .agg(
            F.sum(col("lines") * col("documents")).alias("rows"),
            F.min(when(col("menge") == 0, col("ebelp"))).alias("first_bad_item"),
        )
        .join(mirrors[HEADERS.name].filter(is_transfer()), "ebeln", "left_semi")
        .withColumnRenamed("ebeln", "po_doc")
    )
    failed = col("first_bad_item").isNotNull()
    return orders.select(
        "po_doc",
        when(failed, "failed").otherwise("written").alias("result"),
        when(failed, 0).otherwise(col("rows")).alias("rows_written"),
        "first_bad_item",
    )


def get_failed_orders(validation_results: DataFrame) -> DataFrame:
    return validation_results.filter(col("result") == "failed")


def exclude_orders(golden: DataFrame, orders: DataFrame) -> DataFrame:
    """Drop golden rows whose ``po_doc`` appears in ``orders``."""
    return spread_join(
        golden, orders.select("po_doc"), ["po_doc"], "left_anti", by=GOLDEN_KEY
    )
