"""Views derived from the mirrors in a data directory, used as input by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.model import HEADERS, ITEM_KEY, ITEMS
from ordermill.operators.golden import GOLDEN_SOURCES, golden_rows, is_transfer
from ordermill.operators.skew import KeyFilter, spread_join
from ordermill.sources.tables import read_lookups, read_mirror, read_mirrors


def initial_golden_rows(
    spark: SparkSession, data_dir: str, key_filter: KeyFilter | None = None
) -> DataFrame:
    """Build golden rows from the mirrors in ``data_dir``, optionally limited to orders matching ``key_filter``."""
    return golden_rows(
        read_mirrors(spark, data_dir, GOLDEN_SOURCES, key_filter),
        read_lookups(spark, data_dir),
    )


def transfer_items(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return stock transfer items with ``extra_columns`` and their order's type, supplying plant and deletion flag."""
    headers_df = read_mirror(
        spark, data_dir, HEADERS, "bsart", "reswk", "loekz"
    ).filter(is_transfer())
    return spread_join(
        read_mirror(spark, data_dir, ITEMS, *extra_columns).select(
            *ITEM_KEY, *extra_columns
        ),
        headers_df.select("ebeln", "bsart", "reswk", col("loekz").alias("order_loekz")),
        ["ebeln"],
        by=ITEM_KEY,
    )
