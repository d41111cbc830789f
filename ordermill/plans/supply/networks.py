"""Graph analyses of the links between orders, documents and plants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermill.functions.values import is_not_blank
from ordermill.model import HISTORY, ITEM_KEY
from ordermill.operators.graphs import (
    shortest_path_lengths,
    find_connected_components,
    find_roots,
)
from ordermill.operators.messages import parse_changes
from ordermill.operators.mirrors import union_all
from ordermill.operators.skew import spread_join
from ordermill.sources.derived import transfer_items
from ordermill.sources.tables import read_feed, read_mirror
from ordermill.storage import stage


def transaction_linked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of orders that share transactions, so each can be replayed as a unit."""
    changes = parse_changes(read_feed(spark, data_dir))
    edges = changes.select(
        col("transaction_id").alias("link"), col("ebeln").alias("node")
    )
    return find_connected_components(stage(edges.distinct())).withColumnRenamed(
        "node", "ebeln"
    )


def history_document_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each history document through its references to the root document.

    A document's parent is the lowest-numbered other document of the same item that its rows reference.
    """
    node = col("belnr").alias("node")
    parent = col("lfbnr").alias("parent")
    history = read_mirror(spark, data_dir, HISTORY, "lfbnr").select(
        *ITEM_KEY, node, parent
    )
    documents = history.drop("parent")
    references = spread_join(
        history.filter(col("parent") != col("node")),
        documents.withColumnRenamed("node", "parent").distinct(),
        [*ITEM_KEY, "parent"],
        "left_semi",
        by=["node"],
    )
    parents = (
        union_all([documents, references])
        .groupBy(*ITEM_KEY, "node")
        .agg(F.min("parent").alias("parent"))
    )
    return find_roots(parents, ITEM_KEY).select(
        *ITEM_KEY,
        col("node").alias("belnr"),
        col("parent").alias("parent_belnr"),
        col("root").alias("root_belnr"),
        col("steps").cast("int").alias("steps_to_root"),
    )


def plant_supply_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plants reachable from each plant through stock transfers, with the minimum hop count."""
    lanes = (
        transfer_items(spark, data_dir, "werks")
        .filter(is_not_blank(col("reswk")) & is_not_blank(col("werks")))
        .select(col("reswk").alias("origin"), col("werks").alias("target"))
    )
    return shortest_path_lengths(lanes).withColumnsRenamed(
        {"origin": "from_plant", "target": "to_plant"}
    )
