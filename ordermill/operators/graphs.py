"""Graph algorithms implemented as iterative joins.

Each iteration contracts the graph or doubles the search depth, so long chains converge quickly without a
depth limit. Every iteration is staged to keep query plans short and tolerate executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from ordermill.operators.mirrors import union_all
from ordermill.operators.skew import spread_join
from ordermill.storage import stage

# Paths are extended by all known paths until their count exceeds this limit, then by a fixed set.
MAX_STRIDE_PATHS = 100_000


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Find the connected components of ``(link, node)`` rows, where nodes sharing a link are connected.

    Returns ``node``, the smallest node of its component as ``group_id``, and ``group_size``.
    Null links do not connect nodes. ``memberships`` is read several times.
    """
    # Connect each link's nodes to a single hub node to avoid generating all pairs.
    linked = memberships.filter(col("link").isNotNull())
    hubs = linked.groupBy("link").agg(_min_by_hash("node").alias("peer"))
    edges = spread_join(linked, hubs, ["link"], by=["node"]).select("node", "peer")

    merges = []
    while True:
        symmetric_edges = stage(_symmetrize_edges(edges))
        if symmetric_edges.isEmpty():
            break
        # Merge each node into the node with the lowest hash among itself and its neighbours.
        candidates = symmetric_edges.select(
            "node", explode(array("node", "peer")).alias("peer")
        )
        merge = candidates.groupBy("node").agg(_min_by_hash("peer").alias("leader"))
        merges.append(merge)
        endpoint_leaders = spread_join(symmetric_edges, merge, ["node"], by=["peer"])
        edges = endpoint_leaders.groupBy(
            least("node", "peer"), greatest("node", "peer")
        ).agg(F.min("leader").alias("node"), F.max("leader").alias("peer"))

    labels = None
    for merge in reversed(
        [memberships.select("node", col("node").alias("leader")).distinct(), *merges]
    ):
        labels = merge if labels is None else _resolve_leaders(merge, labels)
    labels = stage(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return spread_join(labels, components, ["leader"], by=["node"]).drop("leader")


def _min_by_hash(column: str) -> Column:
    """Aggregate to the node with the lowest hash, which avoids slow convergence on chains of sorted IDs."""
    return min_by(column, struct(xxhash64(column), column))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse = struct(col("peer").alias("node"), col("node").alias("peer"))
    arcs = edges.filter(col("node") != col("peer")).select(
        inline(array(struct("node", "peer"), reverse))
    )
    return arcs.distinct()


def _resolve_leaders(merge: DataFrame, later_labels: DataFrame) -> DataFrame:
    """Replace each leader with the leader it was merged into in later iterations."""
    final_leaders = later_labels.select(
        col("node").alias("leader"), col("leader").alias("final")
    )
    joined = spread_join(merge, final_leaders, ["leader"], "left", by=["node"])
    return joined.select("node", coalesce("final", "leader").alias("leader"))


def find_roots(nodes: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Add ``root`` and ``steps`` to ``(node, parent)`` rows using pointer doubling within ``scope``.

    A parent must be null or another node. Both columns are null for nodes in or leading into a cycle.
    """
    is_root = col("parent").isNull()
    paths = stage(
        nodes.select(
            *scope,
            "node",
            "parent",
            coalesce("parent", "node").alias("root"),
            (~is_root).cast("long").alias("steps"),
            is_root.alias("arrived"),
        )
    )
    resolved, pending_count = [], None
    while True:
        resolved.append(paths.filter("arrived"))
        paths = paths.filter(~col("arrived"))
        previous_count = pending_count
        pending_count = paths.count()
        # Depths are contiguous, so if an iteration resolves no paths, all remaining ones lead into cycles.
        if pending_count in (0, previous_count):
            break
        ancestors = union_all([*resolved, paths]).select(
            *scope,
            col("node").alias("root"),
            struct("root", "steps", "arrived").alias("onward"),
        )
        paths = stage(
            spread_join(paths, ancestors, [*scope, "root"], by=["node"]).select(
                *scope,
                "node",
                "parent",
                "onward.root",
                (col("steps") + col("onward.steps")).alias("steps"),
                "onward.arrived",
            )
        )
    return union_all([*resolved, paths.drop("root", "steps")]).drop("arrived")


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the shortest ``(origin, target, hops)`` for all reachable pairs, given ``(origin, target)`` edges.

    Only the longest known paths are extended. While few paths are known, they are extended by all of
    them, which doubles the depth. After that a fixed set is used, which bounds the work per path.
    """
    endpoints_differ = col("origin") != col("target")
    path_batches = [
        stage(edges.filter(endpoints_differ).distinct().withColumn("hops", lit(1)))
    ]
    stride_paths = path_batches[0]
    stride_depth = 1
    depth = 1
    path_count = 0
    while True:
        paths = union_all(path_batches)
        added_count, max_hops = path_batches[-1].agg(count("*"), F.max("hops")).first()
        path_count += added_count
        if max_hops != depth:
            return paths
        if path_count <= MAX_STRIDE_PATHS:
            stride_paths, stride_depth = paths, depth
        frontier = (
            path_batches[-1]
            .filter(col("hops") == depth)
            .select("origin", col("target").alias("via"))
        )
        extensions = stride_paths.select(
            col("origin").alias("via"), "target", (col("hops") + depth).alias("hops")
        )
        candidates = spread_join(frontier, extensions, ["via"], by=["origin"]).filter(
            endpoints_differ
        )
        shortest = candidates.groupBy("origin", "target").agg(
            F.min("hops").alias("hops")
        )
        path_batches.append(
            stage(shortest.join(paths, ["origin", "target"], "left_anti"))
        )
        depth += stride_depth
