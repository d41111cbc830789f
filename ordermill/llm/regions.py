"""An exact set-similarity join using recursive Voronoi partitioning under Jaccard distance.

A *region* is a group of sets in which queries (``asks``) are matched against candidates (``answers``).
To split a region, a few queries are chosen as pivots, and each query is assigned to its nearest pivot p.
If y lies within the radius r of such a query x, and q is the pivot nearest to y, then

    d(y, p) <= d(x, p) + r <= d(x, q) + r <= d(y, q) + 2r.

So y only needs to be a candidate in regions whose pivot is at most 2r farther than its nearest: its window.
Regions too large for one task are split by Spark, and smaller ones within their task. Pairs are never
materialized as rows: each region reports a match count and a connected component for its sets.

Pivots cannot separate a dense cluster of near-duplicates. However, sets within r / 2 of one centre are all
within r of each other, so such a *clique* is linked and counted without pairwise comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_intersect,
    array_min,
    array_position,
    ceil,
    col,
    collect_list,
    explode,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from ordermill.functions.columns import bind
from ordermill.functions.values import is_true
from ordermill.llm.arrays import find_run_starts
from ordermill.llm.scratch import Materializer
from ordermill.llm.text import map_groups
from ordermill.operators.skew import spread_join

NUM_PIVOTS = 6
CENTRE_SAMPLE_SIZE = 15
# Maximum region load for one task. Load is the total element count plus a fixed overhead per set.
TASK_LOAD = 1_000_000
LOAD_PER_SET = 1_000
# Regions with at most this many pairs are compared by brute force.
LEAF_PAIRS = 256
# Keep splitting only while a split shrinks the region to at most this fraction.
SPLIT_SHRINK_THRESHOLD = 0.8

_MEMBER_COLUMNS = ("region", "asks", "answers", "node", "copies", "elements", "earlier")
# Widens windows and narrows cliques to absorb rounding error. All other links use integer arithmetic.
_EPSILON = 1e-9
_COLUMNS_PER_BATCH = 2_048


def join_regions(
    members: DataFrame, percent: int, materialize: Materializer
) -> DataFrame:
    """Link the sets in each ``region`` whose Jaccard similarity is at least ``percent``.

    Each member has a ``node`` id, its distinct ``elements``, the number of ``copies`` it represents, and the
    ``earlier`` regions it also belongs to. A pair is counted only in the first region containing both sets.
    Regions are numbered from 0.
    Returns one or more rows per linked ``node``, with a partial count of matching copies (``partners``) to
    be summed and a ``link`` id shared with nodes in its connected component.
    """
    members = members.withColumns(
        {"asks": lit(True), "answers": lit(True), "parent_load": lit(float("inf"))}
    )
    oversized, task_sized, clique_links = (
        materialize(_find_oversized_regions(members)),
        [],
        [],
    )
    if not oversized.isEmpty():
        cliques = materialize(
            _find_cliques(
                spread_join(members, oversized, ["region"], "left_semi", by=["node"]),
                percent,
                materialize,
            )
        )
        clique_links.append(_build_clique_links(cliques))
        members = materialize(_exclude_clique_pairs(cliques, members, materialize))
        oversized = materialize(_find_oversized_regions(members))
    while not oversized.isEmpty():
        with_load = spread_join(members, oversized, ["region"], "left", by=["node"])
        oversized_members = with_load.dropna(subset=["asking", "answering"])
        task_sized += [
            with_load.where(col("load").isNull()),
            _tile_regions(oversized_members.where("is_dense")),
        ]
        members = materialize(
            _split_regions(
                oversized_members.where("NOT is_dense"), percent, materialize
            )
        )
        oversized = materialize(_find_oversized_regions(members))
    regions = reduce(
        DataFrame.union, (df.select(*_MEMBER_COLUMNS) for df in [*task_sized, members])
    )
    schema = "node long, partners long, link long"
    return reduce(
        DataFrame.union,
        clique_links,
        map_groups(regions, "region", partial(_join_batch, percent=percent), schema),
    )


def _find_oversized_regions(members: DataFrame) -> DataFrame:
    """Return the regions too large for one task, their loads, and whether the last split failed to shrink them."""
    # A single set cannot be split, so cap its load to let a few sets of any size fit in one task.
    load = least(size("elements") + LOAD_PER_SET, lit(TASK_LOAD // 4))
    region_loads = members.groupBy("region").agg(
        F.sum(load).alias("load"),
        F.sum(when(col("asks"), load)).alias("asking"),
        F.sum(when(col("answers"), load)).alias("answering"),
        (F.sum(load) > SPLIT_SHRINK_THRESHOLD * F.max("parent_load")).alias("is_dense"),
    )
    return region_loads.where(col("load") > TASK_LOAD)


def _radius(percent: int) -> float:
    return 1 - percent / 100


def _window_width(percent: int) -> float:
    return 2 * _radius(percent) + _EPSILON


def _jaccard_distance(other: Column) -> Column:
    intersection_size = size(array_intersect("elements", other))
    return bind(
        intersection_size,
        lambda overlap: 1 - overlap / (size("elements") + size(other) - overlap),
    )


def _sample_query_sets(members: DataFrame, count: int) -> DataFrame:
    """Sample the ``elements`` of up to ``count`` queries per ``region``, selected by hash before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("region").orderBy(xxhash64("region", "node"))
    )
    return (
        members.where("asks")
        .select("region", rank.alias("draw"), "elements")
        .where(col("draw") <= count)
    )


def _find_cliques(
    members: DataFrame, percent: int, materialize: Materializer
) -> DataFrame:
    """Assign a ``clique`` to each node near a region's centre, the set of elements in a majority of sampled members."""
    votes = _sample_query_sets(members, CENTRE_SAMPLE_SIZE).select(
        "region", "draw", explode("elements").alias("element")
    )
    vote_counts = votes.groupBy("region", "element").agg(
        F.count("*").alias("votes"), F.max("draw").alias("draw")
    )
    majority = vote_counts.withColumn(
        "voters", F.max("draw").over(Window.partitionBy("region"))
    ).where("2 * votes > voters")
    centres = materialize(
        majority.groupBy("region").agg(collect_list("element").alias("centre"))
    )
    is_near_centre = _jaccard_distance(col("centre")) < _radius(percent) / 2 - _EPSILON
    clique_members = spread_join(members, centres, ["region"], by=["node"]).where(
        is_near_centre
    )
    return clique_members.groupBy("node", "copies").agg(F.min("region").alias("clique"))


def _build_clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("node").alias("link")
    )
    return spread_join(cliques, totals, ["clique"], by=["node"]).selectExpr(
        "node", "total - copies", "link"
    )


def _exclude_clique_pairs(
    cliques: DataFrame, members: DataFrame, materialize: Materializer
) -> DataFrame:
    """Exclude pairs within a clique by treating the clique as an earlier region.

    To skip comparisons within its largest clique, a region is split in two. One half matches the remaining
    sets against all sets, and the other matches the clique against the remaining sets.
    """
    clique_sizes = (
        members.select("region", "node")
        .join(cliques, "node")
        .groupBy("region", "clique")
        .count()
    )
    largest = (
        clique_sizes.where("count > 1")
        .groupBy("region")
        .agg(max_by("clique", "count").alias("largest"))
    )
    with_cliques = spread_join(members, cliques.drop("copies"), ["node"], "left", by=[])
    with_cliques = spread_join(
        with_cliques,
        materialize(largest),
        ["region"],
        "left",
        by=["node"],
        sized_by=members,
    )
    in_largest_clique = is_true(col("clique") == col("largest"))
    is_second = col("is_second")
    halves = when(col("largest").isNull(), lit([False])).otherwise(lit([False, True]))
    return with_cliques.withColumn("is_second", explode(halves)).withColumns(
        {
            "region": xxhash64("region", is_second),
            "asks": in_largest_clique == is_second,
            "answers": ~(in_largest_clique & is_second),
            "earlier": array_compact(array_append("earlier", -1 - col("clique"))),
        }
    )


def _split_regions(
    members: DataFrame, percent: int, materialize: Materializer
) -> DataFrame:
    """Apply one level of Voronoi partitioning to every region."""
    pivots = materialize(
        _sample_query_sets(members, NUM_PIVOTS)
        .groupBy("region")
        .agg(collect_list("elements").alias("pivots"))
    )
    with_pivots = spread_join(members, pivots, ["region"], by=["node"])
    with_distances = with_pivots.withColumn(
        "away", transform("pivots", _jaccard_distance)
    )
    min_distance = array_min("away")
    cells = with_distances.select(
        "*", posexplode("away").alias("pivot", "distance")
    ).withColumns(
        {
            "region": xxhash64("region", "pivot"),
            "asks": col("asks")
            & (col("pivot") == array_position("away", min_distance) - 1),
            "answers": col("answers")
            & (col("distance") <= min_distance + _window_width(percent)),
        }
    )
    return cells.where("asks OR answers").select(
        *_MEMBER_COLUMNS, col("load").alias("parent_load")
    )


def _tile_regions(members: DataFrame) -> DataFrame:
    """Partition regions that pivots cannot separate into task-sized tiles of query blocks by candidate blocks."""
    query_blocks, candidate_blocks = (
        ceil(2 * col(side) / TASK_LOAD) for side in ("asking", "answering")
    )

    def replicate_side(
        is_query: bool, num_blocks: Column, num_other_blocks: Column
    ) -> DataFrame:
        block_id = pmod(xxhash64("node"), num_blocks)
        tile = (block_id, col("other")) if is_query else (col("other"), block_id)
        return (
            members.where("asks" if is_query else "answers")
            .withColumn(
                "other", explode(sequence(lit(0).cast("long"), num_other_blocks - 1))
            )
            .withColumns(
                {
                    "region": xxhash64("region", *tile),
                    "asks": lit(is_query),
                    "answers": lit(not is_query),
                }
            )
        )

    return replicate_side(True, query_blocks, candidate_blocks).union(
        replicate_side(False, candidate_blocks, query_blocks)
    )


def _join_batch(rows: pa.RecordBatch, percent: int) -> Sequence:
    region, is_query, is_candidate, nodes, copies = (
        rows[name].to_numpy(zero_copy_only=False) for name in _MEMBER_COLUMNS[:5]
    )
    sets, earlier_regions = (
        rows[name].to_numpy(zero_copy_only=False) for name in _MEMBER_COLUMNS[5:]
    )
    match_counts = np.zeros_like(nodes)
    links = nodes.copy()
    is_linked = np.zeros(len(nodes), bool)
    for start, end in pairwise([*find_run_starts(region), len(region)]):
        group = slice(start, end)
        adjacency = _compute_link_matrix(
            sets[group],
            np.flatnonzero(is_query[group]),
            np.flatnonzero(is_candidate[group]),
            percent,
        )
        adjacency &= nodes[group, None] != nodes[group]
        if adjacency.any():
            adjacency &= (
                _intersection_sizes(earlier_regions[group], earlier_regions[group]) == 0
            )
            match_counts[group] = adjacency @ copies[group]
            adjacency |= adjacency.T
            links[group], is_linked[group] = nodes[group][
                _label_components(adjacency)
            ], adjacency.any(axis=1)
    return nodes[is_linked], match_counts[is_linked], links[is_linked]


def _compute_link_matrix(
    sets: np.ndarray, queries: np.ndarray, candidates: np.ndarray, percent: int
) -> np.ndarray:
    """Build the adjacency matrix of similar query-candidate pairs, splitting the region while that prunes enough."""
    adjacency = np.zeros((len(sets), len(sets)), bool)
    pending = [(queries, candidates)]
    while pending:
        queries, candidates = pending.pop()
        num_pairs = len(queries) * len(candidates)
        cells = (
            _split_into_voronoi_cells(sets, queries, candidates, percent)
            if num_pairs > LEAF_PAIRS
            else []
        )
        if (
            cells
            and sum(len(left) * len(right) for left, right in cells)
            <= SPLIT_SHRINK_THRESHOLD * num_pairs
        ):
            pending += cells
        elif num_pairs:
            intersection, union = _intersection_and_union_sizes(
                sets[queries], sets[candidates]
            )
            adjacency[np.ix_(queries, candidates)] = (
                100 * intersection >= percent * union
            )
    return adjacency


def _split_into_voronoi_cells(
    sets: np.ndarray, queries: np.ndarray, candidates: np.ndarray, percent: int
) -> list[tuple]:
    pivots = queries[:: -(-len(queries) // NUM_PIVOTS)]
    member_indices = np.union1d(queries, candidates)
    distances = np.ones((len(sets), len(pivots)))
    distances[member_indices] -= np.divide(
        *_intersection_and_union_sizes(sets[member_indices], sets[pivots])
    )
    in_window = distances <= distances.min(axis=1, keepdims=True) + _window_width(
        percent
    )
    nearest_pivot = distances[queries].argmin(axis=1)
    return [
        (queries[nearest_pivot == pivot], candidates[in_window[candidates, pivot]])
        for pivot in range(len(pivots))
    ]


def _intersection_and_union_sizes(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for every pair of left and right sets."""
    intersection = _intersection_sizes(left, right)
    return (
        intersection,
        np.add.outer(_get_set_sizes(left), _get_set_sizes(right)) - intersection,
    )


def _get_set_sizes(sets: np.ndarray) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64)


def _intersection_sizes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over the elements common to both sides."""
    set_ids = np.repeat(
        np.arange(len(left) + len(right)),
        np.concatenate([_get_set_sizes(left), _get_set_sizes(right)]),
    )
    codes, elements = pd.factorize(np.concatenate([*left, *right]))
    seen = np.zeros((2, len(elements)), bool)
    seen[(set_ids >= len(left)).view(np.uint8), codes] = True
    in_both = seen.all(axis=0)
    shared_idx = np.flatnonzero(in_both[codes])
    shared_idx = shared_idx[np.argsort(codes[shared_idx])]
    set_ids = set_ids[shared_idx]
    columns = np.cumsum(in_both)[codes[shared_idx]] - 1
    width = in_both.sum()
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, width, _COLUMNS_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_BATCH]))
        incidence = np.zeros(
            (len(left) + len(right), min(width - start, _COLUMNS_PER_BATCH)), np.float32
        )
        incidence[set_ids[batch], columns[batch] - start] = 1
        sizes += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int32)
    return sizes


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component, given a symmetric adjacency matrix."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
