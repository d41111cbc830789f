"""Compare the graph operators with plain Python traversals on long chains, cycles and high-degree nodes."""

import random
from collections import defaultdict
from itertools import pairwise

from ordermill.operators.graphs import (
    shortest_path_lengths,
    find_connected_components,
    find_roots,
)
from tests.support.builders import create_df
from tests.support.compare import rows_of


def distances_from(start, neighbours):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_match_bfs(spark):
    rng = random.Random(5)
    chain = [(f"c{n}", f"chain{n + step:03}") for n in range(100) for step in (0, 1)]
    hub = [("hub", f"spoke{n}") for n in range(50)]
    random_links = [
        (f"s{rng.randrange(60)}", f"node{rng.randrange(80)}") for _ in range(90)
    ]
    memberships = [
        *chain,
        *hub,
        *random_links,
        *hub[:2],
        (None, "alone"),
        (None, "also alone"),
        (None, "spoke1"),
    ]

    neighbours = defaultdict(set)
    for link, node in memberships:
        if link:
            neighbours[link].add(node)
            neighbours[node].add(link)
    nodes = {node for _, node in memberships}
    components = {
        node: distances_from(node, neighbours).keys() & nodes for node in nodes
    }
    result_df = find_connected_components(
        create_df(spark, memberships, "link string, node string")
    )
    assert rows_of(result_df) == sorted(
        (node, min(members), len(members)) for node, members in components.items()
    )


def test_find_roots_matches_parent_traversal(spark):
    chain = {n: n - 1 if n else None for n in range(70)}
    cycle_with_tail = {100: 101, 101: 102, 102: 100, 103: 102, 104: 103}
    parents = {
        **chain,
        **cycle_with_tail,
        **dict.fromkeys(range(200, 230), 33),
        300: None,
    }

    def walk_to_root(node):
        for steps in range(len(parents)):
            if parents[node] is None:
                return node, steps
            node = parents[node]
        return None, None

    rows = [
        *(("a", node, parent) for node, parent in parents.items()),
        ("b", 5, None),
        ("b", 6, 5),
    ]
    result_df = find_roots(
        create_df(spark, rows, "item string, node int, parent int"), ["item"]
    )
    expected = [
        *(("a", node, *walk_to_root(node)) for node in sorted(parents)),
        ("b", 5, 5, 0),
        ("b", 6, 5, 1),
    ]
    assert rows_of(result_df, "item", "node", "root", "steps") == expected


def test_shortest_path_lengths_match_bfs(spark):
    rng = random.Random(7)
    edges = [*pairwise(range(30)), (3, 9), (29, 20), (4, 4), (0, 1)]
    edges += [(rng.randrange(40, 60), rng.randrange(40, 60)) for _ in range(30)]
    neighbours = defaultdict(set)
    for origin, target in edges:
        neighbours[origin].add(target)
    expected = [
        (origin, target, hops)
        for origin in list(neighbours)
        for target, hops in distances_from(origin, neighbours).items()
        if hops
    ]
    assert rows_of(
        shortest_path_lengths(create_df(spark, edges, "origin int, target int"))
    ) == sorted(expected)
