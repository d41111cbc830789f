from itertools import combinations

import numpy as np
import pytest

from ordermill.llm import packets, regions
from ordermill.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from ordermill.llm.queries import near_duplicate_classes, read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    sorted_rows,
    random_text,
    split_words,
)


def brute_force_clusters(rows, shingle_words: int, percent: int) -> list[tuple]:
    tokenized = [split_words(text) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, bool(words)))
        }
        for words in tokenized
    ]
    components = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return sorted_rows(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            link_counts,
        )
    )


def corpus() -> list[tuple]:
    chain_words = random_text(1, 400).split()
    boilerplate = random_text(2, 60)
    boundary_words = [f"w{i}" for i in range(13)]
    texts = [
        *(" ".join(chain_words[start : start + 120]) for start in range(0, 280, 4)),
        *(
            apply_random_edits(random_text(3, 150), seed, seed % 5)
            for seed in range(60)
        ),
        *(
            apply_random_edits(random_text(4, 300), seed, 1 + seed // 25 * seed % 9)
            for seed in range(40)
        ),
        *(f"{boilerplate} {random_text(100 + seed, seed)}" for seed in range(40)),
        *(random_text(200 + seed, 30, vocabulary=2) for seed in range(25)),
        *(" ".join(boundary_words[:length]) for length in range(1, 14)),
        *("Two Words", "two\twords ", "two words two", "É", "é"),
    ]
    return (
        [(i * 37 % 1_009, text) for i, text in enumerate(texts)]
        + EDGE_CASE_ROWS
        + [(None, texts[0])]
    )


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 100)])
def test_clusters_match_brute_force(spark, size, percent):
    clusters_df = cluster_near_duplicates(
        documents(spark, corpus()), shingle_words=size, percent=percent
    )
    assert sorted_rows(clusters_df.collect()) == brute_force_clusters(
        corpus(), size, percent
    )


def test_sample_corpus_clusters_match_brute_force(spark, data_root):
    rows = (
        read_table(spark, data_root / "sf0.001", "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted_rows(
        near_duplicate_classes(spark, data_root / "sf0.001").collect()
    ) == brute_force_clusters(rows, 3, 90)


def test_voronoi_cells_preserve_links_and_reduce_comparisons():
    shingle_sets = np.empty(200, object)
    shingle_sets[:] = [np.arange(start, start + 100) for start in range(0, 400, 2)]
    indices = np.arange(len(shingle_sets))
    cells = regions._split_into_voronoi_cells(shingle_sets, indices, indices, 90)
    assert sorted(np.concatenate([queries for queries, _ in cells])) == list(indices)
    assert (
        sum(len(queries) * len(candidates) for queries, candidates in cells)
        < len(shingle_sets) ** 2 / 2
    )
    assert (
        regions._compute_link_matrix(shingle_sets, indices, indices, 90)
        == (abs(indices[:, None] - indices) <= 2)
    ).all()


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = random_text(1, 200)
    docs = documents(
        spark,
        [
            (4, text),
            (2, apply_random_edits(text, 1, 1)),
            (2, text),
            (None, text),
            (0, random_text(2, 9)),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df.select("doc_id").collect()) == sorted_rows(
        [(0,), (2,), *(row[:1] for row in set(EDGE_CASE_ROWS))]
    )


def test_links_large_cluster_without_pairwise_comparison(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", f"concat('{random_text(1, 60)} ', id) AS text"
    )
    cluster_sizes_df = (
        cluster_near_duplicates(docs).groupBy("component_id", "n_links").count()
    )
    assert sorted_rows(cluster_sizes_df.collect()) == [(0, 29_999, 30_000)]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_splitting_oversized_regions_preserves_clusters(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(regions, "TASK_LOAD", 12_000)
    monkeypatch.setattr(regions, "LEAF_PAIRS", 4)
    monkeypatch.setattr(packets, "RECORDS_AT_ONCE", 2_000)
    clusters_df = cluster_near_duplicates(
        documents(spark, corpus()), shingle_words=3, percent=80
    )
    assert sorted_rows(clusters_df.collect()) == brute_force_clusters(corpus(), 3, 80)
