"""Near-duplicate clustering using an exact Jaccard similarity join on word shingles.

All matching pairs are found by the metric-space join in ``regions``. Pivots cannot provide its initial
partitioning, because unrelated texts are all at distance 1 from each other and would fall into every
window. The initial regions are instead built around *hub* documents using prefix filtering, which has
no false negatives. With shingles ordered by ascending frequency, two sets with similarity t share a
shingle among the first (1 - t) * size + 1 of each, so both are assigned to the region of its hub.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
)

from ordermill.llm.arrays import lengths_to_offsets, distinct, to_list_array
from ordermill.llm.packets import reduce_by_key
from ordermill.llm.regions import join_regions
from ordermill.llm.scratch import Materializer, scratch
from ordermill.llm.text import (
    ROW_KEY,
    iter_chunks,
    select_keyed_texts,
    map_chunks,
    hash_ngrams,
    row_key,
    split_words,
    to_utf8_bytes,
)
from ordermill.operators.graphs import find_connected_components
from ordermill.operators.repeats import split_by_key_bitmap
from ordermill.operators.skew import first_per_key, spread_join
from ordermill.storage import stage

# Pruning samples this multiple of the fraction of shingles in which matching sets may differ.
PRUNING_MARGIN = 2.5

_SHARED = 0


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted hashes.

    A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
    """
    words = split_words(to_utf8_bytes(texts))
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, shingle_words)

    def get_shingles(start: int, end: int) -> np.ndarray:
        if end - start >= shingle_words:
            return distinct(ngram_hashes[start : end - shingle_words + 1])
        return hash_ngrams(word_hashes[start:end], max(end - start, 1))

    return [get_shingles(start, end) for start, end in pairwise(words.bounds.tolist())]


def cluster_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Words are split on whitespace, with A to Z lowercased. For every row, returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id in its connected component) and ``n_links`` (its
    number of direct matches). Null texts and texts without words match nothing. Duplicate rows match
    each other. A null id is never chosen as a component's id. Empty input returns no rows.
    """
    return _cluster_documents(docs, shingle_words, percent).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each ``cluster_near_duplicates`` cluster, with all its columns."""
    matched = _cluster_documents(docs, shingle_words, percent).filter("n_links > 0")
    key_stats = matched.groupBy(*ROW_KEY).agg(
        F.max("is_first").alias("is_first"), count("*").alias("rows")
    )
    keyed_docs = docs.select(*row_key(), struct("*").alias("row"))
    affected_keys = stage(key_stats.filter("NOT is_first OR rows > 1"))
    candidates, unaffected = split_by_key_bitmap(
        keyed_docs, affected_keys.select(*ROW_KEY)
    )
    deduplicated = unaffected.union(
        candidates.join(affected_keys, list(ROW_KEY), "left_anti")
    )
    duplicate_keys = affected_keys.filter("is_first")
    if not duplicate_keys.isEmpty():
        duplicate_rows = candidates.join(duplicate_keys, list(ROW_KEY), "left_semi")
        deduplicated = deduplicated.union(
            first_per_key(duplicate_rows, ROW_KEY, [to_json("row")])
        )
    return deduplicated.select("row.*")


def _cluster_documents(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and percent must be from 1 to 100."
        )

    def fingerprint_chunk(chunk: pa.RecordBatch) -> Sequence:
        sets = compute_shingle_sets(chunk["text"], shingle_words)
        return (
            *chunk.columns[:-1],
            [len(shingles) for shingles in sets],
            *_compute_fingerprints(sets).T,
        )

    texts = select_keyed_texts(docs)
    with scratch(docs.sparkSession) as materialize:
        schema = "doc_id long, row_id long, text_hash long, n_shingles long, tag long, check long"
        fingerprints = materialize(map_chunks(texts, fingerprint_chunk, schema))
        # Deduplicate identical shingle sets, using the first row as the representative.
        sort_key = struct(isnull("doc_id").alias("is_nameless"), "doc_id", *ROW_KEY)
        sets = (
            fingerprints.filter("n_shingles > 0")
            .groupBy("tag", "check", "n_shingles")
            .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
        )
        sets = materialize(sets.withColumn("node", monotonically_increasing_id()))
        candidates = materialize(
            _with_shingles(
                materialize(
                    _prune_unmatchable_sets(
                        sets, texts, shingle_words, percent, materialize
                    )
                ),
                texts,
                shingle_words,
            )
        )
        matches = materialize(
            join_regions(
                _assign_initial_regions(candidates, percent, materialize),
                percent,
                materialize,
            )
        )
        clusters = materialize(_build_clusters(sets, matches, materialize))
        return stage(
            spread_join(
                fingerprints, clusters, ["tag", "check"], "left", by=["row_id"]
            ).select(
                "doc_id",
                *ROW_KEY,
                "n_shingles",
                coalesce("leader.doc_id", "doc_id").alias("component_id"),
                coalesce("n_links", lit(0)).alias("n_links"),
                (coalesce("leader", sort_key) == sort_key).alias("is_first"),
            )
        )


def _compute_fingerprints(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return each set's 128-bit hash as two 64-bit halves, ``tag`` and ``check``."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64).reshape(
        -1, 2
    )


def _min_overlap(set_size: Column, percent: int) -> Column:
    """Return the minimum number of shingles a set must share with any match."""
    return call_function("div", set_size.cast("long") * percent + 99, lit(100))


def _prune_unmatchable_sets(
    sets: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    percent: int,
    materialize: Materializer,
) -> DataFrame:
    """Filter out sets with too many unshared shingles to reach the similarity threshold.

    Only shingles in a sampled hash range are counted, across all texts. This rules out most sets at a
    fraction of the cost of a full count; the rest remain candidates.
    """
    sample_fraction = min(1.0, PRUNING_MARGIN * (101 - percent) / 100)
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def sample_shingles(chunk: pa.RecordBatch) -> Sequence[np.ndarray]:
        shingle_sets = compute_shingle_sets(chunk["text"], shingle_words)
        shingles = np.concatenate(shingle_sets)
        tags = np.repeat(
            _compute_fingerprints(shingle_sets)[:, 0],
            [len(elements) for elements in shingle_sets],
        )
        in_range = shingles <= max_hash
        return shingles[in_range].byteswap(), tags[in_range]

    def merge_tags(tags: np.ndarray, starts: np.ndarray) -> np.ndarray:
        min_tags = np.minimum.reduceat(tags, starts)
        return np.where(
            min_tags == np.maximum.reduceat(tags, starts), min_tags, _SHARED
        )

    def count_unshared_by_tag(_: np.ndarray, tags: np.ndarray) -> Sequence:
        return [
            [column] for column in np.unique(tags[tags != _SHARED], return_counts=True)
        ]

    def flatten_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Sequence[np.ndarray]]:
        for tags, counts in chain.from_iterable(
            zip(*batch.columns) for batch in batches
        ):
            yield tags.values.to_numpy().view(np.uint64), counts.values.to_numpy()

    expected_records = int(
        sample_fraction
        * (sets.agg(F.sum(col("n_shingles") * col("copies"))).first()[0] or 0)
    )
    bucket_counts = reduce_by_key(
        texts.select("text"),
        extract=lambda batches: map(sample_shingles, iter_chunks(batches)),
        values=[(np.int64, merge_tags)],
        finish=count_unshared_by_tag,
        schema="tags array<long>, counts array<int>",
        expected_records=expected_records,
    )
    unshared_counts = reduce_by_key(
        materialize(bucket_counts),
        extract=flatten_counts,
        values=[(np.int64, np.add.reduceat)],
        finish=lambda tags, counts: (tags.view(np.int64), counts),
        schema="tag long, private long",
        expected_records=expected_records,
    )
    is_unmatchable = col("n_shingles") - col("private") < _min_overlap(
        col("n_shingles"), percent
    )
    has_unique_tag = count("*").over(Window.partitionBy("tag")) == 1
    flagged = sets.join(unshared_counts, "tag", "left").withColumn(
        "is_alone", is_unmatchable & has_unique_tag
    )
    return flagged.filter("is_alone IS NOT TRUE").select(
        "node", "copies", *(f"first.{name}" for name in ROW_KEY)
    )


def _with_shingles(
    candidates: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_chunk(chunk: pa.RecordBatch) -> Sequence:
        sets = compute_shingle_sets(chunk["text"], shingle_words)
        elements = to_list_array(
            lengths_to_offsets([len(shingles) for shingles in sets]),
            np.concatenate(sets).view(np.int64),
        )
        return chunk["node"], chunk["copies"], elements

    prefiltered, _ = split_by_key_bitmap(texts, candidates.select(*ROW_KEY))
    candidate_texts = first_per_key(
        prefiltered.join(candidates, list(ROW_KEY)), ROW_KEY, ["node"]
    )
    return map_chunks(
        candidate_texts.select("node", "copies", "text"),
        shingle_chunk,
        "node long, copies long, elements array<long>",
    )


def _assign_initial_regions(
    candidates: DataFrame, percent: int, materialize: Materializer
) -> DataFrame:
    """Assign each set to the hub region of every shingle in its prefix (its rarest shingles).

    A shingle's hub is the set with the smallest node id that has the shingle in its prefix.
    """
    min_overlap = _min_overlap(size("elements"), percent).alias("needed")
    shingles = candidates.select("node", min_overlap, "elements").select(
        "node", "needed", explode("elements").alias("key")
    )
    shared_counts = materialize(shingles.groupBy("key").count().filter("count > 1"))
    # Rank from the end, since unshared shingles sort first and cannot produce a match.
    reverse_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), desc("key"))
    )
    ranked = spread_join(shingles, shared_counts, ["key"], by=["node"]).withColumn(
        "rank", reverse_rank
    )
    prefixes = materialize(ranked.filter("rank >= needed").select("node", "key"))
    hubs = (
        prefixes.groupBy("key")
        .agg(F.min("node").alias("hub"), count("*").alias("sets"))
        .filter("sets > 1")
    )
    hubs_by_node = spread_join(prefixes, hubs, ["key"], by=["node"]).groupBy("node")
    assigned = materialize(
        candidates.join(
            hubs_by_node.agg(sort_array(collect_set("hub")).alias("hubs")), "node"
        )
    )
    members = assigned.select("*", posexplode("hubs").alias("before", "region"))
    return members.select(
        "region",
        "node",
        "copies",
        "elements",
        F.slice("hubs", 1, col("before")).alias("earlier"),
    )


def _build_clusters(
    sets: DataFrame, matches: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return ``n_links`` and ``leader`` (the component's first row) for each set with duplicates or matches."""
    match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = find_connected_components(matches.select("link", "node")).join(
        match_counts, "node"
    )
    clustered = sets.join(components, "node", "left").select(
        "tag",
        "check",
        "first",
        coalesce("group_id", "node").alias("group_id"),
        (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
    )
    clustered = materialize(clustered.filter("n_links > 0"))
    representatives = clustered.groupBy("group_id").agg(F.min("first").alias("leader"))
    return spread_join(clustered, representatives, ["group_id"], by=["tag"]).select(
        "tag", "check", "leader", "n_links"
    )
