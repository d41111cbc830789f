"""Detect benchmark items in documents, within a maximum word-level edit distance.

An item that allows k edits is split into k + 1 segments. An edit affects at most one segment, so every
match contains at least one segment unchanged. Only the windows around these exact hits are verified,
using the bit-parallel edit distance algorithm of Myers (1999).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from ordermill.llm.scratch import scratch
from ordermill.llm.text import (
    ROW_KEY,
    hash_ngrams,
    split_alphanumeric_words,
    row_key,
    apply_text_udf,
    text_or_empty,
)
from ordermill.operators.repeats import split_by_key_bitmap
from ordermill.storage import stage

# Approximate bytes of benchmark text per broadcast. Larger benchmarks need one pass over the documents per block.
BLOCK_BYTES = 8 << 20

_MATCHES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["edits", "item_id", "item_words", "end_word"], pa.int64()))
)


def min_substring_edit_distance(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and the first best match's end.

    Each column of the distance matrix is encoded as two bit vectors of positive and negative vertical deltas
    (``vp``, ``vn``). ``hp`` and ``hn`` hold the horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, word in enumerate(text, 1):
        x = match_masks.get(word, 0) | vn
        d0 = ((x & vp) + vp ^ vp) | x
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & last_row_mask) - bool(hn & last_row_mask)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = d0 & hp << 1 & full_mask
        best = min(best, (distance, end))
    return best


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased alphanumeric words, and each text's offsets into that array."""
    words = split_alphanumeric_words(texts)
    return words.hashes(), words.bounds


def _build_benchmark_index(
    items: pa.Table, error_percent: int, min_words: int
) -> tuple[list, dict]:
    """Build (id, words, max edits) entries and an inverted index from segment length and hash to (entry, offset)."""
    hashes, offsets = _hash_words(items["text"].combine_chunks())
    entries, segment_index = [], defaultdict(dict)
    for item_id, (item_start, item_end) in zip(
        items["item_id"].to_pylist(), pairwise(offsets)
    ):
        words = hashes[item_start:item_end]
        if len(words) < max(min_words, 1):
            continue
        max_edits = len(words) * error_percent // 100
        for start, end in pairwise(
            len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
        ):
            segment_hash = hash_ngrams(words[start:end], end - start).item()
            segment_index[end - start].setdefault(segment_hash, []).append(
                (len(entries), start)
            )
        entries.append((item_id, words, max_edits))
    return entries, dict(segment_index)


class _BenchmarkMatcher:
    """Matches batches of texts against a benchmark index."""

    def __init__(self, entries: list, segment_index: dict):
        self.entries, self.pieces = entries, segment_index
        self.tables = {
            size: pd.Index(np.fromiter(segments, np.uint64))
            for size, segments in segment_index.items()
        }

    def search(self, texts: pa.Array) -> pa.Array:
        """For each text, return the best match of every item found within its maximum edit distance."""
        hashes, offsets = _hash_words(texts)
        matches = [[] for _ in range(len(texts))]
        for (text_idx, entry_idx), starts in self._alignments(hashes, offsets).items():
            item_id, pattern, max_edits = self.entries[entry_idx]
            edits, end = _verify_candidates(
                pattern.tolist(),
                hashes[offsets[text_idx] : offsets[text_idx + 1]],
                sorted(starts),
                max_edits,
            )
            if edits <= max_edits:
                matches[text_idx].append((edits, item_id, len(pattern), end))
        return pa.array(matches, _MATCHES_TYPE)

    def _alignments(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Return the candidate start positions implied by exact segment hits, for each (text, item) pair."""
        starts = defaultdict(set)
        for size, table in self.tables.items():
            ngrams = hash_ngrams(hashes, size)
            hits = np.flatnonzero(table.get_indexer(ngrams) >= 0)
            text_indices = np.searchsorted(offsets, hits, side="right") - 1
            positions = hits - offsets[text_indices]
            for segment_hash, text_idx, position in zip(
                ngrams[hits].tolist(), text_indices.tolist(), positions.tolist()
            ):
                for entry_idx, segment_offset in self.pieces[size][segment_hash]:
                    starts[text_idx, entry_idx].add(position - segment_offset)
        return starts


def _verify_candidates(
    pattern: list[int], words: np.ndarray, starts: Sequence[int], max_edits: int
) -> tuple[int, int]:
    """Return the best match near ascending ``starts``. Overlapping windows are merged so no word is scanned twice."""
    windows = []
    for start in starts:
        lo, hi = max(start - max_edits, 0), start + len(pattern) + max_edits
        if windows and lo <= windows[-1][1]:
            lo, _ = windows.pop()
        windows.append((lo, hi))
    results = (
        (min_substring_edit_distance(pattern, words[lo:hi].tolist()), lo)
        for lo, hi in windows
    )
    return min((edits, lo + end) for (edits, end), lo in results)


def _build_matches_column(index: Broadcast) -> Column:
    return apply_text_udf(
        lambda: _BenchmarkMatcher(*index.value).search,
        from_arrow_type(_MATCHES_TYPE).simpleString(),
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, error_percent: int, min_words: int
) -> DataFrame:
    """Return each input ``row`` as a struct with its sorted ``matches``, broadcasting one benchmark block at a time."""
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99.")
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    num_blocks = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // BLOCK_BYTES + 1
    row_struct = struct("*").alias("row")

    def broadcast_index(block_items: DataFrame) -> Broadcast:
        texts_df = block_items.select("item_id", text_or_empty().alias("text"))
        return docs.sparkSession.sparkContext.broadcast(
            _build_benchmark_index(texts_df.toArrow(), error_percent, min_words)
        )

    if num_blocks == 1:
        return docs.select(
            row_struct,
            sort_array(_build_matches_column(broadcast_index(items))).alias("matches"),
        )
    with scratch(docs.sparkSession) as materialize:
        items, block_results = (
            materialize(
                items.withColumn(
                    "block", pmod(xxhash64("item_id", "text"), lit(num_blocks))
                )
            ),
            [],
        )
        for block in range(num_blocks):
            index = broadcast_index(items.where(col("block") == block))
            hits_df = docs.select(
                *row_key(), _build_matches_column(index).alias("matches")
            ).where(F.size("matches") > 0)
            block_results.append(materialize(hits_df.distinct()))
            index.destroy()
        merged_matches = sort_array(flatten(collect_list("matches"))).alias("matches")
        matches_df = stage(
            reduce(DataFrame.union, block_results).groupBy(*ROW_KEY).agg(merged_matches)
        )
    candidates_df, clean_df = split_by_key_bitmap(
        docs.select(*row_key(), row_struct), matches_df.select(*ROW_KEY)
    )
    annotated_df = candidates_df.join(matches_df, list(ROW_KEY), "left").unionByName(
        clean_df, allowMissingColumns=True
    )
    return annotated_df.select("row", coalesce("matches", array()).alias("matches"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_percent: int = 20,
    min_words: int = 6,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the closest ``matches`` against ``benchmark`` (``item_id``, ``text``).

    An item matches if inserting, deleting or substituting at most ``error_percent`` percent of its words
    makes it a substring of the text, ignoring case and punctuation. Matches are sorted by ascending
    ``edits``, then ``item_id``. Benchmark items are deduplicated. Null items are ignored, as are items
    with fewer than ``min_words`` words, which are too generic to indicate contamination.

    Every input row produces an output row, even with a null or duplicate id. Null and empty texts are clean,
    as are all texts if the benchmark is empty. Texts are never truncated. A single-block benchmark
    needs no shuffle; with multiple blocks, only documents that may have a match are shuffled.
    """
    annotated_df = _with_matches(
        docs.select("doc_id", "text"), benchmark, error_percent, min_words
    )
    return annotated_df.select(
        "row.doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_percent: int = 20,
    min_words: int = 6,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all input columns."""
    return (
        _with_matches(docs, benchmark, error_percent, min_words)
        .where(F.size("matches") == 0)
        .select("row.*")
    )
