"""Exact substring deduplication of a corpus, using a depth-limited radix sort of suffixes.

Suffixes are sorted only by their first ``threshold`` bytes, called a *window*. Those still tied at that
depth are exactly the repeated windows. To distribute the sort, each window is binned by its *anchor*
(minimizer), the short substring with the smallest hash. Equal windows have equal anchors and so land in
the same bin. Adjacent windows usually share an anchor and are shuffled together as one *segment* of text.

Three optimizations keep the bins small without missing any repeats. Segments with a unique anchor are
filtered out. Identical segments, detected by two 64-bit hashes, are already known to be repeats, so only
one copy is sorted. Oversized bins are split using more of the bytes that matching windows must share.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from ordermill.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    sliding_uint64_view,
    mix64,
    find_run_starts,
    expand_segments,
)
from ordermill.llm.scratch import Materializer, scratch
from ordermill.llm.text import (
    ROW_KEY,
    select_keyed_texts,
    map_chunks,
    map_groups,
    to_utf8_bytes,
)
from ordermill.operators.repeats import split_by_key_bitmap
from ordermill.operators.skew import first_per_key, spread_join
from ordermill.storage import stage

DIGIT_BYTES = 8
ANCHOR_DIGITS = 4
# Bins with more than BIN_WINDOWS windows are split into strips of adjacent windows, one pass per strip width.
BIN_WINDOWS = 500_000
STRIP_WIDTHS = (16, 1)

# Anchors are computed in blocks that fit in the CPU cache.
_STRETCH_BYTES = 1 << 15
_ROW_KEY_SCHEMA = ", ".join(f"{name} long" for name in ROW_KEY)
_RUN_COLUMNS = (*ROW_KEY, "start", "windows")


def find_tied_suffixes(data: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return a mask of the suffixes of ``data`` at ``starts`` that share their first ``depth`` bytes with another.

    Each pass sorts the groups of tied suffixes by their next digit, most significant first. A suffix
    that is alone in its group is unique and is excluded from later passes.
    """
    digits_at = sliding_uint64_view(data + bytes(DIGIT_BYTES), ">").astype(np.uint64)
    suffixes = starts.copy()
    is_group_start = np.arange(len(starts)) == 0
    for offset in range(0, depth, DIGIT_BYTES):
        digits = digits_at[offset:][suffixes] >> 8 * max(
            offset + DIGIT_BYTES - depth, 0
        )
        splits = np.flatnonzero((digits[1:] != digits[:-1]) & ~is_group_start[1:])
        if len(splits):
            group_ids = np.cumsum(is_group_start)
            is_split = np.zeros(group_ids[-1] + 1, bool)
            is_split[group_ids[splits]] = True
            to_sort = np.flatnonzero(is_split[group_ids])
            by_digit = to_sort[np.argsort(digits[to_sort])]
            order = by_digit[
                np.sort(group_ids[by_digit] << 32 | np.arange(len(to_sort)))
                & 0xFFFFFFFF
            ]
            suffixes[to_sort], digits[to_sort] = suffixes[order], digits[order]
            is_group_start[1:] |= digits[1:] != digits[:-1]
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[is_tied]
        is_group_start = is_group_start[is_tied]
    tied_mask = np.zeros(len(data), bool)
    tied_mask[suffixes] = True
    return tied_mask[starts]


def remove_repeated_substrings(docs: DataFrame, *, threshold: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``threshold`` bytes that occurs more than once.

    Texts are compared as UTF-8, and substrings never span documents. All occurrences are removed, including
    overlapping ones and those within one text. For each row, returns ``doc_id``, ``n_bytes``, the maximal
    removed ``spans`` (``start``, ``end``) and the ``kept`` bytes, which may contain partial characters.
    Null text is treated as empty. Ids may be null or duplicated; duplicate rows count as repeats of each other.
    Empty input returns no rows.
    """
    if threshold < DIGIT_BYTES:
        raise ValueError(f"threshold must be at least {DIGIT_BYTES} bytes.")
    texts = select_keyed_texts(docs)
    with scratch(docs.sparkSession) as materialize:
        runs = _find_repeated_runs(texts, threshold, materialize)
        runs_by_row = stage(
            runs.groupBy(*ROW_KEY).agg(
                collect_set(struct("start", "windows")).alias("runs")
            )
        )

    def remove_repeats(chunk: pa.RecordBatch) -> Sequence:
        data = to_utf8_bytes(chunk["text"])
        spans = [
            _merge_runs_into_spans(runs or [], threshold)
            for runs in chunk["runs"].to_pylist()
        ]
        return (
            chunk["doc_id"],
            [len(text) for text in data],
            spans,
            list(map(_remove_spans, data, spans)),
        )

    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    candidates, unmatched = split_by_key_bitmap(texts, runs_by_row.select(*ROW_KEY))
    with_runs = candidates.join(runs_by_row, list(ROW_KEY), "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return map_chunks(with_runs, remove_repeats, schema)


def _merge_runs_into_spans(
    runs: Sequence[dict], threshold: int
) -> list[tuple[int, int]]:
    spans = []
    for start, num_windows in sorted((run["start"], run["windows"]) for run in runs):
        end = start + num_windows - 1 + threshold
        if spans and start <= spans[-1][1]:
            start, prev_end = spans.pop()
            end = max(end, prev_end)
        spans.append((start, end))
    return spans


def _remove_spans(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(edges[::2], edges[1::2]))


def _find_repeated_runs(
    texts: DataFrame, threshold: int, materialize: Materializer
) -> DataFrame:
    """Return runs that cover all repeated windows, each as a ``start`` offset and a count of ``windows``."""
    schema = (
        f"{_ROW_KEY_SCHEMA}, start int, windows int, lead int, bin long, digest long"
    )
    segments = materialize(
        map_chunks(texts, lambda chunk: _extract_segments(chunk, threshold), schema)
    )
    bins = segments.groupBy("bin").agg(
        F.count("*").alias("size"), (F.min("digest") < F.max("digest")).alias("varies")
    )
    shared_bins = materialize(bins.filter("size > 1").drop("size"))
    duplicates, deduped = _deduplicate_segments(
        materialize(
            spread_join(segments, shared_bins, ["bin"], by=["row_id", "start"])
        ),
        materialize,
    )
    pending = materialize(_with_bytes(deduped.filter("varies"), texts, threshold))
    run_dfs, small_bin_dfs = [duplicates], []
    for width in STRIP_WIDTHS:
        oversized_bins = materialize(
            pending.groupBy("bin")
            .agg(F.sum("windows").alias("size"))
            .filter(col("size") > BIN_WINDOWS)
        )
        if oversized_bins.isEmpty():
            break
        with_size = spread_join(
            pending, oversized_bins, ["bin"], "left", by=["row_id", "start"]
        )
        small_bin_dfs.append(with_size.filter(col("size").isNull()).drop("size"))
        duplicates, pending = _deduplicate_segments(
            materialize(
                _split_into_strips(
                    with_size.filter(col("size").isNotNull()), threshold, width
                )
            ),
            materialize,
        )
        run_dfs.append(duplicates)
    to_sort = reduce(DataFrame.unionByName, [*small_bin_dfs, pending])
    schema = f"{_ROW_KEY_SCHEMA}, start int, windows int"
    run_dfs.append(
        map_groups(
            to_sort,
            "bin",
            lambda batch: _find_repeats_in_bins(batch, threshold),
            schema,
        )
    )
    return reduce(DataFrame.union, (runs.select(*_RUN_COLUMNS) for runs in run_dfs))


def _extract_segments(chunk: pa.RecordBatch, threshold: int) -> Sequence:
    """Split texts into runs of windows that share an anchor. ``lead`` is the anchor's offset in the first window."""
    texts = to_utf8_bytes(chunk["text"])
    data = b"".join(texts).ljust(threshold)
    bounds = lengths_to_offsets([len(text) for text in texts])
    digits = min(ANCHOR_DIGITS, threshold // DIGIT_BYTES)
    anchors = np.concatenate(
        [
            offset
            + _find_anchor_positions(
                data[offset : offset + _STRETCH_BYTES + threshold - 1],
                threshold,
                digits,
            )
            for offset in range(0, len(data) - threshold + 1, _STRETCH_BYTES)
        ]
    )
    starts = np.union1d(find_run_starts(anchors), bounds)
    starts = starts[starts < bounds[-1]]
    doc_idx = np.searchsorted(bounds, starts, side="right") - 1
    window_counts = (
        np.minimum(
            np.append(starts[1:], len(data)), bounds[doc_idx + 1] - threshold + 1
        )
        - starts
    )
    starts, doc_idx, window_counts = (
        column[window_counts > 0] for column in (starts, doc_idx, window_counts)
    )
    positions = anchors[starts]
    bins = np.zeros(len(starts), np.uint64)
    for digit in range(digits):
        bins = mix64(bins + sliding_uint64_view(data)[positions + digit * DIGIT_BYTES])
    spans = zip(starts.tolist(), (starts + window_counts - 1 + threshold).tolist())
    digests = np.frombuffer(
        b"".join([xxhash.xxh3_64_digest(data[start:end]) for start, end in spans]),
        np.int64,
    )
    keys = (chunk[name].take(doc_idx) for name in ROW_KEY)
    return (
        *keys,
        starts - bounds[doc_idx],
        window_counts,
        positions - starts,
        bins.view(np.int64),
        digests,
    )


def _find_anchor_positions(data: bytes, threshold: int, digits: int) -> np.ndarray:
    """Return the start of each window's minimum-hash substring of ``digits`` digits, taking the leftmost on ties."""
    digit_hashes = mix64(sliding_uint64_view(data))
    count = len(data) - digits * DIGIT_BYTES + 1
    hashes = np.zeros(count, np.uint64)
    for digit in range(digits):
        hashes *= GOLDEN_RATIO_64
        hashes += digit_hashes[digit * DIGIT_BYTES :][:count]
    minima = hashes >> 32 << 32 | np.arange(count, dtype=np.uint64)
    covered = 1
    width = threshold - digits * DIGIT_BYTES + 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _deduplicate_segments(
    segments: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return all segments that have a duplicate, and one representative of each distinct segment."""
    details = struct(
        *(name for name in segments.columns if name not in ("bin", "digest"))
    )
    groups = materialize(
        segments.groupBy("bin", "digest").agg(
            F.count("*").alias("copies"), F.min(details).alias("first")
        )
    )
    duplicate_keys = groups.filter("copies > 1").select("bin", "digest")
    duplicates = spread_join(
        segments, duplicate_keys, ["bin", "digest"], "left_semi", by=["row_id", "start"]
    )
    return duplicates, groups.select("bin", "first.*")


def _with_bytes(segments: DataFrame, texts: DataFrame, threshold: int) -> DataFrame:
    segments_by_row = segments.groupBy(*ROW_KEY).agg(
        collect_list(struct("bin", "start", "windows", "lead")).alias("wanted")
    )
    candidates, _ = split_by_key_bitmap(texts, segments.select(*ROW_KEY))
    deduped = first_per_key(
        candidates.join(segments_by_row, list(ROW_KEY)), ROW_KEY, ["doc_id"]
    )
    exploded = deduped.select(*ROW_KEY, col("text").cast("binary"), "wanted").select(
        "*", inline("wanted")
    )
    data = col("text").substr(col("start") + 1, col("windows") - 1 + threshold)
    return exploded.select("bin", *_RUN_COLUMNS, "lead", data.alias("data"))


def _split_into_strips(segments: DataFrame, threshold: int, width: int) -> DataFrame:
    """Split segments where the anchor's offset in the window crosses a multiple of ``width``.

    All windows in a strip share the bytes around the anchor, so those bytes are hashed into its new bin key.
    """
    lead = col("lead")
    min_lead = col("lead") - col("windows") + 1
    lower_bound = explode(sequence(min_lead - min_lead % width, lead, lit(width)))
    new_lead = least(col("lowest") + width - 1, lead)
    num_windows = new_lead - greatest("lowest", min_lead) + 1
    data = col("data").substr(lead - new_lead + 1, num_windows - 1 + threshold)
    shared_bytes = col("data").substr(
        lead - col("lowest") + 1, lit(threshold - width + 1)
    )
    return segments.withColumn("lowest", lower_bound).select(
        xxhash64("bin", "lowest", shared_bytes).alias("bin"),
        xxhash64(data).alias("digest"),
        *ROW_KEY,
        (col("start") + lead - new_lead).alias("start"),
        num_windows.alias("windows"),
        new_lead.alias("lead"),
        data.alias("data"),
    )


def _find_repeats_in_bins(segments: pa.RecordBatch, threshold: int) -> Sequence:
    parts = segments["data"].to_pylist()
    segment_idx, offsets = expand_segments(segments["windows"].to_numpy())
    starts = lengths_to_offsets([len(part) for part in parts])[segment_idx] + offsets
    repeated = np.flatnonzero(find_tied_suffixes(b"".join(parts), starts, threshold))
    run_starts = find_run_starts(starts[repeated] - np.arange(len(repeated)))
    segment_idx, offsets = (
        segment_idx[repeated[run_starts]],
        offsets[repeated[run_starts]],
    )
    keys = (segments[name].take(segment_idx) for name in ROW_KEY)
    return (
        *keys,
        segments["start"].to_numpy()[segment_idx] + offsets,
        np.diff(run_starts, append=len(repeated)),
    )
