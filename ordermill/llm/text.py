"""Helpers for running NumPy code on text columns and tokenizing text into 64-bit word hashes."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    sliding_uint64_view,
    mix64,
    find_run_starts,
    expand_segments,
)

# Approximate amount of text a task processes at a time, which bounds array sizes. Texts are never split.
CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text length when sizing chunks.
_ROW_BYTES = 256

# Lookup table of word bytes: everything except space and the control characters from tab to carriage return.
NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))

# Key for joining results back to their text, even with null or duplicate ids. Equal texts under different ids don't share it.
ROW_KEY = ("row_id", "text_hash")

# Lookup table of letter and digit bytes. Assumes non-ASCII separators have already been replaced with spaces.
_ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_or_empty() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 to the replacement character."""
    return make_valid_utf8(coalesce("text", lit("")))


def select_texts(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``doc_id``, any extra ``columns``, and ``text_or_empty`` as ``text``."""
    return docs.select(
        col("doc_id").cast("long"), *columns, text_or_empty().alias("text")
    )


def row_key() -> list[Column]:
    values = coalesce(col("doc_id").cast("long"), lit(0)), xxhash64(
        text_or_empty(), isnull("doc_id")
    )
    return [value.alias(name) for name, value in zip(ROW_KEY, values)]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs, *row_key())


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of whole rows with about ``chunk_bytes`` bytes of ``text`` each."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).to_numpy() + np.int64(_ROW_BYTES)
        for start, end in pairwise(
            [*find_run_starts(np.cumsum(row_sizes) // chunk_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain lists of columns, casting them to ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of rows to produce the columns of ``schema``. Requires a ``text`` column."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, chunk_bytes)), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Repartition and sort by a numeric ``key``, then apply ``func`` to batches of complete groups.

    Unlike ``applyInArrow``, this handles thousands of small groups per call. The caller must bound the group size.
    """

    def iter_complete_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            batch = pa.concat_batches(buffered)
            last_group_start = find_run_starts(batch[key].to_numpy())[-1]
            buffered = [batch.slice(last_group_start)]
            if last_group_start:
                yield batch.slice(0, last_group_start)
        yield from buffered

    grouped = df.repartition(key).sortWithinPartitions(key)
    return map_batches(
        grouped, lambda batches: map(func, iter_complete_groups(batches)), schema
    )


def apply_text_udf(
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]], result_type: str
) -> Column:
    """Compute a column from ``text`` in chunks, using a function that ``func_factory`` creates once per task."""

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            yield pa.concat_arrays(
                [
                    func(chunk["text"])
                    for chunk in iter_chunks([pa.record_batch({"text": texts})])
                ]
            )
        _release_memory()

    return arrow_udf(process_partition, result_type)(text_or_empty())


def _release_memory() -> None:
    """Release a finished task's memory to the OS. An idle worker's allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


@dataclass(frozen=True)
class WordSpans:
    """The words of several texts as spans of ``data``. Text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spelt(self, indices: np.ndarray) -> list[str]:
        spans = zip(self.starts[indices].tolist(), self.lengths[indices].tolist())
        return [
            self.data[start : start + length].decode(errors="replace")
            for start, length in spans
        ]

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_bytes`` bytes if given."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        blocks = sliding_uint64_view(self.data)
        hashes = (
            mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        word_idx, block_idx = expand_segments((lengths[long_words] - 1) // 8)
        word_idx = long_words[word_idx]
        offsets = 8 * (block_idx + 1)
        tail_blocks = (
            blocks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(mix64(tail_blocks) + offsets.view(np.uint64) * GOLDEN_RATIO_64),
        )
        return mix64(hashes)


def split_words(
    texts: Sequence[bytes],
    word_byte_table: bytes = NON_WHITESPACE_TABLE,
    fold_case: bool = True,
) -> WordSpans:
    """Tokenize texts into maximal runs of the bytes flagged in ``word_byte_table``, lowercasing ASCII by default."""
    data = b" ".join([b"", *texts, b" " * 8])
    data = data.lower() if fold_case else data
    is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = edges[::2].copy()
    bounds = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return WordSpans(data, starts, edges[1::2] - starts, bounds)


def split_alphanumeric_words(
    texts: pa.Array, translation_table: bytes | None = None
) -> WordSpans:
    """Lowercase texts, apply the optional byte ``translation_table``, and extract runs of Unicode letters and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return split_words(
        [text.translate(translation_table) for text in to_utf8_bytes(normalized)],
        _ALPHANUMERIC_TABLE,
    )


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` consecutive words."""
    count = max(len(word_hashes) - size + 1, 0)
    hashes = np.full(count, size, np.uint64)
    for position in range(size):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[position : position + count]
    return mix64(hashes)
