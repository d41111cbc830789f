"""A log-frequency Bloom filter (Talbot and Osborne 2007), built with Spark.

A count c is quantized to the level 1 + floor(log2 c) and stored as the events (key, 1) to (key, level).
A lookup probes successive levels until the first miss, so levels are never underestimated and only
rarely overestimated. All events for a key are stored in one small block. This keeps probes cheap and
allows a filter that is too large to broadcast to be joined to its queries on the block id.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    zeroifnull,
)

from ordermill.llm.arrays import GOLDEN_RATIO_64, mix64
from ordermill.llm.packets import assign_buckets, compute_num_buckets, reduce_by_key
from ordermill.llm.scratch import UNLIMITED_BATCH_SETTINGS, configured
from ordermill.llm.text import map_batches
from ordermill.operators.skew import spread_join
from ordermill.storage import create_folder, stage, temporary_path

BLOCK_WORDS = 32
BLOCK_BYTES = 8 * BLOCK_WORDS
MAX_LEVEL = 63
# Estimated count for each level: the geometric mean of its lower and upper bounds.
LEVEL_COUNTS = np.sqrt(
    [0.0, *(2.0 ** (level - 1) * (2.0**level - 1) for level in range(1, MAX_LEVEL + 1))]
)

# Maps an array of keys to their levels.
LevelLookup = Callable[[np.ndarray], np.ndarray]

# Maximum number of blocks held in driver memory while writing the broadcast file.
_BLOCKS_PER_BATCH = 1 << 17
_REMEMBERED_KEYS, _FREQUENT_LEVEL = 1 << 20, 6
_LEVEL_SALTS = np.arange(MAX_LEVEL + 1, dtype=np.uint64) * GOLDEN_RATIO_64
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_BIT_PAIRS = np.bitwise_or.outer(_BITS, _BITS).ravel()


def quantize_count(count: Column) -> Column:
    """Return the quantized level of a positive count."""
    return length(F.bin(count))


def _iter_event_bitmasks(
    keys: np.ndarray, level: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield three pairs of arrays, each giving a word offset within the block and a two-bit mask per event."""
    hashes = mix64(keys.view(np.uint64) + _LEVEL_SALTS[level]).view(np.int64)
    for shift in (0, 20, 40):
        yield hashes >> shift + 12 & BLOCK_WORDS - 1, _BIT_PAIRS[
            hashes >> shift & len(_BIT_PAIRS) - 1
        ]


def probe_levels(
    words: np.ndarray, block_indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return each key's level, or 0 if absent. ``block_indices`` locates each key's block in ``words``."""
    levels = np.zeros(len(keys), np.int8)
    active_indices = np.arange(len(keys))
    block_offsets = block_indices * BLOCK_WORDS
    for level in range(1, MAX_LEVEL + 1):
        starts = block_offsets[active_indices]
        is_hit = np.ones(len(active_indices), bool)
        for word_offsets, masks in _iter_event_bitmasks(keys[active_indices], level):
            is_hit &= words.take(starts + word_offsets) & masks == masks
        active_indices = active_indices[np.flatnonzero(is_hit)]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels


@dataclass(frozen=True)
class ShardLayout:
    """Filter layout with ``shards`` shards of ``shard_blocks`` blocks each.

    A key's high bits determine its shard, and each shard is built by a single task.
    """

    shards: int
    shard_blocks: int

    @property
    def size_in_bytes(self) -> int:
        return self.shards * self.shard_blocks * BLOCK_BYTES

    def blocks_of(self, keys: np.ndarray) -> np.ndarray:
        shard_ids = assign_buckets(keys.view(np.uint64), self.shards)
        return shard_ids * self.shard_blocks + keys.view(np.int64) % self.shard_blocks

    def block_of(self, key: Column) -> Column:
        shard_id = shiftright(shiftrightunsigned(key, 32) * self.shards, 32)
        return shard_id * self.shard_blocks + pmod(key, lit(self.shard_blocks))


@dataclass(frozen=True)
class FrequencyFilter:
    """A Bloom filter stored as a ``table`` with one (``block``, ``bits``) row per non-empty block."""

    table: DataFrame
    layout: ShardLayout

    def broadcast(self) -> Callable[[], LevelLookup]:
        """Distribute the filter to all executors and return a function that opens it in a task. Check its size first.

        The filter is shipped as a file that all workers on an executor memory-map and share. With a
        broadcast variable, each worker would hold its own copy.
        """
        spark = self.table.sparkSession
        layout = self.layout
        file_name = f"bloom-{uuid.uuid4().hex}"
        uri = f"{create_folder(spark, temporary_path(spark))}/{file_name}"
        file_system, path = FileSystem.from_uri(uri)
        num_blocks = layout.size_in_bytes // BLOCK_BYTES
        with file_system.open_output_stream(path) as file:
            for start in range(0, num_blocks, _BLOCKS_PER_BATCH):
                words = np.zeros(
                    (min(num_blocks - start, _BLOCKS_PER_BATCH), BLOCK_WORDS), np.uint64
                )
                blocks_df = self.table.where(
                    col("block").between(start, start + len(words) - 1)
                )
                for batch in blocks_df.toArrow().to_batches():
                    words[batch["block"].to_numpy() - start] = _bits_to_words(
                        batch["bits"]
                    ).reshape(-1, BLOCK_WORDS)
                file.write(words.ravel().view(np.uint8))
        spark.sparkContext.addFile(uri)
        return lambda: _make_cached_lookup(
            np.asarray(np.memmap(SparkFiles.get(file_name), np.uint64, "r")), layout
        )

    def join_levels(self, queries: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return the queries whose ``key`` is in the filter, with its ``level``. The ``by`` columns salt hot keys."""

        def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            for batch in batches:
                levels = probe_levels(
                    _bits_to_words(batch["bits"]),
                    np.arange(len(batch)),
                    batch["key"].to_numpy(),
                )
                yield *batch.columns[:-1], levels

        keyed_df = queries.withColumn("block", self.layout.block_of(col("key")))
        joined_df = spread_join(keyed_df, self.table, ["block"], by=by).select(
            *queries.columns, "bits"
        )
        return map_batches(
            joined_df, probe_batches, f"{queries.schema.toDDL()}, level byte"
        ).where("level > 0")


def _make_cached_lookup(words: np.ndarray, layout: ShardLayout) -> LevelLookup:
    """Build a level lookup that caches frequent keys, which need the most probes and are queried most often."""
    # Initialize each slot with a key that maps to a different slot, so empty slots never produce a hit.
    cached_keys = ~np.arange(_REMEMBERED_KEYS)
    cached_levels = np.zeros(_REMEMBERED_KEYS, np.int8)

    def lookup_levels(query_keys: np.ndarray) -> np.ndarray:
        slots = query_keys & _REMEMBERED_KEYS - 1
        levels = cached_levels[slots]
        cache_misses = np.flatnonzero(cached_keys[slots] != query_keys)
        codes, keys = pd.factorize(query_keys[cache_misses])
        probed_levels = probe_levels(words, layout.blocks_of(keys), keys)
        levels[cache_misses] = probed_levels[codes]
        frequent = np.flatnonzero(probed_levels >= _FREQUENT_LEVEL)
        slots, first_indices = np.unique(
            keys[frequent] & _REMEMBERED_KEYS - 1, return_index=True
        )
        cached_keys[slots], cached_levels[slots] = (
            keys[frequent[first_indices]],
            probed_levels[frequent[first_indices]],
        )
        return levels

    return lookup_levels


def build_filter(counts: DataFrame, bits_per_event: int = 16) -> FrequencyFilter:
    """Build a filter from the positive ``count`` of each distinct, uniformly distributed 64-bit ``key``.

    The filter is sized from the total number of events. At 16 bits per event, the false positive
    rate is about 1 in 800 probes.
    """
    entries = counts.select(
        "key", quantize_count(col("count")).cast("byte").alias("level")
    )
    num_keys, num_events = entries.agg(F.count("*"), zeroifnull(F.sum("level"))).first()
    layout = ShardLayout(
        compute_num_buckets(num_keys),
        num_events * bits_per_event // (8 * BLOCK_BYTES * compute_num_buckets(num_keys))
        + 1,
    )

    def build_blocks(keys: np.ndarray, levels: np.ndarray) -> Sequence:
        block_indices, block_ids = pd.factorize(layout.blocks_of(keys), sort=True)
        words = np.zeros(len(block_ids) * BLOCK_WORDS, np.uint64)
        for level in range(1, levels.max() + 1):
            keys, block_indices, levels = (
                column[levels >= level] for column in (keys, block_indices, levels)
            )
            for word_offsets, masks in _iter_event_bitmasks(keys, level):
                np.bitwise_or.at(
                    words, block_indices * BLOCK_WORDS + word_offsets, masks
                )
        return block_ids, words.view(f"V{BLOCK_BYTES}").tolist()

    table = reduce_by_key(
        entries,
        extract=lambda batches: (
            (batch[0].to_numpy().view(np.uint64), batch[1].to_numpy())
            for batch in batches
        ),
        values=[(np.int8, np.maximum.reduceat)],
        finish=build_blocks,
        schema="block long, bits binary",
        expected_records=num_keys,
    )
    with configured(counts.sparkSession, UNLIMITED_BATCH_SETTINGS):
        return FrequencyFilter(stage(table), layout)


def _bits_to_words(bits: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(bits.to_pylist()), np.uint64)
