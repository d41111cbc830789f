"""Aggregation by key for high-volume records, such as one per word in a corpus.

A Spark row per record would cost several times the record itself. Records are instead shuffled as
binary packets: one row holds all of a task's buffered records for one bucket of keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.llm.arrays import find_run_starts
from ordermill.llm.text import map_batches

# Target number of records a task holds in memory, on either side of the shuffle.
RECORDS_AT_ONCE = 1_000_000
# Maximum number of shuffle partitions. Up to this limit, each bucket gets its own task.
MAX_TASKS = 1 << 16

# Uniformly distributed unsigned 64-bit keys, followed by any value columns.
Records = Sequence[np.ndarray]


def compute_num_buckets(num_records: int) -> int:
    return num_records // RECORDS_AT_ONCE + 1


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition the keys into equal-width buckets."""
    return ((keys >> 32) * num_buckets >> 32).view(np.int64)


def reduce_by_key(
    df: DataFrame,
    *,
    extract: Callable[[Iterator[pa.RecordBatch]], Iterable[Records]],
    values: Sequence[tuple[type, Callable[[np.ndarray, np.ndarray], np.ndarray]]],
    finish: Callable[..., Sequence],
    schema: str,
    expected_records: int,
) -> DataFrame:
    """Aggregate by key the records that ``extract`` yields from the batches of ``df``, then apply ``finish``.

    ``values`` gives each value column's dtype and a reducer such as ``np.add.reduceat``. Records are
    also combined map-side, so a hot key appears only once per packet. ``finish`` is called per bucket,
    receives every key exactly once, and returns the columns of ``schema``.
    """
    num_buckets = compute_num_buckets(expected_records)
    dtypes = [np.uint64, *(dtype for dtype, _ in values)]

    def merge_records(chunks: Sequence[Records]) -> Records:
        keys, *columns = (
            np.concatenate(column, dtype=dtype)
            for column, dtype in zip(zip(*chunks), dtypes)
        )
        order = np.argsort(keys)
        keys = keys[order]
        starts = find_run_starts(keys)
        return [
            keys[starts],
            *(
                reducer(column[order], starts)
                for column, (_, reducer) in zip(columns, values)
            ),
        ]

    def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunks in _buffer_records(extract(batches)):
            columns = merge_records(chunks)
            bucket_ids = assign_buckets(columns[0], num_buckets)
            starts = find_run_starts(bucket_ids)
            spans = pairwise([*starts, len(bucket_ids)])
            packets = [
                b"".join(column[start:end].tobytes() for column in columns)
                for start, end in spans
            ]
            yield bucket_ids[starts], packets

    def reduce_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["bucket"].to_pylist(), batch["packet"])
        )
        for _, packets in groupby(rows, key=lambda row: row[0]):
            yield finish(
                *merge_records(
                    [
                        _deserialize_packet(packet.as_buffer(), dtypes)
                        for _, packet in packets
                    ]
                )
            )

    packets_df = map_batches(df, build_packets, "bucket int, packet binary")
    partitioned = packets_df.repartitionById(min(num_buckets, MAX_TASKS), "bucket")
    return map_batches(
        partitioned.sortWithinPartitions("bucket"), reduce_packets, schema
    )


def _buffer_records(chunks: Iterable[Records]) -> Iterator[list[Records]]:
    buffer, num_records = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_records += len(chunk[0])
        if num_records >= RECORDS_AT_ONCE:
            yield buffer
            buffer, num_records = [], 0
    if num_records:
        yield buffer


def _deserialize_packet(packet: pa.Buffer, dtypes: Sequence[type]) -> Records:
    offsets = np.cumsum([0, *(np.dtype(dtype).itemsize for dtype in dtypes)])
    num_records = packet.size // offsets[-1]
    return [
        np.frombuffer(packet, dtype, num_records, num_records * offset)
        for dtype, offset in zip(dtypes, offsets)
    ]
