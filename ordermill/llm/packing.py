"""Shortest-pack-first packing of tokenized documents into training sequences.

Packing is planned from the histogram of piece lengths, whose size is independent of the corpus size
(Krell et al. 2021, "Efficient sequence packing without cross-contamination"). Each piece is then
assigned a slot in the plan by its rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    get,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from ordermill.functions.columns import nested_literal
from ordermill.llm.arrays import lengths_to_offsets, expand_segments
from ordermill.llm.text import (
    iter_chunks,
    map_batches,
    split_words,
    select_texts,
    to_utf8_bytes,
)
from ordermill.storage import stage

# Token ids are stored contiguously as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
# Maximum total number of token ids in a worker's cache of tokenized words.
MAX_CACHED_TOKEN_IDS = 4_000_000
# Pieces of equal length are ranked in salt buckets of about this size, so common lengths don't cause skew.
LANE_PIECES = 1_000
MAX_LANES = 1 << 16

_WORDS_PER_CALL = 500


@dataclass(frozen=True)
class PackingPattern:
    """A layout with ``pieces[length]`` pieces of each length, and the number of ``sequences`` that use it."""

    pieces: Counter[int]
    sequences: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, *, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the ids into pieces of ``capacity`` plus a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (see ``TOKEN_ID_DTYPE``). A null or
    empty text yields only the end id. Every row is processed, including rows with null or duplicate ids.
    ``tokenizer_file`` is a JSON file for the ``tokenizers`` library and is read on the driver.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Tokenizer.from_file(str(tokenizer_file)).to_str())
    # Python workers reuse their copy of a broadcast across tasks, so this list caches one encoder per worker.
    encoder_cache = sc.broadcast([])
    end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    itemsize = TOKEN_ID_DTYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        if not encoder_cache.value:
            encoder_cache.value.append(_CachingTokenizer(tokenizer_json.value))
        (encoder,) = encoder_cache.value
        for chunk in iter_chunks(batches):
            pieces = []
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(),
                encoder.encode(to_utf8_bytes(chunk["text"])),
            ):
                ids += end_bytes
                for start in range(0, len(ids), capacity * itemsize):
                    piece = ids[start : start + capacity * itemsize]
                    pieces.append(
                        (
                            doc_id,
                            start // itemsize,
                            len(piece) // itemsize,
                            len(ids) // itemsize,
                            piece,
                        )
                    )
            yield zip(*pieces)

    return map_batches(
        select_texts(docs),
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


@dataclass(frozen=True)
class _WordTokenCache:
    """Cached token ids, indexed by sorted word hash. ``starts`` and ``lengths`` give each word's slice of ``ids``."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray

    def extended(
        self, hashes: np.ndarray, lengths: np.ndarray, ids: np.ndarray
    ) -> _WordTokenCache:
        indices = np.searchsorted(self.hashes, hashes)
        starts = len(self.ids) + lengths_to_offsets(lengths)[:-1]
        columns = (self.hashes, hashes), (self.starts, starts), (self.lengths, lengths)
        return _WordTokenCache(
            *(np.insert(old, indices, new) for old, new in columns),
            np.concatenate([self.ids, ids]),
        )


class _CachingTokenizer:
    """Caches token ids per distinct word if the tokenizer ignores whitespace; otherwise tokenizes whole texts."""

    # Tokenizers that preserve whitespace or add a prefix encode this differently as a whole than word by word.
    PROBE = b" It's  a\ttest,\r\n 12 34 .\x0b.\x0cend\n"

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = _WordTokenCache(
            *(
                np.zeros(0, dtype)
                for dtype in (np.uint64, np.int32, np.int32, TOKEN_ID_DTYPE)
            )
        )
        ignores_whitespace = self._by_word([self.PROBE]) == self._whole([self.PROBE])
        self.encode = self._by_word if ignores_whitespace else self._whole

    def _whole(self, texts: Sequence[bytes]) -> list[bytes]:
        encodings = (
            self.tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            )
            for text in texts
        )
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]

    def _by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        words = split_words(texts, fold_case=False)
        cache = self.known
        hashes, first_indices, inverse = np.unique(
            words.hashes(), return_index=True, return_inverse=True
        )
        is_new = np.searchsorted(cache.hashes, hashes) == np.searchsorted(
            cache.hashes, hashes, side="right"
        )
        cache = cache.extended(
            hashes[is_new], *self._tokenise(words.spelt(first_indices[is_new]))
        )
        # Frequent words appear early, so a full cache needs no eviction.
        if len(cache.ids) <= MAX_CACHED_TOKEN_IDS:
            self.known = cache
        cache_indices = np.searchsorted(cache.hashes, hashes)[inverse]
        word_indices, offsets = expand_segments(cache.lengths[cache_indices])
        ids = cache.ids[cache.starts[cache_indices][word_indices] + offsets]
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(np.searchsorted(word_indices, words.bounds))
        ]

    def _tokenise(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token count and the concatenated token ids."""
        lengths, ids = [], []
        for batch in batched(words, _WORDS_PER_CALL):
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
            ids += encoding.ids
        return np.array(lengths, np.int32), np.array(ids, TOKEN_ID_DTYPE)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build packing patterns by assigning lengths, longest first, to the currently shortest packs.

    Packs with identical contents are grouped into one pattern. Each length splits at most one pattern and
    creates at most two, so there are at most three patterns per length, regardless of the number of pieces.
    """
    heap: list[tuple[int, int, PackingPattern]] = []
    tiebreaker = count()

    def push_pattern(
        pack_length: int, pieces: Counter[int], num_sequences: int
    ) -> None:
        if pack_length and num_sequences:
            heapq.heappush(
                heap,
                (pack_length, next(tiebreaker), PackingPattern(pieces, num_sequences)),
            )

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and heap and heap[0][0] + length <= capacity:
            pack_length, _, shortest = heapq.heappop(heap)
            num_assigned = min(remaining, shortest.sequences)
            push_pattern(
                pack_length, shortest.pieces, shortest.sequences - num_assigned
            )
            push_pattern(
                pack_length + length, shortest.pieces + Counter([length]), num_assigned
            )
            remaining -= num_assigned
        pieces_per_pack = capacity // length
        full_packs, remainder = divmod(remaining, pieces_per_pack)
        push_pattern(
            pieces_per_pack * length, Counter({length: pieces_per_pack}), full_packs
        )
        push_pattern(remainder * length, Counter({length: remainder}), 1)
    return [pattern for _, _, pattern in sorted(heap, reverse=True)]


def place_pieces(pieces: DataFrame, *, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled without gaps. Other columns are preserved and shuffled once.
    Pieces of equal length are ranked by ``doc_id`` and ``start``. Empty input returns no rows.
    """
    pieces = stage(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}."
        )
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_patterns(histogram, capacity))
    )
    ranked = _rank_within_length(pieces, histogram, capacity)
    rank_in_slot = col("rank") - col("first_rank")
    in_slot = (
        (ranked["length"] == slots["slot_length"])
        & (rank_in_slot >= 0)
        & (rank_in_slot < col("slot_pieces"))
    )
    return ranked.join(broadcast(slots), in_slot).select(
        "piece.*",
        (
            col("first_sequence")
            + call_function("div", rank_in_slot, col("side_by_side"))
        ).alias("sequence_id"),
        (
            col("first_offset") + rank_in_slot % col("side_by_side") * col("length")
        ).alias("offset"),
    )


def _build_slot_table(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Return the rank range for each pattern and length, in at most ``3 * capacity * sqrt(2 * capacity)`` rows."""
    column_names = (
        "slot_length",
        "first_rank",
        "slot_pieces",
        "side_by_side",
        "first_sequence",
        "first_offset",
    )
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, pieces_per_pack in pattern.pieces.items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    pieces_per_pack * pattern.sequences,
                    pieces_per_pack,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += pieces_per_pack * pattern.sequences
            offset += pieces_per_pack * length
        sequence_id += pattern.sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Return each ``piece`` with its ``length`` and zero-based ``rank`` among all pieces of that length."""
    bucket_counts = [
        min(histogram.get(length, 0) // LANE_PIECES + 1, MAX_LANES)
        for length in range(capacity + 1)
    ]
    num_buckets = get(
        nested_literal(bucket_counts, "array<long>"), col("length").cast("int")
    )
    salt = pmod(xxhash64("doc_id", "start"), num_buckets)
    salted = pieces.select("length", salt.alias("lane"), struct("*").alias("piece"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("before"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("piece.doc_id", "piece.start")
    )
    return salted.join(bucket_offsets, ["length", "lane"]).select(
        "piece", "length", (col("before") + rank_in_bucket - 1).alias("rank")
    )


def assemble_sequences(
    placed_pieces: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, its padded ``ids`` and its piece ``lengths`` in order.

    Sequences whose length is a power of two can be batched as is and are not padded.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = placed_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("filled")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(
        ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        when(bit_count("filled") == 1, ids).otherwise(padded).alias("ids"),
        col("parts.length").alias("lengths"),
    )
