"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Texts are split on whitespace, with A to Z lowercased, and one end token is appended. The model uses
interpolated absolute discounting: each n-gram count is discounted by one, and that mass is
redistributed to the next lower order. For a word w after a context h,

    P(w | h) = (c(hw) - 1 + types(h) * P(w | shorter h)) / (kept(h) + types(h))

where types(h) is the number of distinct words after h, and kept(h) is the sum of their discounted counts
c(hw) - 1. Unigrams use add-one smoothing. Singleton n-grams thus count in types(h) but need no storage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    inline,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from ordermill.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    to_list_array,
    mix64,
    expand_segments,
)
from ordermill.llm.bloom import (
    LEVEL_COUNTS,
    FrequencyFilter,
    LevelLookup,
    build_filter,
    quantize_count,
)
from ordermill.llm.packets import reduce_by_key
from ordermill.llm.scratch import materialize_in_small_batches, scratch
from ordermill.llm.text import (
    ROW_KEY,
    iter_chunks,
    select_keyed_texts,
    map_batches,
    map_chunks,
    split_words,
    select_texts,
    to_utf8_bytes,
)
from ordermill.operators.skew import spread_join
from ordermill.storage import stage

# Filters up to this size are broadcast. Larger ones are probed with a join, which gives the same scores.
MAX_BROADCAST_BYTES = 16 << 30
# Maximum number of frequent words whose exact counts are broadcast. The rest are looked up with a join.
MAX_FREQUENT_WORDS = 1 << 20

# Sentinel token marking the start and end of every text.
_BOUNDARY = np.uint64(0)
# The two statistics of a context are stored under its key with one of these bits flipped.
_KEPT, _TYPES = 1, 2
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
# Estimate used to choose the number of buckets for counting n-grams.
_BYTES_PER_TOKEN = 5

# Pairs each chunk of texts with a function that looks up the levels of its keys.
_LevelLookupProvider = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, LevelLookup]]
]


@dataclass(frozen=True)
class NgramModel:
    """A Bloom filter of all ``counts``, plus the exact ``vocabulary`` (``key``, ``count``) and its totals."""

    order: int
    counts: FrequencyFilter
    vocabulary: DataFrame
    tokens: int
    words: int


class _TokenBatch:
    """The concatenated tokens of several texts. Text ``i`` spans tokens ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        words = split_words(to_utf8_bytes(texts))
        self.keys = np.insert(words.hashes(), words.bounds[1:], _BOUNDARY)
        self.bounds = lengths_to_offsets(words.counts + 1)
        self.owners, self.positions = expand_segments(words.counts + 1)

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the last-token indices, context keys and n-gram keys for each order from 2 to ``order``."""
        keys = self.keys
        word_hashes = _last_word_hash(self.keys.astype(np.uint32))
        for size in range(2, order + 1):
            # The end token of one text also serves as the start token of the next.
            contexts = np.roll(keys, 1)
            keys = contexts * GOLDEN_RATIO_64 + word_hashes
            end_indices = np.flatnonzero(self.positions >= size - 2)
            yield end_indices, contexts[end_indices].view(np.int64), keys[
                end_indices
            ].view(np.int64)

    def total(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1])


def _last_word_hash(word: np.ndarray) -> np.ndarray:
    """Return the last word's contribution to an n-gram key. Subtracting it allows recovering the context key."""
    return mix64(word + GOLDEN_RATIO_64)


def train_model(
    docs: DataFrame, *, order: int = 3, bits_per_event: int = 16
) -> NgramModel:
    """Train a model on all n-grams in ``docs``. Null texts yield only the end token; duplicate rows all count."""
    texts = select_texts(docs).select("text")
    expected_tokens = (
        texts.agg(F.sum(octet_length("text") + _BYTES_PER_TOKEN)).first()[0] or 0
    ) // _BYTES_PER_TOKEN
    with scratch(docs.sparkSession) as materialize:
        vocabulary = lower_order_counts = stage(_count_words(texts, expected_tokens))
        entries = [vocabulary]
        for size in range(2, order + 1):
            ngram_counts = materialize(
                _count_repeated_ngrams(texts, size, expected_tokens)
            )
            entries += [
                ngram_counts.select("key", col("count") - 1),
                materialize(
                    _compute_context_statistics(ngram_counts, lower_order_counts)
                ),
            ]
            lower_order_counts = ngram_counts
        counts = build_filter(reduce(DataFrame.union, entries), bits_per_event)
    num_tokens, vocabulary_size = vocabulary.agg(F.sum("count"), count("*")).first()
    return NgramModel(order, counts, vocabulary, num_tokens or 0, vocabulary_size)


def _count_words(texts: DataFrame, expected_tokens: int) -> DataFrame:
    return reduce_by_key(
        texts,
        extract=lambda batches: (
            np.unique(_TokenBatch(chunk["text"]).keys, return_counts=True)
            for chunk in iter_chunks(batches)
        ),
        values=[(np.int64, np.add.reduceat)],
        finish=lambda keys, counts: (keys.view(np.int64), counts),
        schema="key long, count long",
        expected_records=expected_tokens // 4,
    )


def _count_repeated_ngrams(
    texts: DataFrame, size: int, expected_tokens: int
) -> DataFrame:
    def extract_ngrams(chunk: pa.RecordBatch) -> Sequence[np.ndarray]:
        tokens = _TokenBatch(chunk["text"])
        *_, (end_indices, _, keys) = tokens.ngrams(size)
        return (
            keys.view(np.uint64),
            np.ones_like(keys),
            tokens.keys[end_indices].astype(np.uint32),
        )

    def finalize_counts(
        keys: np.ndarray, counts: np.ndarray, last_words: np.ndarray
    ) -> Sequence:
        is_repeated = counts > 1
        contexts = (
            keys[is_repeated] - _last_word_hash(last_words[is_repeated])
        ) * _GOLDEN_INVERSE
        return (
            keys[is_repeated].view(np.int64),
            counts[is_repeated],
            contexts.view(np.int64),
        )

    return reduce_by_key(
        texts,
        extract=lambda batches: map(extract_ngrams, iter_chunks(batches)),
        values=[(np.int64, np.add.reduceat), (np.uint32, np.take)],
        finish=finalize_counts,
        schema="key long, count long, context long",
        expected_records=expected_tokens,
    )


def _compute_context_statistics(
    ngram_counts: DataFrame, lower_order_counts: DataFrame
) -> DataFrame:
    """Compute kept(h) and types(h) for each context h.

    Every occurrence of a context is followed by a token, so types(h) = c(h) - kept(h).
    """
    discounted_totals = ngram_counts.groupBy(col("context").alias("key")).agg(
        F.sum(col("count") - 1).alias("kept")
    )
    statistics = (
        struct(col("key").bitwiseXOR(bit).alias("key"), value.alias("count"))
        for bit, value in ((_KEPT, col("kept")), (_TYPES, col("count") - col("kept")))
    )
    return discounted_totals.join(lower_order_counts, "key").select(
        inline(array(*statistics))
    )


def _lookup_masked_levels(
    mask: np.ndarray, keys: np.ndarray, lookup: LevelLookup
) -> np.ndarray:
    levels = np.zeros(len(keys), np.int8)
    indices = np.flatnonzero(mask)
    levels[indices] = lookup(keys[indices])
    return levels


def _compute_log_probabilities(
    tokens: _TokenBatch, lookup: LevelLookup, order: int, denominator: int
) -> np.ndarray:
    """Return the log10 probability of each token.

    An n-gram can repeat only if both of its (n-1)-grams do, and only repeated n-grams have context
    statistics. Skipping all other lookups saves probes and reduces false positives.
    """
    word_levels = lookup(tokens.keys.view(np.int64))
    probabilities = np.minimum((LEVEL_COUNTS[word_levels] + 1) / denominator, 1)
    is_repeated = word_levels > 1
    for end_indices, contexts, keys in tokens.ngrams(order):
        context_totals = _lookup_masked_levels(
            is_repeated[end_indices - 1], contexts ^ _KEPT, lookup
        )
        # A context has both statistics or neither, and an n-gram's count cannot exceed its context's total.
        type_counts = _lookup_masked_levels(
            context_totals > 0, contexts ^ _TYPES, lookup
        )
        ngram_counts = np.minimum(
            _lookup_masked_levels(
                (type_counts > 0) & is_repeated[end_indices], keys, lookup
            ),
            context_totals,
        )
        is_repeated[end_indices] = ngram_counts > 0
        known_contexts = np.flatnonzero(type_counts)
        indices, (ngram_counts, context_totals, type_counts) = end_indices[
            known_contexts
        ], (
            LEVEL_COUNTS[levels[known_contexts]]
            for levels in (ngram_counts, context_totals, type_counts)
        )
        probabilities[indices] = (
            ngram_counts + type_counts * probabilities[indices]
        ) / (context_totals + type_counts)
    return np.log10(probabilities)


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score each document, returning ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score``.

    ``score`` is the model's log10 probability of the full, untruncated text. ``unigram_score`` is the log10
    probability using only exact word counts with add-one smoothing, and ``n_known`` counts the tokens seen
    in training. Every row is scored, including rows with null or duplicate ids. A null text yields only the
    end token. A model trained on empty input scores everything 0. Empty input returns no rows.
    """
    order = model.order
    denominator = model.tokens + model.words + 1
    can_broadcast = model.counts.layout.size_in_bytes <= MAX_BROADCAST_BYTES
    texts, attach_lookups = (_probe_locally if can_broadcast else _probe_by_join)(
        docs, model
    )
    is_frequent = col("count") >= _find_frequent_word_threshold(model.vocabulary)
    frequent_words = [
        column.to_numpy()
        for column in model.vocabulary.where(is_frequent).toArrow().columns
    ]
    frequent_words = docs.sparkSession.sparkContext.broadcast(frequent_words)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        word_index = pd.Index(frequent_words.value[0])
        log_counts = np.log10(np.append(frequent_words.value[1], 0) + 1)
        for chunk, lookup in attach_lookups(batches):
            tokens = _TokenBatch(chunk["text"])
            indices = word_index.get_indexer(tokens.keys.view(np.int64))
            unmatched = np.flatnonzero(indices < 0)
            yield (
                chunk["doc_id"],
                np.diff(tokens.bounds),
                tokens.total(
                    _compute_log_probabilities(tokens, lookup, order, denominator)
                ),
                tokens.total(log_counts[indices]),
                to_list_array(
                    np.searchsorted(unmatched, tokens.bounds),
                    tokens.keys[unmatched].view(np.int64),
                ),
            )

    scored = map_batches(
        texts,
        score_batches,
        "doc_id long, n_tokens long, score double, gain double, others array<long>",
    )
    scored = scored.withColumns(
        {"row": monotonically_increasing_id(), "n_others": F.size("others")}
    )
    scored = materialize_in_small_batches(scored)
    unmatched_tokens = scored.select("row", explode("others").alias("key"))
    rare_word_stats = (
        spread_join(
            unmatched_tokens, model.vocabulary.where(~is_frequent), ["key"], by=["row"]
        )
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("rare_gain"),
        )
    )
    log_count_sum = col("gain") + zeroifnull("rare_gain")
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - col("n_others") + zeroifnull("n_rare")).alias("n_known"),
        (log_count_sum - col("n_tokens") * math.log10(denominator)).alias(
            "unigram_score"
        ),
        "score",
    )


def _find_frequent_word_threshold(vocabulary: DataFrame) -> int:
    """Return the smallest power-of-two count threshold that selects at most ``MAX_FREQUENT_WORDS`` words."""
    histogram = dict(
        sorted(
            vocabulary.groupBy(quantize_count(col("count"))).count().collect(),
            reverse=True,
        )
    )
    levels_over_limit = (
        level
        for level, num_words in zip(histogram, accumulate(histogram.values()))
        if num_words > MAX_FREQUENT_WORDS
    )
    return 1 << next(levels_over_limit, 0)


def _probe_locally(
    docs: DataFrame, model: NgramModel
) -> tuple[DataFrame, _LevelLookupProvider]:
    open_filter = model.counts.broadcast()
    return select_texts(docs), lambda batches: zip(
        iter_chunks(batches), repeat(open_filter())
    )


def _probe_by_join(
    docs: DataFrame, model: NgramModel
) -> tuple[DataFrame, _LevelLookupProvider]:
    """Join each text's keys to their filter blocks and attach the resulting levels to the text as ``answers``."""
    order = model.order

    def extract_probe_keys(chunk: pa.RecordBatch) -> Sequence:
        tokens = _TokenBatch(chunk["text"])
        probes = [(tokens.owners, tokens.keys.view(np.int64))]
        for end_indices, contexts, keys in tokens.ngrams(order):
            probes += [
                (tokens.owners[end_indices], key)
                for key in (keys, contexts ^ _KEPT, contexts ^ _TYPES)
            ]
        row_indices, keys = (
            pd.DataFrame(np.hstack(probes).T).drop_duplicates().to_numpy().T
        )
        return *(chunk[name].take(row_indices) for name in ROW_KEY), keys

    def build_lookup(chunk: pa.RecordBatch) -> LevelLookup:
        keys, levels = (
            field.to_numpy() for field in chunk["answers"].flatten().flatten()
        )
        keys, first_indices = np.unique(keys, return_index=True)
        index, levels = pd.Index(keys), np.append(levels[first_indices], 0)
        return lambda probe_keys: levels[index.get_indexer(probe_keys)]

    texts = select_keyed_texts(docs)
    key_levels = model.counts.join_levels(
        stage(
            map_chunks(
                texts, extract_probe_keys, "row_id long, text_hash long, key long"
            )
        ),
        ROW_KEY,
    )
    levels_by_row = key_levels.groupBy(*ROW_KEY).agg(
        collect_set(struct("key", "level")).alias("answers")
    )
    texts_with_levels = texts.join(levels_by_row, list(ROW_KEY), "left")
    return texts_with_levels, lambda batches: (
        (chunk, build_lookup(chunk)) for chunk in iter_chunks(batches)
    )
