"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva 2016).

Each character has a fixed random bipolar vector. An n-gram is encoded by *binding* its characters:
their vectors are rotated by position and multiplied. A text is encoded by *bundling* (summing) its
n-gram vectors, and a language's prototype is the bundle of its training texts. The predicted language
is the one whose prototype has the highest cosine similarity.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from ordermill.llm.arrays import GOLDEN_RATIO_64, mix64
from ordermill.llm.text import (
    iter_chunks,
    map_batches,
    map_chunks,
    text_or_empty,
    select_texts,
)

UNDETERMINED = "und"
# Limits the number of prototypes, since they are collected to the driver and broadcast.
MAX_LANGUAGES = 2_000

# Maximum number of n-gram vectors held in memory at once.
_TILE_SIZE = 1_024
_SPACE = ord(" ")


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as vectors. Character vectors are hashed from code points, so no lookup table is needed."""

    dimensions: int = 2_048
    gram_size: int = 3
    seed: int = 0

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        offsets = (
            np.arange(1, self.dimensions // 64 + 2, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        hashes = mix64(
            mix64(code_points.astype(np.uint64) + (self.seed << 21))[:, None] + offsets
        )
        return (
            np.unpackbits(hashes.view(np.uint8), axis=1, count=self.dimensions).view(
                np.int8
            )
            * 2
            - 1
        )

    def bundle(self, texts: Sequence[str], groups: np.ndarray) -> np.ndarray:
        """Return a matrix whose row ``g`` is the sum of the n-gram vectors of all texts in group ``g``."""
        alphabet, char_ids, text_ids = _encode_characters(texts, self.gram_size)
        ngram_ids, ngram_chars = _index_ngrams(char_ids, len(alphabet), self.gram_size)
        within_text = text_ids[: len(ngram_ids)] == text_ids[self.gram_size - 1 :]
        num_groups = int(groups.max()) + 1
        keys, counts = np.unique(
            (ngram_ids * num_groups + groups[text_ids[: len(ngram_ids)]])[within_text],
            return_counts=True,
        )
        vectors = self.letter_vectors(alphabet)
        rotated = [
            np.roll(vectors, shift, axis=1) for shift in reversed(range(self.gram_size))
        ]
        bundles = np.zeros((num_groups, self.dimensions))
        for start in range(0, len(ngram_chars), _TILE_SIZE):
            tile = ngram_chars[start : start + _TILE_SIZE]
            ngram_vectors = rotated[0][tile[:, 0]]
            for position in range(1, self.gram_size):
                ngram_vectors *= rotated[position][tile[:, position]]
            tile_slice = slice(
                *np.searchsorted(
                    keys, [start * num_groups, (start + _TILE_SIZE) * num_groups]
                )
            )
            rows, tile_groups = pd.factorize(keys[tile_slice] % num_groups)
            weights = np.zeros((len(tile_groups), len(tile)), np.float32)
            weights[rows, keys[tile_slice] // num_groups - start] = counts[tile_slice]
            bundles[tile_groups] += weights @ ngram_vectors.astype(np.float32)
        return bundles


def _encode_characters(
    texts: Sequence[str], gram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase, space-pad and dictionary-encode the texts, collapsing each run of non-letters to one space.

    Returns the distinct code points, each character's index into them, and each character's text index.
    """
    # Append single-space texts so that the input is always long enough for one n-gram.
    padded = [f" {text.lower()} " for text in texts] + [" "] * (gram_size - 1)
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        point if unicodedata.category(chr(point))[0] in "LM" else _SPACE
        for point in distinct_points
    ]
    point_to_id = np.zeros(distinct_points[-1] + 1, np.int32)
    alphabet, point_to_id[distinct_points] = np.unique(normalized, return_inverse=True)
    char_ids = point_to_id[code_points]
    text_ids = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )
    keep_mask = np.ones(len(char_ids), bool)
    keep_mask[1:] = (
        (char_ids[1:] > 0) | (char_ids[:-1] > 0) | (text_ids[1:] != text_ids[:-1])
    )
    return alphabet, char_ids[keep_mask], text_ids[keep_mask]


def _index_ngrams(
    char_ids: np.ndarray, radix: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram id at each position and the character ids of each distinct n-gram."""
    num_ngrams = len(char_ids) - gram_size + 1
    ngram_ids = np.zeros(num_ngrams, np.int64)
    id_bound = 1
    for position in range(gram_size):
        if id_bound * radix >= 1 << 63:
            ngram_ids = pd.factorize(ngram_ids)[0]
            id_bound = num_ngrams
        ngram_ids = ngram_ids * radix + char_ids[position : position + num_ngrams]
        id_bound = id_bound * radix
    ngram_ids, distinct_ngrams = pd.factorize(ngram_ids)
    ngram_starts = np.empty(len(distinct_ngrams), np.int64)
    ngram_starts[ngram_ids] = np.arange(num_ngrams)
    return ngram_ids, char_ids[ngram_starts[:, None] + np.arange(gram_size)]


@dataclass(frozen=True)
class Prototypes:
    """The sorted ``languages`` with a unit vector for each."""

    encoder: Encoder
    languages: tuple[str, ...]
    vectors: np.ndarray


def learn_prototypes(
    labelled_docs: DataFrame, encoder: Encoder = Encoder()
) -> Prototypes:
    """Train one prototype per ``lang`` by summing its ``text`` vectors. Rows with a null in either are dropped.

    Each task emits one vector per language, regardless of skew in the language distribution.
    """

    def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        totals = defaultdict(int)
        for chunk in iter_chunks(batches):
            labels = chunk["lang"].dictionary_encode()
            bundles = encoder.bundle(
                chunk["text"].to_pylist(), labels.indices.to_numpy()
            )
            for language, vector in zip(labels.dictionary.to_pylist(), bundles):
                totals[language] += vector.astype(np.int64)
        yield list(totals), list(totals.values())

    training_df = (
        labelled_docs.select(col("lang").cast("string"), "text")
        .dropna()
        .withColumn("text", text_or_empty())
    )
    sums = (
        map_batches(training_df, sum_by_language, "lang string, vector array<long>")
        .select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"])
    )
    vectors_by_lang = dict(sorted(sums.limit(MAX_LANGUAGES + 1).collect()))
    if len(vectors_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    vectors = np.array(list(vectors_by_lang.values()), float).reshape(
        len(vectors_by_lang), encoder.dimensions
    )
    return Prototypes(encoder, tuple(vectors_by_lang), _normalize_vectors(vectors))


def identify_language(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Predict each document's language without a shuffle.

    Returns ``doc_id``, the nearest language as ``lang_pred`` and its cosine similarity as ``score``
    (0 to 1). Texts are not truncated. Null texts and texts without letters get ``und`` with score 0, as
    do all texts if there are no prototypes. Ties go to the first language in sorted order. Every row
    gets a prediction, including rows with null or duplicate ids. Empty input returns no rows.
    """
    encoder = prototypes.encoder
    labels = np.array([*prototypes.languages, UNDETERMINED], object)
    vectors = docs.sparkSession.sparkContext.broadcast(prototypes.vectors)

    def predict_chunk(chunk: pa.RecordBatch) -> Sequence:
        texts = chunk["text"].to_pylist()
        similarities = (
            _normalize_vectors(encoder.bundle(texts, np.arange(len(texts))))
            @ vectors.value.T
        )
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        nearest = np.column_stack(
            [similarities, np.where(has_letter, -np.inf, np.inf)]
        ).argmax(axis=1)
        scores = similarities.max(axis=1, initial=0).round(12) * has_letter
        return chunk["doc_id"], labels[nearest], scores

    return map_chunks(
        select_texts(docs), predict_chunk, "doc_id long, lang_pred string, score double"
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
