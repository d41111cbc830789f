"""Dense features for toxicity scoring, and the seed lexicon that some of them use."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from ordermill.llm.arrays import lengths_to_offsets, to_list_array, expand_segments
from ordermill.llm.text import WordSpans, split_alphanumeric_words, to_utf8_bytes

# Common English insults and obscenities. Included regardless of the labels, which helps when labels are scarce.
SEED_TOXIC_TERMS = """
    asshole bastard bitch bullshit clown coward creep cretin disgusting dumb dumbass filthy fool freak fuck
    fucking garbage idiot idiots imbecile jerk liar loser losers moron morons pathetic prick scum scumbag shit
    slut stupid trash ugly useless vermin whore worthless
"""
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself u ur  du dich dir dein deine euch euer  tu toi ton tes vous votre vos
    tú tus usted ustedes vosotros
"""
# Lexicon terms are whole words (None) or prefixes of these byte lengths, which also match unseen inflections.
TERM_SIZES = (None, 6, 4)
# An insult counts as addressed to the reader if a second-person pronoun is within this many words.
NEARBY_WORDS = 4
# Sliding window size, in words, for the densest-passage feature, so that a long text cannot dilute a toxic passage.
PASSAGE_WORDS = 100

_LEXICON_FEATURES = (
    "density",
    "distinct",
    "strongest",
    "weight_density",
    "densest_passage",
)
FEATURE_NAMES = (
    "words",
    *(
        f"{kind}_{name}"
        for kind in ("word", "long_stem", "short_stem")
        for name in _LEXICON_FEATURES
    ),
    "second_person_rate",
    "addressed_insults",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "masked_letter_rate",
    "stretched_letter_rate",
)

# The weight of a seed term, as a log odds ratio.
_SEED_WEIGHT = 8.0
# Leetspeak characters used in obfuscated words, and the letters they represent.
_STAND_INS, _LETTERS = b"013457@$", b"oieastas"
_DEOBFUSCATION_TABLE = bytes.maketrans(_STAND_INS, _LETTERS)


def split_deobfuscated_words(texts: pa.Array) -> WordSpans:
    """Tokenize texts into alphanumeric words, mapping leetspeak characters back to letters."""
    return split_alphanumeric_words(texts, _DEOBFUSCATION_TABLE)


def extract_terms(words: WordSpans) -> list[np.ndarray]:
    """Return one array of per-word term hashes for each of ``TERM_SIZES``."""
    return [
        words.hashes(size).view(np.int64) ^ size_idx
        for size_idx, size in enumerate(TERM_SIZES)
    ]


class Featurizer:
    """Computes the features in ``FEATURE_NAMES`` using a lexicon of distinct ``terms`` and their ``weights``."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray):
        word_lists = (
            split_deobfuscated_words(pa.array([words]))
            for words in (SEED_TOXIC_TERMS, SECOND_PERSON_PRONOUNS)
        )
        seed_terms, self.pronouns = (extract_terms(words)[0] for words in word_lists)
        lexicon = (
            pd.concat([pd.Series(weights, terms), pd.Series(_SEED_WEIGHT, seed_terms)])
            .groupby(level=0)
            .max()
        )
        # Unknown terms map to index -1, so append a zero weight for them.
        self.terms = lexicon.index
        self.weights = np.append(lexicon.to_numpy(), 0)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_deobfuscated_words(texts)
        doc_idx, word_offsets = expand_segments(words.counts)
        # Pad positions between documents so that no passage spans two of them.
        positions = words.bounds[doc_idx] + word_offsets + doc_idx * PASSAGE_WORDS
        word_counts = np.maximum(words.counts, 1)
        terms = extract_terms(words)
        term_idx_by_size = [
            self.terms.get_indexer(term_hashes) for term_hashes in terms
        ]

        pronouns = np.flatnonzero(pd.Index(terms[0]).isin(self.pronouns))
        insults = np.flatnonzero(self.weights[term_idx_by_size[0]])
        pronoun_bounds = np.searchsorted(
            positions[pronouns],
            positions[insults] + [[-NEARBY_WORDS], [NEARBY_WORDS + 1]],
        )
        columns = [
            words.counts,
            *(
                column
                for term_idx in term_idx_by_size
                for column in self._lexicon_columns(
                    term_idx, doc_idx, positions, word_counts
                )
            ),
            np.bincount(doc_idx[pronouns], minlength=len(texts)) / word_counts,
            np.bincount(
                doc_idx[insults[pronoun_bounds[0] < pronoun_bounds[1]]],
                minlength=len(texts),
            ),
            *_compute_character_features(to_utf8_bytes(texts), word_counts),
        ]
        values = np.column_stack(columns).astype(float).round(9)
        return to_list_array(
            np.arange(len(texts) + 1) * len(FEATURE_NAMES), values.ravel()
        )

    def _lexicon_columns(
        self,
        term_idx: np.ndarray,
        doc_idx: np.ndarray,
        positions: np.ndarray,
        word_counts: np.ndarray,
    ) -> Sequence[np.ndarray]:
        hits = np.flatnonzero(self.weights[term_idx])
        term_idx = term_idx[hits]
        doc_idx = doc_idx[hits]
        positions = positions[hits]
        weights = self.weights[term_idx]
        prefix_sums = np.concatenate([[0], np.cumsum(weights)])
        passage_weights = (
            prefix_sums[np.searchsorted(positions, positions + PASSAGE_WORDS)]
            - prefix_sums[:-1]
        )
        max_weights, max_passage_weights = np.zeros((2, len(word_counts)))
        np.maximum.at(max_weights, doc_idx, weights)
        np.maximum.at(max_passage_weights, doc_idx, passage_weights)
        distinct_hit_doc_idx = np.unique(doc_idx * len(self.weights) + term_idx) // len(
            self.weights
        )
        return (
            np.bincount(doc_idx, minlength=len(word_counts)) / word_counts,
            np.bincount(distinct_hit_doc_idx, minlength=len(word_counts)),
            max_weights,
            np.bincount(doc_idx, weights, len(word_counts)) / word_counts,
            max_passage_weights,
        )


def _compute_character_features(
    texts: Sequence[bytes], word_counts: np.ndarray
) -> Sequence[np.ndarray]:
    """Return capitals per ASCII letter, then per-word rates of punctuation, exclamations, masked and tripled letters."""
    data = b" ".join([*texts, b"  "])
    codes = np.frombuffer(data, np.uint8)
    bounds = lengths_to_offsets([len(text) + 1 for text in texts])

    def is_any_of(characters: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in characters for byte in range(256))), bool
        )

    def count_per_doc(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, bounds[:-1], dtype=np.int32)

    is_letter = (codes | 32) - np.uint8(ord("a")) < 26
    return (
        count_per_doc(is_letter & (codes < ord("a")))
        / np.maximum(count_per_doc(is_letter), 1),
        count_per_doc(is_any_of(b".,;:!?")) / word_counts,
        count_per_doc(is_any_of(b"!?")) / word_counts,
        count_per_doc(
            is_letter[:-2] & is_any_of(_STAND_INS + b"*#!")[1:-1] & is_letter[2:]
        )
        / word_counts,
        count_per_doc(
            is_letter[:-2] & (codes[:-2] == codes[1:-1]) & (codes[:-2] == codes[2:])
        )
        / word_counts,
    )
