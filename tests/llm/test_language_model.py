import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, xxhash64

from ordermill.llm import bloom, language_model, packets
from ordermill.llm.language_model import score_documents, train_model
from ordermill.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    random_text,
    split_words,
)

SENTENCES = [random_text(seed, 6, vocabulary=60) for seed in range(40)]
END = None


def random_document(seed: int) -> str:
    return " ".join(random.Random(seed).choices(SENTENCES, k=8))


TRAINING = [(seed, random_document(seed)) for seed in range(120)] + EDGE_CASE_ROWS
SCORED = [
    (500, random_document(500).upper()),
    (501, " ".join(sorted(random_document(500).split()))),
    (502, "never seen"),
    *TRAINING[100:],
]


def reference_scores(rows) -> list[tuple]:
    counts_by_context = defaultdict(Counter)

    def extract_ngrams(text):
        tokens = [END, *split_words(text), END]
        return [
            (tokens[i], tuple(tokens[max(i - 2, 0) : i])) for i in range(1, len(tokens))
        ]

    def quantize(count):
        return bloom.LEVEL_COUNTS[max(count, 0).bit_length()]

    def probability(word, context):
        counts = counts_by_context[context]
        if not context:
            return (quantize(counts[word]) + 1) / total
        discounted_total = quantize(counts.total() - len(counts))
        n_types = quantize(len(counts))
        backoff_prob = probability(word, context[1:])
        return (
            (quantize(counts[word] - 1) + n_types * backoff_prob)
            / (discounted_total + n_types)
            if discounted_total
            else backoff_prob
        )

    for word, context in (
        ngram for _, text in TRAINING for ngram in extract_ngrams(text)
    ):
        for start in range(len(context) + 1):
            counts_by_context[context[start:]][word] += 1
    total = counts_by_context[()].total() + len(counts_by_context[()]) + 1
    scores = []
    for doc_id, text in rows:
        counts = [counts_by_context[()][word] for word, _ in extract_ngrams(text)]
        unigram_score = sum(math.log10((count + 1) / total) for count in counts)
        score = sum(math.log10(probability(*ngram)) for ngram in extract_ngrams(text))
        scores.append(
            (doc_id, len(counts), sum(map(bool, counts)), unigram_score, score)
        )
    return sorted_rows(scores)


def assert_close(actual, expected, tolerance=1e-9):
    for actual_row, expected_row in zip(
        sorted_rows(actual), sorted_rows(expected), strict=True
    ):
        assert actual_row[:3] == expected_row[:3] and actual_row[3:] == pytest.approx(
            expected_row[3:], rel=tolerance
        )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(documents(spark, TRAINING))


def test_large_bloom_filter_matches_reference_scores(spark, monkeypatch):
    monkeypatch.setattr(packets, "RECORDS_AT_ONCE", 5_000)
    large_filter_model = train_model(documents(spark, TRAINING), bits_per_event=2_000)
    assert_close(
        score_documents(documents(spark, SCORED), large_filter_model).collect(),
        reference_scores(SCORED),
        1e-5,
    )


def test_default_bloom_filter_approximates_reference_and_prefers_seen_word_order(
    spark, model
):
    actual = score_documents(documents(spark, SCORED), model).collect()
    expected = reference_scores(SCORED)
    assert_close([row[:4] for row in actual], [row[:4] for row in expected])
    assert_close(actual, expected, 0.05)
    scores = {row.doc_id: row.score for row in actual}
    assert scores[501] < 2 * scores[500] < 0


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels(spark):
    counts_df = spark.range(1, 20_001).select(
        xxhash64("id").alias("key"), expr("30000 div id").alias("count")
    )
    bloom_filter = bloom.build_filter(counts_df)
    counts_pdf = counts_df.toPandas()
    keys = np.concatenate([counts_pdf["key"], ~counts_pdf["key"]])
    expected_levels = np.array(
        [count.bit_length() for count in counts_pdf["count"]] + [0] * len(counts_pdf)
    )
    level_errors = bloom_filter.broadcast()()(keys) - expected_levels
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.01


def test_empty_tables(spark):
    empty_model = train_model(documents(spark, []))
    assert sorted_rows(
        score_documents(documents(spark, [(1, "a b")]), empty_model).collect()
    ) == [(1, 3, 0, 0, 0)]
    assert score_documents(documents(spark, []), empty_model).collect() == []


def test_outperforms_unigram_baseline_on_held_out_sample_documents(spark, data_root):
    rows = language_model_scores(spark, data_root / "sf0.01").toPandas()
    assert (
        rows.n_tokens[~rows.held_out].sum()
        == rows.n_known[~rows.held_out].sum()
        == rows.train_tokens[0]
    )
    assert rows.score[rows.held_out].sum() > rows.base_score[rows.held_out].sum()


def test_scores_are_unchanged_when_model_exceeds_broadcast_limit(
    spark, model, as_if_large, monkeypatch
):
    docs = documents(spark, SCORED)
    expected = score_documents(docs, model).collect()
    monkeypatch.setattr(language_model, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(language_model, "MAX_FREQUENT_WORDS", 70)
    assert_close(score_documents(docs, model).collect(), expected)
