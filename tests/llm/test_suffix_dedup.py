import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import suffix_dedup
from ordermill.llm.queries import read_table, repeated_passages
from ordermill.llm.suffix_dedup import remove_repeated_substrings, find_tied_suffixes
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    sorted_rows,
    random_text,
)


def reference_duplicates(rows, threshold: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + threshold]
        for text in texts
        for start in range(len(text) - threshold + 1)
    )
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - threshold + 1):
            if counts[text[start : start + threshold]] > 1:
                duplicate_mask[start : start + threshold] = b"x" * threshold
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        expected.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                retained_bytes,
            )
        )
    return sorted_rows(expected)


def corpus() -> list[tuple]:
    shared_passage = random_text(1, 60)
    boundary_text = random_text(2, 100)
    texts = [
        *(
            f"{random_text(10 + seed, seed)} {shared_passage} {random_text(60 + seed, 50 - seed)}"
            for seed in range(40)
        ),
        *(apply_random_edits(random_text(3, 300), seed, seed) for seed in range(8)),
        *(
            f"{delimiter}{boundary_text[:200]}{delimiter}{boundary_text[300:499]}{delimiter}"
            for delimiter in "<>"
        ),
        *(f"{prefix}{'äöü€' * 30}{random_text(4, 40)}" for prefix in "éè"),
        *(
            random_text(5, 40)[:150],
            random_text(5, 40)[150:],
            random_text(5, 40),
            "ab" * 100,
            "cd" * 101,
        ),
        *(random_text(seed, 200, vocabulary=2) for seed in range(5)),
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text("ab\x00", max_size=12), st.text("ab\x00", max_size=60), st.integers(1, 26)
)
def test_tied_suffixes_match_repeated_windows(phrase, noise, depth):
    data = (phrase * 3 + noise + phrase * 2).encode()
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    is_tied = find_tied_suffixes(data, np.arange(len(windows)), depth)
    assert is_tied.tolist() == [windows.count(window) > 1 for window in windows]


@pytest.mark.parametrize("threshold", [200, 37, 8])
def test_substring_deduplication_matches_brute_force(spark, threshold):
    actual = remove_repeated_substrings(
        documents(spark, corpus()), threshold=threshold
    ).collect()
    assert sorted_rows(actual) == reference_duplicates(corpus(), threshold)


def test_sample_corpus_deduplication_matches_brute_force(spark, data_root):
    rows = (
        read_table(spark, data_root / "sf0.001", "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_duplicates(rows, 200)
    ]
    assert (
        sorted_rows(repeated_passages(spark, data_root / "sf0.001").collect())
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_handles_empty_input_and_texts_shorter_than_threshold(spark, rows):
    assert sorted_rows(
        remove_repeated_substrings(documents(spark, rows)).collect()
    ) == reference_duplicates(rows, 200)


def test_splitting_oversized_bins_preserves_results(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BIN_WINDOWS", 100)
    assert sorted_rows(
        remove_repeated_substrings(documents(spark, corpus())).collect()
    ) == reference_duplicates(corpus(), 200)
