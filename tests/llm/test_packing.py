import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermill.llm import packing
from ordermill.llm.queries import get_default_tokenizer_path, packed_pieces
from tests.llm.support import EDGE_CASE_ROWS, documents, sorted_rows, random_text

ROWS = [
    (doc_id, random_text(doc_id, doc_id * 7 % 90)) for doc_id in range(150)
] + EDGE_CASE_ROWS


def token_ids(piece) -> list[int]:
    return np.frombuffer(piece.ids, packing.TOKEN_ID_DTYPE).tolist()


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_contain_every_token_exactly_once(spark, vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (
                doc_id,
                start,
                len(ids[start : start + 64]),
                len(ids),
                ids[start : start + 64],
            )
            for start in range(0, len(ids), 64)
        ]
    pieces = packing.tokenize_and_split(
        documents(spark, ROWS), path, end_id=1, capacity=64
    ).collect()
    assert sorted_rows(
        (*piece[:4], token_ids(piece)) for piece in pieces
    ) == sorted_rows(expected)


def test_sequences_are_contiguous_when_same_length_pieces_span_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "LANE_PIECES", 5)
    rows = ROWS + [(20_000 + i, "same short text") for i in range(100)]
    pieces = packing.tokenize_and_split(
        documents(spark, rows), get_default_tokenizer_path(), end_id=1, capacity=96
    )
    placed_pieces = packing.place_pieces(pieces, capacity=96)
    by_sequence = defaultdict(list)
    for piece in sorted(placed_pieces.collect(), key=lambda piece: piece.offset):
        by_sequence[piece.sequence_id].append(piece)
    assert sorted_rows(
        piece[:5]
        for sequence_pieces in by_sequence.values()
        for piece in sequence_pieces
    ) == sorted_rows(pieces.collect())
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for sequence in packing.assemble_sequences(
        placed_pieces, pad_id=7, capacity=96
    ).collect():
        sequence_pieces = by_sequence[sequence.sequence_id]
        *offsets, n_tokens = accumulate(sequence.lengths, initial=0)
        assert [piece.offset for piece in sequence_pieces] == offsets and n_tokens <= 96
        padding = [] if n_tokens.bit_count() == 1 else [7] * (96 - n_tokens)
        assert (
            token_ids(sequence)
            == [token for piece in sequence_pieces for token in token_ids(piece)]
            + padding
        )


def test_assigns_piece_to_least_full_sequence():
    patterns = packing.plan_patterns({8: 1, 6: 2, 2: 1}, 10)
    assert sorted_rows(
        (sorted(pattern.pieces.elements()), pattern.sequences) for pattern in patterns
    ) == [
        ([2, 6], 1),
        ([6], 1),
        ([8], 1),
    ]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 10**12)))
def test_patterns_exactly_cover_any_histogram(histogram):
    patterns = packing.plan_patterns(histogram, 50)
    packed_counts = Counter()
    for pattern in patterns:
        assert sum(pattern.pieces.elements()) <= 50
        packed_counts.update(
            {
                length: count * pattern.sequences
                for length, count in pattern.pieces.items()
            }
        )
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)


def test_empty_input_returns_no_pieces(spark):
    pieces = packing.tokenize_and_split(
        documents(spark, []), get_default_tokenizer_path(), end_id=1
    )
    assert packing.place_pieces(pieces).collect() == []


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.place_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, start long, length long"),
            capacity=8,
        )


def test_sample_corpus_needs_little_padding(spark, data_root):
    pieces = packed_pieces(spark, data_root / "sf0.01").toPandas()
    assert pieces.length.sum() > 0.98 * 2048 * pieces.sequence_id.nunique()
