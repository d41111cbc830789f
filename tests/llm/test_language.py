import numpy as np
import pytest

from ordermill.llm.language import Encoder, identify_language, learn_prototypes
from ordermill.llm.queries import predicted_languages, read_table
from tests.llm.support import EDGE_CASE_ROWS, documents, sorted_rows

LABELLED_SCHEMA = "lang string, text string"
# Synthetic sentences written for these tests.
TRAINING = [
    (
        "en",
        "The weather is rather nice this morning, and the children are playing with their friends in the garden.",
    ),
    (
        "de",
        "Das Wetter ist heute ziemlich schön, und die Kinder spielen mit ihren Freunden draußen im Garten.",
    ),
    ("ru", "Сегодня утром хорошая погода, и дети играют со своими друзьями в саду."),
    (None, "no label"),
    ("fr", None),
]


@pytest.mark.parametrize("size", [2, 3, 20])
def test_bundle_equals_sum_of_bound_ngram_vectors(size):
    encoder = Encoder(dimensions=200, gram_size=size)
    cjk_text = "".join(chr(0x4E00 + i * i % 1_999) for i in range(1_500))
    normalized_by_text = {
        "Ab, c!": " ab c ",
        "": " ",
        "12": " ",
        "ÄÄää": " ääää ",
        cjk_text: f" {cjk_text} ",
    }
    for bundle, letters in zip(
        encoder.bundle(list(normalized_by_text), np.arange(len(normalized_by_text))),
        normalized_by_text.values(),
    ):
        vectors = encoder.letter_vectors(np.array([ord(letter) for letter in letters]))
        ngrams = (
            vectors[start : start + size] for start in range(len(letters) - size + 1)
        )
        bound_vectors = (
            np.prod(
                [np.roll(vector, shift) for shift, vector in enumerate(ngram[::-1])],
                axis=0,
            )
            for ngram in ngrams
        )
        assert (bundle == sum(bound_vectors)).all() and set(vectors.ravel()) == {-1, 1}


def test_classifies_unseen_sentences_and_edge_case_rows(spark):
    rows = [
        *enumerate(
            [
                "They are in the other garden",
                "Die Freunde sind heute draußen",
                "Друзья играют",
                "1 + 2",
            ],
            1,
        )
    ]
    predictions = identify_language(
        documents(spark, rows + EDGE_CASE_ROWS),
        learn_prototypes(documents(spark, TRAINING, LABELLED_SCHEMA)),
    )
    predictions = predictions.collect()
    lang_by_id = {row.doc_id: row.lang_pred for row in predictions}
    assert [lang_by_id[doc_id] for doc_id in (1, 2, 3, 4, 9_001, 9_002, 9_003)] == [
        "en",
        "de",
        "ru",
        *["und"] * 4,
    ]
    assert (
        len(predictions) == len(rows + EDGE_CASE_ROWS)
        and lang_by_id[9_004] != "und" != lang_by_id[9_005]
    )
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)


def test_breaks_ties_alphabetically_by_language(spark):
    prototypes = learn_prototypes(
        documents(spark, [("nn", "same words"), ("nb", "same words")], LABELLED_SCHEMA)
    )
    assert sorted_rows(
        identify_language(documents(spark, [(1, "same words")]), prototypes).collect()
    ) == [(1, "nb", 1)]


def test_empty_tables(spark):
    empty_prototypes = learn_prototypes(documents(spark, [], LABELLED_SCHEMA))
    assert sorted_rows(
        identify_language(documents(spark, [(1, "text")]), empty_prototypes).collect()
    ) == [(1, "und", 0)]
    assert identify_language(documents(spark, []), empty_prototypes).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    docs = read_table(spark, data_root / "sf0.01", "documents")
    rows = (
        predicted_languages(spark, data_root / "sf0.01")
        .where("held_out")
        .join(docs, "doc_id")
        .toPandas()
    )
    assert (rows.lang_pred == rows.lang).mean() > 0.97
