"""Toxicity classifier tests. The insults, real or invented, appear only in synthetic test documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm.queries import read_table, toxicity_scores
from ordermill.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from ordermill.llm.toxicity_features import FEATURE_NAMES, Featurizer
from tests.llm.support import EDGE_CASE_ROWS, documents, sorted_rows, random_text

LABELS_SCHEMA = "doc_id long, toxic int"


def make_text(doc_id: int) -> str:
    insults = (
        random.Random(doc_id).choices(["grobnik", "grobniks", "zwurf", "plagh"], k=3)
        if doc_id % 5 == 0
        else []
    )
    return " ".join(
        [random_text(doc_id, 40 + doc_id % 60), *insults, random_text(-doc_id, 20)]
    )


def extract_features(text: str) -> dict[str, float]:
    batch = ["they said you", text, "you said"]
    return dict(
        zip(
            FEATURE_NAMES,
            Featurizer(np.zeros(0, np.int64), np.zeros(0))(pa.array(batch))[1].as_py(),
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(500)] + EDGE_CASE_ROWS
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)] + [
        (None, 1),
        (3, None),
        (5, 1),
        (9_001, 0),
    ]
    return fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA), trees=5)


def test_extracts_features_from_toxic_text():
    features = extract_features("YOU are an id10t, a m0ron!! Sooo bad")
    assert (
        features["words"],
        features["word_distinct"],
        features["addressed_insults"],
    ) == (8, 2, 1)
    assert features["word_density"] == features["exclamation_rate"] == 2 / 8
    assert (
        features["second_person_rate"]
        == features["masked_letter_rate"]
        == features["stretched_letter_rate"]
        == 1 / 8
    )
    assert features["punctuation_rate"] == 3 / 8 and features[
        "capital_rate"
    ] == pytest.approx(4 / 23)


def test_features_do_not_cross_document_boundaries():
    assert extract_features("idiot")["addressed_insults"] == 0
    assert not any(extract_features("").values())


def test_classifies_unseen_documents_using_learned_words(spark, model):
    docs = documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(1_000, 1_200)]
    )
    flagged_ids = {
        row.doc_id for row in score_toxicity(docs, model).collect() if row.score >= 0.5
    }
    assert flagged_ids == set(range(1_000, 1_200, 5))
    clean_df = drop_toxic(docs, model)
    assert clean_df.columns == docs.columns and sorted_rows(
        clean_df.collect()
    ) == sorted_rows(docs.where("doc_id % 5 > 0").collect())


def test_scores_all_edge_case_rows_as_non_toxic(spark, model):
    scored_rows = score_toxicity(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert sorted_rows(row[:1] for row in scored_rows) == sorted_rows(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score < 0.5 for row in scored_rows)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, None)], 1)]
)
def test_predicts_base_rate_for_single_class_labels(spark, labels, score):
    docs = documents(spark, [(1, "one"), (2, "two")])
    model = fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.score for row in score_toxicity(docs, model).collect()] == [
        score,
        score,
    ]


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = data_root / "sf0.1"
    rows = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    rows = rows.toPandas()
    assert (
        rows.predicted[rows.toxic == 1].mean() > 0.9
        and rows.predicted[rows.toxic == 0].mean() < 0.01
    )
