"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The lexicon used for the features is also learned from the labels. To avoid target leakage, training
features are computed out of fold: each document is featurized with a lexicon learned from the
other folds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from ordermill.llm.arrays import distinct
from ordermill.llm.scratch import scratch
from ordermill.llm.text import CHUNK_BYTES, map_chunks, apply_text_udf, select_texts
from ordermill.llm.toxicity_features import (
    Featurizer,
    extract_terms,
    split_deobfuscated_words,
)

NUM_FOLDS = 4
# Caps the size of the lexicon, which is broadcast.
MAX_TERMS = 100_000
# Minimum log-likelihood ratio, in nats, of a term's toxic rate against the prior for it to enter the lexicon.
MIN_EVIDENCE = 10.0
MIN_TOXIC_SHARE = 0.5

# Documents per class required to hold out a calibration fold. Otherwise all folds are used to both train and calibrate.
_MIN_CALIBRATION_ROWS = 10
# Weight of the raw probability in the score, which preserves the ranking where the isotonic curve is flat.
_RAW_SHARE = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a calibrated GBT pipeline. Falls back to ``base_rate`` if trained on fewer than two classes."""

    terms: np.ndarray
    weights: np.ndarray
    stages: PipelineModel | None
    base_rate: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 100_000,
    trees: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Uses at most ``max_examples`` labelled ids, sampled by hash. Null labels and ids are dropped, and
    an id with conflicting labels is treated as toxic.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean").cast("int")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    with scratch(docs.sparkSession) as materialize:
        # Hash on the text so that duplicates land in the same fold.
        fold = pmod(F.hash("text"), lit(NUM_FOLDS))
        examples = (
            select_texts(docs)
            .join(broadcast(materialize(sampled_labels)), "doc_id")
            .withColumn("fold", fold)
        )
        class_counts = np.zeros((NUM_FOLDS, 2), np.int64)
        for fold_id, label, count in (
            examples.groupBy("fold", "label").count().collect()
        ):
            class_counts[fold_id, label] = count
        base_rate = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
        if base_rate in (0, 1):
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), None, base_rate)
        terms, *out_of_fold_weights, weights = _learn_lexicons(examples, class_counts)
        feature_dfs = (
            examples.where(col("fold") == fold_id).select(
                "doc_id",
                "fold",
                "label",
                _build_features_column(docs.sparkSession, terms, lexicon).alias(
                    "features"
                ),
            )
            for fold_id, lexicon in enumerate(out_of_fold_weights)
        )
        stages = _fit_stages(
            materialize(reduce(DataFrame.union, feature_dfs)),
            class_counts,
            trees,
            depth,
        )
    return ToxicityModel(terms, weights, stages, base_rate)


def _learn_lexicons(examples: DataFrame, class_counts: np.ndarray) -> list[np.ndarray]:
    """Return the terms, their out-of-fold weights for each fold, and their weights across all folds."""

    def count_documents(chunk: pa.RecordBatch) -> Sequence:
        words = split_deobfuscated_words(chunk["text"])
        terms_by_size = extract_terms(words)
        term_idx, terms = pd.factorize(np.concatenate(terms_by_size))
        doc_idx = np.tile(
            np.repeat(np.arange(len(chunk)), words.counts), len(terms_by_size)
        )
        term_idx, doc_idx = np.divmod(
            distinct(term_idx * len(chunk) + doc_idx), len(chunk)
        )
        fold_label_idx = (
            chunk["fold"].to_numpy() * 2 + chunk["label"].to_numpy()
        ).astype(np.int64)[doc_idx]
        counts = np.bincount(
            fold_label_idx * len(terms) + term_idx,
            minlength=class_counts.size * len(terms),
        )
        return terms, *counts.reshape(class_counts.size, len(terms))

    count_columns = [
        f"{label}_{fold}" for fold in range(NUM_FOLDS) for label in ("clean", "toxic")
    ]
    schema = ", ".join(f"{name} long" for name in ["term", *count_columns])
    partial_counts = map_chunks(examples, count_documents, schema, 2 * CHUNK_BYTES)
    totals = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    fold_sets = [
        [fold for fold in range(NUM_FOLDS) if fold != held_out]
        for held_out in range(NUM_FOLDS + 1)
    ]
    weighted = totals.select(
        "term",
        array(*(_term_weight(folds, class_counts) for folds in fold_sets)).alias(
            "weights"
        ),
    )
    ranked = weighted.where(array_max("weights") > 0).orderBy(
        array_max("weights").desc(), "term"
    )
    lexicons = ranked.limit(MAX_TERMS).select(
        "term", *(col("weights")[i] for i in range(len(fold_sets)))
    )
    return [column.to_numpy() for column in lexicons.toArrow().columns]


def _term_weight(folds: Sequence[int], class_counts: np.ndarray) -> Column:
    """Return the smoothed log odds that a document in ``folds`` with the term is toxic, or 0 without enough evidence."""
    clean, toxic = (
        sum(col(f"{label}_{fold}") for fold in folds) for label in ("clean", "toxic")
    )
    prior = float(
        (class_counts[folds, 1].sum() + 0.5) / (class_counts[folds].sum() + 1)
    )

    def log_likelihood_ratio(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, count * log(count / (clean + toxic) / expected_rate)
        ).otherwise(0)

    is_significant = (
        log_likelihood_ratio(toxic, prior) + log_likelihood_ratio(clean, 1 - prior)
        >= MIN_EVIDENCE
    )
    is_toxic = toxic > max(MIN_TOXIC_SHARE, prior) * (clean + toxic)
    return when(
        is_toxic & is_significant, log((toxic + 0.5) / (clean + 0.5))
    ).otherwise(0)


def _build_features_column(
    spark: SparkSession, terms: np.ndarray, weights: np.ndarray
) -> Column:
    lexicon = spark.sparkContext.broadcast((terms, weights))
    return array_to_vector(
        apply_text_udf(lambda: Featurizer(*lexicon.value), "array<double>")
    )


def _fit_stages(
    features_df: DataFrame, class_counts: np.ndarray, trees: int, depth: int
) -> PipelineModel:
    # The example count is capped, so one partition is enough. Sorting makes the trees independent of input partitioning.
    sorted_df = features_df.coalesce(1).sortWithinPartitions("doc_id")
    train_df = calibration_df = sorted_df
    if (
        min(class_counts[0].min(), class_counts[1:].sum(axis=0).min())
        >= _MIN_CALIBRATION_ROWS
    ):
        train_df = sorted_df.where("fold > 0")
        calibration_df = sorted_df.where("fold = 0")
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.2,
        maxBins=128,
        checkpointInterval=-1,
        seed=0,
    )
    gbt_model = gbt.fit(train_df)
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="calibrated"
    )
    return PipelineModel([gbt_model, isotonic.fit(gbt_model.transform(calibration_df))])


def _with_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its ``score``."""
    row = struct("*").alias("row")
    if model.stages is None:
        return docs.select(row, lit(model.base_rate).alias("score"))
    features_df = docs.select(
        row,
        _build_features_column(docs.sparkSession, model.terms, model.weights).alias(
            "features"
        ),
    )
    score = (1 - _RAW_SHARE) * col("calibrated") + _RAW_SHARE * vector_to_array(
        col("probability")
    )[1]
    return model.stages.transform(features_df).select("row", score.alias("score"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the document as a whole is toxic. Does not shuffle.

    All rows are scored, including those with null or duplicate ids, and identical texts get the same score.
    Null text is treated as empty, with all features 0. Empty input returns no rows.
    """
    return _with_score(docs.select("doc_id", "text"), model).select(
        "row.doc_id", "score"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    return _with_score(docs, model).where(col("score") < threshold).select("row.*")
