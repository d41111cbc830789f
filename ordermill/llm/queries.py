"""Queries that run each operator on a data directory and return metrics and digests comparable across runs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from ordermill.llm import quality
from ordermill.llm.decontamination import find_contamination
from ordermill.llm.jaccard import cluster_near_duplicates
from ordermill.llm.language import identify_language, learn_prototypes
from ordermill.llm.language_model import score_documents, train_model
from ordermill.llm.packing import tokenize_and_split, place_pieces
from ordermill.llm.scratch import materialize_in_small_batches
from ordermill.llm.secret_samples import build_labelled_samples
from ordermill.llm.secret_scan import PATTERNS, RANDOM_KIND, scan_secrets, train_models
from ordermill.llm.suffix_dedup import remove_repeated_substrings
from ordermill.llm.toxicity import fit_toxicity, score_toxicity
from ordermill.llm.warc import read_archives, resolve_revisits, write_archives
from ordermill.sources.tables import table_path
from ordermill.storage import output_folder

END_OF_TEXT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def get_default_tokenizer_path() -> str:
    """Return the path of the word-level vocabulary in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` is in the given fold. Uses CRC32 so other tools can reproduce the split."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's position in packed 2,048-token sequences, with a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        docs, tokenizer_file or get_default_tokenizer_path(), end_id=END_OF_TEXT_ID
    )
    return place_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 90%."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, percent=90
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic measures, whether it is too short or repetitive, and whether it passes all rules."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), report=measures
    )
    base_failed = quality.TOO_SHORT.rejects(col) | quality.REPEATED_PHRASES.rejects(col)
    return evaluated.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and resolve revisit records."""
    archive_dir = output_folder(spark, out_dir, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(read_archives(spark, archive_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model, holding out one seventh from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = train_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and the matches."""
    results = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return materialize_in_small_batches(results).select(
        "doc_id", "contaminated", size("matches").alias("n_items"), "matches"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a digest of the remainder."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), threshold=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_language(docs, learn_prototypes(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the pattern spans, and all spans as kind:start:end.

    A pattern's span covers its whole match, so an assignment's span starts at the variable name.
    """
    docs = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    pattern_kinds = [rule.kind for rule in PATTERNS]
    return scan_secrets(
        docs, train_models(build_labelled_samples(docs)), whole_matches=True
    ).select(
        "doc_id",
        *map(count_spans, pattern_kinds),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(RANDOM_KIND),
    )
