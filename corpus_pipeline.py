"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
Stages that pass text to Python workers at write time apply ``SMALL_BATCH_SETTINGS`` to the session;
``run`` restores the original settings on exit.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, crc32, zeroifnull

from ordermill.llm.decontamination import drop_contaminated
from ordermill.llm.jaccard import drop_near_duplicates
from ordermill.llm.packing import tokenize_and_split, place_pieces
from ordermill.llm.queries import END_OF_TEXT_ID, get_default_tokenizer_path, read_table
from ordermill.llm.scratch import SMALL_BATCH_SETTINGS, configure, configured
from ordermill.llm.secret_samples import build_labelled_samples
from ordermill.llm.secret_scan import redact_secrets, train_models
from ordermill.llm.toxicity import drop_toxic, fit_toxicity
from ordermill.session import build_session
from ordermill.storage import exists, output_folder, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. If there are no labels, keep all documents."""
    configure(spark, SMALL_BATCH_SETTINGS)
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the smallest id per group.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark item. Null and empty texts are kept."""
    configure(spark, SMALL_BATCH_SETTINGS)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for modified texts. No rows are dropped."""
    return redact_secrets(
        docs, train_models(build_labelled_samples(docs)), length_column="n_chars"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    A null text produces only the end-of-text token.
    """
    configure(spark, SMALL_BATCH_SETTINGS)
    chunks = tokenize_and_split(
        docs, get_default_tokenizer_path(), end_id=END_OF_TEXT_ID
    )
    return place_pieces(chunks).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on ``documents``, writing each result to ``out_dir/<stage name>`` and reading it back.

    Existing stage directories cause an error unless ``resume`` is set, which assumes they came from the same input.
    When resuming, stages before the first incomplete one are reused. The rest are recomputed and written to
    ``name.1``, ``name.2`` and so on if their directory already exists; nothing is overwritten.
    """
    output_root = output_folder(spark, out_dir, "corpus")
    can_reuse = resume
    df = read_table(spark, sf_dir, "documents")
    with configured(spark, SMALL_BATCH_SETTINGS):
        for name, stage in STAGES:
            *attempts, new_path = (
                _attempts(spark, f"{output_root}/{name}")
                if resume
                else [f"{output_root}/{name}"]
            )
            can_reuse = (
                can_reuse
                and bool(attempts)
                and exists(spark, f"{attempts[-1]}/_SUCCESS")
            )
            df = (
                spark.read.parquet(attempts[-1])
                if can_reuse
                else write_table(stage(spark, df, sf_dir), new_path)
            )
    return df


def _attempts(spark: SparkSession, first: str) -> list[str]:
    """Return the output paths of a stage's previous attempts, followed by the next unused path."""
    paths = [first]
    while exists(spark, paths[-1]):
        paths.append(f"{first}.{len(paths)}")
    return paths


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="gets a Parquet folder for each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="reuse the stages that an earlier run has finished",
    )
    options = parser.parse_args(argv)
    chunks = run(
        build_session("corpus-pipeline"),
        options.data_dir,
        options.out_dir,
        options.resume,
    )
    totals = count_if(col("start") == 0), F.sum("length"), F.max("sequence_id") + 1
    print(
        "{} documents, {} tokens, {} sequences".format(
            *chunks.agg(*map(zeroifnull, totals)).first()
        )
    )


if __name__ == "__main__":
    main()
