"""Corpus pipeline tests. The insults, credential and benchmark are synthetic test data."""

import pytest
from pyspark.errors import AnalysisException, PySparkException

import corpus_pipeline
from ordermill.llm.scratch import SMALL_BATCH_SETTINGS
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    sorted_rows,
    random_text,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, texts, labels, items):
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in texts
    ]
    documents(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(doc_id, random_text(doc_id, 80 + doc_id % 30)) for doc_id in range(100)]
    toxic = [
        (doc_id, f"{random_text(doc_id, 80 + doc_id % 30)} you stupid idiot")
        for doc_id in range(100, 130)
    ]
    duplicates = [
        (200, clean[0][1]),
        (201, apply_random_edits(clean[1][1], 1, 1)),
        (9_006, dict(EDGE_CASE_ROWS)[9_006]),
    ]
    contaminated = [
        (
            300,
            f"{random_text(300, 50)} {apply_random_edits(random_text(999, 20), 1, 2)}",
        )
    ]
    with_secret = [(400, f"{random_text(400, 30)} password=hunter2hunter2")]
    unchanged = clean + list(dict.fromkeys(EDGE_CASE_ROWS))
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(10, 125)]
    write_tables(
        spark,
        tmp_path,
        unchanged + toxic + duplicates + contaminated + with_secret,
        labels,
        [(1, random_text(999, 20))],
    )

    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    final_rows = [*unchanged, (400, f"{random_text(400, 30)} password=[REDACTED]")]
    expected = [
        unchanged + duplicates + contaminated + with_secret,
        unchanged + contaminated + with_secret,
        unchanged + with_secret,
        final_rows,
    ]
    for (name, _), rows in zip(corpus_pipeline.STAGES, expected):
        stage_df = spark.read.parquet(str(tmp_path / "stages" / name))
        assert (
            stage_df.dtypes
            == spark.read.parquet(str(tmp_path / "documents.parquet")).dtypes
        )
        assert sorted_rows(stage_df.select("doc_id", "text").collect()) == sorted_rows(
            rows
        )
        assert stage_df.filter("n_chars != length(text)").isEmpty()
    assert sorted_rows(
        pieces.filter("start = 0").select("doc_id").collect()
    ) == sorted_rows(row[:1] for row in final_rows)


def test_empty_input_returns_no_pieces(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_run_resumes_from_incomplete_stage(spark, tmp_path, monkeypatch, capsys):
    write_tables(spark, tmp_path, [(1, "a"), (2, "b"), (3, "c")], [], [])
    data_dir = str(tmp_path)
    out_dir = str(tmp_path / "stages")
    calls = []
    original_settings = [spark.conf.get(name) for name in SMALL_BATCH_SETTINGS]

    def first_stage(_spark, docs, _data_dir):
        calls.append("first")
        return docs.filter("doc_id > 1")

    def fail_once_stage(_spark, docs, _data_dir):
        calls.append("second")
        return (
            docs
            if calls.count("second") > 1
            else docs.filter("assert_true(doc_id < 0) IS NULL")
        )

    stages = [
        ("first", first_stage),
        ("second", fail_once_stage),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(PySparkException, match="is not true"):
        corpus_pipeline.run(spark, data_dir, out_dir)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        corpus_pipeline.run(spark, data_dir, out_dir)
    for _ in range(2):
        corpus_pipeline.main([data_dir, out_dir, "--resume"])
        assert capsys.readouterr().out == "2 documents, 4 tokens, 1 sequences\n"
    assert calls == ["first", "second", "first", "second"]
    assert sorted(path.name for path in (tmp_path / "stages").iterdir()) == [
        "first",
        "packing",
        "second",
        "second.1",
    ]
    assert [spark.conf.get(name) for name in SMALL_BATCH_SETTINGS] == original_settings
