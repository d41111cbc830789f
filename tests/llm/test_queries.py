"""Check that every query returns the expected schema and a result for each edge-case row."""

import pytest
from pyspark.sql.functions import coalesce, col, length, lit, when
from pyspark.sql.types import StructType

from ordermill.llm import queries
from tests.llm.support import EDGE_CASE_ROWS, documents, sorted_rows, random_text

COLUMNS = {
    queries.packed_pieces: "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    queries.toxicity_scores: "held_out boolean, score double, predicted int",
    queries.near_duplicate_classes: "n_shingles long, component_id long, n_links long",
    queries.quality_verdicts: "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean",
    queries.archived_pages: "payload_bytes long, payload_digest string, record_type string, refers_to long",
    queries.language_model_scores: "held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double",
    queries.benchmark_contamination: "contaminated boolean, n_items int, "
    "matches array<struct<edits: long, item_id: long, item_words: long, end_word: long>>",
    queries.repeated_passages: "n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    queries.predicted_languages: "held_out boolean, lang_pred string, score double",
    queries.secret_findings: "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
    "n_random long",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("odd")
    # The first document deliberately contains invalid UTF-8 bytes.
    invalid_utf8_text = when(
        col("doc_id") == 1, lit(b"caf\xe9 \xff\xfe au lait \xc3").cast("string")
    )
    docs = documents(spark, [(1, None), *EDGE_CASE_ROWS]).withColumn(
        "text", coalesce(invalid_utf8_text, "text")
    )
    tables = {
        "documents": docs.withColumn("lang", when(col("doc_id") < 9_007, "en")),
        "pages": docs.withColumnsRenamed(
            {"doc_id": "page_id", "text": "html", "key": "url"}
        ),
        "labels": docs.select("doc_id", (length("text") % 2).alias("toxic")),
        "benchmark": spark.createDataFrame(
            [(1, random_text(1, 20)), (None, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tables_dir / f"{name}.parquet"))
    return str(tables_dir)


@pytest.mark.parametrize("query", COLUMNS)
def test_query_returns_expected_schema_and_result_per_row(spark, data_dir, query):
    result_df = query(spark, data_dir)
    assert (
        result_df.schema[1:].simpleString()
        == StructType.fromDDL(COLUMNS[query]).simpleString()
    )
    rows = (
        (result_df.filter("start = 0") if query is queries.packed_pieces else result_df)
        .drop("refers_to")
        .collect()
    )
    assert sorted_rows(row[:1] for row in rows) == sorted_rows(
        [(1,), *(row[:1] for row in EDGE_CASE_ROWS)]
    )
    null_fields = {
        (row[0], name)
        for row in rows
        for name in row.__fields__[1:]
        if row[name] is None
    }
    assert null_fields <= {(None, "component_id")}
