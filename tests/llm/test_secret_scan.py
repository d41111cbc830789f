"""Secret scanning and redaction tests. All credentials are synthetic test data."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from ordermill.llm.queries import secret_findings
from ordermill.llm.secret_samples import build_labelled_samples
from ordermill.llm.secret_scan import redact_secrets, scan_secrets, train_models
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    executed_plan,
    random_text,
)

HEX_SECRET = "0f3a9c71d2b84e65a7c03d9f1b6e2840"
RANDOM_SECRET = "q8ZrT2xLw9VbK4mNc7YhJ1"
# Maps each secret kind to (regex, capture group containing the secret, minimum group length).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def models(spark):
    return train_models(
        build_labelled_samples(
            documents(
                spark,
                [(seed, random_text(seed, 50)) for seed in range(50)] + EDGE_CASE_ROWS,
            )
        )
    )


def test_pattern_spans_match_reference_regex_search(spark, models):
    parts = [
        HEX_SECRET,
        HEX_SECRET[1:],
        "AKIA",
        "ABCDEF012345",
        "Token",
        "api_key",
        "PASSWD",
        "secret",
        "ſecret",
        "abcd",
        "😀é",
    ]
    parts += "=:'\" \n"
    texts = ["".join(random.Random(seed).choices(parts, k=60)) for seed in range(200)]
    texts += [
        f"token={HEX_SECRET}",
        "token=secret: abcdefghij",
        f"{HEX_SECRET} é" * 5_000,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    findings = scan_secrets(documents(spark, rows), models).collect()
    pattern_spans = [
        (row.doc_id, [span for span in row.spans if span.kind != "random"])
        for row in findings
    ]
    assert sorted_rows(pattern_spans) == sorted_rows(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )


def test_findings_list_full_matches_ordered_by_start_offset(spark, tmp_path):
    expected = {
        "😀 Password = 'aaaaaaaa' token=short": (1, 0, 0, "assign:2:22"),
        f'token = "{HEX_SECRET}"': (1, 0, 1, "assign:0:41,hex:9:41"),
        f"{HEX_SECRET}api_key:AKIAABCDEF012345": (
            1,
            1,
            1,
            "hex:0:33,assign:32:56,access:40:56",
        ),
        f"secret={RANDOM_SECRET}": (1, 0, 0, "assign:0:29"),
        None: (0, 0, 0, ""),
    }
    documents(spark, list(enumerate(expected))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings = sorted(secret_findings(spark, str(tmp_path)).collect())
    for row, (*counts, spans) in zip(findings, expected.values(), strict=True):
        assert row[1:5] == (*counts, hashlib.sha256(spans.encode()).hexdigest())
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("random")
            )
            == spans
        )
    assert findings[3].n_random == 0


def test_models_distinguish_unseen_random_strings_from_identifiers(spark, models):
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ]
    secrets = [
        "".join(random.Random(seed).choices(alphabets[seed % 3], k=24))
        for seed in range(300)
    ]
    identifiers = """
        getElementsByTagName AbstractSingletonProxyFactoryBean internationalization MAXIMUM_RETRY_ATTEMPTS
        /usr/local/share/applications state-of-the-art-results annual_report_2023_final 4111222233334444
        Donaudampfschifffahrtsgesellschaft XMLHttpRequestUpload ____________________ --------------------
    """.split()
    findings = scan_secrets(
        documents(spark, enumerate(f"é {token}." for token in secrets + identifiers)),
        models,
    ).collect()
    flagged_ids = {row.doc_id for row in findings if row.spans}
    assert all(
        row.spans in ([], [("random", 2, 26)])
        for row in findings
        if row.doc_id < len(secrets)
    )
    assert (
        len(flagged_ids) > 0.97 * len(secrets)
        and [
            (secrets + identifiers)[doc_id]
            for doc_id in flagged_ids
            if doc_id >= len(secrets)
        ]
        == []
    )


def test_log_likelihood_ratio_uses_smoothed_counts(spark):
    samples = [
        ("aa", True),
        ("ab", False),
        ("ab", False),
        (None, True),
        ("", True),
        ("zz", None),
    ]
    models = train_models(
        spark.createDataFrame(samples, "token string, is_secret boolean"), smoothing=1
    )
    (log_ratio,) = spark.range(1).select(models.log_likelihood_ratio(lit("aa"))).first()
    assert 2**log_ratio == pytest.approx(
        (2 / 68 * 2 / 68) / (3 / 69 * 1 / 69), rel=0.01
    )


def test_redaction_masks_overlapping_spans_once(spark, models):
    redacted_by_text = {
        HEX_SECRET: "#",
        f"😀 password = '{HEX_SECRET}.x' and {RANDOM_SECRET}!": "😀 password = '#' and #!",
        f"{HEX_SECRET} {RANDOM_SECRET}": "# #",
    }
    rows = [(doc_id, text, -1) for doc_id, text in enumerate(redacted_by_text)] + [
        (*row, -1) for row in EDGE_CASE_ROWS
    ]
    docs = documents(spark, rows, "doc_id long, text string, n_chars long")
    redacted_df = redact_secrets(docs, models, "#", "n_chars")
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in enumerate(redacted_by_text.values())
    ] + rows[len(redacted_by_text) :]
    assert redacted_df.dtypes == docs.dtypes and sorted_rows(
        row[:3] for row in redacted_df.collect()
    ) == sorted_rows(expected)


def test_empty_input_returns_no_findings(spark):
    docs = documents(spark, [])
    assert (
        scan_secrets(docs, train_models(build_labelled_samples(docs))).collect() == []
    )


def test_sample_corpus_scan_has_no_false_positives_python_udfs_or_shuffle(
    spark, data_root
):
    findings = secret_findings(spark, data_root / "sf0.01")
    assert not re.search("Python|Arrow|Exchange", executed_plan(findings))
    rows = findings.toPandas()
    has_pattern_match = rows.n_assign + rows.n_access + rows.n_hex > 0
    assert (
        has_pattern_match.any()
        and (rows.spans[has_pattern_match] != "").all()
        and (rows.spans[~has_pattern_match] == "").all()
    )
