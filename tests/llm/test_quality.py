import re
from collections import Counter

from pyspark.sql.functions import col, lit, raise_error

from ordermill.llm import quality
from ordermill.llm.queries import quality_verdicts, read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    executed_plan,
    random_text,
    split_words,
)

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    texts = [
        *(random_text(seed, 5 * seed, vocabulary=2) for seed in range(30)),
        *("a " * count for count in (7, 8, 9)),
        "a\n\n \n \na\na \nA\r\nA\r\n<b> | 5% & $*#",
        f"{random_text(1, 8)} x {random_text(1, 8).upper()} y {random_text(1, 7)}",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    metrics_df = quality.evaluate_quality(
        documents(spark, rows), report=METRICS
    ).select("doc_id", *METRICS)
    assert sorted_rows(metrics_df.collect()) == sorted_rows(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_matching_document_regardless_of_order(spark):
    lines = [random_text(seed, 6) for seed in range(10)]
    text_by_rule = {
        None: "\n".join(lines),
        "too_short": random_text(1, 19),
        "repeated_phrases": f"{random_text(1, 20)} {random_text(1, 10)}",
        "repeated_lines": "\nmenu\n".join(lines),
        "stutter": " ".join(f"{word} {word}" for word in random_text(1, 30).split()),
        "symbols": " | ".join(lines),
        "long_words": " ".join(word * 5 for word in random_text(1, 30).split()),
        "short_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
        "digits": " ".join(map(str, range(1_000, 1_030))),
        "capitals": random_text(1, 30).upper(),
        "bullets": "\n".join(f"- {line}" for line in lines),
        "cut_lines": "...\n".join(lines),
    }
    docs = documents(spark, enumerate(text_by_rule.values()))
    for rules in (quality.RULES, quality.RULES[::-1]):
        expected = [
            (doc_id, name, name is None) for doc_id, name in enumerate(text_by_rule)
        ]
        assert sorted_rows(quality.run_cascade(docs, rules).collect()) == expected


def test_cascade_short_circuits_after_first_failed_rule(spark):
    raising_rule = quality.Rule(
        "trap", lambda _: raise_error(col("text")).cast("boolean")
    )
    result_df = quality.run_cascade(
        documents(spark, [(1, "short")]), [quality.TOO_SHORT, raising_rule]
    )
    assert sorted_rows(result_df.collect()) == [(1, "too_short", False)]


def test_orders_rules_by_marginal_rejections_per_second():
    seconds = {"slow": 10.0, "echo": 1.1, "idle": 0.5, "rare": 2.0, "best": 1.0}
    failures = {
        frozenset({"best", "echo", "slow"}): 50,
        frozenset({"rare"}): 10,
        frozenset({"slow"}): 20,
    }
    ordered_rules = quality.order_rules(
        [quality.Rule(name, lit) for name in seconds],
        quality.RuleProfile(seconds, failures),
    )
    assert [rule.name for rule in ordered_rules] == [
        "best",
        "rare",
        "slow",
        "idle",
        "echo",
    ]


def test_profile_counts_combinations_of_failures(spark):
    docs = documents(
        spark, enumerate(["short", "short", "a " * 10, random_text(1, 30)])
    )
    profile = quality.profile_rules(docs, [quality.TOO_SHORT, quality.REPEATED_PHRASES])
    assert profile.failures == {
        frozenset({"too_short"}): 2,
        frozenset(profile.seconds): 1,
        frozenset(): 1,
    }


def test_empty_input_returns_no_verdicts(spark):
    assert quality.evaluate_quality(documents(spark, [])).collect() == []


def test_verdicts_match_labels_without_python_udfs_or_shuffle(spark, data_root):
    verdicts = quality_verdicts(spark, data_root / "sf0.01")
    assert not re.search("Python|Arrow|Exchange", executed_plan(verdicts))
    rows = verdicts.join(
        read_table(spark, data_root / "sf0.01", "labels"), "doc_id"
    ).toPandas()
    assert rows.kept[(rows.quality == 1) & ~rows.base_failed].mean() > 0.98
    assert (
        rows.kept[rows.quality == 0].mean() < 0.1
        and not rows.kept[rows.base_failed].any()
    )
