"""Heuristic quality rules as a short-circuit cascade, in built-in functions only.

Each rule's cost and selectivity are measured on a sample. The rules then run in the order of most
rejections per second, and a document meets no rule after the first that rejects it. The order
changes the cost and which rule is named, never whether a document is kept.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ordermill.functions.columns import bind
from ordermill.llm.columns import sample_texts
from ordermill.llm.text import text_or_empty, select_texts
from ordermill.session import cached

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# A rule never counts as cheaper than this, since shorter times are noise.
_MIN_SECONDS = 1e-3

Measure = Callable[[str], Column]


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _extract_nonblank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_characters(text: Column, characters: str) -> Column:
    """How many of the text's characters are among some ASCII ``characters``."""
    escaped = "".join(f"\\x{ord(character):02x}" for character in characters)
    return octet_length(text) - octet_length(regexp_replace(text, f"[{escaped}]+", ""))


def _count_matches(pattern: str) -> Callable[[Column], Column]:
    return lambda text: regexp_count(text, lit(pattern))


def _count_duplicates(values: Column) -> Column:
    """How many elements equal an earlier one."""
    return bind(values, lambda bound: size(bound) - size(array_distinct(bound)))


def _count_consecutive_duplicates(words: Column) -> Column:
    """How many words equal the one before."""
    return size(F.filter(words, lambda word, index: word == get(words, index - 1)))


def _count_repeated_ngram_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice. Only texts whose window hashes repeat are sorted."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)

    def window(start: Column) -> Column:
        return array_join(F.slice(words, start, REPEAT_WINDOW), " ")

    def repeated_starts(windows: Column) -> Column:
        def has_twin(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                [get(windows, index + side)["window"] for side in (-1, 1)]
            )

        return sort_array(F.filter(windows, has_twin)["start"])

    def covered(repeated: Column) -> Column:
        gains = transform(
            repeated,
            lambda at, index: least(at - get(repeated, index - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    hashes = bind(
        transform(words, lambda word: xxhash64(word)),
        lambda hashed: transform(
            starts, lambda start: xxhash64(F.slice(hashed, start, REPEAT_WINDOW))
        ),
    )
    in_order = sort_array(
        transform(
            starts, lambda at: struct(window(at).alias("window"), at.alias("start"))
        )
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(_count_duplicates(hashes) == 0, 0)
        .otherwise(bind(bind(in_order, repeated_starts), covered))
    )


# What the rules can ask about a text. Lines are those with a word.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": _count_matches(WORD_PATTERN),
    "word_chars": lambda text: length(text) - _count_characters(text, WHITESPACE),
    "n_symbols": lambda text: _count_characters(text, SYMBOLS),
    "n_dup_lines": lambda text: _count_duplicates(_extract_nonblank_lines(text)),
    "n_repeat_words": lambda text: bind(
        _extract_words(text), _count_repeated_ngram_words
    ),
    "n_stutters": lambda text: bind(
        _extract_words(text), _count_consecutive_duplicates
    ),
    "n_lines": lambda text: size(_extract_nonblank_lines(text)),
    "n_digits": lambda text: _count_characters(text, "0123456789"),
    "n_capitals": _count_matches(r"\p{Lu}"),
    "n_bullet_lines": lambda text: size(
        F.filter(
            _extract_nonblank_lines(text), lambda line: line.rlike(r"^\s*[-*•‣◦]\s")
        )
    ),
    "n_cut_lines": lambda text: size(
        F.filter(
            _extract_nonblank_lines(text),
            lambda line: line.endswith("...") | line.endswith("…"),
        )
    ),
}


@dataclass(frozen=True)
class Rule:
    """``rejects`` states when a text fails, given a function from the name of a measure to its value."""

    name: str
    rejects: Callable[[Measure], Column]


def make_ratio_rule(
    name: str, part: str, whole: str, percent: int, allowed: int = 0
) -> Rule:
    """A rule that rejects texts whose ``part`` exceeds both the number ``allowed`` and a share of the ``whole``."""

    def rejects(measure: Measure) -> Column:
        return bind(
            measure(part),
            lambda count: (count > allowed) & (100 * count > percent * measure(whole)),
        )

    return Rule(name, rejects)


TOO_SHORT = Rule("too_short", lambda measure: measure("n_words") < 20)
REPEATED_PHRASES = make_ratio_rule("repeated_phrases", "n_repeat_words", "n_words", 30)
# After the web-text filters of Rae et al. 2021, without those that presume English.
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    make_ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 30, allowed=2),
    make_ratio_rule("stutter", "n_stutters", "n_words", 30),
    make_ratio_rule("symbols", "n_symbols", "n_words", 10),
    make_ratio_rule("long_words", "word_chars", "n_words", 1500),
    make_ratio_rule("short_words", "n_words", "word_chars", 50),
    make_ratio_rule("digits", "n_digits", "word_chars", 30),
    make_ratio_rule("capitals", "n_capitals", "word_chars", 60),
    make_ratio_rule("bullets", "n_bullet_lines", "n_lines", 90),
    make_ratio_rule("cut_lines", "n_cut_lines", "n_lines", 30),
)


@dataclass(frozen=True)
class RuleProfile:
    """What each rule took on a sample, and how many documents failed each combination of rules."""

    seconds: Mapping[str, float]
    failures: Mapping[frozenset[str], int]


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 1_000
) -> RuleProfile:
    """Time each rule alone on at most ``sample_size`` documents, and note which of them it rejects."""
    sample = sample_texts(docs, sample_size).select(text_or_empty().alias("text"))
    with cached(
        sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    ) as texts:

        def run(rejects: Column) -> tuple[float, list[int]]:
            rejected = texts.filter(rejects).select(xxhash64("text"))
            began = time.perf_counter()
            keys = [key for (key,) in rejected.collect()]
            return time.perf_counter() - began, keys

        _, all_keys = run(lit(True))
        overhead, _ = run(octet_length("text") < 0)
        runs = {rule.name: run(rule.rejects(_compute_measure)) for rule in rules}
    rejected_by = {name: set(keys) for name, (_, keys) in runs.items()}
    failures = Counter(
        frozenset(name for name, keys in rejected_by.items() if key in keys)
        for key in all_keys
    )
    return RuleProfile(
        {
            name: max(seconds - overhead, _MIN_SECONDS)
            for name, (seconds, _) in runs.items()
        },
        failures,
    )


def order_rules(rules: Sequence[Rule], profile: RuleProfile) -> list[Rule]:
    """Take, again and again, the rule that rejects the most remaining documents per second; on a tie the cheaper."""
    waiting, remaining, ordered = list(rules), dict(profile.failures), []

    def merit(rule: Rule) -> tuple[float, float]:
        rejected = sum(
            count for failed, count in remaining.items() if rule.name in failed
        )
        return rejected / profile.seconds[rule.name], -profile.seconds[rule.name]

    while waiting:
        best = max(waiting, key=merit)
        waiting.remove(best)
        ordered.append(best)
        remaining = {
            failed: count
            for failed, count in remaining.items()
            if best.name not in failed
        }
    return ordered


def run_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Apply ``rules`` in the given order: ``doc_id``, the measures in ``report``, ``rejected_by`` and ``kept``.

    Reported measures are computed for all documents and reused by the rules. Any other is computed
    only for the documents that reach a rule that needs it.
    """
    measured = select_texts(docs).withColumns(
        {name: _compute_measure(name) for name in report}
    )

    def measure(name: str) -> Column:
        return col(name) if name in report else _compute_measure(name)

    verdicts = (when(rule.rejects(measure), rule.name) for rule in rules)
    first_failure = coalesce(*verdicts, lit(None).cast("string"))
    judged = measured.select("doc_id", *report, first_failure.alias("rejected_by"))
    return judged.withColumn("kept", col("rejected_by").isNull())


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_size: int = 1_000,
) -> DataFrame:
    """Order ``rules`` on a sample and apply them to all documents, without a shuffle. See ``run_cascade``.

    Every row gets a verdict, also with a null or repeated id. A null text is empty and so too short.
    An empty table gives no rows. The work for a text of n words is at most n log n.
    """
    return run_cascade(
        docs, order_rules(rules, profile_rules(docs, rules, sample_size)), report
    )


def _compute_measure(name: str) -> Column:
    return MEASURES[name](col("text")).cast("long")
