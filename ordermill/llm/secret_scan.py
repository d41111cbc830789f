"""Finding and redacting credentials, in built-in functions only.

Patterns find the secrets that announce themselves. Any other long token is judged by two character
Markov models, one of random strings and one of ordinary identifiers: it is a secret if the first
makes it far likelier than the second does.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from ordermill.functions.columns import bind, nested_literal
from ordermill.llm.columns import cumulative_sum
from ordermill.llm.text import text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A match is a secret if its ``group``, which must end it, has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to a telling name, access key ids, and long hexadecimal strings.
PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
# The tokens that the models judge, and the kind of those they find.
CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{16,}"
RANDOM_KIND = "random"
ALPHABET = string.ascii_letters + string.digits + "+/_-"

# State 0 is the start of a token, and any character outside the alphabet.
_NUM_STATES = len(ALPHABET) + 1
_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, match_start: int>>"
)


@dataclass(frozen=True)
class MarkovModels:
    """For each step from one character to the next, the log-likelihood ratio in thousandths of a bit."""

    millibits: Sequence[int]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """By how many bits the model of random strings beats that of identifiers."""
        table = nested_literal(list(self.millibits), "array<long>")
        return (
            aggregate(
                _encode_transitions(token),
                lit(0).cast("long"),
                lambda total, step: total + get(table, step),
            )
            / 1000
        )


def _encode_transitions(token: Column) -> Column:
    """The number of each character's step from the state before it."""

    def numbered(states: Column) -> Column:
        return transform(
            states,
            lambda state, index: zeroifnull(get(states, index - 1)) * _NUM_STATES
            + state,
        )

    return bind(
        transform(
            split(token, ""), lambda character: position(character, lit(ALPHABET))
        ),
        numbered,
    )


def train_models(samples: DataFrame, smoothing: float = 0.5) -> MarkovModels:
    """Count the steps of labelled samples (``token``, ``is_secret``). Empty tokens and nulls are left out.

    Only the two tables of counts are collected. Without samples both models are uniform and find nothing.
    """
    labelled = (
        samples.select("token", col("is_secret").cast("boolean").cast("int"))
        .dropna()
        .filter("token != ''")
    )
    steps = labelled.select(
        "is_secret", explode(_encode_transitions(col("token"))).alias("step")
    )
    counts = np.full((2, _NUM_STATES * _NUM_STATES), smoothing)
    for is_secret, step, count in steps.groupBy("is_secret", "step").count().collect():
        counts[is_secret, step] += count
    counts = counts.reshape(2, _NUM_STATES, _NUM_STATES)
    ordinary, random = np.log2(counts / counts.sum(axis=2, keepdims=True))
    return MarkovModels(
        np.rint(1000 * (random - ordinary)).astype(int).ravel().tolist()
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """The leftmost, non-overlapping matches as (``text``, ``end``), placed by the lengths of what lies between."""

    def placed(found: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(found))
        ends = cumulative_sum(
            zip_with(gaps, found, lambda gap, match: length(gap) + length(match))
        )
        located = zip_with(
            found,
            ends,
            lambda match, end: struct(match.alias("text"), end.alias("end")),
        )
        return when(size(found) > 0, located).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), placed)


def _build_span(kind: str, rank: int, match: Column, secret: Column) -> Column:
    start, match_start = (
        match["end"] - length(part) for part in (secret, match["text"])
    )
    fields = {
        "start": start,
        "rank": lit(rank),
        "end": match["end"],
        "kind": lit(kind),
        "match_start": match_start,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _find_pattern_spans(text: Column, rule: SecretPattern, rank: int) -> Column:
    def span(match: Column) -> Column:
        secret = (
            regexp_extract(match["text"], rule.pattern, rule.group)
            if rule.group
            else match["text"]
        )
        return _build_span(rule.kind, rank, match, secret)

    spans = transform(_find_matches(text, rule.pattern), span)
    return F.filter(
        spans, lambda found: found["end"] - found["start"] >= rule.min_length
    )


def find_secret_spans(
    text: Column,
    models: MarkovModels,
    patterns: Sequence[SecretPattern] = PATTERNS,
    min_bits: float = 12,
    whole_matches: bool = False,
) -> Column:
    """The secrets of a text as (``kind``, ``start``, ``end``) in code points, by start and then by pattern.

    Spans of different kinds may overlap. A token is of the kind ``random`` if its log-likelihood ratio
    is at least ``min_bits`` and no pattern has found the very same secret. A span is the secret alone,
    or with ``whole_matches`` all that its pattern matched, such as the name that it is assigned to.
    """
    likely = F.filter(
        _find_matches(text, CANDIDATE_PATTERN),
        lambda match: models.log_likelihood_ratio(match["text"]) >= min_bits,
    )
    random = transform(
        likely,
        lambda match: _build_span(RANDOM_KIND, len(patterns), match, match["text"]),
    )
    stated = (
        _find_pattern_spans(text, rule, rank) for rank, rule in enumerate(patterns)
    )

    def without_echoes(spans: Column) -> Column:
        def is_new(span: Column, index: Column) -> Column:
            before = get(spans, index - 1)
            is_same = before["start"].eqNullSafe(span["start"]) & (
                before["end"] == span["end"]
            )
            return (span["kind"] != RANDOM_KIND) | ~is_same

        kept = F.filter(spans, is_new)
        if whole_matches:
            kept = sort_array(
                transform(
                    kept, lambda span: span.withField("start", span["match_start"])
                )
            )
        fields = ("kind", "start", "end")
        return transform(
            kept, lambda span: struct(*(span[name].alias(name) for name in fields))
        )

    return bind(sort_array(concat(*stated, random).cast(_SPANS_TYPE)), without_echoes)


def scan_secrets(docs: DataFrame, models: MarkovModels, **options: object) -> DataFrame:
    """``doc_id`` and the ``spans`` of ``secret_spans``, over whole texts of any length. No shuffle.

    Every row is answered, also with a null or repeated id. Null and empty texts have no spans, and an
    empty table gives no rows.
    """
    return docs.select(
        "doc_id", find_secret_spans(text_or_empty(), models, **options).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    models: MarkovModels,
    mask: str = "[REDACTED]",
    length_column: str | None = None,
    **options: object,
) -> DataFrame:
    """The documents with all their columns, and ``mask`` in place of each run of touching or overlapping spans.

    Texts without a secret stay as they are, null ones too. Where the documents have a ``length_column``,
    it is set to the new length of each text that changed.
    """

    def redacted(spans: Column) -> Column:
        # With starts and ends sorted apart, text lies between the nth end and the next start, if at all.
        ends = concat(array(lit(0)), sort_array(spans["end"]))
        starts = concat(spans["start"], array(length("text")))
        stretches = zip_with(
            ends,
            starts,
            lambda end, start: struct(end.alias("at"), (start - end).alias("size")),
        )
        between = F.filter(
            stretches,
            lambda part, index: (part["size"] > 0) | index.isin(0, size(spans)),
        )

        def joined(characters: Column) -> Column:
            parts = transform(
                between, lambda part: F.slice(characters, part["at"] + 1, part["size"])
            )
            return array_join(transform(parts, lambda part: array_join(part, "")), mask)

        return when(size(spans) == 0, col("text")).otherwise(
            bind(split("text", ""), joined)
        )

    masked = bind(find_secret_spans(text_or_empty(), models, **options), redacted)
    both = docs.select(struct("*").alias("row"), masked.alias("masked"))
    columns = {name: col("row")[name] for name in docs.columns} | {
        "text": col("masked")
    }
    if length_column in columns:
        new_length = length("masked").cast(docs.schema[length_column].dataType)
        columns[length_column] = coalesce(
            when(both.masked != both.row.text, new_length), columns[length_column]
        )
    return both.select(*(value.alias(name) for name, value in columns.items()))
