"""Synthetic training samples for the secret scanner, for use when no hand-labelled data is available.

Real credentials should not be stored for training, and are not needed: they are random by design, so random
bytes in common encodings can replace them. Identifiers are generated from words in the corpus itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sha2,
    size,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from ordermill.functions.columns import nested_literal
from ordermill.llm.columns import sample_texts
from ordermill.llm.secret_scan import ALPHABET

# Words that are common in code identifiers and paths but may be missing from prose.
PROGRAMMING_WORDS = """
    abstract account add admin api app array async auth back base batch block body box buffer build byte cache
    call check child class client code column config connection context copy count create data db debug default
    delete dev document download element error event exception execute export factory fetch field file filter
    find format from function get graph group handler header html http id image impl index info init input item
    java job json key layout length lib link list load local lock log main manager map max message method min
    mock model module name network new next node null number object offset on open option output package page
    parse path plugin pool project property proxy public query queue read request response result row run schema
    search server service session set size socket source sql src start state static status stream string sync
    system table task test text thread time to type update url user util value version view web window write xml
""".split()

# Number of evenly spaced positions in each sampled document from which identifiers are generated.
_PLACES = 8


def build_labelled_samples(
    docs: DataFrame, *, max_documents: int = 1_000, samples_per_format: int = 3_000
) -> DataFrame:
    """Build (``token``, ``is_secret``) samples using words from at most ``max_documents`` texts.

    Each encoding of random bytes and each identifier naming style adds ``samples_per_format`` samples.
    """
    secrets = generate_random_strings(docs.sparkSession, samples_per_format)
    return secrets.withColumn("is_secret", lit(True)).union(
        generate_identifiers(
            sample_texts(docs, max_documents), samples_per_format
        ).withColumn("is_secret", lit(False))
    )


def generate_random_strings(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate ``count`` tokens per format: standard and URL-safe Base64, and hex and alphanumeric case variants."""
    digest = sha2(concat_ws("/", lit(seed), "id"), 384)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/", "")
    encodings = [
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        lower(alphanumeric),
        upper(alphanumeric),
    ]
    length = (20 + col("id") % 21).cast("int")
    tokens = (left(encoded, length) for encoded in [*encodings, digest, upper(digest)])
    return spark.range(count).select(explode(array(*tokens)).alias("token"))


def generate_identifiers(texts: DataFrame, count: int, seed: int = 0) -> DataFrame:
    """Generate a ``token`` per naming style for phrases from ``texts`` and ``count`` phrases of ``PROGRAMMING_WORDS``."""
    words = texts.select(
        regexp_extract_all(lower("text"), lit("[a-z]{2,15}"), 0).alias("words")
    )
    positions = (
        floor(size("words") * i / _PLACES).cast("int") + 1 for i in range(_PLACES)
    )
    text_phrases = words.select(
        explode(array(*(F.slice("words", pos, 3) for pos in positions))).alias("phrase")
    )
    vocabulary = nested_literal(PROGRAMMING_WORDS, "array<string>")
    sampled = (
        get(vocabulary, pmod(F.hash("id", lit(seed), lit(i)), size(vocabulary)))
        for i in range(4)
    )
    phrases = text_phrases.filter(size("phrase") > 0).union(
        texts.sparkSession.range(count).select(array(*sampled))
    )
    return phrases.select(explode(_apply_naming_styles(col("phrase"))).alias("token"))


def _apply_naming_styles(phrase: Column) -> Column:
    capitalised = transform(phrase, lambda word: initcap(word))
    digits = pmod(xxhash64(phrase), lit(10**12)).cast("string")
    return array(
        *(array_join(phrase, separator) for separator in ("", "_", "-", "/")),
        upper(array_join(phrase, "_")),
        array_join(capitalised, ""),
        concat(phrase[0], array_join(F.slice(capitalised, 2, 3), "")),
        concat_ws("_", F.slice(phrase, 1, 2), left(digits, lit(4))),
        concat_ws(
            "/",
            phrase[0],
            regexp_replace(digits, "^(....)(..)(..).*", "$1-$2-$3"),
            get(phrase, 1),
        ),
        digits,
        # Separator lines and placeholders, such as a run of dashes or x characters.
        repeat(
            lit(ALPHABET).substr(pmod(F.hash(phrase), lit(len(ALPHABET))) + 1, lit(1)),
            16,
        ),
    )
