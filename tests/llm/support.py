"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "row score features label fold start length ids offset sequence_id row_id text_hash node region tag key count "
    "n_words kept spans matches masked lang_pred bin payload content"
).split()


def random_text(seed: int, num_words: int, vocabulary: int = 3_000) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sa", "vel", "no", "di", "por"]
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, deletions or insertions to the text."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(num_edits):
        position = rng.randrange(len(words))
        new_word = f"novel{seed}x{edit_index}"
        words[position : position + 1] = rng.choice(
            [[new_word], [], [new_word, words[position]]]
        )
    return " ".join(words)


def split_words(text: str | None, lower: bool = True) -> list[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return [word.encode().lower().decode() for word in words] if lower else words


# Nulls, blanks, a very long text and word, a duplicate row, an ID with two texts, and unusual characters.
EDGE_CASE_ROWS = [
    (9_001, None),
    (9_002, ""),
    (9_003, " \t\r\n\x0b\x0c"),
    (9_004, random_text(-1_004, 40_000)),
    (9_005, "x" * 30_000),
    (9_006, random_text(-1_006, 60)),
    (9_006, random_text(-1_006, 60)),
    (9_007, random_text(-1_007, 50)),
    (9_007, random_text(-1_008, 70)),
    (None, random_text(-1_009, 45)),
    (None, None),
    (-9_008, "Ünï CÖDE İ ß 😀 漢字\x00  é <|endoftext|> it's 12"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame from ``rows``, with extra columns to test for name collisions."""
    df = spark.createDataFrame(list(rows), schema).repartition(3)
    return df.withColumns({name: lit("clash") for name in CLASHING_COLUMNS})


def sorted_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
