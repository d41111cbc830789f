"""Deduplicate messages without shuffling the envelopes of all the non-duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from ordermill.functions.values import is_true
from ordermill.model import MESSAGE_ID_COLUMNS

# The bitmap has 2**28 bits. Only words with a bit set are broadcast: at most 64 MB, for any input.
BITMAP_WORDS = 1 << 22


def deduplicate_messages(rows: DataFrame) -> DataFrame:
    """Deduplicate narrow rows by message ID. Each task drops its own duplicates before the shuffle."""
    return rows.dropDuplicates(list(MESSAGE_ID_COLUMNS))


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate rows with envelopes by message ID. ``feed`` is read three times, so it should be a plain scan."""
    candidates, unique_rows = split_by_key_bitmap(
        feed, find_duplicate_keys(feed, MESSAGE_ID_COLUMNS)
    )
    return unique_rows.unionByName(deduplicate_messages(candidates))


def fetch_messages(feed: DataFrame, message_ids: DataFrame) -> DataFrame:
    """Return the deduplicated messages for ``message_ids``, possibly with some false positives.

    Fetching full messages late lets earlier steps work on narrow rows.
    """
    candidates, _ = split_by_key_bitmap(feed, message_ids.select(*MESSAGE_ID_COLUMNS))
    return deduplicate_messages(candidates)


def fetch_by_row_number(
    rows: DataFrame, row_numbers: DataFrame, number_column: str
) -> DataFrame:
    """Return exactly the ``rows`` whose ``number_column`` value is in ``row_numbers``.

    Intended for numbers in consecutive runs, which are encoded in a bitmap at one bit each.
    ``rows`` is shuffled only if the bitmap is too large to broadcast.
    """
    word_index = shiftright(number_column, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), col(number_column).bitwiseAND(63).cast("int")
    )
    bitmap = row_numbers.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    join_strategy = "broadcast" if bitmap.count() <= BITMAP_WORDS else "shuffle_hash"
    joined = rows.withColumn("word", word_index).join(
        bitmap.hint(join_strategy), "word"
    )
    return joined.filter(col("bits").bitwiseAND(bit_mask) != 0).drop("word", "bits")


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).count().filter(col("count") > 1).drop("count")


def split_by_key_bitmap(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``keys`` and definite non-matches.

    The keys are hashed into a fixed-size bitmap, as in a Bloom filter. False positives increase as
    the bitmap fills, so the possible matches still need an exact check.
    """
    word_index, bit_mask = _bitmap_position(keys.columns)
    bitmap = keys.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    joined = rows.withColumn("word", word_index).join(broadcast(bitmap), "word", "left")
    is_candidate = is_true(col("bits").bitwiseAND(bit_mask) != 0)
    return joined.filter(is_candidate).drop("word", "bits"), joined.filter(
        ~is_candidate
    ).drop("word", "bits")


def _bitmap_position(keys: Sequence[str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*keys)
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    return key_hash.bitwiseAND(BITMAP_WORDS - 1), call_function(
        "shiftleft", lit(1).cast("long"), bit_index
    )
