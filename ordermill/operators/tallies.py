"""Exact distinct message counts without a deduplication shuffle.

A tally is a partial aggregate that records offsets in a bitmap, 64 per row. Setting a bit is
idempotent, so tallies merge to the same counts however the feed is split, and in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, count, expr, shiftright, when


def partial_message_counts(
    messages: DataFrame, *group_columns: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Compute mergeable partial message counts per group, plus any extra aggregates in ``also``."""
    offset_block = shiftright("msg_offset", 6).alias("block")
    return messages.groupBy(*group_columns, "partition_id", offset_block).agg(
        bit_or(expr("shiftleft(1L, int(msg_offset & 63))")).alias("seen"),
        count("*").alias("rows_read"),
        F.min("arrived_at").alias("first_at"),
        F.max("arrived_at").alias("last_at"),
        *also,
    )


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Merge separately computed tallies into one."""
    agg_funcs = {
        "seen": bit_or,
        "rows_read": F.sum,
        "first_at": F.min,
        "last_at": F.max,
    }
    group_columns = [column for column in tallies.columns if column not in agg_funcs]
    return tallies.groupBy(*group_columns).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def message_count(condition: Column | None = None) -> Column:
    """Return an aggregate expression that counts the distinct messages in a single tally."""
    offset_count = bit_count("seen")
    return F.sum(
        offset_count
        if condition is None
        else when(condition, offset_count).otherwise(0)
    )
