"""Joins, key filters and per-key deduplication for skewed data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    left,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    unix_micros,
    xxhash64,
)

from ordermill.functions.columns import (
    nested_literal,
    isin_large_list,
    quoted,
    text_literal,
)
from ordermill.storage import broadcast_limit, is_small

# A key with more rows than this is hot.
HOT_ROWS = 10_000
# Target rows per salt bucket, well below HOT_ROWS because a join can multiply rows.
# Buckets grow beyond this once a key reaches MAX_SALT_BUCKETS.
LANE_ROWS = 2_000
MAX_SALT_BUCKETS = 1 << 16
# Hot keys are detected by sampling one row in 2**SIZING_BITS. The join itself uses all rows.
SIZING_BITS = 8
# At most this many keys are salted. Any other key has under 1/10,000 of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
# Up to this many values are pushed down as literals, which Parquet uses to skip row groups.
MAX_LITERALS = 200
# Larger value sets are prefiltered with at most this many range predicates before the exact join.
MAX_RANGES = 32
_PREFIX_LENGTHS = (*range(11), 12, 16, 24)

KeyFilter = Callable[..., DataFrame]


def spread_join(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    by: Sequence[str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed DataFrame to one with few rows per key. Supports inner, left, semi and anti joins.

    ``few`` is broadcast if it is small. Otherwise a short job detects hot keys in ``many``. Their rows
    are salted with a hash of the ``by`` columns, and matching rows in ``few`` are replicated to every
    salt bucket. The salt is deterministic, so a retried task sends each row to the same partition.

    If ``many`` is expensive to compute twice, pass a cheaper DataFrame with the same hot keys as
    ``sized_by``. An empty ``by`` means the keys are unique in ``many``, so salting is skipped.
    """
    keys = list(keys)
    if is_small(few):
        return many.join(broadcast(few), keys, how)
    hot_keys = _find_hot_keys(many if sized_by is None else sized_by, keys, by)
    if hot_keys is None:
        return many.join(few, keys, how)
    num_buckets = coalesce("lanes", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(hot_keys), keys, "left")
            .withColumn("lane", salt)
            .drop("lanes")
        )

    salted = add_salt(many, pmod(xxhash64(*by), num_buckets))
    replicated = add_salt(few, explode(sequence(lit(0), num_buckets - 1)))
    # Force a sort-merge join: a hot key compresses so well that Spark might broadcast it, undoing the salting.
    return salted.join(replicated.hint("merge"), [*keys, "lane"], how).drop("lane")


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame | None:
    """Return the hot keys with their salt bucket counts (``lanes``), or None if there are none."""
    if not by:
        return None
    # Unlike ``sample``, a filter on key columns is pushed below the joins and windows in ``rows``.
    sampled = rows.filter(xxhash64(*keys, *by).bitwiseAND((1 << SIZING_BITS) - 1) == 0)
    hot_keys = (
        sampled.groupBy(*keys)
        .agg((count("*") * (1 << SIZING_BITS)).alias("size"))
        .filter(col("size") > HOT_ROWS)
        .orderBy(desc("size"))
        .limit(MAX_HOT_KEYS)
        .select(
            *keys,
            least(ceil(col("size") / LANE_ROWS), lit(MAX_SALT_BUCKETS)).alias("lanes"),
        )
    )
    arrow_table = hot_keys.toArrow()
    return (
        rows.sparkSession.createDataFrame(arrow_table, hot_keys.schema)
        if arrow_table.num_rows
        else None
    )


def build_key_filter(values: DataFrame) -> KeyFilter:
    """Build a function that keeps rows whose ``column`` is in ``values``, a distinct, single-column DataFrame.

    ``column`` defaults to the column name in ``values``. The values are sized eagerly. A small set of strings
    becomes a pushed-down literal filter. Other sets use pushed-down range predicates followed by a semi-join.
    """
    ((name, kind),) = values.dtypes
    values = values.dropna()
    if (
        kind == "string"
        and len(literals := values.take(MAX_LITERALS + 1)) <= MAX_LITERALS
    ):
        return lambda rows, column=name: rows.filter(
            isin_large_list(column, (text for (text,) in literals))
        )
    size_bytes, ranges = _size_and_ranges(values.toDF("value"), kind)

    def filter_rows(rows: DataFrame, column: str = name) -> DataFrame:
        range_predicates = (
            f"{quoted(column)} >= {low} AND {quoted(column)} <= {high}"
            for low, high in ranges
        )
        candidates = rows.filter(" OR ".join(["false", *range_predicates]))
        filter_keys = values.toDF(column)
        if size_bytes <= broadcast_limit(rows.sparkSession):
            return candidates.join(broadcast(filter_keys), column, "left_semi")
        return spread_join(
            candidates, filter_keys, [column], "left_semi", by=rows.columns
        )

    return filter_rows


def _size_and_ranges(values: DataFrame, kind: str) -> tuple[int, list[tuple[str, str]]]:
    """Return the values' total size in bytes and the SQL bounds of at most ``MAX_RANGES`` ranges covering them.

    Values are grouped by string prefix, using the longest prefix length that stays within the limit.
    """

    def to_string(value: Column) -> Column:
        return (unix_micros(value) if kind == "timestamp" else value).cast("string")

    def to_sql_literal(text: str) -> str:
        return (
            f"timestamp_micros({text})"
            if kind == "timestamp"
            else f"CAST({text_literal(text)} AS {kind})"
        )

    text = to_string(col("value"))
    prefix_groups = (
        values.withColumn(
            "length", explode(nested_literal(_PREFIX_LENGTHS, "array<int>"))
        )
        .groupBy("length", left(text, "length").alias("prefix"))
        .agg(
            F.sum(octet_length(text)),
            to_string(F.min("value")),
            to_string(F.max("value")),
        )
        .withColumn(
            "rank", row_number().over(Window.partitionBy("length").orderBy("prefix"))
        )
        .filter(col("rank") <= MAX_RANGES + 1)
        .collect()
    )
    prefix_length = max(
        set(_PREFIX_LENGTHS)
        - {row.length for row in prefix_groups if row.rank > MAX_RANGES}
    )
    ranges = [row[2:5] for row in prefix_groups if row.length == prefix_length]
    return sum(size for size, _, _ in ranges), [
        (to_sql_literal(low), to_sql_literal(high)) for _, low, high in ranges
    ]


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``.

    Spark turns this filter into a window group limit on both sides of the shuffle, so each task sends at
    most one row per key, regardless of skew. Unlike ``min_by`` on a struct, it preserves column pruning.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("rank_in_key", rank)
        .filter("rank_in_key = 1")
        .drop("rank_in_key")
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, sorted by ``order`` with nulls first."""
    return first_per_key(rows, keys, [desc(column) for column in order])


def last_per_key_salted(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    num_partitions: int,
    *,
    by: Sequence[str],
) -> DataFrame:
    """Apply ``last_per_key`` to wide rows, sorting in ``num_partitions`` partitions instead of in the scan tasks.

    Rows are salted with a hash of the ``by`` columns and deduplicated per salt bucket first, to spread hot keys.
    """
    salted = rows.withColumn(
        "lane", pmod(xxhash64(*by), lit(num_partitions))
    ).repartition(num_partitions, *keys, "lane")
    last_per_bucket = last_per_key(salted, [*keys, "lane"], order).drop("lane")
    return last_per_key(last_per_bucket.repartition(num_partitions, *keys), keys, order)
