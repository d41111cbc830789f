"""Tests that skew-aware operators, which split hot keys, return the same rows as their standard equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    nullif,
    spark_partition_id,
    struct,
)

from ordermill.operators import ordered
from ordermill.operators.repeats import split_by_key_bitmap, deduplicate_feed
from ordermill.operators.skew import build_key_filter, spread_join
from ordermill.operators.tallies import (
    merge_tallies,
    message_count,
    partial_message_counts,
)
from ordermill.sources.tables import FEED_SCHEMA
from tests.support.builders import at, feed_row, create_df
from tests.support.compare import rows_of

pytestmark = pytest.mark.usefixtures("as_if_large")

KEYS = ["hot"] * 4 + ["a", "b", "c", "it's", "\\", "", "${x}"]


@pytest.fixture(scope="module")
def many(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(KEYS), i, rng.choice([None, *range(5)]), at(i / 1e6))
        for i in range(200)
    ]
    return create_df(
        spark,
        [*rows, ("hot", None, 1, None), ("once", 1, 1, None)],
        "k string, n int, v int, t timestamp",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_matches_standard_join(spark, many, how):
    many = many.withColumn("k", nullif("k", lit("c")))
    lookup_df = create_df(
        spark,
        [("hot", 1), ("hot", 2), ("once", 3), (None, 4), ("unused", 5)],
        "k string, w int",
    )
    assert rows_of(spread_join(many, lookup_df, ["k"], how, by=["n"])) == rows_of(
        many.join(lookup_df, "k", how)
    )


def test_spread_join_distributes_hot_key_across_partitions(spark, many):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    try:
        joined_df = spread_join(
            many, create_df(spark, [("hot",)], "k string"), ["k"], by=["n"]
        )
        partition_ids = [
            partition_id
            for (partition_id,) in joined_df.select(spark_partition_id()).collect()
        ]
    finally:
        spark.conf.unset(conf_key)
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


@pytest.mark.parametrize(
    "wanted", [[], [None], ["it's", "\\"], ["", "${x}"], ["hot", "a", "zz", None]]
)
def test_key_filter_keeps_only_matching_rows(spark, many, wanted):
    key_filter = build_key_filter(
        create_df(spark, [(value,) for value in wanted], "name string")
    )
    assert rows_of(key_filter(many, column="k")) == [
        row for row in rows_of(many) if row[0] in wanted
    ]


@pytest.mark.parametrize("order", ["n", "t"])
def test_window_measures_match_standard_window_functions(many, order):
    value_col = col("v")
    window = Window.partitionBy("k").orderBy(order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    actual_df = ordered.add_window_measures(
        many,
        ["k"],
        [order],
        lag=ordered.previous("v"),
        lead=ordered.following("v"),
        last=ordered.last_before(value_col),
        top=ordered.max_before(value_col),
        total=ordered.sum_before(value_col),
    )
    expected_df = many.select(
        "*",
        lag(struct(value_col)).over(window),
        lead(struct(value_col)).over(window),
        last(value_col, ignorenulls=True).over(preceding_window),
        F.max(value_col).over(preceding_window),
        coalesce(F.sum(value_col).over(preceding_window), lit(0)),
    )
    assert rows_of(actual_df) == rows_of(expected_df)


def test_bitmap_split_preserves_all_rows_without_false_negatives(spark, many):
    candidates_df, unmatched_df = split_by_key_bitmap(
        many, create_df(spark, [(i,) for i in range(20)], "n int")
    )
    assert rows_of(candidates_df.union(unmatched_df)) == rows_of(many)
    assert unmatched_df.filter("n < 20").isEmpty() and unmatched_df.count() > 100


@pytest.fixture(scope="module")
def reread_feed(spark):
    offsets = [-1, 0, 63, 64, 1 << 40, *[5] * 30, *range(100, 160), 63, -1]
    return create_df(
        spark,
        [feed_row(str(n), n, 0, partition) for n in offsets for partition in (0, 1)],
        FEED_SCHEMA,
    )


def test_deduplicate_feed_removes_redelivered_messages(reread_feed):
    assert rows_of(deduplicate_feed(reread_feed)) == rows_of(reread_feed.distinct())


def test_merging_overlapping_partial_counts_does_not_double_count(reread_feed):
    counts_df = partial_message_counts(reread_feed.filter("msg_offset < 120")).union(
        partial_message_counts(reread_feed.filter("msg_offset > 0"))
    )
    assert (
        merge_tallies(counts_df).agg(message_count()).first()[0]
        == reread_feed.distinct().count()
    )
