"""Skew-resistant lag, lead and running totals per key.

A window sorts all rows of a key in one task. ``add_window_measures`` instead splits the sorted rows into
slices of roughly equal size, evaluates the window within each slice, and merges in the values carried
over from the key's other slices. Only keys with more rows than one slice are split.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ordermill.functions.columns import collect_as_literal
from ordermill.functions.values import zero_if_null
from ordermill.storage import is_small, stage

SLICE_ROWS = 20_000
MAX_SLICES = 4_096
SAMPLES_PER_SLICE = 20

_UNSLICED = -1


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation over the other rows with the same key.

    ``over`` evaluates it over a window of either rows or slice summaries. ``summary`` aggregates a
    slice, given the value and each row's sort position. ``merge`` combines the result within the
    slice with the result over the other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def previous(*columns: Column | str) -> WindowMeasure:
    """Return a measure for the previous row's ``columns`` as a struct, or null for a key's first row."""
    return WindowMeasure(
        struct(*columns), lambda v, w: lag(v).over(w), max_by, coalesce
    )


def following(*columns: Column | str) -> WindowMeasure:
    """Return a measure for the next row's ``columns`` as a struct, or null for a key's last row."""
    return WindowMeasure(
        struct(*columns), lambda v, w: lead(v).over(w), min_by, coalesce
    )


def last_before(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value in the preceding rows."""
    return WindowMeasure(
        value,
        lambda v, w: last(v, ignorenulls=True).over(_preceding_rows(w)),
        lambda v, position: max_by(v, when(v.isNotNull(), position)),
        coalesce,
    )


def max_before(value: Column) -> WindowMeasure:
    """Return a measure for the maximum of the preceding values, or null if there are none."""
    return WindowMeasure(
        value,
        lambda v, w: F.max(v).over(_preceding_rows(w)),
        lambda v, _: F.max(v),
        greatest,
    )


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure for the sum of the preceding values, or 0 if there are none."""
    return WindowMeasure(
        value,
        lambda v, w: zero_if_null(F.sum(v).over(_preceding_rows(w))),
        lambda v, _: F.sum(v),
        add,
    )


def add_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add ``measures`` as columns, partitioned by ``keys`` and sorted by ``order`` ascending, nulls first.

    Keys must not be null, and ``order`` should be unique within each key. ``rows`` is computed once.
    """
    boundaries = None
    if not is_small(rows):
        rows = stage(rows)
        boundaries = _sample_slice_boundaries(rows, _sort_key(keys, order))
    if boundaries is None:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: m.over(m.value, key_window) for name, m in measures.items()}
        )

    sliced = rows.withColumn("slice", boundaries.slice_of(_sort_key(keys, order)))
    is_sliced = col("slice") != _UNSLICED
    cross_slice_window = Window.partitionBy(*keys).orderBy("slice")
    # At most two rows per boundary, regardless of input size.
    carryovers = (
        sliced.filter(is_sliced)
        .groupBy(*keys, "slice")
        .agg(
            *(
                m.summary(m.value, struct(*order)).alias(name)
                for name, m in measures.items()
            )
        )
        .select(
            *keys,
            "slice",
            *(
                m.over(col(name), cross_slice_window).alias(f"carried_{name}")
                for name, m in measures.items()
            ),
        )
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order)
    slice_results = sliced.withColumns(
        {name: m.over(m.value, slice_window) for name, m in measures.items()}
    )
    merged_columns = {
        name: when(is_sliced, m.merge(col(name), col(f"carried_{name}"))).otherwise(
            col(name)
        )
        for name, m in measures.items()
    }
    with_carryovers = slice_results.join(
        broadcast(carryovers), [*keys, "slice"], "left"
    )
    return with_carryovers.withColumns(merged_columns).select(*rows.columns, *measures)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sort_key(keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build a struct that orders rows globally by ``keys``, then by ``order``."""
    return struct(struct(*keys).alias("key"), struct(*order).alias("position"))


@dataclass(frozen=True)
class _SliceBoundaries:
    """The sorted boundary ``points`` at which hot keys are split, and the hash of each point's key.

    They are literals, so slice assignment is consistent across passes and task retries.
    """

    points: Column
    key_hashes: Sequence[int]

    def slice_of(self, sort_key: Column) -> Column:
        """Count the boundaries at or before ``sort_key`` by binary search; ``_UNSLICED`` if its key has none."""

        def search_step(index: Column, stride: Column) -> Column:
            return when(
                get(self.points, index + stride - 1) <= sort_key, index + stride
            ).otherwise(index)

        strides = lit(
            [1 << bit for bit in reversed(range(len(self.key_hashes).bit_length()))]
        )
        is_sliced = xxhash64(sort_key["key"]).isin(set(self.key_hashes))
        return when(is_sliced, aggregate(strides, lit(0), search_step)).otherwise(
            _UNSLICED
        )


def _sample_slice_boundaries(
    rows: DataFrame, sort_key: Column
) -> _SliceBoundaries | None:
    """Choose slice boundaries from a sample bounded by ``MAX_SLICES``; return None if no key needs splitting."""
    row_count = rows.count()
    num_slices = min(math.ceil(row_count / SLICE_ROWS), MAX_SLICES)
    if num_slices <= 1:
        return None
    sample = rows.select(sort_key.alias("point")).sample(
        min(num_slices * SAMPLES_PER_SLICE / row_count, 1.0), seed=0
    )
    candidates = F.filter(
        sort_array(collect_list("point")),
        lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0,
    )

    def has_hot_key(boundary: Column, index: Column) -> Column:
        return boundary["key"].isin(
            [get("spaced", index + offset)["key"] for offset in (-1, 1)]
        )

    boundaries = F.filter("spaced", has_hot_key)
    key_hashes = transform(boundaries, lambda boundary: xxhash64(boundary["key"]))
    collected, literals = collect_as_literal(
        sample.agg(candidates.alias("spaced")).select(
            boundaries.alias("points"), key_hashes.alias("key_hashes")
        )
    )
    return (
        _SliceBoundaries(literals["points"], collected["key_hashes"])
        if collected["points"]
        else None
    )
