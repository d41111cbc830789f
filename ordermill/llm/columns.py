"""Column expressions and sampling helpers shared by multiple operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    log2,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from ordermill.functions.columns import bind

_HASH_RANGE = 1 << 53


def cumulative_sum(values: Column) -> Column:
    """Return the cumulative sums of an integer array, using a Hillis-Steele scan to avoid quadratic append cost."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc, lambda total, index: total + coalesce(get(acc, index - stride), lit(0))
        )

    def compute_prefix_sums(array_col: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array_col) + 1).cast("int"))
        return aggregate(exponents, array_col.cast("array<int>"), scan_step)

    return bind(values, compute_prefix_sums)


def sample_texts(docs_df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``text`` column for a sample of at most ``sample_size`` documents.

    Sampling is based on a hash of ``doc_id``, so it is independent of partitioning and row order.
    """
    doc_hash = pmod(xxhash64("doc_id"), lit(_HASH_RANGE))
    candidates_df = docs_df.filter(
        doc_hash < int(_HASH_RANGE * min(1.0, sample_size / max(docs_df.count(), 1)))
    )
    return candidates_df.orderBy(doc_hash, "text").limit(sample_size).select("text")
