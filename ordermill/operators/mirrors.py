"""Convert CDC changes to typed rows and upsert them into mirror tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from ordermill.functions.columns import quoted
from ordermill.functions.values import as_typed
from ordermill.model import ARRIVAL_ORDER, PROVENANCE_COLUMNS, SourceTable
from ordermill.operators.messages import is_delete, row_key
from ordermill.operators.skew import last_per_key
from ordermill.storage import would_broadcast


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def to_mirror_rows(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Convert one table's changes to typed mirror rows using their parsed ``image`` column."""
    field_exprs = (
        f"image.{quoted(field)} AS {quoted(column)}"
        for column, field in table.fields.items()
    )
    rows = changes.filter(col("src_table") == table.name).selectExpr(
        *field_exprs, *PROVENANCE_COLUMNS
    )
    return rows.withColumns(
        {column: as_typed(col(column), data_type) for column, data_type in table.typed}
    )


def upsert_rows(
    base: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame] | None,
    single_pass: bool = False,
) -> DataFrame:
    """Upsert ``updates`` into ``base``, replacing all base rows with a matching key.

    ``deduplicate`` keeps one update per key; if None, all updates are kept. It is never applied to the base,
    which keeps the base out of the sort and allows predicate pushdown on its non-key columns.

    By default ``updates`` is read twice. ``single_pass`` reads it once, unless broadcasting its keys avoids
    shuffling the base. Use it for already filtered inputs with the same columns: later filters won't be pushed down.
    """
    updated_keys = updates.select(*key).distinct()
    if single_pass and deduplicate and not would_broadcast(updated_keys):
        return _replace_rows(base, deduplicate(updates), key)
    unchanged = base.join(updated_keys, list(key), "left_anti")
    return union_all([deduplicate(updates) if deduplicate else updates, unchanged])


def _replace_rows(base: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert with a full outer join that reuses the partitioning and sort order from deduplicating ``updates``."""
    old = base.withColumn(
        "copy_no", row_number().over(Window.partitionBy(*key).orderBy(lit(0)))
    )
    new = updates.withColumn("is_winner", lit(True))
    value_columns = (quoted(column) for column in base.columns if column not in key)
    return (
        old.alias("old")
        .join(new.alias("new"), list(key), "full")
        # If the base has duplicate rows for a key, a single update replaces all of them.
        .filter("is_winner IS NULL OR copy_no IS NULL OR copy_no = 1")
        .selectExpr(
            *map(quoted, key),
            *(
                f"IF(is_winner, new.{name}, old.{name}) AS {name}"
                for name in value_columns
            ),
        )
    )


def apply_changes(
    snapshot: DataFrame,
    changes: DataFrame,
    table: SourceTable,
    order: Sequence[str] = ARRIVAL_ORDER,
    apply_deletes: bool = False,
) -> DataFrame:
    """Apply changes to a mirror snapshot. The latest change for each key replaces the whole row."""
    keep_latest = partial(last_per_key, keys=table.key, order=order)
    rows = upsert_rows(snapshot, to_mirror_rows(changes, table), table.key, keep_latest)
    return rows.filter(~is_delete()) if apply_deletes else rows


def row_id(table: SourceTable) -> list[Column]:
    """Return the ``src_table`` and ``row_key`` columns for a mirror, in the format used by messages."""
    return [lit(table.name).alias("src_table"), row_key(table.key).alias("row_key")]
