"""Helpers for composing column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    from_json,
    get,
    inline_outer,
    lit,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import DataType

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct expression into top-level columns, for use in ``select``.

    Predicate pushdown through a plain projection inlines its expressions, which would recompute
    the struct for every field a filter references. This single-row generator blocks the pushdown.
    """
    return inline_outer(array(struct))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def select_by_key(selector: Column, values: Mapping[str, Column]) -> Column:
    """Return the value whose key equals ``selector``, or null if no key matches."""
    case_expr = when(lit(False), None)
    for key, value in values.items():
        case_expr = case_expr.when(selector == key, value)
    return case_expr


def nested_literal(value: object, data_type: DataType | str) -> Column:
    """Build a nested literal, sent to the JVM as one JSON string instead of element by element."""
    return from_json(lit(json.dumps(value)), data_type)


def collect_as_literal(single_row_df: DataFrame) -> tuple[dict, Column]:
    """Eagerly collect a single-row aggregate and return it as a dict of JSON values and as a struct literal.

    Unlike a subquery, a literal is pushed down to the scan and has the same value in every plan that uses it.
    """
    ((row_json,),) = single_row_df.select(
        to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS)
    ).collect()
    return json.loads(row_json), from_json(
        lit(row_json), single_row_df.schema, _LOSSLESS_JSON_OPTIONS
    )


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Format a string as a SQL literal, hex-encoding it unless it is alphanumeric."""
    return f"'{text}'" if text.isalnum() else f"string(X'{text.encode().hex()}')"


def isin_large_list(column: str, values: Iterable[str]) -> Column:
    """Build an ``isin`` predicate for a large list, sent to the JVM as one SQL string."""
    literals = list(map(text_literal, values))
    return (
        expr(f"{quoted(column)} IN ({', '.join(literals)})") if literals else lit(False)
    )


def to_string_array(columns: Iterable[str]) -> Column:
    """Cast columns of any type into one string array. Equal values produce equal strings."""
    cast_exprs = (f"string({quoted(column)})" for column in columns)
    return expr(f"array({', '.join(cast_exprs)})")


def diff_column_names(
    names: Column, old: str, new: str, nulls_differ: bool = True
) -> Column:
    """Return the ``names`` at the positions where two array columns differ. Two nulls never count as a difference."""

    def differs(_: Column, index: Column) -> Column:
        old_value = get(old, index)
        new_value = get(new, index)
        return (
            ~old_value.eqNullSafe(new_value) if nulls_differ else old_value != new_value
        )

    return F.filter(names, differs)
