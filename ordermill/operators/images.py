"""Parse full CDC row images to extract all configured field values or all field names.

Values are stored as one array per image. This gives five tables of up to 310 fields a single narrow
schema, so they share one query plan and one pass over the JSON.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    get,
    lit,
    map_keys,
    min_by,
    posexplode,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType

from ordermill.functions.columns import (
    bind,
    select_by_key,
    nested_literal,
    quoted,
    expand_struct,
)
from ordermill.functions.envelope import (
    AFTER_IMAGE_FIELD,
    ALL_FIELDS,
    BEFORE_IMAGE_FIELD,
    NO_FIELDS,
    field_value,
    field_values,
    parse_envelope,
)
from ordermill.functions.values import as_typed
from ordermill.model import (
    ARRIVAL_ORDER,
    PROVENANCE_COLUMNS,
    TABLE_FIELD,
    SourceTable,
    column_of,
)
from ordermill.operators.messages import (
    prefilter_by_tables,
    image_value,
    is_stored,
    message_columns,
    normalize_table_name,
)
from ordermill.operators.tallies import message_count, partial_message_counts

VALUES = "field_values"
BEFORE_VALUES = "before_values"
# A message's target mirror table; null if the message cannot be stored.
MIRROR = "mirror"


def parse_whole_messages(
    feed: DataFrame,
    tables: Sequence[SourceTable],
    fields: Iterable[str] = (),
    with_before: bool = False,
    tidy: bool = False,
) -> DataFrame:
    """Like ``parse_messages``, and adds ``VALUES``: the configured fields of each row's table.

    ``with_before`` adds ``BEFORE_VALUES`` likewise. Absent fields are null, and fields that aren't
    configured are left out. ``image`` holds only the checked fields and any further ``fields``.
    ``tidy`` forgives a table's name its case and the spaces around it.
    """
    return feed.select(
        "*", _build_parser(tuple(tables), tuple(fields), with_before, tidy)
    )


def parse_whole_changes(
    feed: DataFrame, tables: Sequence[SourceTable], with_before: bool = False
) -> DataFrame:
    """The rows of the feed that can be stored in one of ``tables``, with all configured fields."""
    return parse_whole_messages(
        prefilter_by_tables(feed, tables), tables, (), with_before
    ).filter(is_stored())


def select_storable_columns(messages: DataFrame) -> DataFrame:
    """Select the columns to persist and add ``MIRROR``. Raw text is kept only for messages without a mirror."""
    raw_text = when(~is_stored(), col("msg_value")).alias("msg_value")
    mirror = when(is_stored(), col("src_table")).alias(MIRROR)
    return messages.select(
        *PROVENANCE_COLUMNS, "src_table", "outcome", "image", VALUES, raw_text, mirror
    )


def filter_by_mirror(messages: DataFrame, mirror: str | None) -> DataFrame:
    """Filter ``select_storable_columns`` output to one mirror, or to rows without one if ``mirror`` is None.

    If the staged input is partitioned by ``MIRROR``, only the matching partition is read.
    """
    return messages.filter(col(MIRROR).eqNullSafe(mirror))


def field_names(tables: Sequence[SourceTable]) -> Column:
    """Return the field names corresponding to each row's ``VALUES``."""
    fields_by_table = nested_literal(
        {table.name: table.configured for table in tables}, "map<string,array<string>>"
    )
    return fields_by_table[col("src_table")]


def flatten(
    messages: DataFrame,
    table: SourceTable,
    convert: Callable[[Column, DataType], Column] = as_typed,
    carry: Sequence[str] = PROVENANCE_COLUMNS,
) -> DataFrame:
    """Flatten one table's messages into full-width mirror rows, casting with ``convert`` and keeping ``carry``."""
    key_columns = (image_value(column).alias(column) for column in table.key)
    typed_columns = (
        convert(image_value(column), dtype).alias(column)
        for column, dtype in table.typed
    )
    df = messages.filter(col("src_table") == table.name).withColumn(
        "checked", struct(*key_columns, *typed_columns)
    )

    field_exprs = {
        name: f"get(held, {index})" for index, name in enumerate(table.configured)
    }
    field_exprs |= {
        name: f"checked.{quoted(column_of(name))}" for name in table.checked_fields
    }
    select_exprs = [
        f"{field_exprs[name]} AS {quoted(column)}"
        for column, name in table.fields.items()
    ]
    # With plain columns, codegen would emit a single method too large for JIT compilation.
    row = expr(
        f"transform(array({VALUES}), held -> struct({', '.join([*select_exprs, *carry])}))[0]"
    )
    return df.select(expand_struct(row))


def image_layouts(feed: DataFrame) -> DataFrame:
    """Extract ``src_table`` and the raw field ``names`` from each feed row whose image specifies a table."""

    def extract_layout(image: Column) -> Column:
        return struct(
            field_value(image, TABLE_FIELD).alias("src_table"),
            map_keys(image).alias("names"),
        )

    image = parse_envelope(col("msg_value"), ALL_FIELDS)["message"][AFTER_IMAGE_FIELD]
    return feed.select(
        *ARRIVAL_ORDER, expand_struct(bind(image, extract_layout))
    ).filter(col("src_table").isNotNull())


def field_usage(feed: DataFrame) -> DataFrame:
    """Return the position in the first message, ``messages`` count and ``first_seen`` time per table and field.

    Messages share a few layouts, so a single scan aggregates by layout and only the aggregates are exploded.
    """
    # Pack time and offset into one number. Comparing a struct would make Spark sort the wide rows.
    time = unix_micros("arrived_at").cast("decimal(18,0)")
    offset = col("msg_offset")
    first_offset = min_by(
        offset, time * lit(str(1 << 64)).cast("decimal(20,0)") + offset
    ).alias("msg_offset")
    return (
        partial_message_counts(
            image_layouts(feed), "src_table", "names", also=[first_offset]
        )
        .withColumnRenamed("first_at", "arrived_at")
        .groupBy("src_table", "names", "partition_id")
        .agg(
            message_count().alias("messages"),
            F.min("arrived_at").alias("arrived_at"),
            first_offset,
        )
        .select("*", posexplode(array_distinct("names")).alias("slot", "field_name"))
        .groupBy("src_table", "field_name")
        .agg(
            (min_by("slot", struct(*ARRIVAL_ORDER)) + 1).alias("field_pos"),
            F.sum("messages").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
        )
    )


@lru_cache(maxsize=32)
def _build_parser(
    tables: tuple[SourceTable, ...],
    fields: tuple[str, ...],
    with_before: bool,
    tidy: bool,
) -> Column:
    """Build the parser expression. Cached to avoid rebuilding hundreds of expressions per micro-batch."""

    def extract_values(image: Column, table_name: Column) -> Column:
        return field_values(
            image, table_name, {table.name: table.configured for table in tables}
        )

    def build_message(envelope: Column, table_name: Column, values: Column) -> Column:
        arrays = [values.alias(VALUES)]
        if with_before:
            arrays.append(
                extract_values(
                    envelope["message"][BEFORE_IMAGE_FIELD], table_name
                ).alias(BEFORE_VALUES)
            )
        image = _validation_image(
            envelope["message"][AFTER_IMAGE_FIELD], table_name, values, tables, fields
        )
        return bind(
            image,
            lambda bound_image: struct(
                *message_columns(envelope, bound_image, tables), *arrays
            ),
        )

    def parse_message(envelope: Column) -> Column:
        after_image = envelope["message"][AFTER_IMAGE_FIELD]
        raw_table_name = field_value(after_image, TABLE_FIELD)
        return bind(
            normalize_table_name(raw_table_name) if tidy else raw_table_name,
            lambda name: bind(
                extract_values(after_image, name),
                lambda values: build_message(envelope, name, values),
            ),
        )

    before_schema = ALL_FIELDS if with_before else NO_FIELDS
    return expand_struct(
        bind(parse_envelope(col("msg_value"), ALL_FIELDS, before_schema), parse_message)
    )


def _validation_image(
    image: Column,
    table_name: Column,
    values: Column,
    tables: Sequence[SourceTable],
    fields: Sequence[str],
) -> Column:
    """Build a struct of the fields to validate plus ``fields``, reading configured ones from ``values``."""
    field_exprs: dict[str, dict[str, Column]] = {}
    for table in tables:
        for field in (*table.checked_fields, *fields):
            is_configured = field in table.configured
            value = (
                get(values, table.configured.index(field))
                if is_configured
                else field_value(image, field)
            )
            field_exprs.setdefault(field, {})[table.name] = value
    field_exprs.pop(TABLE_FIELD, None)
    columns = (
        select_by_key(table_name, by_table).alias(field)
        for field, by_table in field_exprs.items()
    )
    return struct(table_name.alias(TABLE_FIELD), *columns)
