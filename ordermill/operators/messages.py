"""Parse, route and validate raw feed messages in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, struct, translate, trim, when

from ordermill import model
from ordermill.functions.columns import any_of, bind, select_by_key, expand_struct
from ordermill.functions.envelope import (
    AFTER_IMAGE_FIELD,
    BEFORE_IMAGE_FIELD,
    parse_envelope,
    build_string_schema,
)
from ordermill.functions.values import (
    parse_commit_time,
    parse_change_sequence,
    is_not_blank,
    is_invalid,
)
from ordermill.model import ORDER_FIELD, TABLE_FIELD, TABLES, SourceTable, field_of

# JSON can encode ASCII letters and digits as Unicode escapes, which a raw text search would miss.
_ASCII_ESCAPE = r"\u00"


def parse_messages(
    feed: DataFrame, tables: Sequence[SourceTable] = TABLES, fields: Iterable[str] = ()
) -> DataFrame:
    """Parse and classify ``msg_value`` in a batch or streaming DataFrame without dropping any rows.

    Adds the ``message_columns``, where ``image`` is a struct of the fields of ``tables`` and any additional
    ``fields``. This suits a few dozen fields; use ``images.parse_whole_messages`` to read them all.
    """
    return feed.select("*", _build_parser(tuple(tables), tuple(fields)))


def parse_headers(feed: DataFrame) -> DataFrame:
    """Return well-formed rows with their table, order number and headers. Keys and values are not validated."""
    parsed = parse_messages(feed, tables=())
    return parsed.filter(col("outcome") != model.MALFORMED_JSON).drop(
        "outcome", "row_key"
    )


def parse_changes(feed: DataFrame, tables: Sequence[SourceTable] = TABLES) -> DataFrame:
    """Return the feed rows that can be stored in one of ``tables``. Rows are not deduplicated."""
    return parse_messages(prefilter_by_tables(feed, tables), tables).filter(is_stored())


def prefilter_by_tables(feed: DataFrame, tables: Sequence[SourceTable]) -> DataFrame:
    """Filter out most messages for other tables to avoid parsing them."""
    return (
        feed.filter(may_contain_any(table.name for table in tables))
        if len(tables) < len(TABLES)
        else feed
    )


def may_contain_any(values: Iterable[str]) -> Column:
    """Return a cheap raw-text predicate matching all messages with any of ``values``. May give false positives."""
    return any_of(
        col("msg_value").contains(substring) for substring in (*values, _ASCII_ESCAPE)
    )


def may_name_unknown_table() -> Column:
    """Return a cheap raw-text predicate matching all messages for unknown tables. May give false positives."""
    known_tables = "|".join(model.TABLE_NAMES)
    return col("msg_value").rlike(
        rf'"{TABLE_FIELD}"(?!\s*:\s*"({known_tables})")'
    ) | may_contain_any([])


def message_columns(
    envelope: Column, image: Column, tables: Sequence[SourceTable]
) -> list[Column]:
    """Build the parsed message columns, including source table, row key, outcome and typed headers.

    ``envelope`` is null for malformed JSON. ``image`` is a struct with at least the fields to validate.
    """
    table_name = image[TABLE_FIELD]
    headers = envelope["message"]["headers"]

    def validate_image(table: SourceTable) -> Column:
        lacks_key = any_of(
            ~is_not_blank(image[field_of(column)]) for column in table.key
        )
        has_bad_value = any_of(
            is_invalid(image[field_of(column)], dtype) for column, dtype in table.typed
        )
        return (
            when(lacks_key, model.MISSING_KEY)
            .when(has_bad_value, model.BAD_VALUE)
            .otherwise(model.STORED)
        )

    outcomes = {table.name: validate_image(table) for table in tables}
    keys = {
        table.name: row_key(image[field_of(column)] for column in table.key)
        for table in tables
    }
    columns = {
        "outcome": when(envelope.isNull(), model.MALFORMED_JSON)
        .when(table_name.isNull(), model.NO_TABLE)
        .otherwise(select_by_key(table_name, outcomes).otherwise(model.UNKNOWN_TABLE)),
        "src_table": table_name,
        "row_key": select_by_key(table_name, keys),
        "ebeln": image[ORDER_FIELD],
        "image": image,
        "magic": envelope["magic"],
        "msg_type": envelope["type"],
        "operation": headers["operation"],
        "change_sequence": parse_change_sequence(headers["changeSequence"]),
        "commit_time": parse_commit_time(headers["timestamp"]),
        "stream_position": headers["streamPosition"],
        "transaction_id": when(
            is_not_blank(headers["transactionId"]), headers["transactionId"]
        ),
        "has_before": envelope["message"][BEFORE_IMAGE_FIELD].isNotNull(),
    }
    return [value.alias(column) for column, value in columns.items()]


def is_stored() -> Column:
    return col("outcome") == model.STORED


def is_routed() -> Column:
    return col("src_table").isin(*model.TABLE_NAMES)


def is_unroutable() -> Column:
    return col("outcome") == model.UNKNOWN_TABLE


def normalize_table_name(table_name: Column) -> Column:
    """Trim surrounding spaces from a table name and uppercase its ASCII letters."""
    return translate(trim(table_name), ascii_lowercase, ascii_uppercase)


def is_dead_letter() -> Column:
    """Match invalid messages. Messages for unknown tables belong to other consumers and are excluded."""
    return ~col("outcome").isin(model.UNKNOWN_TABLE, model.STORED)


def is_delete() -> Column:
    return col("operation").eqNullSafe(model.DELETE)


def is_update_with_before() -> Column:
    return col("operation").eqNullSafe(model.UPDATE) & col("has_before")


def image_value(column: str) -> Column:
    """Return the raw string value of a mirror column from the parsed row image."""
    return col("image")[field_of(column)]


def row_key(values: Iterable[Column | str]) -> Column:
    return concat_ws("|", *values)


def per_table(
    tables: Iterable[SourceTable], build_expr: Callable[[SourceTable], Column]
) -> Column:
    """Select ``build_expr(table)`` by each row's ``src_table``, or null if it is not in ``tables``."""
    return select_by_key(
        col("src_table"), {table.name: build_expr(table) for table in tables}
    )


@lru_cache(maxsize=32)
def _build_parser(tables: tuple[SourceTable, ...], fields: tuple[str, ...]) -> Column:
    """Build the parser expression. Cached to avoid rebuilding hundreds of expressions per micro-batch."""
    image_fields = [
        TABLE_FIELD,
        ORDER_FIELD,
        *(name for table in tables for name in table.fields.values()),
        *fields,
    ]

    def build_message(envelope: Column) -> Column:
        return bind(
            envelope["message"][AFTER_IMAGE_FIELD],
            lambda image: struct(message_columns(envelope, image, tables)),
        )

    return expand_struct(
        bind(
            parse_envelope(col("msg_value"), build_string_schema(image_fields)),
            build_message,
        )
    )
