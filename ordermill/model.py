"""The purchase-order data model: source tables, lookups, message outcomes and change ordering."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

DATE_TYPE = DateType()
QUANTITY_TYPE = DecimalType(13, 3)
PRICE_TYPE = DecimalType(11, 2)

# The unique key of a message, and the two sort orders in which changes can be applied.
MESSAGE_ID_COLUMNS = ("partition_id", "msg_offset")
ARRIVAL_ORDER = ("arrived_at", *MESSAGE_ID_COLUMNS)
SEQUENCE_ORDER = ("change_sequence", *ARRIVAL_ORDER)

# Columns identifying the change that produced a mirror row. They are null for preloaded rows.
PROVENANCE_COLUMNS = (*SEQUENCE_ORDER, "commit_time", "operation")

# The unique key of a source row across all five tables.
ROW_ID_COLUMNS = ("src_table", "row_key")

# Message outcomes in order of precedence: the first that applies is used.
MALFORMED_JSON = "malformed_json"
NO_TABLE = "no_table"
UNKNOWN_TABLE = "unknown_table"
MISSING_KEY = "missing_key"
BAD_VALUE = "bad_value"
STORED = "stored"

# CDC operation types.
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"

# Source system codes: stock transfer order types, history event types, the history category
# for deliveries, the language key for English and the sentinel dates that mean "no date".
TRANSFER_TYPES = ("UB", "STO")
GOODS_RECEIPT = "1"
GOODS_ISSUE = "6"
DELIVERY = "8"
DELIVERY_CATEGORY = "L"
ENGLISH = "E"
PLACEHOLDER_DATES = ("0101-01-01", "9999-12-31")

REFRESH_SECONDS = 15

# Message fields holding the source table, order number and replication time.
TABLE_FIELD = "Table"
ORDER_FIELD = "EBELN"
REPLICATION_TIME_FIELD = "ATT_Rep_Time"
_FIELD_NAME_OVERRIDES = {
    "src_table": TABLE_FIELD,
    "att_rep_time": REPLICATION_TIME_FIELD,
}
# Metadata columns that a persisted mirror has in addition to its source fields.
_RESERVED_COLUMNS = (*PROVENANCE_COLUMNS, "tombstone", "rack", "shelf", "commit")


def field_of(column: str) -> str:
    """Return the message field name for a mirror column."""
    return _FIELD_NAME_OVERRIDES.get(column, column.upper())


def column_of(field: str) -> str:
    """Return the mirror column name for a message field."""
    return "src_table" if field == TABLE_FIELD else field.lower()


@dataclass(frozen=True)
class SourceTable:
    """A replicated source table.

    Only columns used in computations are typed. All others remain strings, which is lossless.
    ``configured`` lists additional message fields to include and is loaded from configuration at runtime.
    """

    name: str
    key: tuple[str, ...]
    typed: tuple[tuple[str, DataType], ...] = ()
    configured: tuple[str, ...] = ()

    @property
    def checked_fields(self) -> list[str]:
        """The key and typed fields, which are validated before a message is stored."""
        return [field_of(column) for column in (*self.key, *dict(self.typed))]

    @cached_property
    def fields(self) -> dict[str, str]:
        """Mapping of mirror column to message field, in configured order.

        Validated fields are always included, even if not configured. If two other fields map to the
        same column, the first takes precedence.
        """
        unconfigured = (
            field for field in self.checked_fields if field not in self.configured
        )
        fields: dict[str, str] = {}
        for field in (*unconfigured, *self.configured):
            fields.setdefault(column_of(field), field)
        return fields | {column_of(field): field for field in self.checked_fields}

    def carrying(self, fields: Iterable[str]) -> SourceTable:
        """Return a copy of this table with additional message fields, deduplicated."""
        return replace(
            self, configured=tuple(dict.fromkeys((*self.configured, *fields)))
        )

    def with_columns(self, *columns: str) -> SourceTable:
        """Return a copy of this table that includes the message fields for the given mirror columns."""
        return self.carrying(map(field_of, columns))

    def schema(self, columns: Iterable[str] | None = None) -> StructType:
        """Return the mirror schema, optionally restricted to ``columns``."""
        types = dict(self.typed)
        names = self.fields if columns is None else columns
        return StructType(
            [StructField(name, types.get(name, StringType())) for name in names]
        )


@dataclass(frozen=True)
class ConfiguredTable(SourceTable):
    """A table added through configuration. Its additional fields come from messages, so names are arbitrary."""

    @cached_property
    def fields(self) -> dict[str, str]:
        """Mapping of mirror column to message field. Conflicting or invalid names get a checksum suffix."""
        fields = {column_of(field): field for field in self.checked_fields}
        for field in self.configured:
            column = column_of(field)
            if (
                field_of(column) != field
                or not column.isidentifier()
                or column in _RESERVED_COLUMNS
            ):
                column = f"{re.sub('[^a-z0-9]', '_', column)}_{zlib.crc32(field.encode()):08x}"
            fields[column] = field
        return fields


HEADERS = SourceTable("EKKO", ("ebeln",), (("aedat", DATE_TYPE), ("bedat", DATE_TYPE)))
ITEMS = SourceTable(
    "EKPO",
    ("ebeln", "ebelp"),
    (("aedat", DATE_TYPE), ("menge", QUANTITY_TYPE), ("netpr", PRICE_TYPE)),
)
SCHEDULE = SourceTable(
    "EKET",
    ("ebeln", "ebelp", "etenr"),
    (("eindt", DATE_TYPE), ("menge", QUANTITY_TYPE), ("wemng", QUANTITY_TYPE)),
)
SHIPPING = SourceTable("EKPV", ("ebeln", "ebelp"))
HISTORY = SourceTable(
    "EKBE",
    ("ebeln", "ebelp", "zekkn", "vgabe", "gjahr", "belnr", "buzei"),
    (("menge", QUANTITY_TYPE),),
)
TABLES = (HEADERS, ITEMS, SCHEDULE, SHIPPING, HISTORY)
TABLE_NAMES = tuple(table.name for table in TABLES)
ITEM_KEY = list(ITEMS.key)


@dataclass(frozen=True)
class Lookup:
    """A lookup table of texts keyed by code and language. Order items use the same column name for the code."""

    name: str
    code: str
    text: str


CONFIRMATION_TEXTS = Lookup("T163M", code="bstae", text="bsbez")
INSTRUCTION_TEXTS = Lookup("T027B", code="evers", text="evtxt")
LOOKUPS = (CONFIRMATION_TEXTS, INSTRUCTION_TEXTS)
