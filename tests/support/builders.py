"""Builders for test CDC envelopes, change feeds and data directories. All orders, names and faults are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.model import DATE_TYPE, field_of
from ordermill.operators.golden import GOLDEN_SOURCES

START = datetime(2024, 3, 4, tzinfo=UTC)

_EXTRA_COLUMNS = {
    "EKKO": ("frgke", "src_table"),
    "EKPO": ("txz01", "src_table"),
    "EKET": ("anzsn", "src_table"),
    "EKPV": ("vstel", "route", "plifz"),
    "EKBE": ("bwart", "shkzg", "budat", "lfbnr", "src_table"),
}
TABLES = {
    t.name: t.with_columns("att_rep_time", *_EXTRA_COLUMNS[t.name])
    for t in GOLDEN_SOURCES
}

# One row per source table. Together they join into exactly one golden row.
_ITEM = {"EBELN": "4500000001", "EBELP": "00010"}
_DOCUMENT = {
    "ZEKKN": "00",
    "VGABE": "8",
    "GJAHR": "2024",
    "BELNR": "0080000001",
    "BUZEI": "0001",
}
QUALIFYING_IMAGES = {
    "EKKO": {
        "EBELN": _ITEM["EBELN"],
        "BSART": "UB",
        "RESWK": "P001",
        "BEDAT": "2024-03-01",
    },
    "EKPO": {
        **_ITEM,
        "MENGE": "4.000",
        "NETPR": "10.50",
        "WERKS": "P002",
        "BSTAE": "Z1",
        "EVERS": "01",
    },
    "EKET": {**_ITEM, "ETENR": "0001", "EINDT": "2024-03-08", "MENGE": "4.000"},
    "EKPV": {**_ITEM, "LPRIO": "02"},
    "EKBE": {**_ITEM, **_DOCUMENT, "BEWTP": "L", "MENGE": "4.000"},
}

_TEXT = pa.string()
_NUMBER = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_SCHEMAS = {
    "change_feed": {
        **dict.fromkeys(["msg_key", "msg_value", "topic"], _TEXT),
        **{"partition_id": _NUMBER, "msg_offset": _NUMBER, "arrived_at": _TIME},
    },
    "t163m": dict.fromkeys(["bstae", "spras", "bsbez"], _TEXT),
    "t027b": dict.fromkeys(["evers", "spras", "evtxt"], _TEXT),
    "field_config": {"src_table": _TEXT, "field_pos": pa.int32(), "field_name": _TEXT},
    "offset_commits": {
        **{"commit_id": _NUMBER, "consumer_group": _TEXT},
        **{"partition_id": _NUMBER, "next_offset": _NUMBER, "committed_at": _TIME},
    },
    "refresh_requests": {"request_id": _NUMBER, "ebeln": _TEXT, "requested_at": _TIME},
}


def image(table: str, **fields: object) -> dict:
    """Return the table's qualifying row image with ``fields`` overridden."""
    return {**QUALIFYING_IMAGES.get(table, {}), **fields, "Table": table}


def envelope(
    data: object,
    operation: str | None = "UPDATE",
    sequence: int | None = 1,
    before: object = None,
    **headers,
) -> str:
    headers = {
        "operation": operation,
        "changeSequence": sequence and f"{sequence:035}",
        **headers,
    }
    message = {"data": data, "beforeData": before, "headers": headers}
    return json.dumps({"magic": "atMSG", "type": "DT", "message": message})


def complete_order_envelopes(order_number: str, **item_fields: object) -> list[str]:
    """Return one envelope per source table, which together produce one golden row for the order."""
    return [
        envelope(
            image(table, EBELN=order_number, **(item_fields if table == "EKPO" else {}))
        )
        for table in QUALIFYING_IMAGES
    ]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def feed_row(
    message: str | None, offset: int, seconds: float | None = None, partition: int = 0
) -> tuple:
    """Build a change feed row. The arrival time defaults to ``offset`` seconds after ``START``."""
    return (
        None,
        message,
        "changes",
        partition,
        offset,
        at(offset if seconds is None else seconds),
    )


def feed_rows(messages: Iterable[str | None], first_offset: int = 0) -> list[tuple]:
    return [
        feed_row(message, offset)
        for offset, message in enumerate(messages, first_offset)
    ]


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def write_data_dir(
    data_dir: Path,
    mirrors: Mapping[str, Sequence[Mapping]] | None = None,
    **tables: Sequence[Sequence],
) -> str:
    """Write all input tables. Omitted tables are empty, except ``field_config``; ``mirrors`` holds row images."""
    (data_dir / "change_feed.parquet").mkdir(parents=True)
    for name, table in TABLES.items():
        rows = (
            [_typed_value(row, c, dict(table.typed)) for c in table.fields]
            for row in (mirrors or {}).get(name, ())
        )
        pq.write_table(
            _to_arrow_table(rows, to_arrow_schema(table.schema())),
            data_dir / f"{name.lower()}.parquet",
        )
    field_config = [
        (name, position, field)
        for name, table in TABLES.items()
        for position, field in enumerate(table.fields.values(), 1)
    ]
    tables = {"field_config": field_config, **tables}
    for name in _SCHEMAS.keys() - {"change_feed"}:
        pq.write_table(
            _to_arrow_table(tables.get(name, ()), pa.schema(_SCHEMAS[name])),
            data_dir / f"{name}.parquet",
        )
    append_to_feed(data_dir, tables.get("change_feed", ()))
    return str(data_dir)


def append_to_feed(data_dir: Path | str, rows: Iterable[Sequence]) -> None:
    """Append rows to the change feed in ``data_dir`` as a new Parquet file."""
    feed_dir = Path(data_dir, "change_feed.parquet")
    file_name = f"part-{len(list(feed_dir.iterdir())):04}.parquet"
    pq.write_table(
        _to_arrow_table(rows, pa.schema(_SCHEMAS["change_feed"])), feed_dir / file_name
    )


def _typed_value(row: Mapping, column: str, column_types: Mapping) -> object:
    raw_value = row.get(field_of(column))
    if raw_value is None or column not in column_types:
        return raw_value if raw_value is None else str(raw_value)
    if not str(raw_value).strip():
        return None
    return (
        date.fromisoformat(raw_value)
        if column_types[column] == DATE_TYPE
        else Decimal(raw_value)
    )


def _to_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
