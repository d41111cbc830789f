"""Tests for the output files written by batch jobs. Invalid messages are synthetic."""

import json
from datetime import date
from decimal import Decimal

from ordermill.model import ARRIVAL_ORDER, ROW_ID_COLUMNS, SEQUENCE_ORDER
from ordermill.operators.messages import parse_changes
from ordermill.operators.skew import last_per_key
from ordermill.plans.feed import fields, routing
from ordermill.plans.golden import backlog, items
from ordermill.plans.mirrors import dead_letters, loading, states
from ordermill.sinks.stores import DeadLetters, Mirror
from ordermill.sources.tables import FEED_SCHEMA, read_feed
from tests.support.builders import (
    QUALIFYING_IMAGES,
    TABLES,
    envelope,
    feed_rows,
    image,
    write_data_dir,
)
from tests.support.compare import rows_of
from tests.support.unruly import write_fuzz_data


def write_order_with_feed(data_dir, *payloads):
    return write_data_dir(
        data_dir,
        {table: [image(table)] for table in QUALIFYING_IMAGES},
        change_feed=feed_rows(payloads),
    )


def test_routing_partitions_output_by_source_table(spark, tmp_path):
    data_dir = write_order_with_feed(
        tmp_path / "data",
        *(envelope(image(table)) for table in ("EKKO", "EKBE", "EKES"))
    )
    routing.route_messages(spark, data_dir, tmp_path)
    assert sorted(path.name for path in tmp_path.glob("routed/src*")) == [
        "src_table=EKBE",
        "src_table=EKKO",
    ]


def test_discovered_fields_are_written_as_lists(spark, tmp_path):
    payloads = envelope({"B": 1, "A": 2, "Table": "X"}), envelope(
        {"A": 1, "B": 2, "Table": "X", "NEW": None}
    )
    fields.discover_fields_by_table(
        spark, write_order_with_feed(tmp_path / "data", *payloads), tmp_path
    )
    assert rows_of(spark.read.text(str(tmp_path / "field_lists"))) == [
        ("X=B,A,Table,NEW",)
    ]


def test_archive_load_is_idempotent(spark, tmp_path):
    versions = [(2, "1"), (2, "7"), (1, "9"), (None, "8"), (3, "n/a")]
    lines = [
        envelope(image("EKET", MENGE=quantity), sequence=sequence)
        for sequence, quantity in versions
    ]
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive/a.jsonl").write_text(
        "\n".join([*lines, "cut off {", envelope(image("EKES"))])
    )
    (tmp_path / "archive/b.jsonl").write_text("\n".join(reversed(lines)))
    for _ in range(2):
        loaded_df = loading.load_archive(
            spark, str(tmp_path / "archive"), list(TABLES.values()), tmp_path
        )
        assert rows_of(loaded_df, "src_table", "menge") == [("EKET", Decimal(7))]
        assert rows_of(DeadLetters(spark, tmp_path).read(), "reason") == [
            ("bad_value",),
            ("malformed_json",),
        ]


def test_log_compaction_preserves_latest_row_per_key(spark, tmp_path):
    def get_latest_rows(df):
        return rows_of(
            last_per_key(parse_changes(df), ROW_ID_COLUMNS, ARRIVAL_ORDER),
            *ROW_ID_COLUMNS,
            "msg_value"
        )

    data_dir, _ = write_fuzz_data(tmp_path / "data")
    loading.mirror_log_compaction(spark, data_dir, tmp_path)
    compacted_df = spark.read.schema(FEED_SCHEMA).parquet(
        str(tmp_path / "compacted_log")
    )
    assert get_latest_rows(compacted_df) == get_latest_rows(read_feed(spark, data_dir))


def test_dead_letter_replay_writes_typed_rows_and_retains_unrepairable_messages(
    spark, tmp_path
):
    repairable = envelope(
        image("EKET", MENGE="1,5-", EINDT="11.03.2024", UZEIT="10:00:00")
    )
    unrepairable = envelope(image("EKET", ETENR="0002", MENGE="n/a"))
    dead_letters.dead_letter_repair_replay(
        spark,
        write_order_with_feed(tmp_path / "data", repairable, unrepairable),
        tmp_path,
    )
    repaired_df = Mirror(spark, tmp_path, TABLES["EKET"]).read(
        ["menge", "eindt", "uzeit"]
    )
    assert rows_of(repaired_df) == [(Decimal("-1.5"), date(2024, 3, 11), "10:00:00")]
    assert rows_of(DeadLetters(spark, tmp_path).read(), "msg_value") == [
        (unrepairable,)
    ]


def test_out_of_order_update_does_not_restore_deleted_row(spark, tmp_path):
    for operation, sequence in (("DELETE", 5), ("UPDATE", 4)):
        data_dir = write_order_with_feed(
            tmp_path / operation, envelope(image("EKBE"), operation, sequence)
        )
        assert states.history_mirror_with_deletes(spark, data_dir, tmp_path).isEmpty()
    assert (
        len(Mirror(spark, tmp_path, TABLES["EKBE"], order=SEQUENCE_ORDER).log.live())
        == 2
    )


def test_change_set_output_contains_updated_values(spark, tmp_path):
    data_dir = write_order_with_feed(
        tmp_path / "data", envelope(image("EKPV", LPRIO="09"))
    )
    backlog.golden_change_set(spark, data_dir, tmp_path)
    (row,) = spark.read.parquet(str(tmp_path / "change_set")).collect()
    assert (row.change_type, row.changed_columns) == (
        "update",
        ["sto_line_delv_priority"],
    )
    assert row.sto_line_delv_priority == "09"


def test_orders_are_exported_as_json_documents(spark, tmp_path):
    items.order_nested_export(spark, write_order_with_feed(tmp_path / "data"), tmp_path)
    ((line,),) = rows_of(spark.read.text(str(tmp_path / "orders")))
    schedule = [{"etenr": "0001", "eindt": "2024-03-08", "menge": 4}]
    item = {
        "ebelp": "00010",
        "matnr": None,
        "menge": 4,
        "delivery_docs": 1,
        "schedule": schedule,
    }
    assert json.loads(line) == {
        "ebeln": "4500000001",
        "bsart": "UB",
        "reswk": "P001",
        "order_items": [item],
    }
