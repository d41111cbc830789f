"""Tests for the golden query and output table, using rows whose results can be verified by hand."""

import pytest
from ordermill.operators.golden import LINE_AMOUNT, UNIT_PRICE
from ordermill.plans.golden import build
from ordermill.sources.derived import initial_golden_rows
from tests.support.builders import (
    QUALIFYING_IMAGES,
    at,
    envelope,
    feed_rows,
    image,
    write_data_dir,
)
from tests.support.compare import rows_of

# Order -> table -> field overrides for each row, relative to a baseline order that yields one golden row.
ORDERS = {
    "plain": {},
    "other type": {"EKKO": [{"BSART": "NB"}]},
    "no header": {"EKKO": []},
    "no line": {"EKET": []},
    "no shipping": {"EKPV": []},
    "no delivery": {
        "EKBE": [
            {"MENGE": "0"},
            {"BUZEI": "2", "MENGE": None},
            {"BUZEI": "3", "BEWTP": "E"},
        ]
    },
    "deleted": {"EKKO": [{"LOEKZ": "L"}]},
    "fan-out": {
        "EKET": [{}, {"ETENR": "0002"}],
        "EKBE": [{}, {"BUZEI": "0002"}, {"BELNR": "2", "MENGE": "-1"}],
    },
    "no texts": {"EKPO": [{"BSTAE": "Z2", "EVERS": None}]},
    "zero": {"EKPO": [{"MENGE": "0", "NETPR": None}]},
    "no quantity": {"EKPO": [{"MENGE": None}]},
    "negative half": {"EKPO": [{"MENGE": "3", "NETPR": "-2.50"}]},
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    mirrors = {
        table: [
            image(table, EBELN=order, **row)
            for order, overrides in ORDERS.items()
            for row in overrides.get(table, [{}])
        ]
        for table in QUALIFYING_IMAGES
    }
    return write_data_dir(
        tmp_path_factory.mktemp("golden"),
        mirrors,
        t163m=[
            ("Z1", "E", "Confirmed"),
            ("Z1", "D", "Bestätigt"),
            ("Z2", "D", "Offen"),
        ],
        t027b=[("01", "E", "Chilled")],
        refresh_requests=[
            (n, order, at(0))
            for n, order in enumerate(["plain", "plain", "plain ", None])
        ],
        change_feed=feed_rows(
            [envelope(image("T163M", BSTAE="Z2", SPRAS="E", BSBEZ="Open"))]
        ),
    )


@pytest.fixture(scope="module")
def golden(spark, data_dir):
    rows_by_order = {}
    for row in initial_golden_rows(spark, data_dir).collect():
        rows_by_order.setdefault(row.po_doc, []).append(row)
    return rows_by_order


def test_excludes_only_non_qualifying_orders(golden):
    assert set(ORDERS) - set(golden) == {
        "other type",
        "no header",
        "no line",
        "no delivery",
    }


def test_one_row_per_schedule_line_and_delivery_document(golden):
    keys = sorted(
        (row.delv_doc, row.po_line_sched_line_item) for row in golden["fan-out"]
    )
    assert keys == [
        ("0080000001", "0001"),
        ("0080000001", "0002"),
        ("2", "0001"),
        ("2", "0002"),
    ]


def test_shipping_data_and_english_descriptions_are_optional(golden):
    def get_optional_fields(order):
        (row,) = golden[order]
        return row.sto_line_delv_priority, row.sto_ship_descr, row.sto_ship_instrn

    assert get_optional_fields("plain") == ("02", "Confirmed", "Chilled")
    assert get_optional_fields("no shipping") == (None, "Confirmed", "Chilled")
    assert get_optional_fields("no texts") == ("02", None, None)


@pytest.mark.parametrize(
    ("order", "unit_price", "line_amount"),
    [
        ("plain", 2.625, 11),
        ("zero", 0, None),
        ("no quantity", None, None),
        ("negative half", -2.5 / 3, -3),
    ],
)
def test_computes_unit_price_and_line_amount(golden, order, unit_price, line_amount):
    (row,) = golden[order]
    assert (row[UNIT_PRICE], row[LINE_AMOUNT]) == (unit_price, line_amount)


def test_golden_single_order_returns_only_requested_order(spark, data_dir):
    assert build.golden_single_order(spark, data_dir, "fan-out").count() == 4
    assert build.golden_single_order(spark, data_dir, "unknown").count() == 0
