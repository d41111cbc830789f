"""Tests for parsing, routing and validating individual messages. Malformed payloads are synthetic."""

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from ordermill.model import HEADERS, ITEMS, SCHEDULE, SHIPPING, TABLES
from ordermill.operators.images import (
    BEFORE_VALUES,
    VALUES,
    flatten,
    image_layouts,
    parse_whole_messages,
)
from ordermill.operators.messages import (
    may_name_unknown_table,
    parse_changes,
    parse_messages,
)
from ordermill.sources.tables import FEED_SCHEMA
from tests.support.builders import TABLES as CONFIGURED_TABLES
from tests.support.builders import at, envelope, feed_rows, create_df, image

HEADER = envelope(image("EKKO"))
ESCAPED_NAME = HEADER.replace('"Table": "EKKO"', r'"\u0054able": "\u0045KKO"')

OUTCOMES = {
    "null text": (None, "malformed_json"),
    "empty text": ("", "malformed_json"),
    "cut off": (HEADER[:-1], "malformed_json"),
    "trailing text": (HEADER + " x", "malformed_json"),
    "trailing bracket": (HEADER + "]", "malformed_json"),
    "two objects": (HEADER + "," + HEADER, "malformed_json"),
    "array of one": (f"[{HEADER}]", "malformed_json"),
    "JSON null": ("null", "malformed_json"),
    "JSON number": ("7", "malformed_json"),
    "JSON string": (json.dumps(HEADER), "malformed_json"),
    "single quotes": (HEADER.replace('"', "'"), "malformed_json"),
    "raw line break in a value": (HEADER.replace("UB", "U\nB"), "malformed_json"),
    "bad escape in a checked value": (
        HEADER.replace("2024-03-01", r"\q"),
        "malformed_json",
    ),
    "missing comma in the image": (
        HEADER.replace(', "BSART"', ' "BSART"'),
        "malformed_json",
    ),
    "bare word in the headers": (
        HEADER.replace('"UPDATE"', "UPDATE"),
        "malformed_json",
    ),
    "trailing comma in the image": (
        HEADER.replace('"EKKO"}', '"EKKO",}'),
        "malformed_json",
    ),
    "broken before-image": (
        HEADER.replace('"beforeData": null', '"beforeData": {"A": }'),
        "malformed_json",
    ),
    "not a number": (HEADER.replace('"2024-03-01"', "NaN"), "malformed_json"),
    "fraction as a name": (
        HEADER.replace('"BSART"', '"A": 1.0, 1.5'),
        "malformed_json",
    ),
    "fraction with a leading zero": (
        HEADER.replace('"P001"', "01.5"),
        "malformed_json",
    ),
    "empty object": ("{}", "no_table"),
    "message is text": ('{"message": "EKKO"}', "no_table"),
    "image is null": (envelope(None), "no_table"),
    "image is empty text": (envelope(""), "no_table"),
    "image is a list": (envelope([image("EKKO")]), "no_table"),
    "table only in the before-image": (envelope({}, before=image("EKKO")), "no_table"),
    "table field in lower case": (envelope({"table": "EKKO"}), "no_table"),
    "table in lower case": (envelope(image("ekko")), "unknown_table"),
    "table padded": (envelope(image("EKKO ")), "unknown_table"),
    "table empty": (envelope(image("")), "unknown_table"),
    "table is a number": (envelope({"Table": 5}), "unknown_table"),
    "table repeated": (
        HEADER.replace('"EKKO"', '"EKKO", "Table": "EKES"'),
        "unknown_table",
    ),
    "key blank": (envelope(image("EKPO", EBELP="  ")), "missing_key"),
    "key null and value bad": (
        envelope(image("EKBE", BUZEI=None, MENGE="x")),
        "missing_key",
    ),
    "trailing minus": (envelope(image("EKET", WEMNG="12.000-")), "bad_value"),
    "too many digits": (envelope(image("EKET", MENGE="12345678901")), "bad_value"),
    "too many decimals": (envelope(image("EKPO", NETPR="1.234")), "bad_value"),
    "padded number": (envelope(image("EKPO", MENGE=" 1")), "bad_value"),
    "foreign digits": (envelope(image("EKPO", MENGE="١٢")), "bad_value"),
    "tab is not blank": (envelope(image("EKPO", MENGE="\t")), "bad_value"),
    "no such day": (envelope(image("EKKO", BEDAT="2023-02-29")), "bad_value"),
    "year zero": (envelope(image("EKKO", AEDAT="0000-01-01")), "bad_value"),
    "short date": (envelope(image("EKKO", AEDAT="2024-3-1")), "bad_value"),
    "plain": (HEADER, "stored"),
    "surrounded by white space": (f"\n {HEADER}\t", "stored"),
    "name written with escapes": (ESCAPED_NAME, "stored"),
    "placeholder date": (envelope(image("EKET", EINDT="0101-01-01")), "stored"),
    "blank and integer values": (
        envelope(image("EKET", MENGE=" ", WEMNG=12)),
        "stored",
    ),
    "bad value in a field without a type": (
        envelope(image("EKPV", MENGE="n/a")),
        "stored",
    ),
    "before-image is a list": (envelope(image("EKKO"), before=[1, {"a": 2}]), "stored"),
    "headers are text": (
        json.dumps({"message": {"headers": "x", "data": image("EKKO")}}),
        "stored",
    ),
}

PARSERS = {
    "few fields": parse_messages,
    "configured fields": lambda feed_df: parse_whole_messages(
        feed_df, list(CONFIGURED_TABLES.values())
    ),
    "nothing configured": lambda feed_df: parse_whole_messages(feed_df, TABLES),
}


def make_feed(spark, *payloads):
    return create_df(spark, feed_rows(payloads), FEED_SCHEMA)


def collect_by_offset(messages_df):
    return messages_df.orderBy("msg_offset").toArrow().to_pylist()


@pytest.mark.parametrize("parse", PARSERS.values(), ids=PARSERS)
def test_classifies_message_outcomes(spark, parse):
    rows = collect_by_offset(
        parse(make_feed(spark, *(payload for payload, _ in OUTCOMES.values())))
    )
    actual = {case: row["outcome"] for case, row in zip(OUTCOMES, rows, strict=True)}
    assert actual == {case: outcome for case, (_, outcome) in OUTCOMES.items()}


@pytest.mark.parametrize("parse", PARSERS.values(), ids=PARSERS)
def test_matches_strict_json_parser_on_mutated_payloads(spark, parse):
    def parse_strict(payload):
        try:
            node = json.loads(payload)
        except ValueError:
            node = None
        if not isinstance(node, dict):
            return True, None
        for key in ("message", "data", "Table"):
            node = node.get(key) if isinstance(node, dict) else None
        return False, node

    wrong_types = json.dumps(
        {
            "message": {"headers": "x", "beforeData": [1], "data": image("EKPV")},
            "type": {"a": 1},
        }
    )
    payloads = [
        payload[:position] + inserted + payload[position + num_removed :]
        for payload in (
            envelope(image("EKKO", NESTED={"a": [1, 2]}), before=image("EKPV")),
            wrong_types,
        )
        for position in range(len(payload))
        for inserted in ("", *'{}[]",:x1\n\\')
        for num_removed in (0, 1, len(payload))
    ]
    parsed_df = parse(make_feed(spark, *payloads)).selectExpr(
        "msg_value", "outcome = 'malformed_json'", "src_table"
    )
    assert [
        row.msg_value
        for row in parsed_df.collect()
        if row[1:] != parse_strict(row.msg_value)
    ] == []


def test_row_key_concatenates_key_fields_in_order(spark):
    (row,) = collect_by_offset(
        parse_messages(make_feed(spark, envelope(dict(sorted(image("EKBE").items())))))
    )
    assert row["row_key"] == "4500000001|00010|00|8|2024|0080000001|0001"


def test_headers_are_parsed_or_null_when_invalid(spark):
    times = [
        "2024-03-04T00:00:01.500",
        "2024-03-04T24:00:00.000",
        "2024-03-04 00:00:01.500",
        "2024-03-04T00:00:01",
    ]
    payloads = [
        envelope(image("EKKO"), timestamp=time, transactionId=" ") for time in times
    ]
    rows = collect_by_offset(
        parse_messages(
            make_feed(spark, *payloads, envelope(image("EKKO"), changeSequence="17"))
        )
    )
    assert [row["commit_time"] for row in rows] == [at(1.5), None, None, None, None]
    assert [row["change_sequence"] for row in rows] == [*["1".zfill(35)] * 4, None]
    assert {row["transaction_id"] for row in rows} == {None}


def test_before_image_must_be_json_object(spark):
    payloads = [
        envelope(image("EKKO"), before=before)
        for before in ({}, {"A": 1}, None, "", "text", [], 0)
    ]
    rows = collect_by_offset(parse_messages(make_feed(spark, *payloads)))
    assert [row["has_before"] for row in rows] == [
        True,
        True,
        False,
        False,
        False,
        False,
        False,
    ]


def test_raw_payload_prefilter_keeps_escaped_table_names(spark):
    assert parse_changes(make_feed(spark, ESCAPED_NAME), [HEADERS]).count() == 1
    unknown_table_payloads = [
        payload for payload, outcome in OUTCOMES.values() if outcome == "unknown_table"
    ]
    feed_df = make_feed(
        spark, HEADER, ESCAPED_NAME.replace("KKO", "KES"), *unknown_table_payloads
    )
    assert (
        feed_df.filter(may_name_unknown_table()).count()
        == len(unknown_table_payloads) + 1
    )


@pytest.mark.parametrize(
    "names", [("A", "B", "Table"), ("A", "B"), ("B", "A", "B", "a", "x.`y`"), ()]
)
def test_configured_field_values_match_standard_json_parser(spark, names):
    images = [
        '{"A": "1", "B": " ", "Table": "EKPV"}',
        '{"A": "1", "B": null, "Table": "EKPV", "NEW": {"A": "inner"}}',
        '{"Table": "EKPV", "B": 0, "A": "\\u00e4\\"", "a": "lower", "x.`y`": "odd"}',
        '{"A": "first", "B": "2", "Table": "EKPV", "A": "last"}',
        '{"B": "first", "B": null, "Table": "EKPV", "A": {"k": [1, true]}}',
        '{"Table": "EKPV"}',
    ]

    def get_expected_values(image_json):
        values = map(json.loads(image_json).get, names)
        return [
            (
                v
                if v is None or isinstance(v, str)
                else json.dumps(v, separators=(",", ":"))
            )
            for v in values
        ]

    payloads = [
        f'{{"message": {{"data": {new}, "beforeData": {old}}}}}'
        for new, old in zip(images, ["null", *images])
    ]
    table = replace(SHIPPING, configured=names)
    rows = collect_by_offset(
        parse_whole_messages(make_feed(spark, *payloads), [table], with_before=True)
    )
    assert [row[VALUES] for row in rows] == list(map(get_expected_values, images))
    assert [row[BEFORE_VALUES] for row in rows] == [
        None,
        *map(get_expected_values, images[:-1]),
    ]


def test_flatten_casts_values_and_includes_unconfigured_key_columns(spark):
    table = SCHEDULE.carrying(["UZEIT", "MENGE", "menge", "ABSENT"])
    payloads = [
        envelope(image("EKET", UZEIT="10:12:00", WEMNG=" ", menge="9", OTHER="x")),
        envelope(image("EKPO")),
    ]
    (row,) = collect_by_offset(
        flatten(
            parse_whole_messages(make_feed(spark, *payloads), [table, ITEMS]), table
        )
    )
    assert {column: row[column] for column in table.fields} == {
        "ebeln": "4500000001",
        "ebelp": "00010",
        "etenr": "0001",
        "eindt": date(2024, 3, 8),
        "menge": Decimal("4.000"),
        "wemng": None,
        "uzeit": "10:12:00",
        "absent": None,
    }


def test_image_layouts_list_only_top_level_fields(spark):
    payloads = [
        envelope({"B": None, "Table": "ekes", "N": {"inner": 1}}, before={"OLD": 1}),
        envelope({"A": 1}),
    ]
    (row,) = collect_by_offset(image_layouts(make_feed(spark, *payloads)))
    assert (row["src_table"], row["names"]) == ("ekes", ["B", "Table", "N"])


@pytest.mark.parametrize("parse", [parse_messages, parse_whole_messages])
def test_unquoted_numbers_preserve_original_text(spark, parse):
    outcomes = {
        "12345678.125": "stored",
        "5.000": "stored",
        "-0": "stored",
        "1e3": "bad_value",
        "1.5000": "bad_value",
        "-2E-2": "bad_value",
        '{"net":1.50,"parts":[1e3,2,"3.0"]}': "bad_value",
    }
    item_text = 'looks like "A": 1.50, \\' * 3_000
    template = envelope(image("EKPO", TXZ01=item_text, MENGE="NUMBER"))
    feed_df = create_df(
        spark,
        feed_rows(template.replace('"NUMBER"', f"{text} ") for text in outcomes),
        FEED_SCHEMA,
    )
    rows = parse(feed_df, [ITEMS], ["TXZ01"]).orderBy("msg_offset").collect()
    assert [(row.image.MENGE, row.outcome) for row in rows] == list(outcomes.items())
    assert {(row.image.TXZ01, row.operation, row.has_before) for row in rows} == {
        (item_text, "UPDATE", False)
    }
