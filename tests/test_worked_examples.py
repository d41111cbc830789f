"""Tests for the history jobs, using a few synthetic orders and hand-calculated expected results."""

from datetime import date

from ordermill.functions.times import SECONDS_PER_DAY
from ordermill.plans.feed.integrity import before_image_breaks
from ordermill.plans.golden import backlog
from ordermill.plans.mirrors.states import header_version_history
from ordermill.plans.supply.lateness import late_receipt_model
from tests.support.builders import (
    QUALIFYING_IMAGES,
    at,
    envelope,
    feed_row,
    feed_rows,
    image,
    write_data_dir,
)
from tests.support.compare import rows_of

ONE_ORDER = {table: [image(table)] for table in QUALIFYING_IMAGES}


def write_order_with_changes(data_dir, *changes):
    """Write one order and a feed of (arrival time in seconds, row image) changes, duplicating the first message."""
    feed = [
        feed_row(envelope(row), offset, seconds)
        for offset, (seconds, row) in enumerate(changes)
    ]
    return write_data_dir(data_dir, ONE_ORDER, change_feed=feed + feed[:1])


def collect_sorted_utc(df, *columns):
    return sorted(zip(*df.select(*columns).toArrow().to_pydict().values()))


def test_window_replay_keeps_last_write_and_omits_transient_rows(spark, tmp_path):
    data_dir = write_order_with_changes(
        tmp_path,
        (1, image("EKBE", BELNR="fleeting")),
        (2, image("EKBE", BELNR="stale")),
        (14, image("EKBE", BELNR="fleeting", MENGE="0")),
        (15, image("EKBE", BELNR="stale", MENGE="0")),
        (16, image("EKPV", LPRIO="09")),
        (50, image("EKKO", BSART="NB")),
    )
    replayed_df = backlog.golden_window_replay(spark, data_dir)
    assert collect_sorted_utc(
        replayed_df, "delv_doc", "sto_line_delv_priority", "po_type", "refreshed_at"
    ) == [
        ("0080000001", "09", "UB", at(30)),
        ("stale", "02", "UB", at(15)),
    ]


def test_daily_history_merges_consecutive_days_with_same_state(spark, tmp_path):
    data_dir = write_order_with_changes(
        tmp_path,
        (0, image("EKKO")),
        (1 * SECONDS_PER_DAY, image("EKPV", LPRIO="undone the same day")),
        (2 * SECONDS_PER_DAY - 1, image("EKPV")),
        (2 * SECONDS_PER_DAY, image("EKKO", BSART="NB")),
        (4 * SECONDS_PER_DAY, image("EKKO")),
        (6 * SECONDS_PER_DAY, image("EKPV", LPRIO=None)),
    )
    history_df = backlog.golden_daily_history(spark, data_dir)
    assert rows_of(history_df, "first_day", "last_day", "sto_line_delv_priority") == [
        (date(2024, 3, 4), date(2024, 3, 5), "02"),
        (date(2024, 3, 8), date(2024, 3, 9), "02"),
        (date(2024, 3, 10), date(2024, 3, 10), None),
    ]


def test_first_appearance_identifies_change_that_completes_order(spark, tmp_path):
    tables = ["EKBE", "EKPV", "EKKO", "EKPO", "EKET", "EKPO"]
    changes = [image(table, EBELN="new") for table in tables]
    changes += [
        image("EKKO", EBELN="new", BSART="NB"),
        image("EKKO", EBELN="never"),
        image("EKKO"),
    ]
    result_df = backlog.golden_first_appearance(
        spark, write_order_with_changes(tmp_path, *enumerate(changes))
    )
    assert collect_sorted_utc(result_df, "*") == [
        ("never", at(7), None, None, None),
        ("new", at(0), at(4), "EKET", 5),
    ]


def test_detects_mismatch_between_before_image_and_previous_change(spark, tmp_path):
    def make_shipping_image(priority, route):
        return image(
            "EKPV", LPRIO=priority, ROUTE=route, ATT_Rep_Time=f"{priority}{route}"
        )

    payloads = [
        envelope(
            make_shipping_image("03", "R3"),
            sequence=4,
            before=make_shipping_image("lost", "lost"),
        ),
        envelope(make_shipping_image("01", "R1"), "INSERT", 1),
        envelope(
            make_shipping_image("02", "R2"),
            sequence=2,
            before=make_shipping_image("01", None),
        ),
        envelope(make_shipping_image("lost", "lost"), sequence=2),
        envelope(
            make_shipping_image("04", "R4"),
            "DELETE",
            5,
            before=make_shipping_image("other", "other"),
        ),
    ]
    mismatches_df = before_image_breaks(
        spark, write_data_dir(tmp_path, change_feed=feed_rows(payloads))
    )
    assert rows_of(mismatches_df) == [
        ("EKPV", "4500000001|00010", f"{4:035}", f"{2:035}", ["LPRIO", "ROUTE"])
    ]


def test_header_versions_follow_sequence_order_and_skip_unchanged_rows(spark, tmp_path):
    def make_change(sequence, operation="UPDATE", **fields):
        commit_time = f"2024-03-04T00:00:0{sequence or 0}.000"
        return envelope(
            image("EKKO", **fields), operation, sequence, timestamp=commit_time
        )

    payloads = [
        make_change(4, "DELETE", FRGKE="R"),
        make_change(3, FRGKE="R"),
        make_change(2, FRGKE="R"),
        make_change(1),
    ]
    payloads.append(make_change(None, LOEKZ="L"))
    history_df = header_version_history(
        spark, write_data_dir(tmp_path, ONE_ORDER, change_feed=feed_rows(payloads))
    )
    assert collect_sorted_utc(
        history_df,
        "version_no",
        "frgke",
        "is_deleted",
        "valid_from",
        "valid_to",
        "is_current",
    ) == [
        (1, None, False, None, at(2), False),
        (2, "R", False, at(2), at(4), False),
        (3, "R", True, at(4), None, True),
    ]


def test_item_is_late_when_first_receipt_is_after_earliest_due_date(spark, tmp_path):
    def make_receipt(order, day, **fields):
        return image(
            "EKBE",
            EBELN=order,
            BELNR=day,
            BUDAT=day,
            **{"VGABE": "1", "BWART": "101", **fields},
        )

    orders = ["on time 3", "late 4", "late 2", "reversed 5", "undated 6"]
    due_dates = {"0001": "2024-03-20", "0002": "2024-03-08", "0003": "0101-01-01"}
    mirrors = {
        "EKPO": [image("EKPO", EBELN=order) for order in [*orders, "never due"]],
        "EKET": [
            image("EKET", EBELN=order, ETENR=line, EINDT=day)
            for order in orders
            for line, day in due_dates.items()
        ],
        "EKBE": [
            *(make_receipt("on time 3", day) for day in ("2024-03-08", "2024-03-30")),
            *(make_receipt("late 4", day) for day in ("2024-03-09", "0101-01-01")),
            make_receipt("late 2", "2024-03-09"),
            make_receipt("late 2", "2024-03-01", VGABE="6"),
            make_receipt("reversed 5", "2024-03-09", BWART="102"),
            make_receipt("undated 6", "2024-02-30"),
        ],
    }
    assert rows_of(
        late_receipt_model(spark, write_data_dir(tmp_path, mirrors)),
        "ebeln",
        "data_split",
        "is_late",
    ) == [
        ("late 2", "test", True),
        ("late 4", "train", True),
        ("on time 3", "train", False),
        ("reversed 5", "open", None),
        ("undated 6", "open", None),
    ]
