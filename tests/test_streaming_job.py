"""Tests for the streaming job: checkpoints, late data, window finalization and incremental writes."""

import time
from dataclasses import replace

import pytest

from ordermill.functions.times import SECONDS_PER_HOUR
from ordermill.settings import folder_settings
from ordermill.streaming import closed_windows, monitors
from ordermill.streaming.closed_windows import closed_order_windows_stream
from tests.support.builders import (
    append_to_feed,
    envelope,
    feed_row,
    feed_rows,
    image,
    write_data_dir,
)
from tests.support.compare import rows_of


@pytest.fixture
def data_dir(tmp_path):
    return write_data_dir(tmp_path / "data")


@pytest.fixture
def settings(data_dir, tmp_path):
    return folder_settings(data_dir, tmp_path / "out")


def test_streams_sharing_output_dir_track_progress_independently(
    spark, data_dir, tmp_path
):
    append_to_feed(data_dir, feed_rows([envelope(image("EKKO"))]))
    for stream in (
        monitors.changed_order_windows_stream,
        monitors.message_outcome_counts_stream,
    ):
        assert stream(spark, data_dir, tmp_path / "out").count() == 1


def test_late_change_merges_two_sessions_after_compaction(
    spark, data_dir, settings, monkeypatch
):
    monkeypatch.setattr(
        monitors, "settings_for", lambda *_: replace(settings, compact_after=1)
    )
    sessions = []
    for offset, seconds in enumerate([0, 600, 901, 300]):
        append_to_feed(data_dir, [feed_row(envelope(image("EKKO")), offset, seconds)])
        sessions.append(
            rows_of(monitors.order_change_sessions_stream(spark, data_dir), "changes")
        )
    assert sessions == [[(1,)], [(1,), (1,)], [(1,), (1,), (1,)], [(1,), (3,)]]


def test_windows_are_emitted_once_and_only_after_closing(spark, data_dir, tmp_path):
    def process_changes(*changes):
        messages = [
            (envelope(image("EKKO", EBELN=order), timestamp=ts), seconds)
            for order, ts, seconds in changes
        ]
        append_to_feed(
            data_dir, [feed_row(payload, seconds) for payload, seconds in messages]
        )
        return [
            order
            for (order,) in rows_of(
                closed_order_windows_stream(spark, data_dir, tmp_path), "ebeln"
            )
        ]

    assert process_changes(
        ("A", None, 0),
        ("B", None, 500),
        ("wrong clock", "2099-01-01T00:00:00.000", 700),
    ) == ["A"]
    assert process_changes(
        ("late", "2024-03-04T00:00:01.000", 1_900), ("open", None, 2_000)
    ) == ["A", "B", "wrong clock"]
    assert rows_of(
        spark.read.parquet(str(tmp_path / "closed_windows/late")), "ebeln"
    ) == [("late",)]


def test_closed_windows_respect_batch_size_and_capture_late_changes(
    spark, data_dir, settings, monkeypatch
):
    small_batch_settings = replace(
        settings, feed=replace(settings.feed, max_batch_bytes=1)
    )
    monkeypatch.setattr(closed_windows, "settings_for", lambda *_: small_batch_settings)
    for order, seconds in {"closed": 0, "open": 2_000, "late": 1}.items():
        time.sleep(0.02)
        append_to_feed(
            data_dir, [feed_row(envelope(image("EKKO", EBELN=order)), seconds)]
        )
    assert rows_of(closed_order_windows_stream(spark, data_dir), "ebeln") == [
        ("closed",)
    ]
    assert rows_of(
        spark.read.parquet(f"{settings.output_dir}/closed_windows/late"), "ebeln"
    ) == [("late",)]


@pytest.mark.parametrize(
    "stream",
    [monitors.order_change_sessions_stream, monitors.item_header_arrival_join_stream],
)
def test_incremental_batch_rewrites_only_affected_time_ranges(
    spark, data_dir, tmp_path, stream
):
    item, header = (envelope(image(table), "INSERT") for table in ("EKPO", "EKKO"))
    append_to_feed(
        data_dir, [feed_row(item, i, 5 * SECONDS_PER_HOUR * i) for i in range(200)]
    )
    rows_before = rows_of(stream(spark, data_dir, tmp_path / "out"))
    append_to_feed(
        data_dir,
        [feed_row(header, 200 + i, 5 * SECONDS_PER_HOUR * i - 10) for i in (1, 198)],
    )
    rows_after = rows_of(stream(spark, data_dir, tmp_path / "out"))
    assert len(rows_after) == 200 and len(set(rows_after) - set(rows_before)) == 2
    (delta_commit_dir,) = tmp_path.glob("out/*/result/*/*/commit=*-delta-*")
    assert spark.read.parquet(str(delta_commit_dir)).count() <= 4
