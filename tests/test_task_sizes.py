"""Tests that no task buffers or rereads uncompressed envelopes, which far exceed their file size. Data is synthetic."""

import random
from decimal import Decimal

import pytest

from ordermill.operators import repeats
from ordermill.plans.feed import routing
from ordermill.plans.mirrors import loading
from ordermill.streaming import ingest, strays
from tests.support.builders import (
    TABLES,
    envelope,
    feed_rows,
    image,
    complete_order_envelopes,
    write_data_dir,
)
from tests.support.compare import rows_of
from tests.support.tasks import measure_task_peaks

MESSAGES, TEXT_BYTES = 200, 10_000_000
PADDING = TEXT_BYTES // MESSAGES


@pytest.fixture
def data_dir(tmp_path):
    items = (
        image("EKPO", EBELN="A", EBELP=f"1{n:04}", TXZ01=f"{n:x<{PADDING}}")
        for n in range(MESSAGES)
    )
    payloads = [
        *complete_order_envelopes("A"),
        *map(envelope, items),
        "cut off {",
        envelope(image("EKES")),
    ]
    return write_data_dir(tmp_path / "data", change_feed=feed_rows(payloads))


@pytest.mark.parametrize(
    ("stream", "rows"),
    [
        (ingest.feed_deduplicate_stream, MESSAGES + 5),
        (ingest.cdc_mirror_ingest_stream, MESSAGES + 5),
        (ingest.cdc_to_golden_stream, 1),
        (ingest.golden_replace_orders_stream, 1),
        (strays.unroutable_recovery_stream, 1),
    ],
)
def test_stream_tasks_do_not_read_uncompressed_batches(
    spark, data_dir, tmp_path, stream, rows
):
    def run():
        assert stream(spark, data_dir).count() == rows

    assert measure_task_peaks(spark, tmp_path / "log", run).read < TEXT_BYTES / 4


def test_routing_does_not_sort_envelopes_in_untuned_session(spark, data_dir, tmp_path):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    session.conf.set(conf_key, "0")
    assert (
        measure_task_peaks(
            session,
            tmp_path / "log",
            lambda: routing.route_messages(session, data_dir, tmp_path),
        ).memory
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "routed")).count() == MESSAGES + 5
    assert session.conf.get(conf_key) == "0"


def load_lines(spark, base_dir, lines):
    (base_dir / "archive").mkdir()
    (base_dir / "archive/lines.jsonl").write_text("\n".join(lines))
    return rows_of(
        loading.load_archive(
            spark, str(base_dir / "archive"), list(TABLES.values()), base_dir
        ),
        "menge",
    )


def test_archive_load_does_not_shuffle_payloads_when_sequence_determines_latest(
    spark, tmp_path
):
    def make_line(i):
        padding = random.Random(i).randbytes(PADDING // 2).hex()
        return envelope(
            image("EKPO", EBELP=f"{i // 2:05}", MENGE=str(i), TXZ01=padding),
            sequence=i + 1,
        )

    def run():
        loaded_rows = load_lines(
            spark, tmp_path, [make_line(i) for i in range(MESSAGES)] * 2
        )
        assert sorted(loaded_rows) == [(Decimal(i),) for i in range(1, MESSAGES, 2)]

    assert measure_task_peaks(spark, tmp_path / "log", run).shuffled < TEXT_BYTES / 100


@pytest.mark.parametrize("bitmap_words", [1, repeats.BITMAP_WORDS])
def test_archive_load_breaks_sequence_ties_across_partitions(
    spark, tmp_path, monkeypatch, bitmap_words
):
    monkeypatch.setattr(loading, "TEXT_BYTES_PER_TASK", 10_000)
    monkeypatch.setattr(repeats, "BITMAP_WORDS", bitmap_words)
    versions = [("0001", None, quantity) for quantity in range(100, 300)]
    versions += [
        ("0002", 2, 3),
        ("0002", 2, 5),
        ("0002", 2, 5),
        ("0002", 1, 9),
        ("0003", 1, 1),
        ("0003", None, 2),
    ]
    random.Random(0).shuffle(versions)
    lines = [
        envelope(image("EKET", ETENR=line_no, MENGE=str(qty)), sequence=seq)
        for line_no, seq, qty in versions
    ]
    assert sorted(load_lines(spark, tmp_path, lines)) == [
        (Decimal(1),),
        (Decimal(5),),
        (Decimal(299),),
    ]
