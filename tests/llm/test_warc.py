"""Tests for WARC writing and recovery, using synthetic pages and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import tracemalloc
import zlib
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import warc_format
from ordermill.llm.queries import archived_pages, read_table
from ordermill.llm.warc import read_archives, resolve_revisits, write_archives
from ordermill.llm.warc_format import (
    ByteSource,
    Gap,
    Record,
    serialize_record,
    recover_records,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, sorted_rows, random_text

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = [random_text(seed, 30).encode() for seed in range(5)]
RECORDS = [serialize_record({"WARC-Type": "resource"}, block) for block in BLOCKS]


def expected_index(pages, min_revisit_bytes: int = 0) -> list[tuple]:
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first_id = min(
            {
                other_id
                for other_id, _, other_html in pages
                if (other_html or "") == (html or "")
            }
            - {None},
            default=None,
        )
        is_revisit = first_id != page_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append(
            (
                page_id,
                len(payload),
                digest,
                *(("revisit", first_id) if is_revisit else ("response", None)),
            )
        )
    return sorted_rows(rows)


@pytest.mark.parametrize("min_revisit_bytes", [0, 10])
def test_pages_round_trip(spark, tmp_path, min_revisit_bytes):
    urls = [
        None,
        "",
        "http://example.org/ü a\r\nWARC-Type: x",
        "http://example.org/WARC/1.1",
    ]
    texts = [
        (i, ["<p>hot page</p>", "tiny", RECORDS[0].decode() * i][i % 3])
        for i in range(30)
    ]
    pages = [
        (page_id, urls[i % 4], html)
        for i, (page_id, html) in enumerate(texts + EDGE_CASE_ROWS)
    ]
    archive_dir = str(tmp_path / "web archives")
    files = write_archives(
        documents(spark, pages, PAGES_SCHEMA),
        archive_dir,
        min_revisit_bytes=min_revisit_bytes,
    ).collect()
    entries_df = read_archives(spark, archive_dir)
    assert sum(file.records for file in files) == entries_df.count() == len(pages)
    assert sorted_rows(resolve_revisits(entries_df).collect()) == expected_index(
        pages, min_revisit_bytes
    )
    payloads = {bytes(entry.payload) for entry in entries_df.collect()}
    assert payloads == {(html or "").encode() for _, _, html in pages}


def test_sample_pages_round_trip(spark, data_root):
    pages = read_table(spark, data_root / "sf0.01", "pages").collect()
    assert sorted_rows(
        archived_pages(spark, data_root / "sf0.01").collect()
    ) == expected_index(pages)


def test_empty_input_creates_empty_directory_and_overwrite_fails(spark, tmp_path):
    archive_dir = str(tmp_path / "archives")
    pages_df = documents(spark, [], PAGES_SCHEMA)
    assert (
        write_archives(pages_df, archive_dir).collect()
        == resolve_revisits(read_archives(spark, archive_dir)).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)


def test_corrupt_response_yields_gap_and_unresolved_revisit(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "a", "same"), (2, "b", "same"), (3, "c", "other")], PAGES_SCHEMA
    ).coalesce(1)
    write_archives(pages_df, str(tmp_path / "archives"))
    (file,) = (tmp_path / "archives").iterdir()
    first_record, *_ = recover_records(ByteSource.of(data := file.read_bytes()))
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 3
    file.write_bytes(data[:40] + bytes(20) + data[60:])
    entries_df = read_archives(spark, str(tmp_path / "archives"))
    assert sorted_rows(
        entries_df.filter("damage IS NOT NULL").select("start", "end").collect()
    ) == [(0, first_record.end)]
    assert sorted_rows(
        resolve_revisits(entries_df).select("page_id", "payload_bytes").collect()
    ) == [(2, None), (3, 5)]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"junk \x1f\x8b\x08 WARC/1.1\r\n more junk", "no_version_line"),
        (RECORDS[1][:40], "truncated"),
        (RECORDS[1][:-30], "bad_length"),
        (RECORDS[1].replace(b"Length: ", b"Length: 99999"), "truncated"),
        (RECORDS[1].replace(b"Length: ", b"Length: -"), "bad_header"),
        (RECORDS[1].replace(BLOCKS[1], BLOCKS[1].upper()), "bad_digest"),
        (gzip.compress(RECORDS[1])[:-8] + bytes(8), "bad_gzip"),
        (gzip.compress(RECORDS[1][:-30]), "truncated"),
        (gzip.compress(gzip.compress(RECORDS[1])), "no_version_line"),
    ],
)
def test_validation_failure_quarantines_only_corrupt_bytes(damaged, reason):
    before, gap, after = recover_records(
        ByteSource.of(RECORDS[0] + damaged + RECORDS[2])
    )
    assert (before.block, after.block) == (BLOCKS[0], BLOCKS[2])
    assert gap == Gap(len(RECORDS[0]), len(RECORDS[0] + damaged), reason)


def test_recovery_handles_buffer_boundaries_and_multi_record_gzip_members(monkeypatch):
    monkeypatch.setattr(warc_format, "BUFFER_BYTES", 50)
    for padding_bytes in range(8_185, 8_196):
        gap, *records = recover_records(
            ByteSource.of(
                bytes(padding_bytes) + RECORDS[0] + gzip.compress(b"".join(RECORDS[1:]))
            )
        )
        assert (gap.start, gap.end) == (0, padding_bytes) and [
            record.block for record in records
        ] == BLOCKS


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.booleans(), st.floats(0, 1), st.binary(max_size=300))
def test_recovery_keeps_intact_records_and_covers_all_bytes(
    gzipped, relative_offset, noise
):
    parts = [
        gzip.compress(record, mtime=0) if gzipped else record for record in RECORDS
    ]
    data = b"".join(parts)
    bounds = list(accumulate(map(len, parts), initial=0))
    offset = int(relative_offset * (len(data) - len(noise)))
    entries = list(
        recover_records(
            ByteSource.of(data[:offset] + noise + data[offset + len(noise) :])
        )
    )
    intact_blocks = {
        block
        for block, start, end in zip(BLOCKS, bounds, bounds[1:])
        if end <= offset or start >= offset + len(noise)
    }
    assert (
        intact_blocks
        <= {entry.block for entry in entries if isinstance(entry, Record)}
        <= set(BLOCKS)
    )
    assert [0, *(entry.end for entry in entries)] == [
        *(entry.start for entry in entries),
        len(data),
    ]


@pytest.mark.parametrize("buffer_bytes", [700, 1 << 20])
@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("later", [[], BLOCKS[:1]])
def test_truncated_gzip_member_yields_complete_records_once(
    monkeypatch, buffer_bytes, level, later
):
    monkeypatch.setattr(warc_format, "BUFFER_BYTES", buffer_bytes)
    blocks = [random_text(seed, 80).encode() for seed in range(100, 200)]
    records = [serialize_record({"WARC-Type": "resource"}, block) for block in blocks]
    compressor = zlib.compressobj(level, wbits=31)
    truncated = compressor.compress(b"".join(records)[:-200]) + compressor.flush(
        zlib.Z_SYNC_FLUSH
    )
    entries = list(
        recover_records(
            ByteSource.of(truncated + gzip.compress(RECORDS[0]) * len(later))
        )
    )
    assert [entry.block for entry in entries if isinstance(entry, Record)] == blocks[
        :-1
    ] + later
    (gap,) = (entry for entry in entries if isinstance(entry, Gap))
    assert gap == Gap(
        entries[0].end, len(truncated), "bad_gzip" if later else "truncated"
    )
    assert 0 < gap.end - gap.start < len(records[-1])


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.sampled_from([30, 400, 1 << 20]),
    st.floats(0, 1),
    st.binary(min_size=1, max_size=20),
)
def test_corrupt_gzip_member_yields_no_spurious_records_and_next_member_is_read(
    buffer_bytes, relative_offset, noise
):
    member = gzip.compress(b"".join(RECORDS[:-1]), mtime=0)
    offset = int(relative_offset * (len(member) - len(noise)))
    data = (
        member[:offset]
        + noise
        + member[offset + len(noise) :]
        + gzip.compress(RECORDS[-1], mtime=0)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warc_format, "BUFFER_BYTES", buffer_bytes)
        blocks = [
            entry.block
            for entry in recover_records(ByteSource.of(data))
            if isinstance(entry, Record)
        ]
    assert (
        blocks == [block for block in BLOCKS if block in blocks]
        and BLOCKS[-1] in blocks
    )


def test_single_member_gzip_archive_is_read_with_bounded_memory():
    record = serialize_record({"WARC-Type": "resource"}, BLOCKS[0] * 500)
    record_count = (128 << 20) // len(record)
    data = gzip.compress(record * record_count, 1)
    tracemalloc.start()
    try:
        assert (
            sum(
                isinstance(entry, Record)
                for entry in recover_records(ByteSource.of(data))
            )
            == record_count
        )
        assert tracemalloc.get_traced_memory()[1] < 32 << 20
    finally:
        tracemalloc.stop()
