"""Read and write web pages as WARC archives, using revisit records for duplicate payloads.

Spark has no source or sink for this format, so each task streams its own files through Arrow's file
systems. The folder must be accessible from every executor.
"""

from __future__ import annotations

import logging
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, struct, unhex, when

from ordermill.llm.text import map_batches, text_or_empty
from ordermill.llm.warc_format import (
    BLANK_LINE,
    ByteSource,
    Gap,
    Record,
    serialize_record,
    recover_records,
    sha1_base32,
)
from ordermill.operators.skew import spread_join
from ordermill.storage import create_folder, stage

ENTRY_SCHEMA = (
    "path string, start long, end long, damage string, record_type string, record_id string, "
    "refers_to string, page_id long, url string, headers map<string, string>, payload binary, payload_digest string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters that RFC 3986 allows in a URI besides letters, digits and "_.-~".
_URI_PUNCTUATION = ":/?#[]@!$&'()*+,;=%"
_BATCH_BYTES = 8 << 20

log = logging.getLogger(__name__)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    gzip_level: int = 3,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new folder, each as its own gzip member.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id is written as the
    response and the rest as revisits of it. Rows that tie for that id are all responses, and null ids sort last.
    Null html is written as empty and a null url as about:blank. Returns each file's ``path`` and count of
    ``records``. Empty input writes no files.
    """
    uri = create_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select(col("page_id").cast("long"), "url", col("html").alias("text"))
    payload = text_or_empty().cast("binary")
    df = df.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    duplicates = (
        df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    with_original = spread_join(
        df, stage(duplicates.drop("copies")), ["content"], "left", by=["page_id"]
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        records = (
            _serialize_page_record(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        if (first := next(records, None)) is None:
            return
        # Write to a temporary file and rename it when complete, so a retried task replaces the whole file.
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        file_system, base_path = FileSystem.from_uri(uri)
        temp_path = f"{base_path}/.{uuid.uuid4().hex}.open"
        count = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for record in chain([first], records):
                stream.write(zlib.compress(record, gzip_level, wbits=31))
                count += 1
        file_system.move(temp_path, f"{base_path}/{file_name}")
        yield [f"{uri}/{file_name}"], [count]

    return stage(
        map_batches(
            with_original.drop("content"), write_partition, "path string, records long"
        )
    )


def _serialize_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = sha1_base32(payload)
    is_revisit = original not in (None, page_id)

    def build_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_page_id}/{digest}').urn}>"

    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        # Escape "WARC/1." so the end of a URL can't be mistaken for another record's version line.
        "WARC-Target-URI": quote(url or "about:blank", _URI_PUNCTUATION).replace(
            "WARC/1.", "WARC/1%2E"
        ),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    if is_revisit:
        headers |= {
            "WARC-Refers-To": build_record_id(original),
            "WARC-Profile": _REVISIT_PROFILE,
        }
    return serialize_record(
        headers, http_headers + BLANK_LINE + (b"" if is_revisit else payload)
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all recoverable records from the ``*.warc`` and ``*.warc.gz`` files under a folder as ``ENTRY_SCHEMA`` rows.

    Valid records have a null ``damage``. Each quarantined byte range is logged and returned as a row with only
    its ``path``, its ``start`` and ``end`` offsets, and the failed check as ``damage``. Files are streamed one
    record at a time, even when gzipped as a whole. A folder without archives returns no rows.
    """
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = (
        spark.read.format("binaryFile")
        .options(**options)
        .load(folder)
        .select(col("_metadata.file_path"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch[0].to_pylist() for batch in batches):
            file_system, fs_path = FileSystem.from_uri(path)
            with file_system.open_input_file(fs_path) as file:
                for entry in recover_records(ByteSource(file.read_at, file.size())):
                    rows.append(_to_entry_row(path, entry))
                    buffered_bytes += 1_024 + (
                        len(entry.block) if isinstance(entry, Record) else 0
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield zip(*rows)
                        rows, buffered_bytes = [], 0
        if rows:
            yield zip(*rows)

    return map_batches(files, read_partition, ENTRY_SCHEMA)


def _to_entry_row(path: str, entry: Record | Gap) -> tuple:
    location = path, entry.start, entry.end
    if isinstance(entry, Gap):
        log.warning("Quarantined %s, bytes %d to %d: %s", *location, entry.reason)
        return *location, entry.reason, *[None] * 8
    record_type, record_id, refers_to, raw_page_id, url = (
        entry.headers.get(f"warc-{name}")
        for name in ("type", "record-id", "refers-to", "page-id", "target-uri")
    )
    payload = entry.payload
    return (
        *location,
        None,
        record_type,
        record_id,
        refers_to,
        _parse_page_id(raw_page_id),
        url,
        entry.headers,
        payload,
        sha1_base32(payload),
    )


def _parse_page_id(text: str | None) -> int | None:
    try:
        return pa.scalar(int(text), pa.int64()).as_py()
    except (TypeError, ValueError, OverflowError):
        return None


def resolve_revisits(entries: DataFrame) -> DataFrame:
    """Resolve each response and revisit in ``entries`` to the size and digest of its full payload.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``, the page id
    of a revisit's response. If that response is missing, the size, digest and ``refers_to`` are null.
    """
    index = stage(
        entries.filter(col("record_type").isin("response", "revisit")).select(
            "record_type",
            "record_id",
            "refers_to",
            "page_id",
            length("payload").alias("bytes"),
            "payload_digest",
        )
    )
    is_revisit = col("record_type") == "revisit"
    details = struct("page_id", "bytes", "payload_digest")
    responses = index.filter(~is_revisit).groupBy(col("record_id").alias("refers_to"))
    revisits = spread_join(
        index.filter(is_revisit),
        responses.agg(F.min(details).alias("full")),
        ["refers_to"],
        "left",
        by=["record_id"],
    )
    return revisits.unionByName(
        index.filter(~is_revisit).withColumn("full", details)
    ).select(
        "page_id",
        col("full.bytes").cast("long").alias("payload_bytes"),
        "full.payload_digest",
        "record_type",
        when(is_revisit, col("full.page_id")).alias("refers_to"),
    )
