"""WARC 1.1 record serialization and a fault-tolerant reader that recovers records from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping
from copy import deepcopy
from dataclasses import dataclass, replace

BLANK_LINE = b"\r\n\r\n"
# A header that is not terminated within this many bytes is treated as corrupt.
MAX_HEADER_BYTES = 1 << 20
BUFFER_BYTES = 4 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_RESYNC_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE_PATTERN.pattern
)
_HEADER_END_PATTERN = re.compile(BLANK_LINE)
_MAX_MARKER_BYTES = len(b"WARC/1.1\r\n")
_INFLATE_CHUNK_BYTES = 1 << 13


@dataclass(frozen=True)
class Record:
    """A WARC record with lowercase header names. ``start`` and ``end`` give its byte range in the file."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


@dataclass(frozen=True)
class Gap:
    """A skipped byte range and the first validation failure within it."""

    start: int
    end: int
    reason: str


class _CorruptDataError(Exception):
    pass


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting headers set to None and adding the block digest and content length."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


class ByteSource:
    """Buffered random access to ``size`` bytes, fetched with ``read_at(length, offset)``."""

    def __init__(self, read_at: Callable[[int, int], bytes], size: int):
        self.read_at, self.size = read_at, size
        self.buffer, self.buffer_start = b"", 0

    @classmethod
    def of(cls, data: bytes) -> ByteSource:
        return cls(lambda length, offset: data[offset : offset + length], len(data))

    def read(self, offset: int, length: int) -> memoryview:
        length = max(min(length, self.size - offset), 0)
        if (
            length
            and not self.buffer_start
            <= offset
            <= self.buffer_start + len(self.buffer) - length
        ):
            self.buffer = self.read_at(
                min(max(length, BUFFER_BYTES), self.size - offset), offset
            )
            self.buffer_start = offset
        return memoryview(self.buffer)[offset - self.buffer_start :][:length]

    def next_restart(self, offset: int) -> int:
        """Return the offset of the next candidate gzip member or version line, or ``size`` if there is none."""
        for chunk_start in range(offset, self.size, _INFLATE_CHUNK_BYTES):
            if match := _RESYNC_PATTERN.search(
                self.read(chunk_start, _INFLATE_CHUNK_BYTES + _MAX_MARKER_BYTES)
            ):
                return chunk_start + match.start()
        return self.size


class _Inflater:
    """A decompression cursor for a gzip member, tracking the file ``offset`` and decompressed ``position``."""

    def __init__(self, offset: int):
        self.offset = offset
        self.position = 0
        self.state = zlib.decompressobj(wbits=31)

    def advance(self, source: ByteSource, max_bytes: int) -> bytes:
        """Decompress the next chunk. On error, halve the chunk size to recover all data before the corrupt byte."""
        chunk_size = _INFLATE_CHUNK_BYTES
        while chunk_size:
            compressed = source.read(self.offset, chunk_size)
            state = self.state.copy()
            try:
                content = state.decompress(compressed, max_bytes)
            except zlib.error:
                chunk_size //= 2
                continue
            if not compressed and not content:
                raise _CorruptDataError("truncated")
            self.offset += len(compressed) - len(
                state.unused_data if state.eof else state.unconsumed_tail
            )
            self.position, self.state = self.position + len(content), state
            return content
        raise _CorruptDataError("bad_gzip")


class _GzipMember:
    """Random access to a gzip member's ``size`` decompressed bytes, up to its ``end`` or first error (``damage``).

    An entire archive may be a single member, so only the first buffer is cached. The inflater state is
    checkpointed after each buffer, at about 1% of the buffer's size, and later reads resume from a checkpoint.
    """

    def __init__(self, source: ByteSource, start: int):
        self.source = source
        self.start = start
        self.marks = []
        self.damage = None
        inflater, head_chunks = _Inflater(start), []
        try:
            while not inflater.state.eof:
                content = inflater.advance(source, BUFFER_BYTES)
                if not self.marks:
                    head_chunks.append(content)
                if inflater.position >= (len(self.marks) + 1) * BUFFER_BYTES:
                    self.marks.append(deepcopy(inflater))
        except _CorruptDataError as error:
            self.damage = str(error)
        self.head = b"".join(head_chunks)
        self.size = inflater.position
        self.end = inflater.offset

    def seek(self, position: int) -> _Inflater:
        index = bisect_right(
            self.marks, position, key=lambda checkpoint: checkpoint.position
        )
        inflater = deepcopy(self.marks[index - 1]) if index else _Inflater(self.start)
        while inflater.position < position:
            inflater.advance(self.source, position - inflater.position)
        return inflater

    def read_at(self, length: int, position: int) -> bytes:
        if position + length <= len(self.head):
            return self.head[position : position + length]
        inflater, chunks = self.seek(position), []
        while remaining := position + length - inflater.position:
            chunks.append(inflater.advance(self.source, remaining))
        return b"".join(chunks)


# The records and gaps read, their end offset, and the failure reason at that offset, if any.
_ReadResult = tuple[Iterable[Record | Gap], int, str | None]


def recover_records(
    source: ByteSource, *, inflated: bool = False
) -> Iterator[Record | Gap]:
    """Yield the valid records of a plain or gzipped archive and the gaps between them, in file order.

    After a validation failure, the scan for the next member or version line resumes at the next byte,
    since nothing in a corrupt record can be trusted, especially its length. If ``inflated`` is set,
    the source is already decompressed and is not checked for nested gzip members.
    """
    offset, gap = 0, None
    while offset < source.size:
        try:
            is_member = (
                not inflated and source.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            )
            entries, end, failure_reason = (
                _read_gzip_member if is_member else _read_record
            )(source, offset)
        except _CorruptDataError as error:
            gap = gap or Gap(offset, source.size, str(error))
            offset = source.next_restart(offset + 1)
            continue
        if gap:
            yield replace(gap, end=offset)
        yield from entries
        offset = end
        gap = Gap(end, source.size, failure_reason) if failure_reason else None
    if gap:
        yield gap


def _read_gzip_member(source: ByteSource, start: int) -> _ReadResult:
    """Read a gzip member's records and gaps, assigning each the member's valid byte range.

    A corrupt member is considered valid up to the last record that is followed by the start of another.
    Those records are validated individually, as in an uncompressed file.
    """
    member = _GzipMember(source, start)
    content, end = ByteSource(member.read_at, member.size), member.end
    if member.damage:
        ends = (
            entry.end
            for entry in recover_records(content, inflated=True)
            if isinstance(entry, Record)
        )
        valid_size = max(
            (
                pos
                for pos in ends
                if _VERSION_LINE_PATTERN.match(content.read(pos, _MAX_MARKER_BYTES))
            ),
            default=0,
        )
        if not valid_size:
            raise _CorruptDataError(member.damage)
        content, end = (
            ByteSource(member.read_at, valid_size),
            member.seek(valid_size).offset,
        )
    return (
        (
            replace(entry, start=start, end=end)
            for entry in recover_records(content, inflated=True)
        ),
        end,
        member.damage,
    )


def _read_record(source: ByteSource, start: int) -> _ReadResult:
    head = source.read(start, MAX_HEADER_BYTES)
    if not (version := _VERSION_LINE_PATTERN.match(head)):
        raise _CorruptDataError("no_version_line")
    if not (header_end := _HEADER_END_PATTERN.search(head)):
        raise _CorruptDataError("truncated")
    headers = _parse_headers(
        str(head[version.end() : header_end.start()], "utf-8", "replace")
    )
    if "warc-type" not in headers or not re.fullmatch(
        "[0-9]{1,18}", headers.get("content-length", "")
    ):
        raise _CorruptDataError("bad_header")
    block_start = start + header_end.end()
    length = int(headers["content-length"])
    end = block_start + length + len(BLANK_LINE)
    if end > source.size:
        raise _CorruptDataError("truncated")
    if source.read(block_start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptDataError("bad_length")
    block = bytes(source.read(block_start, length))
    if not _matches_digest(block, headers.get("warc-block-digest", "")):
        raise _CorruptDataError("bad_digest")
    return [Record(start, end, headers, block)], end, None


def _parse_headers(text: str) -> dict[str, str]:
    # A version line among the fields means this header was truncated and the next record follows.
    if "WARC/1.0\r\n" in text or "WARC/1.1\r\n" in text:
        raise _CorruptDataError("truncated")
    fields = [
        line.partition(":") for line in re.sub(r"\r\n[ \t]+", " ", text).split("\r\n")
    ]
    if not all(colon for _, colon, _ in fields):
        raise _CorruptDataError("bad_header")
    return {name.lower(): value.strip() for name, _, value in fields}


def _matches_digest(block: bytes, expected_digest: str) -> bool:
    """Verify the block against a base32 or hex digest. A missing digest or unknown algorithm passes."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
