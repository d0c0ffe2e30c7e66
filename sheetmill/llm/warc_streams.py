"""Between the bytes of WARC files (ISO 28500) and rows of one chunk each. For use inside tasks.

Neither direction ever holds more of a record than its headers and one chunk.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO, NamedTuple

import pyarrow as pa

from sheetmill.sources.storage import FileSystemResolver

BATCH_BYTES = 2 * 2**20
ROW_BYTES = 1024

# Headers that are longer than this are taken for damage, so that a lost line end cannot pull a file into memory.
MAX_HEADER_BYTES = 16 * 2**20

GZIP_MAGIC = b"\x1f\x8b"
_LINE_BREAK = re.compile("[\r\n]")


class Chunk(NamedTuple):
    """A row of the chunk table; `warc.CHUNK_COLUMNS` explains the fields."""

    archive: str | None
    record_no: int
    record_id: str | None
    chunk_no: int
    last: bool
    headers: list[tuple[str, str]] | None
    http: bytes | None
    data: bytes | None
    payload_bytes: int | None
    payload_digest: str | None
    error: str | None = None


_TEXT, _LONG = pa.string(), pa.int64()
_CHUNK_ARROW_TYPES = (
    _TEXT,
    _LONG,
    _TEXT,
    pa.int32(),
    pa.bool_(),
    pa.map_(_TEXT, _TEXT),
    *[pa.binary()] * 2,
    _LONG,
    _TEXT,
    _TEXT,
)
_CHUNK_ARROW_SCHEMA = pa.schema(zip(Chunk._fields, _CHUNK_ARROW_TYPES))


class CorruptArchiveError(ValueError):
    """The bytes are no sequence of whole WARC records."""


def _read_header_block(stream: BinaryIO, limit: int) -> bytes:
    """The lines up to and including the first empty one, or as much of them as `limit` allows."""
    lines = []
    while limit > 0 and (line := stream.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _read_next_headers(stream: BinaryIO) -> dict[str, str] | None:
    """The named fields of the next record, with names in lower case; None at the end of the archive."""
    while (version := stream.readline(16)).isspace():
        pass
    if not version:
        return None
    head = (
        _read_header_block(stream, MAX_HEADER_BYTES)
        if version.startswith(b"WARC/")
        else b""
    )
    if not head.endswith((b"\n\r\n", b"\n\n")):
        raise CorruptArchiveError("expected the header of a record")
    headers: dict[str, str] = {}
    for line in re.sub("\r?\n[ \t]+", " ", head.decode(errors="replace")).split("\n")[
        :-2
    ]:
        name, _, value = (part.strip(" \t\r") for part in line.partition(":"))
        headers[name.lower()] = (
            f"{headers[name.lower()]}, {value}" if name.lower() in headers else value
        )
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise CorruptArchiveError("a record does not state its length")
    return headers


def _read_record_chunks(
    stream: BinaryIO, archive: str, number: int, headers: dict[str, str], size: int
) -> Iterator[Chunk]:
    left = int(headers["content-length"])
    fields = list(headers.items())
    framed = headers.get("content-type", "").lower().startswith("application/http")
    http = _read_header_block(stream, min(left, MAX_HEADER_BYTES)) if framed else b""
    left = left - len(http)
    read = 0
    digest = hashlib.sha1(usedforsecurity=False)
    for chunk_no in range(max(1, -(-left // size))):
        data = stream.read(min(size, left - read))
        if len(data) < min(size, left - read):
            raise CorruptArchiveError("the archive ends within a record")
        read += len(data)
        digest.update(data)
        if read == left and not all(
            stream.readline(2) in (b"\r\n", b"\n") for _ in range(2)
        ):
            raise CorruptArchiveError("a record does not end where its length says")
        identity = (
            archive,
            number,
            headers.get("warc-record-id"),
            chunk_no,
            read == left,
        )
        yield Chunk(
            *identity,
            fields,
            None if chunk_no else http,
            data,
            read,
            digest.hexdigest(),
        )


def read_archive(stream: BinaryIO, archive: str, size: int) -> Iterator[Chunk]:
    """The chunks of all records in a plain or gzipped stream. Damage ends them with one row that has the `error`."""
    buffered = io.BufferedReader(stream, 2**16)
    plain = (
        gzip.GzipFile(fileobj=buffered, mode="rb")
        if buffered.peek(2).startswith(GZIP_MAGIC)
        else buffered
    )
    for number in count():
        try:
            if (headers := _read_next_headers(plain)) is None:
                return
            yield from _read_record_chunks(plain, archive, number, headers, size)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as damage:
            yield Chunk(
                archive,
                number,
                None,
                -1,
                True,
                None,
                None,
                None,
                None,
                None,
                str(damage),
            )
            return


def _to_record_batch(chunks: list[Chunk]) -> pa.RecordBatch:
    return pa.record_batch(
        [
            pa.array(values, kind)
            for values, kind in zip(zip(*chunks), _CHUNK_ARROW_TYPES)
        ],
        schema=_CHUNK_ARROW_SCHEMA,
    )


def read_archives(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Replace each `path` by the chunks of its archive, in batches of bounded size."""
    storage = FileSystemResolver()
    chunks = []
    held = 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        system, name = storage.locate(path)
        with system.open_input_stream(name, compression=None) as stream:
            for chunk in read_archive(stream, path, size):
                chunks.append(chunk)
                held += (
                    ROW_BYTES
                    + len(chunk.data or b"")
                    + sum(len(value) for _, value in chunk.headers or ())
                )
                if held >= BATCH_BYTES:
                    yield _to_record_batch(chunks)
                    chunks, held = [], 0
    if chunks:
        yield _to_record_batch(chunks)


def _format_header_line(name: str, value: str) -> str:
    """A header line in its usual spelling. Line breaks are percent-encoded, so that no value can forge a field."""
    spelt = "-".join(
        part.upper() if part in ("warc", "id", "ip", "uri") else part.title()
        for part in name.split("-")
    )
    return _LINE_BREAK.sub(lambda found: f"%{ord(found[0]):02X}", f"{spelt}: {value}")


def write_record(
    stream: BinaryIO, chunk: Chunk, following: Iterator[Chunk], level: int
) -> None:
    """Write the record that begins with `chunk` as one gzip member, taking its other chunks from `following`.

    Raises unless they come in order and add up to the stated length and to the digest on the last one.
    """
    headers, identity = dict(chunk.headers), chunk[:3]
    member = zlib.compressobj(level, wbits=31)
    digest = hashlib.sha1(usedforsecurity=False)
    lines = [
        "WARC/1.1",
        *(
            _format_header_line(*field)
            for field in headers.items()
            if field[1] is not None
        ),
        "",
        "",
    ]
    stream.write(member.compress("\r\n".join(lines).encode() + (chunk.http or b"")))
    left = int(headers["content-length"]) - len(chunk.http or b"")
    for chunk_no in count():
        if chunk is None or (*identity, chunk_no) != chunk[:4]:
            raise ValueError(f"Chunk {chunk_no} of the record {identity[2]} is missing")
        stream.write(member.compress(chunk.data))
        digest.update(chunk.data)
        left -= len(chunk.data)
        if chunk.last:
            break
        chunk = next(following, None)
    if left or chunk.payload_digest not in (None, digest.hexdigest()):
        raise ValueError(
            f"The chunks of the record {identity[2]} do not add up to its length and digest"
        )
    stream.write(member.compress(b"\r\n\r\n") + member.flush())


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        columns = [batch[name] for name in Chunk._fields]
        for first in range(0, len(batch), 16):
            yield from map(
                Chunk, *(column[first : first + 16].to_pylist() for column in columns)
            )


def _skip_corrupt_records(chunks: Iterable[Chunk]) -> Iterator[Chunk]:
    """The chunks without each `error` row and those after it that were read of the same record."""
    damaged = None
    for chunk in chunks:
        if chunk.error is not None:
            damaged = chunk.archive, chunk.record_no
        elif (chunk.archive, chunk.record_no) != damaged:
            yield chunk


def write_drafts(
    batches: Iterator[pa.RecordBatch], folder: str, size: int, level: int
) -> Iterator[pa.RecordBatch]:
    """Write chunks to files of about `size` in `folder`, under names of this attempt alone, and list those files."""
    (system, root), chunks = FileSystemResolver().locate(folder), _skip_corrupt_records(
        _iter_chunks(batches)
    )
    chunk = next(chunks, None)
    while chunk is not None:
        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(
            f"{root}/{name}.draft", compression=None, buffer_size=2**20
        ) as stream:
            while chunk is not None and stream.tell() < size:
                write_record(stream, chunk, chunks, level)
                chunk, records = next(chunks, None), records + 1
            written = stream.tell()
        yield pa.record_batch(
            {"name": [name], "records": [records], "size_bytes": [written]}
        )


def publish_drafts(
    batches: Iterator[pa.RecordBatch], drafts: str, folder: str
) -> Iterator[pa.RecordBatch]:
    """Give the named drafts their place in `folder`. Doing so a second time changes nothing."""
    storage = FileSystemResolver()
    (system, source), (_, target) = storage.locate(drafts), storage.locate(folder)
    for batch in batches:
        for name in batch["name"].to_pylist():
            if not system.get_file_info(f"{target}/{name}").is_file:
                system.move(f"{source}/{name}.draft", f"{target}/{name}")
        yield batch
