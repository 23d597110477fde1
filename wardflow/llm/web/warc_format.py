"""Streaming WARC 1.1 (ISO 28500) reader and writer. Each holds at most one payload chunk in memory."""

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO, NamedTuple

_LINE_END = b"\r\n"
_MAX_HEADER_BYTES = 8 * 1024**2
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Header names that the library looks up. They are case-insensitive in archives.
_STANDARD_HEADER_NAMES = "Content-Length Content-Type WARC-Payload-Digest WARC-Record-ID WARC-Refers-To WARC-Target-URI WARC-Type"
_CANONICAL_HEADER_NAMES = {
    name.lower(): name for name in _STANDARD_HEADER_NAMES.split()
}


class Chunk(NamedTuple):
    """A slice of a record's payload. Chunk 0 also carries the WARC `headers` and the `http_head`, if any.

    `payload_bytes` and `payload_sha256` are cumulative through the end of this chunk.
    """

    record_id: str
    chunk_no: int
    is_last: bool
    headers: dict[str, str] | None
    http_head: bytes | None
    data: bytes
    payload_bytes: int | None = None
    payload_sha256: str | None = None


def write_records(chunks: Iterable[Chunk], stream: BinaryIO, level: int) -> int:
    """Write each record as a separate gzip member and return the record count.

    Raises ValueError if a record's chunks are not contiguous and in order, or don't add up to its Content-Length.
    """
    chunks, record_count = iter(chunks), 0
    for record_count, first_chunk in enumerate(chunks, start=1):
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        for part in _serialize_record(first_chunk, chunks):
            stream.write(compressor.compress(part))
        stream.write(compressor.flush())
    return record_count


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of every record in an uncompressed stream. Raises if the stream is corrupt or truncated."""
    while version := stream.readline(_MAX_HEADER_BYTES):
        if version.startswith(b"WARC/"):
            yield from _read_record_chunks(
                stream,
                _parse_headers(_read_header_block(stream, _MAX_HEADER_BYTES)),
                chunk_bytes,
            )
        elif version.strip():
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")


def _serialize_record(
    first_chunk: Chunk, remaining_chunks: Iterator[Chunk]
) -> Iterator[bytes]:
    if first_chunk.chunk_no:
        raise ValueError(
            f"Record {first_chunk.record_id} begins with chunk {first_chunk.chunk_no}"
        )
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in first_chunk.headers.items()),
    ]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError(f"Record {first_chunk.record_id} has a line break in a header")
    http_head = first_chunk.http_head or b""
    yield b"".join(
        line.encode() + _LINE_END for line in lines
    ) + _LINE_END + http_head + first_chunk.data

    chunk = first_chunk
    bytes_written = len(http_head) + len(first_chunk.data)
    while not chunk.is_last:
        expected = (first_chunk.record_id, chunk.chunk_no + 1)
        chunk = next(remaining_chunks, None)
        if chunk is None or (chunk.record_id, chunk.chunk_no) != expected:
            raise ValueError(
                f"Record {first_chunk.record_id} lacks chunk {expected[1]}"
            )
        bytes_written += len(chunk.data)
        yield chunk.data
    if bytes_written != int(first_chunk.headers["Content-Length"]):
        raise ValueError(
            f"Record {first_chunk.record_id} has {bytes_written} bytes, not its Content-Length"
        )
    yield 2 * _LINE_END


def _read_record_chunks(
    stream: BinaryIO, headers: dict[str, str], chunk_bytes: int
) -> Iterator[Chunk]:
    record_id = headers["WARC-Record-ID"]
    block_bytes = int(headers["Content-Length"])
    is_http = headers.get("Content-Type", "").lower().startswith("application/http")
    http_head = (
        _read_header_block(stream, min(block_bytes, _MAX_HEADER_BYTES))
        if is_http
        else None
    )
    payload_bytes = block_bytes - len(http_head or b"")
    bytes_read = 0
    digest = hashlib.sha256()
    for chunk_no in count():
        read_size = min(chunk_bytes, payload_bytes - bytes_read)
        if len(data := stream.read(max(read_size, 0))) != read_size:
            raise ValueError(f"Record {record_id} is cut off")
        bytes_read += len(data)
        digest.update(data)
        metadata = (None, None) if chunk_no else (headers, http_head)
        yield Chunk(
            record_id,
            chunk_no,
            bytes_read == payload_bytes,
            *metadata,
            data,
            bytes_read,
            digest.hexdigest(),
        )
        if bytes_read == payload_bytes:
            return


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first empty line, limited to `max_bytes`."""
    header_block = bytearray()
    while line := stream.readline(max_bytes - len(header_block)):
        header_block += line
        if line in (_LINE_END, b"\n"):
            break
    return bytes(header_block)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse headers, unfolding continuation lines, joining repeated fields and canonicalizing standard names."""
    fields: dict[str, str] = {}
    for line in (
        header_block.replace(b"\r\n ", b" ")
        .replace(b"\r\n\t", b" ")
        .strip()
        .splitlines()
    ):
        name, _, value = line.decode(errors="replace").partition(":")
        name = _CANONICAL_HEADER_NAMES.get(name.lower(), name)
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
