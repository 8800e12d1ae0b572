"""Convert between a WARC byte stream and chunks, holding one chunk in memory at a time."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

_VERSION = b"WARC/1.1\r\n"
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_HEAD_BYTES = 16 << 20


class WarcError(ValueError):
    """Raised for a truncated or invalid WARC stream, or chunks that do not form a record."""


class Chunk(NamedTuple):
    """A chunk of a record's payload. Every record has at least one, which may be empty.

    Attributes:
        headers: The record's WARC header fields.
        http_head: The HTTP status line and headers preceding the payload; empty if absent.
        payload_bytes: The cumulative payload length, including this chunk.
        payload_digest: The base32 SHA-1 of the payload up to and including this chunk.
        damage: The file name and error. Only set on the row marking the unreadable rest of a file.
    """

    record_id: str | None
    chunk_no: int
    is_last: bool
    headers: dict[str, str]
    http_head: bytes
    data: bytes
    payload_bytes: int | None = None
    payload_digest: str | None = None
    damage: str | None = None


def read_stream(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of every record in an uncompressed stream, in order."""
    while line := stream.readline(len(_VERSION)):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcError(f"a record cannot begin with {line!r}")
        headers = _parse_fields(_read_head(stream, _MAX_HEAD_BYTES))
        fields = {name.lower(): value for name, value in headers.items()}
        if not fields.get("content-length", "").isdecimal():
            raise WarcError("a record has no Content-Length")
        content_length = int(fields["content-length"])
        is_http = fields.get("content-type", "").startswith("application/http")
        http_head = (
            _read_head(stream, min(content_length, _MAX_HEAD_BYTES)) if is_http else b""
        )
        size = content_length - len(http_head)
        hasher = hashlib.sha1()
        for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
            stop = min(start + chunk_bytes, size)
            data = stream.read(stop - start)
            if len(data) < stop - start:
                raise WarcError("the stream ends inside a payload")
            hasher.update(data)
            digest = base64.b32encode(hasher.digest()).decode()
            record_id = fields.get("warc-record-id")
            yield Chunk(
                record_id,
                chunk_no,
                stop == size,
                headers,
                http_head,
                data,
                stop,
                digest,
            )


def write_stream(chunks: Iterable[Chunk], stream: BinaryIO, level: int) -> int:
    """Write each record as a separate gzip member and return the record count."""
    record_count, expected_chunk_no = 0, 0
    for chunk in chunks:
        if chunk.chunk_no != expected_chunk_no:
            raise WarcError(f"the chunks of {chunk.record_id} are out of order")
        if chunk.chunk_no == 0:
            member = zlib.compressobj(level, wbits=_GZIP_WBITS)
            fields = "".join(
                f"{name}: {value}\r\n" for name, value in chunk.headers.items()
            )
            stream.write(
                member.compress(_VERSION + fields.encode() + b"\r\n" + chunk.http_head)
            )
        stream.write(member.compress(chunk.data))
        expected_chunk_no += 1
        if chunk.is_last:
            stream.write(member.compress(_RECORD_END) + member.flush())
            record_count = record_count + 1
            expected_chunk_no = 0
    if expected_chunk_no:
        raise WarcError("the last record lacks chunks")
    return record_count


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read header lines through the first blank line, up to ``max_bytes``."""
    head = bytearray()
    while len(head) < max_bytes:
        line = stream.readline(max_bytes - len(head))
        if not line:
            raise WarcError("the stream ends inside a header")
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _parse_fields(head: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and comma-joining repeated fields."""
    fields: dict[str, str] = {}
    for line in head.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").splitlines():
        name, colon, value = map(
            str.strip, line.decode(errors="replace").partition(":")
        )
        if colon:
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
