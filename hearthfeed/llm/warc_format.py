"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_TERMINATOR = b"\r\n\r\n"
_MAX_HEADER_BYTES = 2**22
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length\s*:\s*(\d{1,20})", re.IGNORECASE
)
_CHUNK_BYTES = 2**16
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class WarcRecord:
    """A record parsed from `length` compressed bytes at `offset`. Header names are lowercase."""

    offset: int
    length: int
    headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    fault: str | None = None


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and compress a record, adding its block digest and length. Headers set to None are omitted."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in all_headers.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header_text.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        wbits=_GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Read an archive sequentially, keeping one record in memory at a time.

    A byte range that fails to decompress yields one record with `fault` set; reading resumes at the next gzip member.
    """
    offset, buffer, corrupt_offset = 0, b"", None
    while buffer := buffer or stream.read(_CHUNK_BYTES):
        try:
            content, length, buffer = _inflate_member(stream, buffer)
        except (zlib.error, EOFError):
            corrupt_offset = offset if corrupt_offset is None else corrupt_offset
            offset, buffer = _find_next_member(stream, offset + 1)
            continue
        if corrupt_offset is not None:
            yield WarcRecord(
                corrupt_offset, offset - corrupt_offset, fault="damaged gzip member"
            )
            corrupt_offset = None
        yield _parse_record(offset, length, content)
        offset += length
    if corrupt_offset is not None:
        yield WarcRecord(
            corrupt_offset, offset - corrupt_offset, fault="damaged gzip member"
        )


def _inflate_member(stream: BinaryIO, chunk: bytes) -> tuple[bytes, int, bytes]:
    """Decompress the gzip member starting at `chunk`; return its content, compressed length and leftover input.

    Content far beyond the declared length makes the record invalid anyway, so it is decompressed but discarded.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    bytes_read = 0
    while chunk:
        decompressed = decompressor.decompress(chunk)
        excess_bytes = len(content) - _MAX_HEADER_BYTES
        if excess_bytes <= 0 or excess_bytes <= _parse_content_length(content):
            content += decompressed
        bytes_read += len(chunk)
        if decompressor.eof:
            return (
                bytes(content),
                bytes_read - len(decompressor.unused_data),
                decompressor.unused_data,
            )
        chunk = stream.read(_CHUNK_BYTES)
    raise EOFError


def _parse_content_length(content: bytearray) -> int:
    match = _CONTENT_LENGTH_PATTERN.search(
        content, 0, content.find(_HEADER_TERMINATOR, 0, _MAX_HEADER_BYTES)
    )
    return int(match[1]) if match else 0


def _find_next_member(stream: BinaryIO, offset: int) -> tuple[int, bytes]:
    """Return the offset of the next gzip magic number and the bytes buffered from there, or the EOF offset and b""."""
    stream.seek(offset)
    buffer = b""
    while chunk := stream.read(_CHUNK_BYTES):
        overlap = buffer[1 - len(_GZIP_MAGIC) :]
        offset = offset + len(buffer) - len(overlap)
        buffer = overlap + chunk
        if (magic_index := buffer.find(_GZIP_MAGIC)) >= 0:
            return offset + magic_index, buffer[magic_index:]
    return offset + len(buffer), b""


def _parse_record(offset: int, length: int, content: bytes) -> WarcRecord:
    header_bytes, _, body = content.partition(_HEADER_TERMINATOR)
    version, *lines = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    if not version.startswith("WARC/"):
        return WarcRecord(offset, length, fault="not a WARC record")
    headers = {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }

    content_length = headers.get("content-length", "")
    if (
        not content_length.isdecimal()
        or body[int(content_length) :] != _HEADER_TERMINATOR
    ):
        return WarcRecord(offset, length, headers, fault="wrong content length")
    block = body[: int(content_length)]
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_HEADER_TERMINATOR)[2] if is_http else block

    # Revisit, truncated and segmented records lack the full payload, so their payload digest cannot be verified.
    is_partial = (
        headers.get("warc-type") == "revisit"
        or "warc-truncated" in headers
        or "warc-segment-number" in headers
    )
    if not _matches_digest(block, headers.get("warc-block-digest")):
        return WarcRecord(offset, length, headers, payload, "wrong block digest")
    if not is_partial and not _matches_digest(
        payload, headers.get("warc-payload-digest")
    ):
        return WarcRecord(offset, length, headers, payload, "wrong payload digest")
    return WarcRecord(offset, length, headers, payload)


def _matches_digest(content: bytes, expected_digest: str | None) -> bool:
    """Check `content` against an `algorithm:value` digest in base32 or hex. Digests are optional, so None passes."""
    if expected_digest is None:
        return True
    algorithm, _, value = expected_digest.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
