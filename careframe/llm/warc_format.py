"""Serialization and parsing of WARC 1.1 records (ISO 28500) and their HTTP messages (RFC 9112)."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")

# Limit the size of each read so that a corrupt length cannot exhaust memory.
_MAX_HEAD_BYTES = 16 << 20
_READ_BYTES = 16 << 20


class CorruptRecordError(ValueError):
    """Raised when a record cannot be read. The message is reported as the record's status."""


def sha1_base32(content: bytes) -> str:
    """Return the base32 SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (with lowercase names) and content block of each record."""
    while line := stream.readline(_MAX_HEAD_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptRecordError("unreadable")
        header = bytearray()
        while (line := stream.readline(_MAX_HEAD_BYTES)) not in (b"\r\n", b"\n"):
            header += line
            if not line or len(header) > _MAX_HEAD_BYTES:
                raise CorruptRecordError("unreadable")
        fields = _parse_fields(header)
        yield fields, _read_exactly(stream, parse_int64(fields.get("content-length")))


def parse_int64(value: str | None) -> int | None:
    """Parse a header value as a 64-bit integer, returning None if it is missing or invalid."""
    if (
        value
        and re.fullmatch(r"-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
    ):
        return int(value)
    return None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Apply HTTP chunked transfer encoding to the payload."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP body, decoding chunked transfer encoding but not content encoding."""
    header_end = _END_OF_HEAD.search(message)
    if not header_end:
        raise CorruptRecordError("bad_framing")
    transfer_encoding = _parse_fields(message[: header_end.start()]).get(
        "transfer-encoding", ""
    )
    position = header_end.end()
    if not transfer_encoding.lower().endswith("chunked"):
        return message[position:]
    chunks = []
    while size_line := _CHUNK_SIZE.match(message, position):
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        end = min(size_line.end() + size, len(message))
        if not (line_end := _LINE_END.match(message, end)):
            break
        chunks.append(message[size_line.end() : end])
        position = line_end.end()
    raise CorruptRecordError("bad_framing")


def _parse_fields(header: bytes) -> dict[str, str]:
    fields, name = {}, None
    for line in header.decode(errors="replace").split("\n"):
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t\r")
    return fields


def _read_exactly(stream: BinaryIO, size: int | None) -> bytes:
    if size is None or size < 0:
        raise CorruptRecordError("unreadable")
    parts = []
    while size:
        parts.append(stream.read(min(size, _READ_BYTES)))
        if not parts[-1]:
            raise CorruptRecordError("unreadable")
        size -= len(parts[-1])
    return b"".join(parts)
