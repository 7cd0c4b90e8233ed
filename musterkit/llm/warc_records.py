"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from musterkit.llm.files import BUFFER_BYTES

VERSION_LINE = "WARC/1.1"
RECORD_END = b"\r\n\r\n"
MAX_HEADER_BYTES = 2**24


class CorruptArchiveError(ValueError):
    """Raised when the input is not a valid WARC record."""


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header with its terminating blank line, omitting None values."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip(" \t\r") for name, colon, value in pairs if colon}


def read_header(stream: BinaryIO) -> bytes | None:
    """Read the next record's raw header, or return None at the end of the stream."""
    while (line := stream.readline(MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not start with WARC/")
    header = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        line = stream.readline(MAX_HEADER_BYTES)
        header += line
        if not line or len(header) > MAX_HEADER_BYTES:
            raise CorruptArchiveError("a record's header does not end")
    return bytes(header)


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the content block that follows a header, in chunks of at most `BUFFER_BYTES`."""
    if not re.fullmatch("[0-9]{1,19}", fields.get("content-length", "")):
        raise CorruptArchiveError("a record has no Content-Length")
    remaining_bytes = int(fields["content-length"])
    while remaining_bytes:
        chunk = stream.read(min(remaining_bytes, BUFFER_BYTES))
        if not chunk:
            raise CorruptArchiveError("a record is cut short")
        remaining_bytes -= len(chunk)
        yield chunk
