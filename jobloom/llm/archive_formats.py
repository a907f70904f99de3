"""Parse ARC and WARC files into records using the content lengths declared in their headers.

Supports ARC versions 1 and 2 (Burner and Kahle, 1996) and WARC (ISO 28500). Either format may be gzipped.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

_ARC_HEADER_PREFIX = rb"(?P<url>[A-Za-z][A-Za-z0-9+.-]*:.*?) (?P<address>\S+) (?P<date>\d{8,17}) (?P<mime>.*?)"
_ARC_HEADER_SUFFIX = rb" (?P<length>\d{1,15})\r?\n"
_ARC_HEADER_PATTERNS = {
    1: re.compile(_ARC_HEADER_PREFIX + _ARC_HEADER_SUFFIX),
    2: re.compile(
        _ARC_HEADER_PREFIX
        + rb" (?:\d+|-) (?P<checksum>\S+) \S+ \d+ \S+"
        + _ARC_HEADER_SUFFIX
    ),
}
_HTTP_HEAD = re.compile(rb"HTTP/.*?\r?\n\r?\n", re.DOTALL)
_MAX_LINE_BYTES = 1 << 24


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest that web archives use to identify content."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _read(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, to avoid over-allocating when the stream is shorter."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, 1 << 20))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _iter_nonblank_lines(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, line)`` for each non-blank line, starting at the current stream position."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.isspace():
            yield stream.tell() - len(line), line


def _split_block(block: bytes, is_http: bool) -> dict:
    head = _HTTP_HEAD.match(block) if is_http else None
    return (
        {"head": head[0], "payload": block[head.end() :]}
        if head
        else {"head": b"", "payload": block}
    )


def _parse_arc_records(stream: BinaryIO) -> Iterator[dict]:
    version, resyncing = 1, False
    for offset, line in _iter_nonblank_lines(stream):
        is_file_header = line.startswith(b"filedesc:")
        if not (
            header := _ARC_HEADER_PATTERNS[1 if is_file_header else version].fullmatch(
                line
            )
        ):
            if not resyncing:
                yield {"offset": offset, "problem": "unreadable header line"}
            resyncing = True
            continue
        resyncing = False
        block = _read(stream, int(header["length"]))
        if is_file_header:
            version = 2 if block.startswith(b"2 ") else 1
            header = _ARC_HEADER_PATTERNS[version].fullmatch(line) or header
        fields = {
            name: value.decode(errors="replace")
            for name, value in header.groupdict().items()
            if value != b"-"
        }
        record = fields | _split_block(block, fields["url"].lower().startswith("http"))
        if len(block) < int(header["length"]):
            record["problem"] = "cut short"
        elif not is_file_header and stream.peek(1)[:1] not in b"\r\n":
            record["problem"] = "longer than declared"
        yield record | {"offset": offset, "version": version}


def _parse_warc_records(stream: BinaryIO) -> Iterator[dict]:
    resyncing = False
    for offset, line in _iter_nonblank_lines(stream):
        headers = {}
        while line.startswith(b"WARC/") and (
            field := stream.readline(_MAX_LINE_BYTES).strip()
        ):
            name, _, value = field.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        if not headers.get("content-length", "").isdecimal():
            if not resyncing:
                yield {"offset": offset, "problem": "unreadable header"}
            resyncing = True
            continue
        resyncing = False
        block = _read(stream, int(headers["content-length"]))
        record = _split_block(
            block, headers.get("content-type", "").startswith("application/http")
        )
        declared_digest = headers.get("warc-block-digest", "")
        if len(block) < int(headers["content-length"]):
            record["problem"] = "cut short"
        elif declared_digest.startswith("sha1:") and declared_digest[5:] != sha1_base32(
            block
        ):
            record["problem"] = "wrong digest"
        yield record | {"offset": offset, "headers": list(headers.items())}


def _parse_archive(
    content: bytes, parse_records: Callable[[BinaryIO], Iterator[dict]]
) -> Iterator[dict]:
    stream = io.BufferedReader(io.BytesIO(content))
    try:
        yield from parse_records(
            gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"problem": "broken compression"}


def arc_records(content: bytes) -> Iterator[dict]:
    """Parse an ARC file into records. Corruption is reported in ``problem``; parsing resumes at the next header."""
    return _parse_archive(content, _parse_arc_records)


def warc_records(content: bytes) -> Iterator[dict]:
    """Parse a WARC file into records. Corruption is reported in ``problem``; parsing resumes at the next header."""
    return _parse_archive(content, _parse_warc_records)
