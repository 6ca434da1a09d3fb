"""Serialise and parse WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from tallyweave.llm.zip_directory import CorruptArchive

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"^transfer-encoding:.*chunked", re.IGNORECASE | re.MULTILINE)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,12}) *(;.*)?\r?\n")


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as is conventional in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise one WARC record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    return b"".join([header_text.encode(), block, b"\r\n\r\n"])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, payload) for each record in a stream, with header names lowercased."""
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise CorruptArchive("no WARC record starts here")
        headers, name = {"": ""}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t":
                headers[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                headers[name] = value.strip()
        del headers[""]
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise CorruptArchive("a WARC record is cut or has no length")
        is_http = headers.get("content-type", "").startswith("application/http")
        yield headers, _extract_http_body(block) if is_http else block


def _extract_http_body(message: bytes) -> bytes:
    """Return the HTTP message body, decoding chunked transfer encoding if present."""
    headers, body, *_ = *_BLANK_LINE.split(message, maxsplit=1), b""
    if not _CHUNKED.search(headers):
        return body
    stream, chunks = io.BytesIO(body), []
    while size_match := _CHUNK_SIZE.fullmatch(stream.readline()):
        if not int(size_match[1], 16):
            return b"".join(chunks)
        chunks.append(stream.read(int(size_match[1], 16)))
        stream.readline()
    return body
