"""Package pages as ZIP files of stored WARC members with a CDXJ index (the WACZ layout)."""

import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.archive_reader import GZIP
from tallyweave.llm.batches import chunk_slices
from tallyweave.llm.expressions import text_or_empty
from tallyweave.llm.warc_records import format_record, payload_digest
from tallyweave.operators.joins import lookup_join
from tallyweave.scratch import materialize
from tallyweave.sources.filesystem import FileSystem
from tallyweave.workers import map_batches, resolve_filesystem

ARCHIVE_BYTES = 256 << 20
PAGE_ID_HEADER = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORDS = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record per (page_id, url, html) row; return each ``archive`` and ``records`` count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    id is the response and the others are revisits of it; ties are all written as responses. Null
    html becomes an empty payload, a null url becomes ``about:blank``, a null id sorts lowest, and
    other columns are ignored. An empty input writes no files.

    Each task attempt writes to unique file names and only successful attempts are returned, so
    read the returned table instead of listing the folder.
    """
    folder = FileSystem(pages.sparkSession, folder).qualified(folder)
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)
    payload = text_or_empty("html").cast("binary")
    payload_hash = F.sha2(payload, 256)
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), payload_hash.alias("key")
    )
    originals = (
        hashed.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("key")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    with_originals = lookup_join(
        hashed, originals.drop("copies"), ["key"], "left"
    ).drop("key")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (
            page
            for batch in batches
            for chunk in chunk_slices(batch["payload"])
            for page in batch[chunk].to_pylist()
        )
        for first_page in page_iter:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            count = _write_archive(
                path, chain([first_page], page_iter), captured_at, archive_bytes
            )
            yield pa.record_batch({"archive": [path], "records": [count]})

    return materialize(
        map_batches(with_originals, write_partition, "archive string, records long")
    )


def _record_id(page_id: object, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}').urn}>"


def _build_record(page: dict, date: str) -> tuple[bytes, dict]:
    """Build the WARC record and index entry for a page."""
    payload = page["payload"]
    digest = f"sha1:{payload_digest(page['payload'])}"
    url = quote(page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;=")
    is_revisit = page["original"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(page["original"], digest) if is_revisit else None,
        PAGE_ID_HEADER: (
            None if page["page_id"] is None else quote(str(page["page_id"]))
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    mime = "warc/revisit" if is_revisit else "text/html"
    return format_record(headers, block), dict(
        url=url, mime=mime, status=200, digest=digest
    )


def _sort_key(url: str) -> str:
    """Return the SURT-style index sort key: the url with its host labels reversed."""
    host, _, path = url.lower().split("://", 1)[-1].partition("#")[0].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"


def _write_archive(
    path: str, pages: Iterator[dict], captured_at: datetime, target_bytes: int
) -> int:
    """Write pages until the compressed records reach ``target_bytes``; return the record count."""
    fs, fs_path = resolve_filesystem(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    lines, offset, checksum = [], 0, hashlib.sha256()
    with fs.open_output_stream(fs_path, buffer_size=1 << 20) as file:
        with zipfile.ZipFile(file, "w") as archive:
            with archive.open(_RECORDS, "w", force_zip64=True) as member:
                for page in pages:
                    record, entry = _build_record(page, date)
                    compressed = zlib.compress(record, 1, GZIP)
                    entry |= {
                        "offset": offset,
                        "length": len(compressed),
                        "filename": "data.warc.gz",
                    }
                    lines.append(
                        f"{_sort_key(entry['url'])} {timestamp} {json.dumps(entry)}\n"
                    )
                    checksum.update(compressed)
                    offset += member.write(compressed)
                    if offset >= target_bytes:
                        break
            index = "".join(sorted(lines)).encode()
            archive.writestr(_INDEX, index, zipfile.ZIP_DEFLATED, 1)
            members = [
                (_RECORDS, checksum, offset),
                (_INDEX, hashlib.sha256(index), len(index)),
            ]
            archive.writestr("datapackage.json", _build_manifest(members))
    return len(lines)


def _build_manifest(members: list[tuple]) -> str:
    resources = [
        {
            "name": path.rpartition("/")[2],
            "path": path,
            "hash": f"sha256:{checksum.hexdigest()}",
            "bytes": size,
        }
        for path, checksum, size in members
    ]
    return json.dumps(
        {"profile": "data-package", "wacz_version": "1.1.1", "resources": resources}
    )
