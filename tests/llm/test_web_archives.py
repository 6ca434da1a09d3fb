"""Tests for web archives: lossless round trips and reading files written by ``zipfile``."""

import base64
import gzip
import hashlib
import json
import zipfile
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tallyweave.llm import queries
from tallyweave.llm.archive_reader import (
    RANGE_BYTES,
    locate_records,
    read_records,
    resolve_revisits,
)
from tallyweave.llm.archive_writer import write_archives
from tallyweave.llm.zip_directory import CorruptArchive, iter_members
from tallyweave.scratch import materialize
from tests.compare import has_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows, with_conflicting_columns
from tests.tables import create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"


def create_archive_paths_df(spark, *paths):
    return create_df(spark, "archive string", [(path and str(path),) for path in paths])


def make_warc_response(url: str, body: bytes, http_headers: bytes = b"") -> bytes:
    block = b"HTTP/1.1 200 OK\r\n" + http_headers + b"\r\n" + body
    return (
        (
            f"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: {url}\r\nNote: folded\r\n line\r\n"
            f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def test_round_trip_query_reports_every_page_and_marks_duplicates_as_revisits(
    spark, odd_dir
):
    pages = read_sample_rows(odd_dir, "pages")
    payloads = {page["page_id"]: (page["html"] or "").encode() for page in pages}
    max_page_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_page_ids[payload] == page_id
            else ("revisit", max_page_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert has_same_rows(queries.web_archive_round_trip(spark, odd_dir), expected)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_edge_case_pages_round_trip_losslessly(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        Random(1).randbytes(RANGE_BYTES).hex(),
    ]
    pages = [
        (n, f"http://a.example/{n} é\r\nX: y", html) for n, html in enumerate(texts)
    ]
    pages += [(100 + n, None, "<p>hot</p>") for n in range(200)]
    pages += [(299, None, "<p>hot</p>"), (None, "", "<p>hot</p>"), (50, None, "one")]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, pages).repartition(2), "payload", "original"
    )
    archives = write_archives(
        pages_df, str(tmp_path / "a b%20"), 4, archive_bytes=20_000
    )
    for row in archives.collect():
        assert zipfile.ZipFile(row.archive.removeprefix("file:")).testzip() is None
    assert archives.count() > 2

    records = resolve_revisits(materialize(read_records(locate_records(archives))))
    actual = records.selectExpr(
        "bigint(headers['page-id'])", "payload", "bigint(original_headers['page-id'])"
    )
    expected = [
        (
            page_id,
            (html or "").encode(),
            299 if html == "<p>hot</p>" and page_id != 299 else None,
        )
        for page_id, _, html in pages
    ]
    assert has_same_rows(actual, expected)


def test_empty_input_produces_no_archives_or_records(spark, tmp_path):
    archives = write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert resolve_revisits(read_records(locate_records(archives))).collect() == []


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_third_party_archive_by_index_or_full_scan(
    spark, tmp_path, monkeypatch, zip64
):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    chunked = make_warc_response(
        "b", b"2\r\ntw\r\n1\r\no\r\n0\r\n\r\n", b"Transfer-Encoding: chunked\r\n"
    )
    first = gzip.compress(make_warc_response("a", b"one"))
    second = gzip.compress(chunked)
    entries = [("a", 0, len(first)), ("b", len(first) + 4, len(second))]
    index = "!meta 0 {}\n" + "\n".join(
        f"key 2024 {json.dumps({'url': url, 'offset': str(offset), 'length': length, 'filename': 'é.warc.gz'})}"
        for url, offset, length in entries
    )
    with zipfile.ZipFile(path := tmp_path / "crawl.wacz", "w") as archive:
        archive.writestr("pages/pages.jsonl", "{}", zipfile.ZIP_DEFLATED)
        # Inject invalid bytes between the records; only a byte-range reader can skip them.
        archive.writestr("archive/é.warc.gz", first + b"junk" + second)
        archive.writestr(
            "archive/plain.warc",
            make_warc_response("c", b"three") + make_warc_response("d", b""),
        )
        archive.writestr("indexes/index.cdx.gz", gzip.compress(index.encode()))
        archive.writestr("indexes/again.cdxj", index, zipfile.ZIP_DEFLATED)
        archive.comment = b"PK\x05\x06 is only part of this comment"
    assert (b"PK\x06\x06" in path.read_bytes()) == zip64

    locations = locate_records(create_archive_paths_df(spark, path, path, None))
    actual = read_records(locations).selectExpr(
        "url", "string(payload)", "headers['note']"
    )
    bodies = {"a": "one", "b": "two", "c": "three", "d": ""}
    assert has_same_rows(actual, [(*pair, "folded line") for pair in bodies.items()])
    assert [
        row.payload for row in read_records(locations.filter("url = 'b'")).collect()
    ] == [b"two"]


def test_reads_members_at_offsets_beyond_4_gib(tmp_path):
    with (tmp_path / "sparse.zip").open("wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as archive:
            archive.writestr("far.txt", "far away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = iter_members(file)
        assert member.header_offset == 5 << 30
        assert b"".join(member.chunks(file)) == b"far away"


def test_corrupt_and_unsupported_archives_raise_specific_errors(spark, tmp_path):
    with zipfile.ZipFile(
        path := tmp_path / "packed.zip", "w", zipfile.ZIP_DEFLATED
    ) as archive:
        archive.writestr("data.warc", make_warc_response("a", b"one"))
    with pytest.raises(
        PythonException, match="packed.zip: data.warc is compressed by ZIP"
    ):
        locate_records(create_archive_paths_df(spark, path)).collect()
    # Simulate corruption by truncating the archive or shifting its offsets.
    for corrupt_bytes in (b"", path.read_bytes()[:-5], path.read_bytes()[9:]):
        with pytest.raises(CorruptArchive):
            list(iter_members(pa.BufferReader(corrupt_bytes)))
