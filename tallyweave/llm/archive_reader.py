"""Read web archives packaged in ZIP files (such as WACZ) without extracting them.

``locate_records`` reads only ZIP directories and indexes. Its result can be filtered, e.g. by url,
before ``read_records`` fetches just those byte ranges. Ranges are partitioned by file offset, so
one large archive is read by many tasks. Tasks open files through Arrow's file systems.
"""

import gzip
import io
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyweave.llm.warc_records import parse_records, payload_digest
from tallyweave.llm.zip_directory import (
    STORED,
    CorruptArchive,
    Member,
    inflate_chunks,
    iter_members,
)
from tallyweave.operators.joins import lookup_join, get_shuffle_partitions
from tallyweave.workers import batch_by_weight, map_batches, resolve_filesystem

GZIP = 16 + zlib.MAX_WBITS
RANGE_BYTES = 4 << 20

_RECORD_FILE = re.compile(r".*\.warc(\.gz)?")
_INDEX_FILE = re.compile(r".*\.cdxj?(\.gz)?")
_TEXT, _NUMBER = pa.string(), pa.int64()
_LOCATION_SCHEMA = pa.schema(
    {
        "archive": _TEXT,
        "member": _TEXT,
        "offset": _NUMBER,
        "length": _NUMBER,
        "url": _TEXT,
        "timestamp": _TEXT,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": _TEXT,
        "record_type": _TEXT,
        "record_id": _TEXT,
        "url": _TEXT,
        "headers": pa.map_(_TEXT, _TEXT),
        "payload_bytes": _NUMBER,
        "payload_digest": _TEXT,
        "payload": pa.binary(),
    }
)


@contextmanager
def _open_archive(path: str) -> Iterator[pa.NativeFile]:
    fs, fs_path = resolve_filesystem(path)
    with fs.open_input_file(fs_path) as file:
        try:
            yield file
        except (
            CorruptArchive,
            zlib.error,
            gzip.BadGzipFile,
            EOFError,
            ValueError,
        ) as error:
            raise CorruptArchive(f"{path}: {error}") from error


def locate_records(archives: DataFrame) -> DataFrame:
    """Find the byte range of each indexed record in the ZIP files named in column ``archive``.

    Returns ``archive``, ``member``, ``offset`` (in the ZIP file), ``length``, ``url`` and
    ``timestamp``. A WARC member with no CDXJ index entries becomes one range with a null url. Null
    and duplicate paths are skipped. A corrupt archive or a ZIP-compressed WARC member raises an
    error that names the file.
    """

    def locate_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["archive"].to_pylist())
        locations = (location for path in paths for location in _read_locations(path))
        for chunk in batch_by_weight(locations, lambda _: 1, 10_000):
            yield pa.record_batch(list(map(list, zip(*chunk))), _LOCATION_SCHEMA)

    paths = archives.select("archive").dropna().distinct()
    # Paths are small but expensive to process, so AQE must not coalesce these partitions by size.
    partitioned = paths.repartition(get_shuffle_partitions(paths), "archive")
    return map_batches(
        partitioned, locate_partition, from_arrow_schema(_LOCATION_SCHEMA)
    )


def _read_locations(path: str) -> Iterator[tuple]:
    with _open_archive(path) as file:
        members = list(iter_members(file))
        warc_offsets = {
            m: m.data_offset(file) for m in members if _RECORD_FILE.fullmatch(m.name)
        }
        if compressed := [
            member.name for member in warc_offsets if member.method != STORED
        ]:
            raise CorruptArchive(
                f"{compressed[0]} is compressed by ZIP and cannot be read by ranges"
            )
        by_name = {m.name.rpartition("/")[2]: m for m in warc_offsets} | {
            m.name: m for m in warc_offsets
        }
        unindexed = dict(warc_offsets)
        for index in (
            member for member in members if _INDEX_FILE.fullmatch(member.name)
        ):
            for timestamp, entry in _read_index_entries(file, index):
                member = by_name.get(entry.get("filename"))
                offset, length = int(entry.get("offset", -1)), int(
                    entry.get("length", -1)
                )
                if (
                    not member
                    or min(offset, length) < 0
                    or offset + length > member.stored_size
                ):
                    raise CorruptArchive(
                        f"{index.name} points outside the archive: {entry}"
                    )
                unindexed.pop(member, None)
                start = warc_offsets[member] + offset
                yield path, member.name, start, length, entry.get("url"), timestamp
        for member, start in unindexed.items():
            yield path, member.name, start, member.stored_size, None, None


def _read_index_entries(
    file: pa.NativeFile, index: Member
) -> Iterator[tuple[str, dict]]:
    """Parse the ``key timestamp {json}`` lines of an index, skipping comments and other formats."""
    chunks = index.chunks(file)
    for line in _lines(
        inflate_chunks(chunks, GZIP) if index.name.endswith(".gz") else chunks
    ):
        fields = line.decode(errors="replace").split(" ", 2)
        if len(fields) == 3 and fields[2].startswith("{") and not line.startswith(b"!"):
            yield fields[1], json.loads(fields[2])


def _lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *complete_lines, remainder = (remainder + chunk).split(b"\n")
        yield from complete_lines
    yield remainder


def read_records(locations: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read the records in the ranges from ``locate_records``; duplicate ranges are read once.

    Returns ``archive``, ``record_type``, ``record_id``, ``url``, ``headers`` (lowercase keys),
    and the ``payload`` with its computed ``payload_bytes`` and ``payload_digest``. If
    ``with_payloads`` is false, the size and digest are still computed but ``payload`` is null.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        distinct_ranges = (location for location, _ in groupby(ranges))
        for path, archive_ranges in groupby(
            distinct_ranges, lambda location: location[0]
        ):
            records = _read_archive_records(path, archive_ranges, with_payloads)
            for chunk in batch_by_weight(
                records, lambda r: 1024 + len(r["payload"] or b""), RANGE_BYTES
            ):
                yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)

    ranges = locations.select("archive", "offset", "length", "member")
    offset_bucket = F.expr(f"offset div {RANGE_BYTES}")
    partitioned = ranges.repartition(
        get_shuffle_partitions(ranges), "archive", offset_bucket
    )
    sorted_ranges = partitioned.sortWithinPartitions("archive", "offset", "length")
    return map_batches(sorted_ranges, read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _read_archive_records(
    path: str, ranges: Iterable[tuple], with_payloads: bool
) -> Iterator[dict]:
    with _open_archive(path) as file:
        for stream in _open_range_streams(file, ranges):
            for headers, payload in parse_records(stream):
                yield {
                    "archive": path,
                    "record_type": headers.get("warc-type"),
                    "record_id": headers.get("warc-record-id"),
                    "url": headers.get("warc-target-uri"),
                    "headers": list(headers.items()),
                    "payload_bytes": len(payload),
                    "payload_digest": payload_digest(payload),
                    "payload": payload if with_payloads else None,
                }


def _open_range_streams(
    file: pa.NativeFile, ranges: Iterable[tuple]
) -> Iterator[io.BufferedIOBase]:
    """Yield a decompressed stream per range, coalescing nearby reads and streaming large ranges."""
    for (_, is_large), group in groupby(
        ranges, lambda r: (r[1] // RANGE_BYTES, r[2] > RANGE_BYTES)
    ):
        group = [
            (offset, length, member.endswith(".gz"))
            for _, offset, length, member in group
        ]
        start = group[0][0]
        end = max(offset + length for offset, length, _ in group)
        data = b"" if is_large else file.read_at(end - start, start)
        for offset, length, is_gzip in group:
            if is_large:
                stream = io.BufferedReader(file.get_stream(offset, length), RANGE_BYTES)
                yield gzip.GzipFile(fileobj=stream) if is_gzip else stream
            else:
                part = data[offset - start : offset - start + length]
                yield io.BytesIO(gzip.decompress(part) if is_gzip else part)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns and ``original_headers`` from the record it refers to.

    These columns are null if that record is not in ``records``. Other records pass through with
    null ``original_headers``. ``records`` is scanned several times, so materialize it first.
    """
    payload_cols = ["payload_bytes", "payload_digest", "payload"]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop(*payload_cols)
    revisits = revisits.withColumn(
        "target", F.try_element_at("headers", F.lit("warc-refers-to"))
    )
    non_revisits = records.where(~is_revisit)
    candidates = non_revisits.selectExpr(
        "record_id AS target", "headers AS original_headers", *payload_cols
    )
    targets = revisits.select("target").dropna().distinct()
    originals = lookup_join(candidates, targets, ["target"], "left_semi").groupBy(
        "target"
    )
    deduplicated = originals.agg(
        *(F.first(name).alias(name) for name in candidates.columns[1:])
    )
    resolved = lookup_join(revisits, deduplicated, ["target"], "left").drop("target")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)
