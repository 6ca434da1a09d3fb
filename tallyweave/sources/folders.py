"""Read directories of delivered or downloaded files into the input table schemas."""

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.errors import MissingInput, SchemaMismatch
from tallyweave.functions.text import matches, quoted
from tallyweave.operators.joins import get_shuffle_partitions
from tallyweave.operators.ranking import number_presorted_rows
from tallyweave.scratch import materialize
from tallyweave.sources.filesystem import FileEntry, FileSystem, escape_glob
from tallyweave.sources.inputs import column_names
from tallyweave.workers import batch_by_weight, map_batches, resolve_filesystem

# Maps each listing column to its header in a stock screener's CSV download.
SCREENER_HEADERS = {
    "symbol": "Symbol",
    "company": "Name",
    "last_sale": "Last Sale",
    "pct_change": "% Change",
    "market_cap": "Market Cap",
    "country": "Country",
    "ipo_year": "IPO Year",
    "sector": "Sector",
}


def find_latest_file(spark: SparkSession, folder: str, pattern: str = "*") -> FileEntry:
    """Return the last modified matching file directly in ``folder``; on ties, the last by name."""
    files = [
        entry
        for entry in FileSystem(spark, folder).find(folder, pattern)
        if entry.is_file
    ]
    if not files:
        raise MissingInput(f"{folder} holds no file like {pattern}")
    return max(files, key=lambda entry: (entry.modified, entry.name))


def read_newest_download(
    spark: SparkSession, folder: str, headers: Mapping[str, str] = SCREENER_HEADERS
) -> DataFrame:
    """Read only the latest ``*.csv`` in a download directory as ``stock_listings`` rows."""
    download = find_latest_file(spark, folder, "*.csv")
    df = spark.read.csv(escape_glob(download.path), header=True, escape='"')
    if missing_columns := [
        header for header in headers.values() if header not in df.columns
    ]:
        raise SchemaMismatch(f"{download.path} lacks the columns {missing_columns}")
    df = df.select(
        "_metadata.file_block_start",
        F.lit(download.name).alias("file_name"),
        F.timestamp_millis(F.lit(download.modified)).alias("modified_at"),
        *(F.col(quoted(header)).alias(name) for name, header in headers.items()),
    )
    numbered_df = number_presorted_rows(
        df, ["file_name"], F.col("file_block_start"), "line_id"
    )
    return numbered_df.select(column_names("stock_listings"))


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder/<delivery id>/`` as ``extract_files`` rows.

    A single task lists the deliveries, then their files are listed and read in parallel. Each file
    is opened once, and the result is materialized as Parquet. Like Spark's file sources, this skips
    names that start with a dot or underscore. Unlike them, it includes empty files.
    """
    root_uri = FileSystem(spark, folder).qualified(folder)

    def list_deliveries(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = resolve_filesystem(root_uri)
        subdirs = [
            f
            for f in filesystem.get_file_info(fs.FileSelector(root_path))
            if not f.is_file
        ]
        yield pa.record_batch(
            {"name": pa.array([f.base_name for f in subdirs], pa.string())}
        )

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = resolve_filesystem(root_uri)
        names = (name for batch in batches for name in batch["name"].to_pylist())
        files = (
            f
            for name in names
            for f in _iter_delivery_files(filesystem, root_path, name)
        )
        for chunk in batch_by_weight(
            files, lambda file: 256 + len(file["file_text"]), 16 << 20
        ):
            yield pa.RecordBatch.from_pylist(chunk)

    dirs_df = map_batches(spark.range(0, 1, 1, 1), list_deliveries, "name string")
    ids_df = dirs_df.filter(
        matches("name", "[0-9]+") & F.col("name").try_cast("long").isNotNull()
    )
    schema = "delivery_id long, file_path string, millis long, file_text binary"
    files_df = map_batches(
        ids_df.repartition(get_shuffle_partitions(dirs_df), "name"), read_files, schema
    )
    return materialize(
        files_df.selectExpr(
            "delivery_id", "file_path", "timestamp_millis(millis)", "string(file_text)"
        ).toDF(*column_names("extract_files"))
    )


def _iter_delivery_files(
    filesystem: fs.FileSystem, root_path: str, name: str
) -> Iterator[dict]:
    for entry in filesystem.get_file_info(
        fs.FileSelector(f"{root_path}/{name}", recursive=True)
    ):
        path = entry.path.removeprefix(f"{root_path}/{name}/")
        if entry.is_file and not any(
            part.startswith((".", "_")) for part in path.split("/")
        ):
            with filesystem.open_input_stream(entry.path, compression=None) as file:
                content = file.read()
            mtime_ms = entry.mtime_ns // 1_000_000
            yield dict(
                delivery_id=int(name),
                file_path=path,
                millis=mtime_ms,
                file_text=content,
            )
