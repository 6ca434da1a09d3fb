"""Helpers for building DataFrames, input tables and files from test data."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyweave.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at_hour(hours: float) -> datetime:
    """Return the UTC timestamp the given number of hours after the start of 2024."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def create_arrow_table(schema_ddl: str, rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from rows and a ``name type, name type`` schema string."""
    fields = (column.split() for column in schema_ddl.split(", "))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in fields)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(create_arrow_table(schema_ddl, rows))


def write_files(folder: Path, contents_by_path: Mapping[str, str]) -> str:
    """Write each text to its relative path under ``folder`` without newline translation."""
    for relative_path, text in contents_by_path.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(text.encode())
    return str(folder)


def append_input_file(data_dir: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    folder = data_dir / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    part_number = len(list(folder.iterdir()))
    pq.write_table(
        create_arrow_table(SCHEMAS[table_name], rows),
        folder / f"part-{part_number:03d}.parquet",
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, list[tuple]], files: int = 1
) -> str:
    """Write every input table as ``files`` part files; omitted tables are written empty."""
    for table_name in SCHEMAS:
        for part_number in range(files):
            append_input_file(
                data_dir, table_name, tables.get(table_name, [])[part_number::files]
            )
    return str(data_dir)
