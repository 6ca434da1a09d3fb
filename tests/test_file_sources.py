"""Tests for reading files on disk into the input table schemas. All contents are synthetic."""

import os
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyweave.errors import MissingInput, SchemaMismatch
from tallyweave.functions.csv_text import split_records
from tallyweave.sources.csv_files import read_csv_records
from tallyweave.sources.folders import (
    SCREENER_HEADERS,
    read_deliveries,
    read_newest_download,
)
from tallyweave.sources.inputs import load
from tests.compare import rows_of
from tests.tables import create_df, timestamp_at_hour, write_files


@pytest.fixture
def tiny_splits(spark):
    """Return a session that splits files into input partitions of at most 500 bytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    return session


def test_reads_records_from_every_file_under_prefix(spark, tmp_path):
    files = {
        "survey/2023/wave 1+%.csv": '\N{BYTE ORDER MARK}a,b\r\n1,"two\r\nlines"\r\n\r\n3,4',
        "survey_pilot.csv": "b\n5\n",
        "staging/other.csv": "c\n6\n",
    }
    source_dir = write_files(tmp_path / "store [1]", files)
    assert rows_of(read_csv_records(spark, source_dir, "survey")) == [
        ("survey/2023/wave 1+%.csv", 0, "a,b"),
        ("survey/2023/wave 1+%.csv", 1, '1,"two\r\nlines"'),
        ("survey/2023/wave 1+%.csv", 2, ""),
        ("survey/2023/wave 1+%.csv", 3, "3,4"),
        ("survey_pilot.csv", 0, "b"),
        ("survey_pilot.csv", 1, "5"),
    ]


@pytest.mark.parametrize("block_lines", [1, 4])
def test_split_read_matches_whole_file_parse(tiny_splits, tmp_path, block_lines):
    rng = Random(block_lines)
    fragments = ["a", ",", ",", '"', '""', '"b,c"', "\n", "\n", "\r\n", ',"d\n\ne\n",']
    files = {f"{n}.csv": "".join(rng.choices(fragments, k=1500)) for n in range(3)}
    expected = create_df(
        tiny_splits, "object_key string, text string", files.items()
    ).select("object_key", F.posexplode(split_records(F.col("text"))))
    actual = read_csv_records(
        tiny_splits, write_files(tmp_path, files), "", block_lines
    )
    assert rows_of(actual) == rows_of(expected)


def test_unmatched_prefix_raises_missing_input(spark, tmp_path):
    with pytest.raises(MissingInput, match="'nothing/' matches no file"):
        read_csv_records(
            spark, write_files(tmp_path, {"survey/a.csv": "a\n"}), "nothing/"
        )


def test_missing_table_raises_missing_input(spark, tmp_path):
    with pytest.raises(MissingInput, match="movements.parquet"):
        load(spark, str(tmp_path), "movements")


def test_read_deliveries_preserves_empty_files_and_line_endings(spark, tmp_path):
    files = {
        "7/dados/a b%.txt": "é\r\n",
        "7/dados/empty +%.txt": "",
        "8/x": "1",
        "stray.txt": "2",
    }
    deliveries = read_deliveries(spark, write_files(tmp_path / "in box", files))
    assert rows_of(deliveries.drop("modified_at")) == [
        (7, "dados/a b%.txt", "é\r\n"),
        (7, "dados/empty +%.txt", ""),
        (8, "x", "1"),
    ]


def test_newest_download_is_selected_by_mtime_and_read_in_order(tiny_splits, tmp_path):
    header = ",".join(reversed(SCREENER_HEADERS.values()))
    lines = [f'Tools,,Utopia,5,1%,$2,"Made Up, Inc.",S{n}' for n in range(1, 60)]
    files = {
        "a.csv": "\n".join([header, *lines]),
        "z.csv": header,
        "notes.txt": "",
        "d.csv/x": "",
    }
    folder = write_files(tmp_path, files)
    for name, hour in {"z.csv": 1, "a.csv": 2, "notes.txt": 3, "d.csv": 4}.items():
        os.utime(tmp_path / name, (0, timestamp_at_hour(hour).timestamp()))

    listing = read_newest_download(tiny_splits, folder)

    assert rows_of(
        listing.select("line_id", "symbol", "company", "file_name", "modified_at")
    ) == [
        (n, f"S{n}", "Made Up, Inc.", "a.csv", timestamp_at_hour(2))
        for n in range(1, 60)
    ]


def test_download_with_missing_columns_raises_schema_mismatch(spark, tmp_path):
    with pytest.raises(SchemaMismatch, match="Market Cap"):
        read_newest_download(
            spark, write_files(tmp_path, {"a.csv": "Symbol,Name\nA,B\n"})
        )
