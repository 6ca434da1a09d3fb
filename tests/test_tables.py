"""Tests for atomic writes and idempotent replays on output tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyweave.errors import MissingInput, SchemaMismatch, SettingError, WriteConflict
from tallyweave.scratch import SHARED_FOLDER_SETTING, materialize, get_shared_folder
from tallyweave.sources.keyed import KeyedTable
from tallyweave.sources.monthly import MonthlyTable
from tallyweave.sources.tables import Table
from tests.compare import rows_of
from tests.tables import create_df


def create_failing_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame whose last task fails after the other tasks have written their rows."""
    return spark.range(40, numPartitions=4).selectExpr(
        "if(id < 39, id, raise_error('boom')) AS id"
    )


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "odd [name] {1}*")


def test_reading_nonexistent_table_raises_missing_input(spark, path):
    assert not Table(spark, path).exists()
    with pytest.raises(MissingInput):
        Table(spark, path).read()


def test_replace_overwrites_rows_and_schema_with_snapshot_isolation(spark, path):
    table = Table(spark, path).replace(spark.range(2))
    original_df = table.read()
    table.replace(original_df.selectExpr("id + 10 AS `a.b`"))
    assert table.read().columns == ["a.b"]
    assert rows_of(table.read()) == [(10,), (11,)]
    assert rows_of(original_df) == [(0,), (1,)]


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_failed_write_leaves_table_unchanged(spark, path, write):
    table = Table(spark, path).replace(spark.range(2))
    with pytest.raises(Exception, match="boom"):
        write(table, create_failing_df(spark))
    assert table.version == 1
    assert rows_of(table.read()) == [(0,), (1,)]


def test_replayed_write_is_skipped(spark, path):
    table = Table(spark, path)
    for batch_id in (0, 0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), tag=f"batch {batch_id}")
    assert rows_of(table.read()) == [(0,), (1,)]
    assert rows_of(table.read(table.snapshot().since(table.version - 1))) == [(1,)]


def test_append_rejects_schema_mismatch(spark, path):
    table = Table(spark, path).replace(spark.range(1))
    with pytest.raises(SchemaMismatch):
        table.append(spark.range(1).selectExpr("string(id) AS id"))


def test_writer_with_stale_snapshot_raises_write_conflict(spark, path, monkeypatch):
    stale_writer = Table(spark, path).replace(spark.range(1))
    stale_snapshot = stale_writer.snapshot()
    Table(spark, path).replace(spark.range(2))
    monkeypatch.setattr(stale_writer, "snapshot", lambda: stale_snapshot)
    with pytest.raises(WriteConflict):
        stale_writer.replace(spark.range(3))
    assert Table(spark, path).read().count() == 2


def test_lists_active_and_unused_folders_for_external_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path)).replace(spark.range(5)).replace(spark.range(1))
    table.append(spark.range(1, 2))
    assert rows_of(spark.read.parquet(*table.folders())) == [(0,), (1,)]
    assert spark.read.parquet(*table.unused_folders()).count() == 5


def test_replace_months_rewrites_only_affected_partitions(spark, path):
    january = date(2024, 1, 5)
    february = date(2024, 2, 5)
    march = date(2024, 3, 5)
    other_february_day = date(2024, 2, 6)
    table = MonthlyTable(spark, path, "day")
    initial_rows = [(day, 1) for day in (january, february, other_february_day, march)]
    table.replace_months(create_df(spark, "day date, n int", initial_rows), days=[])
    files_before = set(table.read().inputFiles())

    table.replace_months(
        create_df(spark, "day date, n int", [(february, 2)]), [february, march]
    )

    assert rows_of(table.read()) == [(january, 1), (february, 2)]
    unchanged_files = files_before & set(table.read().inputFiles())
    assert {Path(file).parent.name for file in unchanged_files} == {"month_no=202401"}


def test_long_history_writes_one_file_per_month_partition(spark, path):
    days = [date(year, month, 1) for year in (2022, 2023) for month in range(1, 13)]
    table = MonthlyTable(spark, path, "day")
    table.replace_months(
        create_df(spark, "day date", [(day,) for day in days] * 8), days
    )
    assert len(table.read().inputFiles()) == len(days)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_upsert_replaces_all_rows_with_matching_keys(request, session, path):
    spark = request.getfixturevalue(session)
    schema = "key string, n int"
    table = KeyedTable(spark, path, ["key"], most_writes=2)
    table.upsert(
        create_df(spark, schema, [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)])
    )
    updates_df = create_df(spark, schema, [("a", 6), (None, 7)])
    table.upsert(
        updates_df, tag="second", also=create_df(spark, "key string", [("a",), ("c",)])
    )
    assert rows_of(table.read()) == [(None, 7), ("a", 6), ("b", 3)]

    table.upsert(create_df(spark, schema, [("b", 8)]), tag="third")
    table.upsert(create_df(spark, schema, [("b", -1)]), tag="third")
    assert len(Table(spark, path).folders()) == 1
    table.upsert(create_df(spark, schema, [("a", 9)]))
    assert rows_of(table.read()) == [(None, 7), ("a", 9), ("b", 8)]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(1)).inputFiles()
    assert all(get_shared_folder(spark).removeprefix("file:") in file for file in files)


def test_cluster_requires_shared_folder_setting():
    settings = {}
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_session = SimpleNamespace(conf=settings, sparkContext=mock_context)
    with pytest.raises(SettingError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_session)
    settings[SHARED_FOLDER_SETTING] = "hdfs:///shared/"
    assert get_shared_folder(mock_session) == "hdfs:///shared"


def test_published_table_exposes_only_committed_writes(spark, path):
    table = Table(spark, path).replace(spark.range(2)).publish("default.published")
    reader_session = spark.newSession()
    original_df = reader_session.sql("SELECT * FROM published")
    with pytest.raises(Exception, match="boom"):
        table.replace(create_failing_df(spark)).publish("published")
    assert rows_of(reader_session.table("published")) == [(0,), (1,)]

    table.replace(spark.sql("SELECT 'x' AS `a.b`")).publish("published")
    assert reader_session.table("published").first().asDict() == {"a.b": "x"}
    assert rows_of(original_df) == [(0,), (1,)]
