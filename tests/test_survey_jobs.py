"""Tests for consolidating survey files into a Parquet or JDBC table. All data is synthetic."""

from itertools import count

import pytest
from pyspark.sql import DataFrameWriter

from tallyweave.errors import MissingInput, WriteConflict
from tallyweave.plans.survey import queries
from tallyweave.plans.survey.consolidate import (
    SETTING_PREFIX,
    Consolidated,
    Settings,
    consolidate,
)
from tallyweave.plans.survey.records import SurveyFiles
from tallyweave.sources.jdbc import JdbcTable
from tallyweave.sources.tables import Table
from tallyweave.specification import load_specification
from tests.compare import assert_same, rows_of, run_sql

# Derby is bundled with Spark; this embedded in-memory database is local to the test run.
DERBY_JDBC_OPTIONS = {"url": "jdbc:derby:memory:survey;create=true"}


@pytest.fixture
def run(spark, table, tmp_path):
    def consolidate_files(files: dict[str, list[str]], prefix: str = ""):
        records = [(key, *record) for key in files for record in enumerate(files[key])]
        target, quarantine = (
            Table(spark, f"{tmp_path}/{name}") for name in ("survey", "quarantine")
        )
        survey_files = SurveyFiles(table("survey_records", records), prefix)
        return consolidate(survey_files, target, quarantine).rows

    return consolidate_files


def test_files_are_unioned_by_column_name_not_position(run):
    df = run(
        {
            "1.csv": ["a,b", "1,x"],
            "2.csv": ["b,a", "y,2"],
            "3.csv": ["a,b,c", "3,NA,9.5"],
        }
    )
    assert df.dtypes == [("a", "bigint"), ("b", "string"), ("c", "double")]
    assert rows_of(df) == [(1, "x", None), (2, "y", None), (3, None, 9.5)]


def test_non_numeric_value_in_any_file_keeps_column_as_string(run):
    assert rows_of(run({"1.csv": ["a", "01"], "2.csv": ["a", "many"]})) == [
        ("01",),
        ("many",),
    ]


def test_numeric_types_are_inferred_unless_published_values_would_change(
    spark, run, tmp_path
):
    lines = [
        "respondent,survey_year,years_coding,other",
        "007,2020.5,05,05",
        "8,2021,6,6",
    ]
    df = run({"1.csv": lines})
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "string", "bigint"]
    published_df = (
        Consolidated(df).published().select("respondent", "survey_year", "years_coding")
    )
    assert rows_of(published_df) == [(7, None, "05"), (8, 2021, "6")]


def test_stored_table_preserves_original_headers_of_renamed_columns(
    spark, run, tmp_path
):
    run({"1.csv": ["Country,country", "a,"]})
    stored = Consolidated(Table(spark, f"{tmp_path}/survey").read())
    assert stored.rows.columns == ["Country_2", "country"]
    assert rows_of(stored.fill_counts()) == [("Country", 1, 1), ("country", 1, 0)]


@pytest.mark.parametrize(
    "query",
    [
        queries.survey_header_drift,
        queries.survey_column_profile,
        queries.survey_repeated_responses,
    ],
)
def test_reports_support_more_column_names_than_pivot_limit(spark, dirty_dir, query):
    session = spark.newSession()
    session.conf.set("spark.sql.pivotMaxValues", "5")
    assert_same(
        query(session, dirty_dir), run_sql(load_specification(query), dirty_dir)
    )


def test_header_names_are_not_interpolated_into_sql(run):
    names = ["${env:HOME}", "a.`b`", "x; DROP"]
    assert run({"1.csv": [",".join(names), "1,2,3"]}).columns == names


def test_reload_overwrites_rows_and_schema(run):
    files = {"old/1.csv": ["a,b", "1,2"], "new/1.csv": ["c,a", "x,y"]}
    run(files, "old/")
    assert [row.asDict() for row in run(files, "new/").collect()] == [
        {"c": "x", "a": "y"}
    ]


def test_malformed_records_are_quarantined(spark, run, tmp_path):
    assert rows_of(
        run({"1.csv": ["a,b", '1,"cut', "", "1,2,3", "4"], "2.csv": ["", "5"]})
    ) == [(4, None)]
    assert rows_of(Table(spark, f"{tmp_path}/quarantine").read()) == [
        ("1.csv", 1, '1,"cut', "invalid_csv"),
        ("1.csv", 3, "1,2,3", "too_many_fields"),
        ("2.csv", 1, "5", "no_header"),
    ]


def test_unmatched_prefix_leaves_table_unchanged(spark, run, tmp_path):
    files = {"survey/1.csv": ["a", "1"]}
    run(files, "survey/")
    with pytest.raises(MissingInput, match="'Survey/' matches no file"):
        run(files, "Survey/")
    assert rows_of(Table(spark, f"{tmp_path}/survey").read()) == [(1,)]


@pytest.mark.parametrize(
    "query", [queries.consolidate_survey_files, queries.survey_table_replace]
)
def test_empty_source_raises_missing_input(spark, empty_dir, query):
    with pytest.raises(MissingInput):
        query(spark, empty_dir)


def test_settings_load_from_session_config_and_omit_password_from_repr(spark):
    session = spark.newSession()
    # A dummy password for a database that does not exist.
    config = {"prefix": "x/", "jdbc.url": "jdbc:none", "jdbc.password": "made-up"}
    for key, value in config.items():
        session.conf.set(SETTING_PREFIX + key, value)
    settings = Settings.of(session)
    assert settings == Settings(
        prefix="x/", jdbc={"url": "jdbc:none", "password": "made-up"}
    )
    assert "made-up" not in repr(settings)


@pytest.mark.parametrize(
    "query", [queries.consolidate_survey_files, queries.survey_table_replace]
)
def test_writes_to_jdbc_target_when_configured(spark, sample_dir, query):
    session = spark.newSession()
    session.conf.set(SETTING_PREFIX + "jdbc.url", DERBY_JDBC_OPTIONS["url"])
    session.conf.set(SETTING_PREFIX + "table", query.__name__)
    assert_same(
        query(session, sample_dir), run_sql(load_specification(query), sample_dir)
    )
    assert JdbcTable(spark, query.__name__, DERBY_JDBC_OPTIONS).count() > 0


def test_source_evaluation_error_leaves_jdbc_table_unchanged(spark):
    table = JdbcTable(spark, "kept", DERBY_JDBC_OPTIONS).replace(spark.range(2))
    with pytest.raises(Exception, match="boom"):
        table.replace(
            spark.range(2).selectExpr("if(id = 0, id, raise_error('boom')) AS id")
        )
    assert rows_of(table.read()) == [(0,), (1,)]


def test_duplicate_inserts_trigger_load_retry(spark, monkeypatch):
    table = JdbcTable(spark, "twice", DERBY_JDBC_OPTIONS)
    attempts = count(1)
    original_save = DataFrameWriter.save

    def save_twice_except_on_second_attempt(writer: DataFrameWriter) -> None:
        original_save(writer)
        if next(attempts) != 2:
            original_save(writer.mode("append"))

    monkeypatch.setattr(DataFrameWriter, "save", save_twice_except_on_second_attempt)
    assert rows_of(table.replace(spark.range(2)).read()) == [(0,), (1,)]
    with pytest.raises(WriteConflict):
        table.replace(spark.range(2))
