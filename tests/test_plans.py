"""Tests for the physical plan properties that let the jobs scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyweave.catalog import QUERIES
from tallyweave.plans.bank import audits, statements
from tallyweave.plans.bank.ledger import Ledger, dense_ledger, sparse_ledger
from tallyweave.plans.bank.lines import to_bank_lines
from tallyweave.plans.deliveries.files import classify_files
from tallyweave.plans.deliveries.reconcile import reconcile_all
from tallyweave.plans.deliveries.scan import scan_lines
from tallyweave.plans.market.coin_listings import get_latest_poll
from tallyweave.plans.market.responses import extract_daily_values
from tallyweave.plans.market.stock_listings import get_latest_download_lines
from tallyweave.plans.survey.records import SurveyFiles
from tallyweave.sources.inputs import load, load_all
from tests.compare import get_query_plan


def get_plan_nodes(df: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def get_scan_detail(df: DataFrame, field: str) -> str:
    return " ".join(re.findall(rf"^{field}: (.*)", get_query_plan(df), re.MULTILINE))


def load_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    return Ledger(
        to_bank_lines(*load_all(spark, data_dir, "opening_balances", "movements"))
    )


@pytest.mark.parametrize(
    "report",
    [
        dense_ledger,
        sparse_ledger,
        statements.closing_positions,
        statements.monthly_statements,
        statements.running_balances,
    ],
)
def test_ledger_uses_two_shuffles_regardless_of_file_count(spark, sample_dir, report):
    nodes = get_plan_nodes(report(load_ledger(spark, sample_dir)))
    assert nodes.count("Exchange") == 2
    assert nodes.index("HashAggregate") < nodes.index("Exchange")
    assert {node for node in nodes if node.endswith("Join")} == {"BroadcastHashJoin"}


def test_fill_order_audit_has_no_sort_or_shuffle_after_explode(spark, sample_dir):
    nodes = get_plan_nodes(audits.diff_fill_orders(load_ledger(spark, sample_dir)))
    assert not {"Sort", "Exchange", "Window"} & set(nodes[nodes.index("Generate") :])


def test_delivered_file_text_is_never_shuffled(
    strained, dirty_dir, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    reconcile_all(load(strained, dirty_dir, "extract_files"), str(tmp_path))
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    assert shuffle_inputs and "file_text" not in "".join(shuffle_inputs)


def test_parsing_needs_no_shuffle(spark, sample_dir):
    files_df, records_df, charts_df = load_all(
        spark, sample_dir, "extract_files", "survey_records", "coin_charts"
    )
    parsed_dfs = (
        scan_lines(classify_files(files_df)),
        SurveyFiles(records_df).select("a"),
        extract_daily_values(charts_df),
    )
    assert not any("Exchange" in get_plan_nodes(df) for df in parsed_dfs)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("extract_manifest", "file_text"),
        ("missing_extract_days", "file_text"),
        ("approx_heavy_clients", "nome"),
        ("client_name_conflicts", "source_file"),
        ("stock_missing_history", "close_price"),
        ("gold_daily_returns", "volume"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, name, unread):
    read_schema = get_scan_detail(QUERIES[name](spark, sample_dir), "ReadSchema")
    assert read_schema and unread not in read_schema


def test_file_and_poll_filters_are_pushed_down(spark, sample_dir):
    for df, expected_filter in [
        (
            get_latest_download_lines(load(spark, sample_dir, "stock_listings")),
            "EqualTo(file_name",
        ),
        (
            get_latest_poll(load(spark, sample_dir, "coin_listings")),
            "EqualTo(polled_at",
        ),
        (
            SurveyFiles(load(spark, sample_dir, "survey_records"), "x/").records,
            "StringStartsWith",
        ),
    ]:
        assert expected_filter in get_scan_detail(df, "PushedFilters")
