"""Tests for the published daily prices. All assets and quotes are synthetic."""

import re
from datetime import date
from decimal import Decimal

import pytest

from tallyweave.plans.market.queries import publish_gold_catalog
from tallyweave.sources.tables import Table
from tests.compare import get_query_plan, has_same_rows
from tests.tables import timestamp_at_hour, write_tables

FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))
EARLY = timestamp_at_hour(100)
CUT_OFF = timestamp_at_hour(200)
LATE = timestamp_at_hour(300)


def make_stock_row(row_id, symbol, day, close, loaded_at) -> tuple:
    return (
        row_id,
        symbol,
        day,
        None,
        None,
        None,
        close and Decimal(close),
        None,
        loaded_at,
    )


EDGE_CASE_QUOTES = [
    *[make_stock_row(1, "A", FIRST, 1, EARLY)] * 2,
    make_stock_row(2, "A", THIRD, 2, EARLY),
    make_stock_row(3, "A", THIRD, 3, LATE),
    make_stock_row(3, "A", THIRD, 4, LATE),
    make_stock_row(4, "A", THIRD, None, LATE),
    make_stock_row(5, "A", THIRD, 0, LATE),
    make_stock_row(6, "A", None, 5, EARLY),
    make_stock_row(7, None, THIRD, 6, EARLY),
    make_stock_row(None, "B", THIRD, 7, None),
]
EDGE_CASE_PRICES = [
    ("coin", "A", THIRD, 8.0, THIRD, 8.0),
    ("stock", None, THIRD, 6.0, THIRD, None),
    ("stock", "A", SECOND, 1.0, FIRST, 1.0),
    ("stock", "A", THIRD, 4.0, THIRD, 2.0),
    ("stock", "B", THIRD, 7.0, THIRD, None),
]


@pytest.fixture
def publish(tmp_path):
    def run(session, stock_quotes):
        tables = {
            "stock_quotes": stock_quotes,
            "coin_quotes": [(1, "A", THIRD, 8.0, None, None, EARLY)],
            "market_days": [(SECOND, True), (THIRD, True)],
        }
        return publish_gold_catalog(
            session, write_tables(tmp_path, tables, files=2), CUT_OFF
        )

    return run


@pytest.fixture
def written_steps(monkeypatch) -> list[list[str]]:
    """Record the physical plan nodes of each DataFrame passed to `Table.replace`."""
    plans, original_replace = [], Table.replace

    def record_plan_and_replace(table, df):
        plans.append(re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE))
        return original_replace(table, df)

    monkeypatch.setattr(Table, "replace", record_plan_and_replace)
    return plans


def test_each_publish_shuffles_and_sorts_quotes_once(spark, sample_dir, written_steps):
    publish_gold_catalog(spark, sample_dir)
    counts = [(nodes.count("Exchange"), nodes.count("Sort")) for nodes in written_steps]
    assert counts == [(1, 1), (1, 1)]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_null_and_duplicate_quotes_yield_one_price_per_day(request, publish, session):
    assert has_same_rows(
        publish(request.getfixturevalue(session), EDGE_CASE_QUOTES), EDGE_CASE_PRICES
    )


def test_asset_class_without_quotes_has_no_prices(spark, publish):
    assert has_same_rows(publish(spark, []), EDGE_CASE_PRICES[:1])


def test_hot_asset_key_is_aggregated_before_shuffle(strained, publish, written_steps):
    reloaded_quotes = [
        make_stock_row(n, "HOT", THIRD, n, timestamp_at_hour(n))
        for n in range(150, 250)
    ]
    prices_df = publish(strained, EDGE_CASE_QUOTES + reloaded_quotes)
    assert has_same_rows(
        prices_df, [*EDGE_CASE_PRICES, ("stock", "HOT", THIRD, 249.0, THIRD, 199.0)]
    )
    pre_aggregated = [
        nodes.index("SortAggregate") < nodes.index("Exchange")
        for nodes in written_steps
    ]
    assert pre_aggregated == [True, True]
