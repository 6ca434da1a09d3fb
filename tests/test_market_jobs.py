"""Tests for market job outputs, failure recovery and idempotent reruns."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyweave.errors import SettingError, StepFailed
from tallyweave.plans.market import queries
from tallyweave.plans.market.archive import YEAR_MONTH, QuoteArchive
from tallyweave.plans.market.assets import COIN, STOCK, MarketCalendar
from tallyweave.plans.market.backfill import RESPONSE_FEED, SCRAPE_FEED, backfill
from tallyweave.plans.market.coin_listings import load_coin_listing
from tallyweave.plans.market.company_history import CompanyHistory
from tallyweave.plans.market.dashboards import GoldModel, publish_model, refresh_models
from tallyweave.plans.market.raw import CorrectedQuotes
from tallyweave.plans.market.refresh import MarketInputs, publish_prices, refresh_market
from tallyweave.plans.market.responses import bad_responses
from tallyweave.plans.market.scrapes import scraped_quotes, unusable_lines
from tallyweave.plans.market.stock_listings import (
    Tiers,
    get_download_times,
    load_stock_listing,
    get_latest_download_lines,
)
from tallyweave.sources.keyed import KeyedTable
from tallyweave.sources.tables import Table
from tallyweave.specification import load_specification, prepend_ctes
from tests.compare import assert_same, rows_of, run_sql
from tests.stops import stop_at
from tests.tables import timestamp_at_hour


@pytest.fixture(scope="module")
def inputs(spark, dirty_dir) -> MarketInputs:
    return MarketInputs.load(spark, dirty_dir)


def test_download_is_landed_unchanged_exactly_once(spark, inputs, tmp_path):
    for _ in range(2):
        load_stock_listing(
            inputs.stock_listings, f"{tmp_path}/raw", f"{tmp_path}/listing"
        )
    raw_table = KeyedTable(spark, f"{tmp_path}/raw", ["file_name"])
    assert Table(spark, f"{tmp_path}/raw").version == 1
    assert_same(raw_table.read(), get_latest_download_lines(inputs.stock_listings))


def test_tier_thresholds_are_configurable(table, tmp_path):
    market_caps = {"A": "100", "B": "99.999", "C": "10", "D": "9.999"}
    lines = [
        (
            n,
            "a.csv",
            timestamp_at_hour(0),
            symbol,
            None,
            None,
            None,
            cap,
            None,
            None,
            None,
        )
        for n, (symbol, cap) in enumerate(market_caps.items())
    ]
    listing_df = load_stock_listing(
        table("stock_listings", lines),
        f"{tmp_path}/raw",
        f"{tmp_path}/listing",
        Tiers(100, 10),
    )
    tiers = dict(rows_of(listing_df.select("symbol", "tier")))
    assert tiers == {"A": "mega", "B": "large", "C": "large"}
    with pytest.raises(SettingError):
        Tiers(mega=10, large=100)


def test_listing_job_aborts_on_first_failed_step(inputs, tmp_path):
    with stop_at("/raw") as exc_info:
        load_stock_listing(
            inputs.stock_listings, f"{tmp_path}/raw", f"{tmp_path}/listing"
        )
    assert exc_info.value.name == "land download"
    assert not (tmp_path / "listing").exists()


def test_coins_without_market_cap_are_rejected_idempotently(spark, table, tmp_path):
    market_caps = {"a": 5.0, "b": 0.0, "c": None, "d": float("nan")}
    entries = [
        (n, timestamp_at_hour(1), c, None, None, 1.0, market_caps[c], 1.0)
        for n, c in enumerate(market_caps)
    ]
    for _ in range(2):
        listing_df = load_coin_listing(
            table("coin_listings", entries),
            f"{tmp_path}/rejects",
            f"{tmp_path}/listing",
        )
        rejects_df = Table(spark, f"{tmp_path}/rejects").read()
        assert rows_of(listing_df.select("coin_id", "cap_rank")) == [("a", 1)]
        assert rows_of(rejects_df.select("coin_id")) == [("b",), ("c",), ("d",)]


def test_invalid_scraped_lines_have_rejection_reason(table):
    raw_values = [
        ("01/31/2024", "$1.50"),
        ("31/01/2024", "$1.50"),
        ("01/31/2024", "$0.00"),
    ]
    lines = [
        (n, "A", d, *[None] * 3, close, None, timestamp_at_hour(0))
        for n, (d, close) in enumerate(raw_values)
    ]
    reasons_df = unusable_lines(table("stock_scrapes", lines)).select(
        "line_id", "reason"
    )
    assert rows_of(reasons_df) == [(1, "bad_date"), (2, "bad_close")]


def test_invalid_responses_have_rejection_reason(table):
    # The malformed response bodies are synthetic.
    valid = [
        '{"prices": [[0, 1.5], [1, null]], "market_caps": null, "other": 1}',
        " {} ",
    ]
    malformed = [
        '{"prices": [[0, 1]]',
        '{"prices": [[0]]}',
        '{"prices": 3}',
        "{} {}",
        '{}, "a": {}',
    ]
    malformed += ["[]", "{}]", "{}, {}", '{}], "a": [{}', "null"]
    malformed += [
        "{'prices': []}",
        '{"prices": [[0, "1"]]}',
        '{"prices": [[0, NaN]]}',
        "",
        None,
    ]
    responses = [
        (n, "a", timestamp_at_hour(0), 200, body)
        for n, body in enumerate(valid + malformed)
    ]
    charts_df = table(
        "coin_charts", [*responses, (-1, "a", timestamp_at_hour(0), 429, "{}")]
    )
    reasons = dict(rows_of(bad_responses(charts_df).select("body", "reason")))
    assert reasons == {"{}": "failed", **dict.fromkeys(malformed, "malformed")}


@pytest.mark.parametrize(
    ("feed", "fetched"),
    [(SCRAPE_FEED, "stock_scrapes"), (RESPONSE_FEED, "coin_charts")],
)
def test_retry_after_failure_between_archive_and_raw_adds_no_duplicates(
    spark, inputs, tmp_path, feed, fetched
):
    fetched, existing_df = getattr(inputs, fetched), getattr(
        inputs, feed.asset_class.raw_table
    )
    key = feed.asset_class.quote_key
    calendar = MarketCalendar(inputs.market_days)

    def run_backfill(folder: str) -> list[tuple]:
        raw_table = backfill(
            feed, fetched, fetched, existing_df, calendar, f"{tmp_path}/{folder}"
        )
        return rows_of(raw_table.appended.read().select(key))

    expected_keys = run_backfill("undisturbed")
    with stop_at("/raw"):
        run_backfill("stopped")
    assert (
        expected_keys
        and run_backfill("stopped") == run_backfill("stopped") == expected_keys
    )

    output_dir = f"{tmp_path}/stopped/{feed.asset_class.name}"
    archive = Table(spark, f"{output_dir}/archive", YEAR_MONTH)
    assert rows_of(archive.read().select(key)) == expected_keys
    assert any(
        folder.endswith("quote_year=2024/quote_month=1") for folder in archive.folders()
    )
    backfill(
        feed, fetched.limit(0), fetched, existing_df, calendar, f"{tmp_path}/stopped"
    )
    quarantine = Table(spark, f"{output_dir}/quarantine")
    assert quarantine.read().count() == feed.unusable(fetched).count() > 0


def test_backfill_appends_new_days_without_updating_existing_ones(
    inputs, table, tmp_path
):
    def run_backfill(value: str, *days: str) -> list[tuple]:
        lines = [
            (n, "NEW", day, *[value] * 5, timestamp_at_hour(0))
            for n, day in enumerate(days)
        ]
        scrapes_df = table("stock_scrapes", lines)
        calendar = MarketCalendar(inputs.market_days)
        raw_table = backfill(
            SCRAPE_FEED,
            scrapes_df,
            scrapes_df,
            inputs.stock_quotes,
            calendar,
            str(tmp_path),
        )
        return rows_of(
            raw_table.read()
            .filter("symbol = 'NEW'")
            .select(F.day("quote_date"), "volume")
        )

    assert run_backfill("1", "01/02/2024") == [(2, 1)]
    assert run_backfill("5", "01/02/2024", "01/03/2024") == [(2, 1), (3, 5)]


def test_failed_refresh_reports_its_step_and_completes_on_retry(
    inputs, dirty_dir, tmp_path
):
    with stop_at("/coin/raw") as exc_info:
        refresh_market(inputs, str(tmp_path))
    assert exc_info.value.name == "load coin history"
    assert not list(tmp_path.glob("*/gold"))

    expected = run_sql(load_specification(queries.market_refresh), dirty_dir)
    report_df = refresh_market(inputs, str(tmp_path))
    assert_same(report_df, expected)
    rerun_counts = {
        "stored_days": F.expr("stored_days + added_days"),
        "added_days": F.expr("0L"),
    }
    assert_same(
        refresh_market(inputs, str(tmp_path)), report_df.withColumns(rerun_counts)
    )


def test_company_history_supports_incremental_merges(
    spark, inputs, dirty_dir, tmp_path
):
    history = CompanyHistory(spark, str(tmp_path))
    listings_df = inputs.stock_listings
    for download in (
        get_download_times(listings_df).orderBy("modified_at", "file_name").collect()
    ):
        history.merge(listings_df.filter(F.col("file_name") == download.file_name))
    files = history.read().inputFiles()
    assert sorted(history.merge(listings_df).read().inputFiles()) == sorted(files)
    assert_same(
        history.read(),
        run_sql(load_specification(queries.company_history_snapshot), dirty_dir),
    )


def test_failed_gold_build_preserves_previous_table(spark, inputs, tmp_path):
    calendar = MarketCalendar(inputs.market_days)
    previous_df = publish_prices(
        inputs.stock_quotes, inputs.coin_quotes, calendar, str(tmp_path)
    )
    with stop_at(str(tmp_path)):
        publish_prices(
            inputs.stock_quotes, inputs.coin_quotes.limit(0), calendar, str(tmp_path)
        )
    assert_same(Table(spark, str(tmp_path)).read(), previous_df)


def test_corrections_are_atomic_and_idempotent(spark, inputs, tmp_path):
    table = CorrectedQuotes(spark, str(tmp_path)).load(inputs.stock_quotes)
    corrections_df = scraped_quotes(inputs.stock_scrapes)
    previous_df = table.last_changes()
    with stop_at(str(tmp_path)):
        table.merge(corrections_df)
    assert_same(table.last_changes(), previous_df)

    first_run_df = table.merge(corrections_df).last_changes()
    second_run_df = table.load(inputs.stock_quotes).merge(corrections_df).last_changes()
    assert first_run_df.filter("outcome = 'updated'").count() > 0
    assert_same(second_run_df, first_run_df.withColumn("outcome", F.lit("kept")))


def test_month_partition_is_overwritten_and_restored_independently(
    spark, inputs, tmp_path
):
    stocks_df = inputs.stock_quotes
    coins_df = inputs.coin_quotes
    archive = QuoteArchive(spark, str(tmp_path)).store(stocks_df, coins_df)
    is_january = F.month("quote_date") == 1
    january_df = stocks_df.filter(is_january & (F.col("symbol") == "AAA"))
    archive.store(january_df, coins_df.limit(0))

    assert_same(
        archive.restore(STOCK, 2024, 2), stocks_df.filter("month(quote_date) = 2")
    )
    assert archive.restore(COIN, 2024, 1).count() == coins_df.filter(is_january).count()
    for file in Path(tmp_path).glob("*/*/*/quote_month=2/*.parquet"):
        file.write_text("unreadable")
    assert_same(archive.restore(STOCK, 2024, 1), january_df)


def test_dashboard_models_match_standalone_queries(spark, inputs, dirty_dir, tmp_path):
    tables = (
        inputs.stock_listings,
        inputs.coin_listings,
        inputs.stock_quotes,
        inputs.coin_quotes,
    )
    report = {
        row.model: row for row in refresh_models(*tables, str(tmp_path)).collect()
    }
    assert all(row.n_rows > 0 and row.repeated_keys == 0 for row in report.values())
    for model, query in {
        "asset_overview": queries.gold_asset_overview,
        "asset_performance": queries.gold_asset_performance,
        "daily_returns": queries.gold_daily_returns,
        "monthly_bars": queries.gold_monthly_bars,
        "sector_returns": queries.gold_sector_returns,
        "size_tiers": queries.listing_size_tiers,
        "stock_coin_correlation": queries.gold_stock_coin_correlation,
        "top_coins": queries.top_coins_per_poll,
        "top_stocks": queries.top_stocks_by_value,
    }.items():
        expected = run_sql(load_specification(query), dirty_dir)
        assert_same(Table(spark, f"{tmp_path}/{model}").read(), expected)
        assert report[model].n_rows == expected.num_rows
    monthly_sql = """SELECT asset_class, asset_id, date_trunc('month', quote_date)::DATE AS month_start,
        count(*) AS n_days, arg_min(price, quote_date) AS first_price,
        arg_max(price, quote_date) AS last_price, min(price) AS lowest_price,
        max(price) AS highest_price FROM asset_quote GROUP BY ALL"""
    expected = run_sql(prepend_ctes(monthly_sql, ["market"]), dirty_dir)
    assert_same(Table(spark, f"{tmp_path}/monthly_prices").read(), expected)


def test_model_with_duplicate_keys_is_not_published(spark, tmp_path):
    df = spark.range(2)
    publish_model(spark, GoldModel("ids", ["id"], lambda: df), str(tmp_path))
    with pytest.raises(StepFailed, match="'build ids' failed: 2 values"):
        publish_model(
            spark, GoldModel("ids", ["id"], lambda: df.union(df)), str(tmp_path)
        )
    assert_same(Table(spark, f"{tmp_path}/ids").read(), df)
