"""Entry points that run the market jobs and reports on a directory of input tables.

These wrappers write to a scratch folder. Call the underlying jobs directly to keep their output.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.plans.market import coin_listings as coins
from tallyweave.plans.market import (
    dashboards,
    gold,
    missing,
    quality,
    refresh,
    responses,
    risk,
)
from tallyweave.plans.market import stock_listings as stocks
from tallyweave.plans.market.archive import QuoteArchive
from tallyweave.plans.market.assets import (
    ASSET_KEY,
    COIN,
    STOCK,
    MarketCalendar,
    get_asset_quotes,
    get_class_quotes,
)
from tallyweave.plans.market.backfill import RESPONSE_FEED, SCRAPE_FEED, backfill
from tallyweave.plans.market.company_history import CompanyHistory
from tallyweave.plans.market.price_check import check_listed_prices
from tallyweave.plans.market.raw import CorrectedQuotes
from tallyweave.plans.market.scrapes import QUOTE_VALUE_COLUMNS, scraped_quotes
from tallyweave.scratch import create_scratch_folder
from tallyweave.sources.inputs import load, load_all
from tallyweave.sources.tables import Table

FIRST_PUBLICATION_UNTIL = datetime(2024, 2, 1, tzinfo=UTC)


def market_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full market pipeline and report quote coverage for each listed asset."""
    inputs = refresh.MarketInputs.load(spark, data_dir)
    return refresh.refresh_market(inputs, create_scratch_folder(spark, "market"))


def stock_listing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest screener download and load its mega-cap and large-cap companies."""
    listings = load(spark, data_dir, "stock_listings")
    output_dir = create_scratch_folder(spark, "stocks")
    return stocks.load_stock_listing(
        listings, f"{output_dir}/downloads", f"{output_dir}/listing"
    )


def coin_listing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest coin poll as a ranked listing."""
    listings = load(spark, data_dir, "coin_listings")
    output_dir = create_scratch_folder(spark, "coins")
    return coins.load_coin_listing(
        listings, f"{output_dir}/rejects", f"{output_dir}/listing"
    )


def stock_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive, append and return the scraped quotes missing from RAW for listed companies."""
    listings, quotes, scrapes = load_all(
        spark, data_dir, "stock_listings", "stock_quotes", "stock_scrapes"
    )
    calendar = _load_calendar(spark, data_dir)
    listed = stocks.parse_listing_lines(
        stocks.get_latest_download_lines(listings)
    ).filter(stocks.Tiers().selects())
    raw = backfill(
        SCRAPE_FEED,
        scrapes,
        listed,
        quotes,
        calendar,
        create_scratch_folder(spark, "stocks"),
    )
    return raw.appended.read().select(
        *STOCK.quote_key, *QUOTE_VALUE_COLUMNS, "fetched_at"
    )


def coin_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive, append and return the fetched quotes missing from RAW for listed coins."""
    listings, quotes, charts = load_all(
        spark, data_dir, "coin_listings", "coin_quotes", "coin_charts"
    )
    calendar = _load_calendar(spark, data_dir)
    listed = coins.get_latest_poll(listings).filter(coins.has_market_cap())
    raw = backfill(
        RESPONSE_FEED,
        charts,
        listed,
        quotes,
        calendar,
        create_scratch_folder(spark, "coins"),
    )
    return raw.appended.read().select(
        *COIN.quote_key, *responses.SERIES_COLUMNS.values(), "response_id"
    )


def market_gold_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the GOLD table of daily stock and coin prices, with gaps forward-filled."""
    tables = load_all(spark, data_dir, "stock_quotes", "coin_quotes")
    calendar = _load_calendar(spark, data_dir)
    return refresh.publish_prices(
        *tables, calendar, create_scratch_folder(spark, "gold")
    )


def publish_gold_catalog(
    spark: SparkSession, data_dir: str, first_cutoff: datetime = FIRST_PUBLICATION_UNTIL
) -> DataFrame:
    """Publish GOLD twice under the same catalog view and compare the prices read each time."""
    tables = load_all(spark, data_dir, "stock_quotes", "coin_quotes")
    calendar = _load_calendar(spark, data_dir)
    output_dir = create_scratch_folder(spark, "gold")
    # The view name is unique to this run, like the scratch folder that backs it.
    view_name = f"daily_prices_{uuid.uuid4().hex}"
    snapshots = []
    try:
        for load_filter in (F.col("loaded_at") < first_cutoff, F.lit(True)):
            refresh.publish_prices(
                *(df.filter(load_filter) for df in tables),
                calendar,
                output_dir,
                view_name,
            )
            snapshots.append(spark.table(view_name))
    finally:
        spark.sql(f"DROP VIEW IF EXISTS {view_name}")
    join_keys = [*ASSET_KEY, "cal_date"]
    return snapshots[1].join(
        snapshots[0].selectExpr(*join_keys, "price AS previous_price"),
        join_keys,
        "left",
    )


def market_dashboard_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all GOLD dashboard tables and return their sizes and key check results."""
    tables = load_all(
        spark,
        data_dir,
        "stock_listings",
        "coin_listings",
        "stock_quotes",
        "coin_quotes",
    )
    return dashboards.refresh_models(*tables, create_scratch_folder(spark, "gold"))


def listing_latest_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the company table, merged from all screener downloads."""
    table = Table(spark, create_scratch_folder(spark, "companies"))
    return table.replace(
        stocks.merge_company_attributes(load(spark, data_dir, "stock_listings"))
    ).read()


def company_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company history from all earlier downloads, then merge in the latest one."""
    listings = load(spark, data_dir, "stock_listings")
    is_latest = F.col("file_name") == stocks.get_latest_download(listings).file_name
    history = CompanyHistory(spark, create_scratch_folder(spark, "companies"))
    return (
        history.merge(listings.filter(~is_latest))
        .merge(listings.filter(is_latest))
        .read()
    )


def listing_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listed stock and coin price with the latest RAW quote as of that date."""
    listings = load_all(spark, data_dir, "stock_listings", "coin_listings")
    return check_listed_prices(*listings, _load_quotes(spark, data_dir))


def listing_size_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market cap tier's share of the market per download."""
    return stocks.size_tiers(load(spark, data_dir, "stock_listings"))


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies that entered or left the mega-cap and large-cap selection."""
    return stocks.find_selection_changes(load(spark, data_dir, "stock_listings"))


def top_stocks_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stocks by market cap per sector and download."""
    return stocks.most_valuable_per_sector(load(spark, data_dir, "stock_listings"))


def top_coins_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten coins by market cap per poll."""
    return coins.top_of_each_poll(load(spark, data_dir, "coin_listings"))


def stock_missing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing trading days to scrape for each stock."""
    tables = load_all(spark, data_dir, "stock_listings", "stock_quotes")
    return missing.find_missing_stock_days(*tables, _load_calendar(spark, data_dir))


def coin_missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing date ranges to request for each coin."""
    tables = load_all(spark, data_dir, "coin_listings", "coin_quotes")
    return missing.find_missing_coin_ranges(*tables, _load_calendar(spark, data_dir))


def coin_chart_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid API responses and flatten each valid one to one row per timestamp."""
    charts = load(spark, data_dir, "coin_charts")
    Table(spark, create_scratch_folder(spark, "quarantine")).replace(
        responses.bad_responses(charts)
    )
    return responses.flatten_chart_points(charts)


def quote_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated stock quotes, upsert the scraped history and report each row's outcome."""
    quotes, scrapes = load_all(spark, data_dir, "stock_quotes", "stock_scrapes")
    table = CorrectedQuotes(spark, create_scratch_folder(spark, "quotes"))
    return table.load(quotes).merge(scraped_quotes(scrapes)).last_changes()


def quote_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all quotes by month and summarise the archive's contents."""
    archive = QuoteArchive(spark, create_scratch_folder(spark, "archive"))
    return archive.store(
        *load_all(spark, data_dir, "stock_quotes", "coin_quotes")
    ).contents()


def quote_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality metrics for each symbol's RAW quotes."""
    return quality.check_stock_quality(
        load(spark, data_dir, "stock_quotes"), _load_calendar(spark, data_dir)
    )


def coin_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality metrics for each coin's RAW quotes."""
    return quality.check_coin_quality(
        load(spark, data_dir, "coin_quotes"), _load_calendar(spark, data_dir)
    )


def gold_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's return, moving average and rolling volatility at every quote."""
    return gold.return_series(_load_quotes(spark, data_dir))


def gold_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly open, high, low, close and volume (OHLCV) bars per stock."""
    return gold.monthly_bars(load(spark, data_dir, "stock_quotes"))


def gold_asset_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total return, volatility and maximum drawdown for each stock and coin."""
    return gold.performance(_load_quotes(spark, data_dir))


def gold_asset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listed stocks and coins with their market cap, latest price and latest change."""
    listings = load_all(spark, data_dir, "stock_listings", "coin_listings")
    return dashboards.asset_overview(_load_quotes(spark, data_dir), *listings)


def gold_sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sector returns, weighted by the market caps known before each day."""
    quotes, listings = load_all(spark, data_dir, "stock_quotes", "stock_listings")
    return gold.sector_returns(get_class_quotes(STOCK, quotes), listings)


def gold_stock_coin_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's correlation with each of the top five coins by market cap."""
    listings = load(spark, data_dir, "coin_listings")
    top_coins = coins.get_top_coins(listings, dashboards.BENCHMARK_COINS)
    return gold.compute_stock_coin_correlations(
        _load_quotes(spark, data_dir), top_coins
    )


def asset_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stocks and coins into five clusters by mean return and volatility."""
    return risk.cluster_assets_by_risk(_load_quotes(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asset's volatility in the latest month with an out-of-sample forecast."""
    return risk.forecast_volatility(_load_quotes(spark, data_dir))


def _load_calendar(spark: SparkSession, data_dir: str) -> MarketCalendar:
    return MarketCalendar(load(spark, data_dir, "market_days"))


def _load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_asset_quotes(*load_all(spark, data_dir, "stock_quotes", "coin_quotes"))
