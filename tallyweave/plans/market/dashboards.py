"""Refresh and validate all GOLD tables that back the dashboards."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.errors import FailedCheck, step
from tallyweave.functions.numbers import finite_or_null
from tallyweave.operators.ranking import get_latest_per_key
from tallyweave.plans.market import coin_listings as coins
from tallyweave.plans.market import gold
from tallyweave.plans.market import stock_listings as stocks
from tallyweave.plans.market.assets import ASSET_KEY, COIN, STOCK, get_asset_quotes
from tallyweave.session import run_concurrently
from tallyweave.sources.tables import Table

BENCHMARK_COINS = 5


@dataclass(frozen=True)
class GoldModel:
    """A GOLD table definition: its name, unique key and build function."""

    name: str
    key: list[str]
    build: Callable[[], DataFrame]


def asset_overview(
    quotes: DataFrame, stock_listings: DataFrame, coin_listings: DataFrame
) -> DataFrame:
    """Build the overview of listed stocks and coins with market cap, latest price and latest return.

    The two listings have different schemas and are unioned by name, so ``sector`` is null for coins.
    """
    stock_lines = stocks.parse_listing_lines(
        stocks.get_latest_download_lines(stock_listings)
    ).select(
        *STOCK.identity(),
        F.col("company").alias("name"),
        "sector",
        F.col("cap").cast("double").alias("market_cap"),
        F.col("line_id").alias("place"),
    )
    coin_entries = coins.get_latest_poll(coin_listings).select(
        *COIN.identity(),
        F.col("coin_name").alias("name"),
        finite_or_null("market_cap").alias("market_cap"),
        F.col("entry_id").alias("place"),
    )
    entries = stock_lines.unionByName(coin_entries, allowMissingColumns=True)
    listed_assets = get_latest_per_key(
        entries.filter("market_cap > 0"), ASSET_KEY, by=["place"]
    ).drop("place")
    latest_quotes = (
        gold.with_returns(quotes)
        .groupBy(*ASSET_KEY)
        .agg(
            F.max("quote_date").alias("last_date"),
            F.max_by("price", "quote_date").alias("last_price"),
            F.max_by("daily_return", "quote_date").alias("last_return"),
            F.expr("1 - max_by(price, quote_date) / max(price) AS below_peak"),
        )
    )
    return listed_assets.join(latest_quotes, ASSET_KEY, "left")


def refresh_models(
    stock_listings: DataFrame,
    coin_listings: DataFrame,
    stock_quotes: DataFrame,
    coin_quotes: DataFrame,
    output: str,
) -> DataFrame:
    """Rebuild every model's table under ``output`` and return one row of validation results each.

    RAW is deduplicated into ``quotes`` once, then the other models are built concurrently. Readers
    see a table's previous version until the new one is written and validated. Duplicate keys fail
    the job.
    """
    spark = stock_quotes.sparkSession
    base_model = GoldModel(
        "quotes",
        [*ASSET_KEY, "quote_date"],
        lambda: get_asset_quotes(stock_quotes, coin_quotes),
    )
    results = [publish_model(spark, base_model, output)]
    quotes = Table(spark, f"{output}/{base_model.name}").read()
    models = [
        *_build_price_models(quotes, stock_quotes),
        *_build_listing_models(quotes, stock_listings, coin_listings),
    ]
    results += run_concurrently(
        spark, *(partial(publish_model, spark, m, output) for m in models)
    )
    return spark.createDataFrame(pa.Table.from_pylist(results))


def publish_model(spark: SparkSession, model: GoldModel, output: str) -> dict:
    """Write a model's table and publish the new version only if its key is unique."""
    table = Table(spark, f"{output}/{model.name}")
    metrics = {}

    def validate_unique_key(staged: DataFrame) -> None:
        key_counts = staged.groupBy(*model.key).count()
        summary = key_counts.selectExpr(
            "coalesce(sum(count), 0) AS n_rows", "count_if(count > 1) AS repeated_keys"
        )
        metrics.update(summary.first().asDict())
        if metrics["repeated_keys"]:
            raise FailedCheck(
                f"{metrics['repeated_keys']} values of {model.key} are repeated"
            )

    with step(f"build {model.name}"):
        table.replace(model.build(), check=validate_unique_key)
    return {
        "model": model.name,
        "key": ", ".join(model.key),
        "version": table.version,
        **metrics,
    }


def _build_price_models(quotes: DataFrame, stock_quotes: DataFrame) -> list[GoldModel]:
    return [
        GoldModel(
            "daily_returns",
            [*ASSET_KEY, "quote_date"],
            partial(gold.return_series, quotes),
        ),
        GoldModel("asset_performance", ASSET_KEY, partial(gold.performance, quotes)),
        GoldModel(
            "monthly_bars",
            ["symbol", "month_start"],
            partial(gold.monthly_bars, stock_quotes),
        ),
        GoldModel(
            "monthly_prices",
            [*ASSET_KEY, "month_start"],
            partial(gold.monthly_prices, quotes, ASSET_KEY),
        ),
    ]


def _build_listing_models(
    quotes: DataFrame, stock_listings: DataFrame, coin_listings: DataFrame
) -> list[GoldModel]:
    def build_correlations() -> DataFrame:
        benchmarks = coins.get_top_coins(coin_listings, BENCHMARK_COINS)
        return gold.compute_stock_coin_correlations(quotes, benchmarks)

    sector_date_key = ["sector", "quote_date"]
    return [
        GoldModel(
            "asset_overview",
            ASSET_KEY,
            partial(asset_overview, quotes, stock_listings, coin_listings),
        ),
        GoldModel(
            "sector_returns",
            sector_date_key,
            partial(gold.sector_returns, quotes, stock_listings),
        ),
        GoldModel("stock_coin_correlation", ["symbol", "coin_id"], build_correlations),
        GoldModel(
            "size_tiers",
            ["file_name", "tier"],
            partial(stocks.size_tiers, stock_listings),
        ),
        GoldModel(
            "top_stocks",
            stocks.LISTING_KEY,
            partial(stocks.most_valuable_per_sector, stock_listings),
        ),
        GoldModel(
            "top_coins", coins.ENTRY_KEY, partial(coins.top_of_each_poll, coin_listings)
        ),
    ]
