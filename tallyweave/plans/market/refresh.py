"""End-to-end market pipeline: load listings, backfill missing history and rebuild GOLD."""

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.errors import Stages
from tallyweave.functions.dates import date_array, is_in_dates
from tallyweave.functions.numbers import is_positive
from tallyweave.operators.joins import lookup_join
from tallyweave.plans.market.assets import COIN, STOCK, MarketCalendar, get_asset_quotes
from tallyweave.plans.market.backfill import RESPONSE_FEED, SCRAPE_FEED, backfill
from tallyweave.plans.market.coin_listings import load_coin_listing
from tallyweave.plans.market.gold import build_daily_prices
from tallyweave.plans.market.raw import DailyPrices, RawQuotes
from tallyweave.plans.market.stock_listings import Tiers, load_stock_listing
from tallyweave.session import run_concurrently
from tallyweave.sources.inputs import load_all
from tallyweave.sources.tables import Table

# RAW rows appended by this job have ``loaded_by`` set to this name plus the run number.
BATCH_JOB = "market"


@dataclass(frozen=True)
class MarketInputs:
    """The input tables of the market job."""

    stock_listings: DataFrame
    stock_quotes: DataFrame
    stock_scrapes: DataFrame
    coin_listings: DataFrame
    coin_quotes: DataFrame
    coin_charts: DataFrame
    market_days: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "MarketInputs":
        """Load each field from the table of the same name in ``data_dir``."""
        return cls(*load_all(spark, data_dir, *(field.name for field in fields(cls))))


def publish_prices(
    stock_quotes: DataFrame,
    coin_quotes: DataFrame,
    calendar: MarketCalendar,
    path: str,
    view_name: str | None = None,
) -> DataFrame:
    """Overwrite the daily stock and coin price table, and publish it as ``view_name`` if given."""
    prices = build_daily_prices(
        get_asset_quotes(stock_quotes, coin_quotes, by_asset=True), calendar
    )
    table = Table(prices.sparkSession, path).replace(prices)
    return (table.publish(view_name) if view_name else table).read()


def refresh_market(
    inputs: MarketInputs, output_dir: str, tiers: Tiers = Tiers()
) -> DataFrame:
    """Run all stages under ``output_dir`` and write a coverage report for the listed assets.

    The stock and coin branches run concurrently, each loading its listing and then its history.
    On failure, the error names the stage and neither branch starts another one. Every stage is
    safe to retry, so recover by rerunning the job. Writing ``output_dir/coverage`` completes a
    run. Its ``added_days`` includes rows that the run appended before a restart.
    """
    spark = inputs.market_days.sparkSession
    calendar = MarketCalendar(inputs.market_days)
    stock_dir = f"{output_dir}/{STOCK.name}"
    coin_dir = f"{output_dir}/{COIN.name}"
    stages = Stages()
    report = Table(spark, f"{output_dir}/coverage")
    run_id = f"{BATCH_JOB} {report.version + 1}"

    def load_stocks() -> tuple[DataFrame, RawQuotes]:
        with stages.run("load stock listing"):
            listed = load_stock_listing(
                inputs.stock_listings,
                f"{stock_dir}/downloads",
                f"{stock_dir}/listing",
                tiers,
            )
        with stages.run("load stock history"):
            fetched = inputs.stock_scrapes
            existing = inputs.stock_quotes
            return listed, backfill(
                SCRAPE_FEED, fetched, listed, existing, calendar, output_dir, run_id
            )

    def load_coins() -> tuple[DataFrame, RawQuotes]:
        with stages.run("load coin listing"):
            listed = load_coin_listing(
                inputs.coin_listings, f"{coin_dir}/rejects", f"{coin_dir}/listing"
            )
        with stages.run("load coin history"):
            fetched = inputs.coin_charts
            existing = inputs.coin_quotes
            return listed, backfill(
                RESPONSE_FEED, fetched, listed, existing, calendar, output_dir, run_id
            )

    def build_gold_and_coverage(listed: DataFrame, raw: RawQuotes) -> DataFrame:
        with stages.run(f"rebuild {raw.asset_class.name} GOLD"):
            DailyPrices(raw, calendar).rebuild()
        return _compute_coverage(listed, raw, calendar, run_id)

    load_results = run_concurrently(spark, load_stocks, load_coins)
    stock_coverage, coin_coverage = run_concurrently(
        spark, *(partial(build_gold_and_coverage, *result) for result in load_results)
    )
    with stages.run("write coverage"):
        return report.replace(stock_coverage.union(coin_coverage)).read()


def _compute_coverage(
    listed: DataFrame, raw: RawQuotes, calendar: MarketCalendar, run_id: str
) -> DataFrame:
    asset_class = raw.asset_class
    expected_days = calendar.due_days(asset_class)
    is_expected = is_in_dates("quote_date", expected_days)
    is_added = F.col("loaded_by").eqNullSafe(run_id)
    quote_date = F.col("quote_date")
    assets = listed.select(asset_class.id_column)
    priced_date = F.when(is_positive(asset_class.price_column), quote_date)
    asset_stats = (
        lookup_join(raw.read(), assets, assets.columns, "left_semi")
        .groupBy(asset_class.id_column)
        .agg(
            F.count_distinct(F.when(is_expected & ~is_added, quote_date)).alias(
                "stored_days"
            ),
            F.count_if(is_expected & is_added).alias("added_days"),
            F.min(priced_date).alias("first_priced"),
            F.max(priced_date).alias("last_priced"),
        )
    )
    gold_days = F.filter(
        date_array(calendar.days), lambda day: day >= F.col("first_priced")
    )
    coverage = assets.join(asset_stats, asset_class.id_column, "left")
    return coverage.fillna(0).select(
        *asset_class.identity(),
        "stored_days",
        "added_days",
        F.expr(f"{len(expected_days)} - stored_days - added_days AS missing_days"),
        F.size(gold_days).cast("long").alias("gold_days"),
        "last_priced",
    )
