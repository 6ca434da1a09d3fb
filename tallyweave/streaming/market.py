"""Orchestration of the market batch, streaming and maintenance jobs on one RAW per asset class."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.dates import date_literal
from tallyweave.plans.market.archive import QuoteArchive
from tallyweave.plans.market.assets import (
    ASSET_KEY,
    COIN,
    STOCK,
    MarketCalendar,
    get_class_quotes,
)
from tallyweave.plans.market.raw import CorrectedQuotes, DailyPrices
from tallyweave.plans.market.refresh import BATCH_JOB, MarketInputs, refresh_market
from tallyweave.plans.market.scrapes import scraped_quotes
from tallyweave.session import run_concurrently
from tallyweave.sources.inputs import load_stream
from tallyweave.streaming.coin_prices import MonthlyCoinPrices
from tallyweave.streaming.history_requests import HistoryRequests
from tallyweave.streaming.stages import STREAM_JOB
from tallyweave.streaming.stock_quotes import QuoteAppend


def run_market_jobs(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Run the batch load, then the streams, then all jobs that read RAW; return a per-asset report.

    For each asset that is listed or in RAW, the report counts the days appended by the batch load,
    appended by the streams, archived and still requested, and gives the date of the latest price.
    """
    inputs = MarketInputs.load(spark, data_dir)
    listed_assets = refresh_market(inputs, output).select(*ASSET_KEY)

    def read_stream(name: str) -> DataFrame:
        return load_stream(spark, data_dir, name)

    stock_job = QuoteAppend(read_stream("stock_scrapes"), inputs.stock_quotes, output)
    coin_job = MonthlyCoinPrices(read_stream("coin_charts"), inputs.coin_quotes, output)
    run_concurrently(spark, stock_job.run, coin_job.run)

    calendar = MarketCalendar(inputs.market_days)
    prices = [DailyPrices(job.raw, calendar) for job in (stock_job, coin_job)]
    archive = QuoteArchive(spark, f"{output}/archive")
    corrected = CorrectedQuotes(spark, f"{stock_job.raw.folder}/corrected")
    static_inputs = inputs.stock_quotes, inputs.coin_quotes, inputs.market_days
    listings = map(read_stream, ("stock_listings", "coin_listings"))
    history_job = HistoryRequests(*listings, *static_inputs, output)
    run_concurrently(
        spark,
        *(table.catch_up for table in prices),
        lambda: archive.store(stock_job.raw.read(), coin_job.raw.read()),
        lambda: corrected.load(stock_job.raw.read()).merge(
            scraped_quotes(inputs.stock_scrapes)
        ),
        history_job.run,
    )
    requests = listed_assets.join(
        history_job.requests.read(), ASSET_KEY, "left"
    ).select(*ASSET_KEY, "n_missing")
    return _build_asset_report(prices, archive, requests)


def _build_asset_report(
    prices: list[DailyPrices], archive: QuoteArchive, requests: DataFrame
) -> DataFrame:
    asset_id = F.coalesce(STOCK.id_column, COIN.id_column).alias("asset_id")
    combined = (
        archive.table.read().select("asset_class", asset_id, "quote_date").distinct()
    )
    for report_input in (
        requests,
        *(df for table in prices for df in _get_report_inputs(table)),
    ):
        combined = combined.unionByName(report_input, allowMissingColumns=True)
    return combined.groupBy(*ASSET_KEY).agg(
        F.count_if(F.col("loaded_by").startswith(BATCH_JOB)).alias("batch_days"),
        F.count_if(F.col("loaded_by") == STREAM_JOB).alias("stream_days"),
        F.count("quote_date").alias("archived_days"),
        F.coalesce(F.sum("n_missing"), F.lit(0)).alias("requested_days"),
        F.max("quoted_on").alias("last_priced"),
    )


def _get_report_inputs(prices: DailyPrices) -> list[DataFrame]:
    """Return ``loaded_by`` per appended day, GOLD's quote dates, and RAW's from the calendar's end on."""
    raw = prices.raw
    last_day = date_literal(max(prices.calendar.days, default=date.min))
    trailing_quotes = get_class_quotes(
        raw.asset_class, raw.read().filter(F.col("quote_date") >= last_day)
    )
    return [
        raw.appended.read().select(*raw.asset_class.identity(), "loaded_by"),
        prices.table.read().select(*ASSET_KEY, "quoted_on"),
        trailing_quotes.selectExpr(*ASSET_KEY, "quote_date AS quoted_on"),
    ]
