"""Entry points that run each streaming job once over all data in a directory of input tables.

Output goes to a scratch directory; instantiate the jobs directly to keep their tables and checkpoints.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.scratch import create_scratch_folder
from tallyweave.sources.inputs import load, load_all, load_stream
from tallyweave.streaming.coin_prices import MonthlyCoinPrices
from tallyweave.streaming.history_requests import HistoryRequests
from tallyweave.streaming.intake import ExtractIntake
from tallyweave.streaming.market import run_market_jobs
from tallyweave.streaming.movements import MovementIngest, StreamingLedger
from tallyweave.streaming.stock_quotes import QuoteAppend, StockChain


def stream_movement_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream movement lines into RAW and return the totals per file and day."""
    movements = load_stream(spark, data_dir, "movements")
    return (
        MovementIngest(movements, create_scratch_folder(spark, "movements"))
        .run()
        .totals()
    )


def stream_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream movement lines through RAW into GOLD and return the ledger."""
    opening = load(spark, data_dir, "opening_balances")
    movements = load_stream(spark, data_dir, "movements")
    return (
        StreamingLedger(movements, opening, create_scratch_folder(spark, "ledger"))
        .run()
        .read()
    )


def stream_extract_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a stream of branch extract files and return each delivery's state."""
    files = load_stream(spark, data_dir, "extract_files")
    return ExtractIntake(files, create_scratch_folder(spark, "intake")).run().read()


def stream_quote_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scraped stock quotes into RAW for its missing days and return the appended rows."""
    scrapes = load_stream(spark, data_dir, "stock_scrapes")
    quotes = load(spark, data_dir, "stock_quotes")
    job = QuoteAppend(scrapes, quotes, create_scratch_folder(spark, "stocks"))
    appended = job.run().raw.appended.read()
    return appended.select("symbol", "quote_date", "line_id", "close_price", "volume")


def stream_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stock and coin listings and return the resulting requests for missing history."""
    job = HistoryRequests(
        load_stream(spark, data_dir, "stock_listings"),
        load_stream(spark, data_dir, "coin_listings"),
        *load_all(spark, data_dir, "stock_quotes", "coin_quotes", "market_days"),
        create_scratch_folder(spark, "requests"),
    )
    return job.run().requests.read()


def stream_coin_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses through RAW into GOLD and return the monthly coin prices."""
    charts = load_stream(spark, data_dir, "coin_charts")
    quotes = load(spark, data_dir, "coin_quotes")
    return (
        MonthlyCoinPrices(charts, quotes, create_scratch_folder(spark, "coins"))
        .run()
        .gold.read()
    )


def stream_stock_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stock listings, backfill the listed companies' history and return the daily prices."""
    job = StockChain(
        load_stream(spark, data_dir, "stock_listings"),
        *load_all(spark, data_dir, "stock_scrapes", "stock_quotes", "market_days"),
        create_scratch_folder(spark, "stocks"),
    )
    prices = job.run().prices.table.read()
    return prices.drop("asset_class").withColumnRenamed("asset_id", "symbol")


def market_shared_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch, streaming and archive jobs on shared tables and return a per-asset report."""
    return run_market_jobs(spark, data_dir, create_scratch_folder(spark, "market"))
