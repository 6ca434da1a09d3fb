"""Streaming loads of stock history into RAW and GOLD, triggered by incoming scrapes or listings."""

from pyspark.sql import DataFrame

from tallyweave.operators.bounded import collect_distinct_dates
from tallyweave.plans.market.assets import STOCK, MarketCalendar
from tallyweave.plans.market.backfill import SCRAPE_FEED, backfill
from tallyweave.plans.market.raw import DailyPrices, RawQuotes
from tallyweave.plans.market.scrapes import (
    parse_scraped_dates,
    scraped_quotes,
    unusable_lines,
)
from tallyweave.plans.market.stock_listings import Tiers, parse_listing_lines
from tallyweave.streaming.stages import STREAM_JOB, AppendStage, UpdateStage, run_stages


class QuoteAppend:
    """Archives and appends quotes for the days missing from the stock RAW table under ``output``.

    Invalid lines go to ``output/stock/stream_quarantine``. Quotes are deduplicated against RAW itself,
    so no streaming state grows with the history, and replaying a micro-batch is idempotent.
    """

    def __init__(self, scrapes: DataFrame, stock_quotes: DataFrame, output: str):
        self.raw = RawQuotes(STOCK, stock_quotes, output)
        self.quarantine = AppendStage(
            unusable_lines(scrapes), self.raw.folder, "stream_quarantine"
        )
        self._appends = UpdateStage(scrapes, self.raw.folder, "raw", self._update)

    def run(self) -> "QuoteAppend":
        """Ingest the lines that have arrived since the last run."""
        run_stages(self._appends, self.quarantine)
        return self

    def _update(self, lines: DataFrame, _: str) -> None:
        days = collect_distinct_dates(parse_scraped_dates(lines), "quote_date")
        self.raw.fill(scraped_quotes(lines), days, STREAM_JOB)


class StockChain:
    """Stores incoming listings and backfills history for the companies in each stored micro-batch.

    Missing days are written to the archive and RAW under ``output/stock``, then the daily prices are
    updated for those companies only. Each step derives its pending work from the tables, so the next
    run resumes where an interrupted one left off.
    """

    def __init__(
        self,
        listings: DataFrame,
        scrapes: DataFrame,
        stock_quotes: DataFrame,
        market_days: DataFrame,
        output: str,
        tiers: Tiers = Tiers(),
    ):
        self.scrapes = scrapes
        self.output = output
        self.tiers = tiers
        self.raw = RawQuotes(STOCK, stock_quotes, output)
        self.prices = DailyPrices(self.raw, MarketCalendar(market_days))
        self.listings = AppendStage(listings, self.raw.folder, "arrived_listings")

    def run(self) -> "StockChain":
        """Process the listings that have arrived since the last run."""
        run_stages(self.listings)
        symbols = (
            parse_listing_lines(self.listings.arrivals())
            .filter(self.tiers.selects())
            .select("symbol")
        )
        run_stages(UpdateStage(symbols, self.raw.folder, "history", self._update))
        self.prices.catch_up()
        return self

    def _update(self, symbols: DataFrame, _: str) -> None:
        initial_quotes = self.raw.initial
        calendar = self.prices.calendar
        backfill(
            SCRAPE_FEED,
            self.scrapes,
            symbols,
            initial_quotes,
            calendar,
            self.output,
            STREAM_JOB,
        )
        self.prices.catch_up()
