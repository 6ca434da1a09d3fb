"""Generate backfill requests for missing quote history as new listings arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.dates import date_array, is_in_dates
from tallyweave.operators.bounded import materialise
from tallyweave.operators.gaps import with_missing_days
from tallyweave.operators.joins import lookup_join
from tallyweave.plans.market.assets import ASSET_KEY, COIN, STOCK, MarketCalendar
from tallyweave.plans.market.coin_listings import has_market_cap
from tallyweave.plans.market.raw import RawQuotes
from tallyweave.plans.market.stock_listings import Tiers, parse_listing_lines
from tallyweave.sources.keyed import MAX_WRITES, KeyedTable
from tallyweave.streaming.stages import AppendStage, UpdateStage, run_stages


class HistoryRequests:
    """Ingests new listings and maintains one backfill request per asset in ``output/requests``.

    For each ingested batch, only the assets it lists are checked for gaps in the shared RAW layer.
    Their requests are upserted, or deleted if no gaps remain. Other assets' requests are unchanged.
    """

    def __init__(
        self,
        stock_listings: DataFrame,
        coin_listings: DataFrame,
        stock_quotes: DataFrame,
        coin_quotes: DataFrame,
        market_days: DataFrame,
        output: str,
        tiers: Tiers = Tiers(),
    ):
        spark = market_days.sparkSession
        self.output = output
        self.tiers = tiers
        self.calendar = MarketCalendar(market_days)
        self.raw = [
            RawQuotes(STOCK, stock_quotes, output),
            RawQuotes(COIN, coin_quotes, output),
        ]
        self.stock_listings = AppendStage(
            stock_listings, self.raw[0].folder, "arrived_listings"
        )
        self.coin_listings = AppendStage(
            coin_listings, self.raw[1].folder, "arrived_listings"
        )
        self.requests = KeyedTable(spark, f"{output}/requests", ASSET_KEY, MAX_WRITES)

    def run(self) -> "HistoryRequests":
        """Ingest the available listings, then update the backfill requests for their assets."""
        run_stages(self.stock_listings, self.coin_listings)
        stocks = parse_listing_lines(self.stock_listings.arrivals()).filter(
            self.tiers.selects()
        )
        coins = self.coin_listings.arrivals().filter(has_market_cap())
        listings = stocks.select(
            *STOCK.identity(), F.col("modified_at").alias("listed_at")
        ).union(coins.select(*COIN.identity(), "polled_at"))
        run_stages(UpdateStage(listings, self.output, "requests", self._update))
        return self

    def _update(self, listings: DataFrame, tag: str) -> None:
        asset_keys = materialise(listings.select(*ASSET_KEY).distinct())
        if self.requests.exists():
            open_requests = lookup_join(
                self.requests.read(), asset_keys, ASSET_KEY, "left_semi"
            )
            listings = listings.union(open_requests.select(*listings.columns))
        latest_listings = listings.groupBy(*ASSET_KEY).agg(
            F.max("listed_at").alias("listed_at")
        )
        requests = self._with_missing_days(latest_listings, asset_keys).selectExpr(
            *ASSET_KEY,
            "bigint(size(missing)) AS n_missing",
            "array_min(missing) AS from_date",
            "array_max(missing) AS to_date",
            "listed_at",
        )
        self.requests.upsert(requests.filter("n_missing > 0"), tag, also=asset_keys)

    def _with_missing_days(
        self, listings: DataFrame, asset_keys: DataFrame
    ) -> DataFrame:
        due_days = {
            asset_class: self.calendar.due_days(asset_class)
            for asset_class in (STOCK, COIN)
        }
        stocks, coins = (
            raw.read()
            .filter(is_in_dates("quote_date", due_days[raw.asset_class]))
            .select(*raw.asset_class.identity(), "quote_date")
            for raw in self.raw
        )
        existing_quotes = lookup_join(
            stocks.union(coins), asset_keys, ASSET_KEY, "left_semi"
        )
        is_stock = F.col("asset_class") == STOCK.name
        expected_days = F.when(is_stock, date_array(due_days[STOCK])).otherwise(
            date_array(due_days[COIN])
        )
        return with_missing_days(
            listings, existing_quotes, ASSET_KEY, "quote_date", expected_days
        )
