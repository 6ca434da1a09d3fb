"""Two-stage pipeline that appends API responses to RAW and refreshes GOLD from the new RAW rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.dates import (
    days_of_months,
    is_in_dates,
    month_number,
    month_numbers,
    month_start,
)
from tallyweave.functions.numbers import is_positive
from tallyweave.operators.bounded import collect_distinct_dates, materialise
from tallyweave.operators.joins import lookup_join
from tallyweave.operators.ranking import get_latest_per_key
from tallyweave.plans.market.assets import COIN
from tallyweave.plans.market.gold import monthly_prices
from tallyweave.plans.market.raw import RawQuotes
from tallyweave.plans.market.responses import (
    DAILY_COLUMNS,
    FETCH_ORDER,
    extract_daily_values_and_rejects,
)
from tallyweave.scratch import materialize
from tallyweave.session import run_concurrently
from tallyweave.sources.keyed import MAX_WRITES, KeyedTable
from tallyweave.sources.monthly import MONTH_COLUMN
from tallyweave.streaming.stages import STREAM_JOB, AppendStage, UpdateStage, run_stages

COIN_MONTH_KEY = ["coin_id", "month_start"]


class MonthlyCoinPrices:
    """Incrementally updates monthly coin prices in ``output/coin/monthly`` from API responses.

    Each response is parsed once into ``output/coin/responses``. Daily values go to
    ``zone=fetched``, partitioned by month, and rejected responses go to ``zone=quarantine``. Days
    missing from RAW are appended to it. In the monthly aggregates, a price in ``coin_quotes`` takes
    precedence over any fetched price; otherwise the latest fetch is used. Affected months are
    recomputed in full, so replays never double-count.
    """

    def __init__(self, charts: DataFrame, coin_quotes: DataFrame, output: str):
        self.coin_quotes = coin_quotes
        self._chart_columns = charts.columns
        self.raw = RawQuotes(COIN, coin_quotes, output)
        partition_cols = {
            "zone": F.expr("if(reason IS NULL, 'fetched', 'quarantine')"),
            MONTH_COLUMN: month_number("quote_date"),
        }
        parsed_df = extract_daily_values_and_rejects(charts).withColumns(partition_cols)
        self.responses = AppendStage(
            parsed_df, self.raw.folder, "responses", list(partition_cols)
        )
        gold_path = f"{self.raw.folder}/monthly"
        self.gold = KeyedTable(
            charts.sparkSession, gold_path, COIN_MONTH_KEY, MAX_WRITES
        )

    def run(self) -> "MonthlyCoinPrices":
        """Ingest the available responses, then append to RAW and refresh GOLD."""
        spark = self.coin_quotes.sparkSession
        run_concurrently(spark, lambda: run_stages(self.responses), self._seed)
        fetched_df = (
            self.responses.arrivals().filter("zone = 'fetched'").select(DAILY_COLUMNS)
        )
        run_stages(UpdateStage(fetched_df, self.raw.folder, "monthly", self._update))
        return self

    def fetched(self) -> DataFrame:
        """Return the daily values from all valid responses."""
        return (
            self.responses.read()
            .filter("zone = 'fetched'")
            .select(*DAILY_COLUMNS, MONTH_COLUMN)
        )

    def quarantine(self) -> DataFrame:
        """Return the failed and malformed responses."""
        rejected_df = self.responses.read().filter("zone = 'quarantine'")
        return rejected_df.select(*self._chart_columns, "reason")

    def _seed(self) -> None:
        if not self.gold.exists():
            self.gold.upsert(_aggregate_monthly(self._stored_prices()), tag="0")

    def _update(self, batch_df: DataFrame, _: str) -> None:
        """Recompute the months affected by this micro-batch or by other jobs' appends to RAW."""
        quotes = materialize(
            get_latest_per_key(batch_df, COIN.quote_key, by=FETCH_ORDER)
        )
        coin_ids = quotes.select("coin_id").distinct()
        self.raw.fill(
            quotes, collect_distinct_dates(quotes, "quote_date"), STREAM_JOB, coin_ids
        )

        raw_snapshot = self.raw.appended.snapshot()
        new_quotes = self.raw.appended.read(raw_snapshot.since(int(self.gold.tag)))
        changes = quotes.union(new_quotes.select(DAILY_COLUMNS)).select(
            "coin_id", month_start("quote_date")
        )
        affected_keys = materialise(changes.toDF(*COIN_MONTH_KEY).distinct())
        days = days_of_months(collect_distinct_dates(affected_keys, "month_start"))
        prices = self._prices_on(days).withColumn(
            "month_start", month_start("quote_date")
        )
        monthly_df = _aggregate_monthly(
            lookup_join(prices, affected_keys, COIN_MONTH_KEY, "left_semi")
        )
        self.gold.upsert(monthly_df, str(raw_snapshot.version))

    def _prices_on(self, days: list[date]) -> DataFrame:
        streamed_df = (
            self.fetched()
            .filter(F.col(MONTH_COLUMN).isin(month_numbers(days)))
            .drop(MONTH_COLUMN)
        )
        fetched_df = streamed_df.union(
            self.raw.appended.read().select(DAILY_COLUMNS)
        ).selectExpr(*COIN.quote_key, "price", "false", *FETCH_ORDER)
        return (
            self._stored_prices()
            .union(fetched_df)
            .filter(is_in_dates("quote_date", days))
        )

    def _stored_prices(self) -> DataFrame:
        return self.coin_quotes.filter(is_positive("price")).selectExpr(
            *COIN.quote_key,
            "price",
            "true AS was_stored",
            "loaded_at AS known_at",
            "row_id AS id",
        )


def _aggregate_monthly(prices: DataFrame) -> DataFrame:
    deduped_df = get_latest_per_key(
        prices, COIN.quote_key, by=["was_stored", "known_at", "id"]
    )
    return monthly_prices(deduped_df, ["coin_id"])
