"""Backfill missing dates in RAW from newly fetched history."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyweave.operators.bounded import materialise
from tallyweave.operators.joins import lookup_join
from tallyweave.plans.market import responses, scrapes
from tallyweave.plans.market.assets import COIN, STOCK, AssetClass, MarketCalendar
from tallyweave.plans.market.raw import RawQuotes
from tallyweave.session import run_concurrently
from tallyweave.sources.tables import Table


@dataclass(frozen=True)
class Feed:
    """Transforms that split an asset class's fetched history into daily quotes and invalid rows."""

    asset_class: AssetClass
    quotes: Callable[[DataFrame], DataFrame]
    unusable: Callable[[DataFrame], DataFrame]


SCRAPE_FEED = Feed(STOCK, scrapes.scraped_quotes, scrapes.unusable_lines)
RESPONSE_FEED = Feed(COIN, responses.fetched_quotes, responses.bad_responses)


def backfill(
    feed: Feed,
    fetched_history: DataFrame,
    listed_assets: DataFrame,
    existing_quotes: DataFrame,
    calendar: MarketCalendar,
    output_dir: str,
    job_name: str = "backfill",
) -> RawQuotes:
    """Archive and append fetched quotes of ``listed_assets`` for expected dates missing from RAW.

    Writes ``archive``, ``raw`` and ``quarantine`` under ``output_dir/<class>``; RAW is seeded from
    ``existing_quotes``. Invalid rows are appended to the quarantine unless already present.
    """
    spark = fetched_history.sparkSession
    asset_class = feed.asset_class
    raw_quotes = RawQuotes(asset_class, existing_quotes, output_dir)

    def fill_missing_dates() -> None:
        asset_ids = materialise(listed_assets.select(asset_class.id_column).distinct())
        listed_quotes = feed.quotes(
            lookup_join(fetched_history, asset_ids, asset_ids.columns, "left_semi")
        )
        raw_quotes.fill(
            listed_quotes, calendar.due_days(asset_class), job_name, asset_ids
        )

    def quarantine_invalid_rows() -> None:
        quarantine = Table(spark, f"{raw_quotes.folder}/quarantine")
        invalid_rows = feed.unusable(fetched_history)
        if quarantine.exists():
            invalid_rows = invalid_rows.exceptAll(quarantine.read())
        quarantine.append(invalid_rows)

    run_concurrently(spark, fill_missing_dates, quarantine_invalid_rows)
    return raw_quotes
