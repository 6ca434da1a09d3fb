"""Find gaps in the RAW quote history of currently listed assets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.dates import date_array
from tallyweave.operators.gaps import day_ranges, with_missing_days
from tallyweave.plans.market.assets import COIN, STOCK, MarketCalendar
from tallyweave.plans.market.coin_listings import has_market_cap, get_latest_poll
from tallyweave.plans.market.stock_listings import (
    get_latest_download_lines,
    parse_listing_lines,
)


def find_missing_stock_days(
    stock_listings: DataFrame, stock_quotes: DataFrame, calendar: MarketCalendar
) -> DataFrame:
    """Return the missing trading days and their gap kind for each symbol in the latest download."""
    symbols = (
        parse_listing_lines(get_latest_download_lines(stock_listings))
        .select("symbol")
        .distinct()
    )
    expected_days = date_array(calendar.due_days(STOCK))
    histories = with_missing_days(
        symbols, stock_quotes, ["symbol"], "quote_date", expected_days
    )
    gap_kind = """CASE
        WHEN earliest IS NULL THEN 'never_loaded'
        WHEN missing_date < earliest THEN 'before_first'
        WHEN missing_date > latest THEN 'after_last'
        ELSE 'hole' END AS gap_kind"""
    return (
        histories.withColumns(
            {"earliest": F.array_min("stored"), "latest": F.array_max("stored")}
        )
        .withColumn("missing_date", F.explode("missing"))
        .selectExpr("symbol", "missing_date", gap_kind)
    )


def find_missing_coin_ranges(
    coin_listings: DataFrame, coin_quotes: DataFrame, calendar: MarketCalendar
) -> DataFrame:
    """Return the missing days of each coin in the latest poll, merged into contiguous ranges."""
    coins = (
        get_latest_poll(coin_listings)
        .filter(has_market_cap())
        .select("coin_id")
        .distinct()
    )
    expected_days = date_array(calendar.due_days(COIN))
    histories = with_missing_days(
        coins, coin_quotes, ["coin_id"], "quote_date", expected_days
    )
    return day_ranges(histories, ["coin_id"], "missing")
