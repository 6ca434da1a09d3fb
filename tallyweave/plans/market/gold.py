"""GOLD models. Most build on ``get_asset_quotes``, which returns one row per asset and date.

Window partition sizes are therefore bounded by the calendar, regardless of duplicates in RAW.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyweave.functions.dates import date_literal, is_in_dates, month_start, utc_date
from tallyweave.functions.numbers import is_positive
from tallyweave.operators.fill import timeline_window, with_valid_to
from tallyweave.operators.joins import lookup_join
from tallyweave.operators.ranking import get_latest_per_key
from tallyweave.plans.market.assets import (
    ASSET_KEY,
    COIN,
    LOAD_ORDER,
    STOCK,
    MarketCalendar,
)
from tallyweave.plans.market.stock_listings import parse_listing_lines


def with_returns(quotes: DataFrame) -> DataFrame:
    """Add ``daily_return`` relative to the asset's previous quote, regardless of date gaps."""
    return quotes.withColumn("daily_return", _price_return("price", _asset_window()))


def build_daily_prices(
    quotes: DataFrame, calendar: MarketCalendar, *extra_columns: str
) -> DataFrame:
    """Forward-fill each asset's price over every market day, starting from its first quote."""
    first_date, last_date = (
        date_literal(agg_fn(calendar.days, default=None)) for agg_fn in (min, max)
    )
    intervals = with_valid_to(
        quotes.filter(F.col("quote_date") <= last_date), ASSET_KEY, "quote_date"
    )
    start = F.unix_date(F.greatest("quote_date", first_date))
    end = F.coalesce(F.unix_date("valid_to") - 1, F.unix_date(last_date))
    daily_prices = intervals.filter(start <= end).withColumn(
        "day", F.explode(F.sequence(start, end))
    )
    return daily_prices.selectExpr(
        *ASSET_KEY,
        "date_from_unix_date(day) AS cal_date",
        "price",
        "quote_date AS quoted_on",
        *extra_columns,
    ).filter(is_in_dates("cal_date", calendar.days))


def return_series(quotes: DataFrame, length: int = 20) -> DataFrame:
    """Compute each quote's return, plus rolling mean price and volatility over ``length`` quotes."""
    window = _asset_window()
    rolling_window = window.rowsBetween(1 - length, 0)
    row_number = F.row_number().over(window)
    return with_returns(quotes).select(
        *ASSET_KEY,
        "quote_date",
        "price",
        F.lag("quote_date").over(window).alias("previous_date"),
        "daily_return",
        F.when(row_number >= length, F.avg("price").over(rolling_window)).alias(
            f"mean_{length}"
        ),
        F.when(
            row_number > length, F.stddev("daily_return").over(rolling_window)
        ).alias(f"volatility_{length}"),
    )


def monthly_bars(stock_quotes: DataFrame) -> DataFrame:
    """Deduplicate daily quotes and aggregate them into monthly OHLCV bars per stock."""
    priced_quotes = stock_quotes.filter(is_positive("close_price"))
    quotes = get_latest_per_key(priced_quotes, STOCK.quote_key, by=LOAD_ORDER)
    return quotes.groupBy("symbol", month_start("quote_date").alias("month_start")).agg(
        F.count("*").alias("n_days"),
        F.expr(
            "min_by(open_price, if(open_price IS NULL, NULL, quote_date)) AS open_price"
        ),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "quote_date").alias("close_price"),
        F.try_sum("volume").alias("volume"),
    )


def monthly_prices(quotes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the first, last, lowest and highest price, grouped by ``key_columns`` and month."""
    return quotes.groupBy(
        *key_columns, month_start("quote_date").alias("month_start")
    ).agg(
        F.count("*").alias("n_days"),
        F.min_by("price", "quote_date").alias("first_price"),
        F.max_by("price", "quote_date").alias("last_price"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
    )


def performance(quotes: DataFrame) -> DataFrame:
    """Compute total return, volatility and maximum drawdown per asset."""
    running_max = F.max("price").over(
        _asset_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    series = quotes.withColumns(
        {"daily_return": _price_return("price", _asset_window()), "peak": running_max}
    )
    return series.groupBy(*ASSET_KEY).agg(
        F.count("*").alias("n_quotes"),
        F.min("quote_date").alias("first_date"),
        F.max("quote_date").alias("last_date"),
        F.expr(
            "max_by(price, quote_date) / min_by(price, quote_date) - 1 AS total_return"
        ),
        F.stddev("daily_return").alias("volatility"),
        F.expr("max(1 - price / peak) AS max_drawdown"),
    )


def sector_returns(quotes: DataFrame, stock_listings: DataFrame) -> DataFrame:
    """Compute daily sector returns, weighting each stock by its market cap as of the previous day.

    The as-of join is implemented as a union and a window: a listing takes effect the day after its
    download, and each quote uses the symbol's latest effective listing, so it matches at most one.
    """
    lines = parse_listing_lines(stock_listings).filter("cap_text IS NOT NULL")
    lines = lines.select(
        F.col("symbol").alias("asset_id"),
        F.date_add(utc_date("modified_at"), 1).alias("quote_date"),
        F.expr("struct(sector, double(cap_text) AS weight) AS listing"),
        "modified_at",
        "line_id",
    )
    listings = get_latest_per_key(
        lines, ["asset_id", "quote_date"], by=["modified_at", "line_id"]
    )
    stocks = quotes.filter(F.col("asset_class") == STOCK.name)
    listings_first_window = timeline_window(
        ["asset_id"], "quote_date", F.isnotnull("price")
    )
    preceding_window = listings_first_window.rowsBetween(Window.unboundedPreceding, -1)
    returns = stocks.unionByName(listings, allowMissingColumns=True).select(
        "quote_date",
        (F.col("price") / F.last("price", True).over(preceding_window) - 1).alias(
            "daily_return"
        ),
        F.last("listing", True).over(preceding_window).alias("known"),
    )
    return (
        returns.dropna()
        .groupBy("known.sector", "quote_date")
        .agg(
            F.count("*").alias("n_stocks"),
            F.expr("count_if(daily_return > 0) AS n_up"),
            F.expr(
                "try_divide(sum(daily_return * known.weight), sum(known.weight))"
            ).alias("weighted_return"),
        )
    )


def compute_stock_coin_correlations(
    quotes: DataFrame, coins: DataFrame, min_periods: int = 20
) -> DataFrame:
    """Compute the return correlation between each stock and each of a small set of ``coins``.

    Returns are calculated between dates on which both have a quote, so a coin's weekend move is
    included in the return paired with the stock's Monday return.
    """
    stocks = quotes.filter(F.col("asset_class") == STOCK.name).selectExpr(
        "asset_id AS symbol", "quote_date", "price AS stock"
    )
    benchmarks = (
        quotes.filter(F.col("asset_class") == COIN.name)
        .selectExpr("asset_id AS coin_id", "quote_date", "price AS coin")
        .join(coins, "coin_id", "left_semi")
    )
    # Partitioning by symbol first shuffles each quote once instead of once per coin.
    paired_quotes = lookup_join(
        stocks.repartition("symbol"), benchmarks, ["quote_date"]
    )
    pair_window = timeline_window(["coin_id", "symbol"], "quote_date")
    returns = paired_quotes.withColumns(
        {column: _price_return(column, pair_window) for column in ("stock", "coin")}
    )
    correlations = returns.groupBy("symbol", "coin_id").agg(
        F.count("stock").alias("n_returns"),
        F.expr(
            "try_divide(covar_samp(stock, coin), stddev(stock) * stddev(coin)) AS correlation"
        ),
    )
    return correlations.filter(F.col("n_returns") >= min_periods)


def _asset_window() -> WindowSpec:
    return timeline_window(ASSET_KEY, "quote_date")


def _price_return(price_column: str, window: WindowSpec) -> Column:
    return F.col(price_column) / F.lag(price_column).over(window) - 1
