"""Data quality checks on RAW quotes, to review before building GOLD."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.dates import date_array, is_in_dates
from tallyweave.functions.numbers import finite_or_null
from tallyweave.plans.market.assets import COIN, STOCK, AssetClass, MarketCalendar


def check_stock_quality(stock_quotes: DataFrame, calendar: MarketCalendar) -> DataFrame:
    """Report duplicate, conflicting, invalid and off-calendar rows and staleness per symbol."""
    failure_conditions = {
        "bad_close": F.expr("(close_price > 0) IS NOT TRUE"),
        "bad_range": F.expr("""greatest(open_price, close_price, low_price) > high_price
            OR least(open_price, close_price) < low_price"""),
    }
    return _build_quality_report(STOCK, stock_quotes, failure_conditions, calendar)


def check_coin_quality(coin_quotes: DataFrame, calendar: MarketCalendar) -> DataFrame:
    """Report quality metrics per coin. A valid row needs a positive price and market cap."""
    quotes = coin_quotes.withColumns(
        {name: finite_or_null(name) for name in ("price", "market_cap")}
    )
    failure_conditions = {
        "bad_price": F.expr("(price > 0) IS NOT TRUE"),
        "bad_cap": F.expr("(market_cap > 0) IS NOT TRUE"),
    }
    return _build_quality_report(COIN, quotes, failure_conditions, calendar)


def _build_quality_report(
    asset_class: AssetClass,
    raw_quotes: DataFrame,
    failure_conditions: dict[str, Column],
    calendar: MarketCalendar,
) -> DataFrame:
    expected_days = calendar.due_days(asset_class)
    price_column = asset_class.price_column
    daily_stats = raw_quotes.groupBy(*asset_class.quote_key).agg(
        F.count("*").alias("n"),
        (F.min(price_column) < F.max(price_column)).alias("conflicting"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    asset_stats = daily_stats.groupBy(asset_class.id_column).agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_days"),
        F.count_if("conflicting").alias("conflicting_days"),
        *(F.sum(name).alias(name) for name in failure_conditions),
        F.sum(
            F.when(is_in_dates("quote_date", expected_days), 0).otherwise(F.col("n"))
        ).alias("off_calendar"),
        F.max("quote_date").alias("last_date"),
    )
    overdue_days = F.filter(
        date_array(expected_days), lambda day: day > F.col("last_date")
    )
    return asset_stats.withColumn("days_behind", F.size(overdue_days).cast("bigint"))
