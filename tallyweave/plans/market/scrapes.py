"""Parse and validate stock price history scraped as text from web page tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.dates import parse_date
from tallyweave.functions.numbers import (
    POSITIVE,
    number,
    strip_number_formatting,
    whole_number,
)
from tallyweave.functions.text import matches
from tallyweave.operators.columns import with_columns_evaluated_once
from tallyweave.operators.ranking import get_latest_per_key
from tallyweave.plans.market.assets import STOCK

DATE_FORMAT = "MM/dd/yyyy"
PRICE_TYPE = "decimal(18,4)"
QUOTE_VALUE_COLUMNS = ["open_price", "high_price", "low_price", "close_price", "volume"]


def scraped_quotes(scrapes_df: DataFrame) -> DataFrame:
    """Return one typed quote per symbol and date, from the most recently fetched valid row."""

    def parse_price(name: str) -> Column:
        return number(strip_number_formatting(f"{name}_text"), PRICE_TYPE).alias(
            f"{name}_price"
        )

    valid_df = (
        _checked(scrapes_df)
        .filter("reason IS NULL")
        .drop("date_text", "has_close", "reason")
    )
    return get_latest_per_key(
        valid_df, STOCK.quote_key, by=["fetched_at", "line_id"]
    ).select(
        *STOCK.quote_key,
        *map(parse_price, ("open", "high", "low", "close")),
        whole_number(strip_number_formatting("volume_text")).alias("volume"),
        "fetched_at",
        "line_id",
    )


def parse_scraped_dates(scrapes_df: DataFrame) -> DataFrame:
    """Parse each distinct date string into a ``quote_date``, or null if it is invalid."""
    dates_df = scrapes_df.select("date_text").distinct()
    return dates_df.select(parse_date("date_text", DATE_FORMAT).alias("quote_date"))


def unusable_lines(scrapes_df: DataFrame) -> DataFrame:
    """Return the raw rows that lack a valid date or a positive close price, with a ``reason``."""
    return (
        _checked(scrapes_df)
        .filter("reason IS NOT NULL")
        .select(*scrapes_df.columns, "reason")
    )


def _checked(scrapes_df: DataFrame) -> DataFrame:
    parsed_df = with_columns_evaluated_once(
        scrapes_df,
        quote_date=parse_date("date_text", DATE_FORMAT),
        has_close=matches(strip_number_formatting("close_text"), POSITIVE),
    )
    reason = """CASE
        WHEN quote_date IS NULL THEN 'bad_date'
        WHEN has_close IS NOT TRUE THEN 'bad_close' END"""
    return parsed_df.withColumn("reason", F.expr(reason))
