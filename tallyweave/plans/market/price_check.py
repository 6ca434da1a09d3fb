"""Reconcile listing prices against the quote history to detect incorrect or stale prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.dates import utc_date
from tallyweave.functions.numbers import finite_or_null, number, strip_number_formatting
from tallyweave.operators.fill import timeline_window
from tallyweave.operators.joins import salted_join
from tallyweave.plans.market.assets import ASSET_KEY, COIN, STOCK
from tallyweave.plans.market.stock_listings import with_symbol


def check_listed_prices(
    stock_listings: DataFrame, coin_listings: DataFrame, quotes: DataFrame
) -> DataFrame:
    """As-of join each stock and coin listing to its asset's latest quote on or before that date.

    Listing dates are unioned with the quotes, and prices are forward-filled. This avoids joining
    each listing to a full history, and the window processes only one row per asset and day.
    """
    stocks = with_symbol(stock_listings).select(
        *STOCK.identity(),
        "line_id",
        utc_date("modified_at"),
        number(strip_number_formatting("last_sale")),
    )
    coins = coin_listings.select(
        *COIN.identity(),
        "entry_id",
        utc_date("polled_at"),
        finite_or_null("current_price"),
    )
    listings = stocks.union(coins).toDF(
        *ASSET_KEY, "listing_id", "listed_on", "listed_price"
    )

    join_keys = [*ASSET_KEY, "listed_on"]
    listing_dates = listings.selectExpr(
        *join_keys, "double(NULL) AS price", "true AS is_asked"
    )
    timeline = listing_dates.union(
        quotes.selectExpr(*ASSET_KEY, "quote_date", "price", "false")
    )
    timeline = timeline.groupBy(*join_keys).agg(
        F.max("price").alias("price"), F.bool_or("is_asked").alias("is_asked")
    )
    fill_window = timeline_window(ASSET_KEY, "listed_on")
    filled_quotes = timeline.select(
        *join_keys,
        "is_asked",
        F.max(F.when(F.isnotnull("price"), F.col("listed_on")))
        .over(fill_window)
        .alias("quoted_on"),
        F.last("price", ignorenulls=True).over(fill_window).alias("quote_price"),
    )
    return salted_join(listings, filled_quotes.filter("is_asked"), join_keys).select(
        "asset_class",
        "listing_id",
        "asset_id",
        "listed_on",
        "listed_price",
        "quoted_on",
        "quote_price",
        F.datediff("listed_on", "quoted_on").alias("age_days"),
        (F.col("listed_price") / F.col("quote_price")).alias("price_ratio"),
    )
