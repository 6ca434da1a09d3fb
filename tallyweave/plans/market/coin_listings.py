"""Build the current coin listing and historical rankings from polls of the top coins by market cap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.errors import step
from tallyweave.functions.numbers import finite_or_null, is_positive
from tallyweave.operators.joins import lookup_join
from tallyweave.operators.ranking import (
    get_latest_per_key,
    rank_in_groups,
    with_previous_value,
)
from tallyweave.session import run_concurrently
from tallyweave.sources.tables import Table

ENTRY_KEY = ["polled_at", "coin_id"]


def has_market_cap() -> Column:
    """Return a predicate that is true for a positive market cap and false otherwise, never null."""
    return F.coalesce(is_positive("market_cap"), F.lit(False))


def market_cap_order() -> list[Column]:
    """Return the ranking sort order: market cap descending, with ties broken by coin id."""
    return [F.desc("market_cap"), F.asc("coin_id")]


def get_latest_poll(listings: DataFrame) -> DataFrame:
    """Return the latest poll's entries, using a filter that is pushed down to the Parquet scan."""
    (latest_micros,) = listings.agg(F.unix_micros(F.max("polled_at"))).first()
    return listings.filter(
        F.col("polled_at") == F.timestamp_micros(F.lit(latest_micros).cast("bigint"))
    )


def rank_coins(poll: DataFrame) -> DataFrame:
    """Rank a poll's coins by market cap, keeping each coin's latest entry with a positive cap."""
    coins = get_latest_per_key(
        poll.filter(has_market_cap()), ["coin_id"], by=["entry_id"]
    )
    return rank_in_groups(coins, ["polled_at"], market_cap_order(), "cap_rank").select(
        "coin_id",
        "cap_rank",
        "ticker",
        "coin_name",
        *(
            finite_or_null(name).alias(name)
            for name in ("current_price", "market_cap", "total_volume")
        ),
        "polled_at",
    )


def load_coin_listing(
    listings: DataFrame, rejects_path: str, listing_path: str
) -> DataFrame:
    """Overwrite the listing table with the latest poll, quarantining entries without a market cap."""
    spark = listings.sparkSession
    with step("write coin listing"):
        poll = get_latest_poll(listings)
        listing_table, _ = run_concurrently(
            spark,
            lambda: Table(spark, listing_path).replace(rank_coins(poll)),
            lambda: Table(spark, rejects_path).replace(poll.filter(~has_market_cap())),
        )
    return listing_table.read()


def get_top_coins(listings: DataFrame, n: int) -> DataFrame:
    """Return the ids of the top ``n`` coins by maximum market cap in the latest poll."""
    market_caps = get_latest_poll(listings).filter(has_market_cap()).groupBy("coin_id")
    market_caps = market_caps.agg(F.max("market_cap").alias("market_cap"))
    return market_caps.orderBy(*market_cap_order()).limit(n).select("coin_id")


def top_of_each_poll(listings: DataFrame, n: int = 10) -> DataFrame:
    """Return each poll's top ``n`` coins by market cap, with market share and previous-poll rank.

    The previous rank can fall outside the top ``n``, so all coins are ranked, with each poll
    distributed across many tasks.
    """
    entries = listings.filter(has_market_cap()).select(
        *ENTRY_KEY, "entry_id", "market_cap"
    )
    coins = get_latest_per_key(entries, ENTRY_KEY, by=["entry_id"]).drop("entry_id")
    polls = listings.select("polled_at").distinct()
    ranked, polls = run_concurrently(
        listings.sparkSession,
        lambda: rank_in_groups(coins, ["polled_at"], market_cap_order(), "cap_rank"),
        lambda: with_previous_value(polls, ["polled_at"], "polled_at", "previous_poll"),
    )
    totals = ranked.groupBy("polled_at").agg(F.sum("market_cap").alias("total_cap"))
    previous_ranks = ranked.select(*ENTRY_KEY, "cap_rank").toDF(
        "previous_poll", "coin_id", "previous_rank"
    )
    top_coins = ranked.filter(F.col("cap_rank") <= n).join(polls, "polled_at")
    join_keys = ["previous_poll", "coin_id"]
    previous_ranks = lookup_join(
        previous_ranks, top_coins.select(*join_keys), join_keys, "left_semi"
    )
    return (
        top_coins.join(totals, "polled_at")
        .join(previous_ranks, join_keys, "left")
        .selectExpr(
            *ENTRY_KEY,
            "cap_rank",
            "market_cap",
            "market_cap / total_cap AS cap_share",
            "previous_rank",
        )
    )
