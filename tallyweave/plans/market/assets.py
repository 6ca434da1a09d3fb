"""Shared abstractions that let the same plan process both stocks and coins."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.numbers import is_positive
from tallyweave.operators.ranking import get_latest_per_key
from tallyweave.operators.skew import find_skewed_partitions, shuffle_partition_id

ASSET_KEY = ["asset_class", "asset_id"]
# Deduplication order: among RAW rows for the same asset and day, keep the one that sorts last.
LOAD_ORDER = ["loaded_at", "row_id"]


@dataclass(frozen=True)
class AssetClass:
    """An asset class's id and price columns in RAW, and its trading schedule."""

    name: str
    raw_table: str
    id_column: str
    price_column: str
    # Lineage column for appended rows: the id of the source scraped line or response.
    source_column: str
    trades_every_day: bool

    @property
    def quote_key(self) -> list[str]:
        """The key columns of a daily quote in RAW."""
        return [self.id_column, "quote_date"]

    def identity(self) -> list[Column]:
        """Return the ``ASSET_KEY`` expressions for a table that has this class's id column."""
        return [
            F.lit(self.name).alias("asset_class"),
            F.col(self.id_column).alias("asset_id"),
        ]

    def price(self) -> Column:
        """Return the RAW price column cast to double."""
        return F.col(self.price_column).cast("double")


STOCK = AssetClass(
    "stock", "stock_quotes", "symbol", "close_price", "line_id", trades_every_day=False
)
COIN = AssetClass(
    "coin", "coin_quotes", "coin_id", "price", "response_id", trades_every_day=True
)


class MarketCalendar:
    """The ``days`` that quote history should cover, loaded from a table with one row per date."""

    def __init__(self, market_days: DataFrame):
        rows = sorted(market_days.select("cal_date", "is_trading").collect())
        self.days: list[date] = [day for day, _ in rows]
        self.trading_days: list[date] = [day for day, is_trading in rows if is_trading]

    def due_days(self, asset_class: AssetClass) -> list[date]:
        """Return the sorted dates on which an asset of this class is expected to have a quote."""
        return self.days if asset_class.trades_every_day else self.trading_days


def get_class_quotes(
    asset_class: AssetClass, raw_quotes: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the most recently loaded positive ``price`` per asset and ``quote_date``."""
    return _deduplicate_quotes(
        _select_priced_quotes(asset_class, raw_quotes, *extra_columns)
    )


def get_asset_quotes(
    stock_quotes: DataFrame, coin_quotes: DataFrame, by_asset: bool = False
) -> DataFrame:
    """Return the union of stock and coin quotes, deduplicated as in ``get_class_quotes``.

    With ``by_asset``, the result is partitioned and sorted so that a per-asset ``timeline_window``
    needs no further shuffle. This costs an extra scan of the ids to detect skew.
    """
    quotes = _select_priced_quotes(STOCK, stock_quotes).union(
        _select_priced_quotes(COIN, coin_quotes)
    )
    if not by_asset:
        return _deduplicate_quotes(quotes)
    asset_keys = stock_quotes.select(*STOCK.identity()).union(
        coin_quotes.select(*COIN.identity())
    )
    return _deduplicate_quotes_by_asset(quotes, asset_keys)


def _select_priced_quotes(
    asset_class: AssetClass, raw_quotes: DataFrame, *extra_columns: str
) -> DataFrame:
    price = asset_class.price().alias("price")
    return raw_quotes.filter(is_positive(asset_class.price_column)).select(
        *asset_class.identity(), "quote_date", price, *LOAD_ORDER, *extra_columns
    )


def _deduplicate_quotes(
    quotes: DataFrame,
    key_columns: Sequence[str] = ("asset_id", "quote_date", "asset_class"),
) -> DataFrame:
    return get_latest_per_key(quotes, key_columns, by=LOAD_ORDER).drop(*LOAD_ORDER)


def _deduplicate_quotes_by_asset(quotes: DataFrame, asset_keys: DataFrame) -> DataFrame:
    """Repartition by asset and deduplicate, pre-deduplicating only assets in skewed partitions."""
    sort_columns = [*reversed(ASSET_KEY), "quote_date"]
    partition_id = shuffle_partition_id(quotes, ASSET_KEY)
    is_skewed = partition_id.isin(
        find_skewed_partitions(asset_keys.groupBy(partition_id).count())
    )
    deduplicated = get_latest_per_key(
        quotes.filter(is_skewed), sort_columns, by=LOAD_ORDER
    )
    return _deduplicate_quotes(
        quotes.filter(~is_skewed).union(deduplicated).repartition(*ASSET_KEY),
        sort_columns,
    )
