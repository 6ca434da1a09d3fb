"""The Parquet archive of quote history, partitioned by year and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.numbers import finite_or_null
from tallyweave.operators.bounded import collect_distinct_dates
from tallyweave.plans.market.assets import COIN, STOCK, AssetClass
from tallyweave.sources.inputs import column_names
from tallyweave.sources.monthly import partition_for_monthly_write
from tallyweave.sources.tables import Table

YEAR_MONTH = ["quote_year", "quote_month"]
PARTITION_COLUMNS = ["asset_class", *YEAR_MONTH]


def with_year_month(quotes: DataFrame) -> DataFrame:
    """Add the ``YEAR_MONTH`` partition columns, derived from ``quote_date``."""
    return quotes.withColumns(
        dict(zip(YEAR_MONTH, (F.year("quote_date"), F.month("quote_date"))))
    )


class QuoteArchive:
    """An archive of all RAW stock and coin rows, partitioned by asset class, year and month."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, partition_by=PARTITION_COLUMNS)

    def store(self, stock_quotes: DataFrame, coin_quotes: DataFrame) -> "QuoteArchive":
        """Archive whole months, overwriting only the partitions present in the input."""
        stocks, coins = (
            quotes.select(
                *column_names(asset_class.raw_table),
                F.lit(asset_class.name).alias("asset_class")
            )
            for asset_class, quotes in ((STOCK, stock_quotes), (COIN, coin_quotes))
        )
        all_quotes = with_year_month(
            stocks.unionByName(coins, allowMissingColumns=True)
        )
        dates = collect_distinct_dates(all_quotes, "quote_date")
        self.table.replace_partitions(
            partition_for_monthly_write(all_quotes, PARTITION_COLUMNS, dates)
        )
        return self

    def restore(self, asset_class: AssetClass, year: int, month: int) -> DataFrame:
        """Return an asset class's RAW rows for one month, scanning only that partition."""
        partition_spec = zip(PARTITION_COLUMNS, (asset_class.name, year, month))
        quotes = self.table.read()
        for column, value in partition_spec:
            quotes = quotes.filter(F.col(column) == value)
        return quotes.select(column_names(asset_class.raw_table))

    def contents(self) -> DataFrame:
        """Return counts and min/max statistics per partition, for validation against the source."""
        price = F.coalesce(STOCK.price(), finite_or_null(COIN.price()))
        return (
            self.table.read()
            .groupBy(*PARTITION_COLUMNS)
            .agg(
                F.count("*").alias("n_rows"),
                F.count_distinct(F.coalesce(STOCK.id_column, COIN.id_column)).alias(
                    "n_assets"
                ),
                F.count(price).alias("n_priced"),
                F.min("quote_date").alias("first_date"),
                F.max("quote_date").alias("last_date"),
                F.min(price).alias("lowest_price"),
                F.max(price).alias("highest_price"),
            )
        )
