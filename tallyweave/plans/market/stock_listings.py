"""Build the current list of large companies from stock screener downloads and track its changes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyweave.errors import SettingError, step
from tallyweave.functions.numbers import (
    POSITIVE,
    number,
    strip_number_formatting,
    whole_number,
)
from tallyweave.functions.text import matches
from tallyweave.operators.columns import with_columns_evaluated_once
from tallyweave.operators.joins import lookup_join
from tallyweave.operators.ranking import (
    get_latest_per_key,
    get_top_n_per_group,
    with_previous_value,
)
from tallyweave.sources.keyed import KeyedTable
from tallyweave.sources.tables import Table

LISTING_KEY = ["file_name", "symbol"]


@dataclass(frozen=True)
class Tiers:
    """Minimum market caps, in whole dollars, for the mega and large tiers."""

    mega: int = 200_000_000_000
    large: int = 10_000_000_000

    def __post_init__(self) -> None:
        if not 0 < self.large <= self.mega:
            raise SettingError(f"tiers must satisfy 0 < large <= mega, not {self}")

    def name_of(self, market_cap: Column) -> Column:
        """Return the tier name for a market cap, or ``unknown`` if it is null."""
        return (
            F.when(market_cap >= self.mega, "mega")
            .when(market_cap >= self.large, "large")
            .when(market_cap.isNotNull(), "smaller")
            .otherwise("unknown")
        )

    def selects(self) -> Column:
        """Return a predicate matching mega and large companies in ``parse_listing_lines`` output."""
        return F.coalesce(F.col("dollars") >= self.large, F.lit(False))


def with_symbol(listings_df: DataFrame) -> DataFrame:
    """Trim ``symbol`` and drop rows where it is null or empty."""
    return listings_df.withColumn("symbol", F.trim("symbol")).filter("symbol <> ''")


def parse_listing_lines(listings_df: DataFrame) -> DataFrame:
    """Keep the rows that have a symbol and parse their market caps.

    A positive market cap is added as an exact string (``cap_text``), rounded to cents (``cap``) and
    truncated to ``dollars``. Tiers use ``dollars`` so that rounding never crosses a threshold.
    """
    valid_df = with_symbol(listings_df)
    cap_text = strip_number_formatting("market_cap")
    return with_columns_evaluated_once(
        valid_df, cap_text=F.when(matches(cap_text, POSITIVE), cap_text)
    ).selectExpr(
        "*",
        "cast(cap_text AS decimal(18,2)) AS cap",
        "bigint(substring_index(cap_text, '.', 1)) AS dollars",
    )


def get_latest_download(listings_df: DataFrame) -> Row:
    """Return the latest download's ``file_name`` and modification time (``micros``), or nulls if none."""
    latest = F.max(F.struct(F.unix_micros("modified_at").alias("micros"), "file_name"))
    return (
        get_download_times(listings_df)
        .agg(latest.alias("newest"))
        .select("newest.*")
        .first()
    )


def get_latest_download_lines(listings_df: DataFrame) -> DataFrame:
    """Return the rows of the latest download, using a filter pushed down to the Parquet scan."""
    return listings_df.filter(
        F.col("file_name") == get_latest_download(listings_df).file_name
    )


def select_large_companies(download_df: DataFrame, tiers: Tiers) -> DataFrame:
    """Return one typed row per mega or large company in a download, from its last qualifying row."""
    text_columns = [
        "company",
        "last_sale",
        "pct_change",
        "ipo_year",
        "country",
        "sector",
        "file_name",
    ]
    selected_df = parse_listing_lines(download_df).filter(tiers.selects())
    selected_df = selected_df.select(
        "symbol", "line_id", "cap", "dollars", *text_columns
    )
    return get_latest_per_key(selected_df, ["symbol"], by=["line_id"]).select(
        "symbol",
        "company",
        tiers.name_of(F.col("dollars")).alias("tier"),
        F.col("cap").alias("market_cap"),
        number(strip_number_formatting("last_sale"), "decimal(18,4)").alias(
            "last_sale"
        ),
        number(strip_number_formatting("pct_change"), "decimal(18,4)").alias(
            "pct_change"
        ),
        whole_number(strip_number_formatting("ipo_year")).alias("ipo_year"),
        "country",
        "sector",
        "file_name",
    )


def load_stock_listing(
    listings_df: DataFrame, raw_zone: str, listing_table: str, tiers: Tiers = Tiers()
) -> DataFrame:
    """Idempotently land the latest download and overwrite the listing table with its selected companies."""
    spark = listings_df.sparkSession
    with step("pick newest download"):
        latest = get_latest_download(listings_df)
        download_df = listings_df.filter(F.col("file_name") == latest.file_name)
    with step("land download"):
        raw_table = KeyedTable(spark, raw_zone, ["file_name"])
        raw_table.upsert(download_df, tag=f"{latest.file_name} of {latest.micros}")
    with step("write stock listing"):
        return (
            Table(spark, listing_table)
            .replace(select_large_companies(download_df, tiers))
            .read()
        )


def size_tiers(listings_df: DataFrame, tiers: Tiers = Tiers()) -> DataFrame:
    """Compute each tier's company count, market cap and share of the total for every download."""
    caps = parse_listing_lines(listings_df).groupBy(*LISTING_KEY)
    caps = caps.agg(F.max("cap").alias("cap"), F.max("dollars").alias("dollars"))
    tier = tiers.name_of(F.col("dollars"))
    is_selected = tiers.selects()
    totals_df = caps.groupBy(
        "file_name", tier.alias("tier"), is_selected.alias("selected")
    ).agg(
        F.count("*").alias("n_symbols"),
        F.sum("cap").cast("decimal(38,2)").alias("total_cap"),
    )
    share = "try_divide(double(total_cap), double(sum(total_cap) OVER (PARTITION BY file_name)))"
    return totals_df.withColumn("cap_share", F.expr(share))


def merge_company_attributes(listings_df: DataFrame) -> DataFrame:
    """Merge all downloads into one row per symbol with each attribute's latest non-null value."""

    def latest_non_null(name: str) -> Column:
        return F.max_by(
            name, F.when(F.isnotnull(name), F.struct("modified_at", "line_id"))
        )

    in_latest_download = (
        F.col("file_name") == get_latest_download(listings_df).file_name
    )
    return (
        parse_listing_lines(listings_df)
        .groupBy("symbol")
        .agg(
            *(
                latest_non_null(name).alias(name)
                for name in ("company", "country", "sector")
            ),
            latest_non_null("cap").alias("market_cap"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
            F.count_distinct("file_name").alias("n_downloads"),
            F.bool_or(in_latest_download).alias("still_listed"),
        )
    )


def find_selection_changes(listings_df: DataFrame, tiers: Tiers = Tiers()) -> DataFrame:
    """Find companies that ``entered`` or ``left`` the selection between consecutive downloads.

    Each row is used in two comparisons, once as the current and once as the previous download, so
    a single aggregation compares all consecutive pairs.
    """
    order_by = ["modified_at", "file_name"]
    pairs_df = with_previous_value(
        get_download_times(listings_df), order_by, "file_name", "previous_file"
    )
    exploded_pairs_df = pairs_df.filter("previous_file IS NOT NULL").selectExpr(
        "file_name", "previous_file", "explode(array(file_name, previous_file)) AS side"
    )
    symbols_df = parse_listing_lines(listings_df).select(
        F.col("file_name").alias("side"), "symbol", tiers.selects().alias("selected")
    )
    comparison_df = (
        lookup_join(symbols_df, exploded_pairs_df, ["side"])
        .groupBy(*LISTING_KEY, "previous_file")
        .agg(
            F.expr("bool_or(selected) FILTER (WHERE side = file_name) AS now"),
            F.expr("bool_or(selected) FILTER (WHERE side = previous_file) AS earlier"),
        )
    )
    return comparison_df.filter("(now IS TRUE) <> (earlier IS TRUE)").selectExpr(
        *LISTING_KEY,
        "previous_file",
        "if(now, 'entered', 'left') AS direction",
        "if(now IS NULL OR earlier IS NULL, 'absent', 'cap') AS cause",
    )


def most_valuable_per_sector(listings_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` companies by market cap for each download and sector."""
    caps_df = parse_listing_lines(listings_df).filter("cap_text IS NOT NULL")
    caps_df = caps_df.selectExpr(
        *LISTING_KEY, "line_id", "sector", "company", "cap AS market_cap"
    )
    deduplicated_df = get_latest_per_key(caps_df, LISTING_KEY, by=["line_id"])
    order_by = [F.desc("market_cap"), "symbol"]
    return get_top_n_per_group(
        deduplicated_df, ["file_name", "sector"], order_by, n, "cap_rank"
    ).select(*LISTING_KEY, "sector", "cap_rank", "company", "market_cap")


def get_download_times(listings_df: DataFrame) -> DataFrame:
    """Return the last modification time of each download."""
    return listings_df.groupBy("file_name").agg(
        F.max("modified_at").alias("modified_at")
    )
