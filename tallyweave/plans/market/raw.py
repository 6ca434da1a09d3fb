"""RAW quotes and their downstream tables: daily prices and corrected quotes."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.dates import is_in_dates
from tallyweave.operators.bounded import collect_distinct_dates
from tallyweave.operators.gaps import filter_new_rows
from tallyweave.operators.joins import lookup_join
from tallyweave.operators.ranking import get_latest_per_key
from tallyweave.plans.market.archive import YEAR_MONTH, with_year_month
from tallyweave.plans.market.assets import (
    ASSET_KEY,
    LOAD_ORDER,
    STOCK,
    AssetClass,
    MarketCalendar,
    get_class_quotes,
)
from tallyweave.plans.market.gold import build_daily_prices
from tallyweave.plans.market.scrapes import QUOTE_VALUE_COLUMNS
from tallyweave.scratch import materialize
from tallyweave.sources.keyed import MAX_WRITES, KeyedTable
from tallyweave.sources.monthly import MonthlyTable
from tallyweave.sources.tables import Table, rebalance_for_write


class RawQuotes:
    """Append-only RAW table for one asset class, seeded with the existing quotes.

    The ``initial`` rows are read in place and never copied or modified. Jobs that share an
    ``output`` append to ``output/<class>/raw`` one at a time, so they see each other's loads.
    """

    def __init__(self, asset_class: AssetClass, initial: DataFrame, output: str):
        self.asset_class = asset_class
        self.initial = initial
        self.folder = f"{output}/{asset_class.name}"
        self.appended = Table(initial.sparkSession, f"{self.folder}/raw")
        self.archive = Table(initial.sparkSession, f"{self.folder}/archive", YEAR_MONTH)

    def read(self) -> DataFrame:
        """Return all rows. Appended rows record their source and, in ``loaded_by``, their job.

        Appended rows are unique per asset and day, so they have no ``row_id`` tiebreaker.
        """
        if self.appended.exists():
            return self.initial.unionByName(
                self.appended.read(), allowMissingColumns=True
            )
        source_expr = f"bigint(NULL) AS {self.asset_class.source_column}"
        return self.initial.selectExpr("*", source_expr, "string(NULL) AS loaded_by")

    def fill(
        self,
        quotes: DataFrame,
        days: Sequence[date],
        job_name: str,
        assets: DataFrame | None = None,
    ) -> None:
        """Archive and append quotes missing from RAW. ``quotes`` must be unique per asset and day.

        New quotes are written to the archive, then copied to RAW. Each load first completes any
        pending copy from the previous load, so an interruption never loses or duplicates a quote.
        """
        self._append_last_archived()
        new_quotes = self.lacking(quotes, days, assets).withColumn(
            "loaded_by", F.lit(job_name)
        )
        self.archive.append(
            rebalance_for_write(with_year_month(new_quotes), YEAR_MONTH)
        )
        self._append_last_archived()

    def lacking(
        self, quotes: DataFrame, days: Sequence[date], assets: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``quotes`` that fall on ``days`` and have no matching row in RAW.

        The date filter is pushed down to the RAW scan, so older history is not read. Pass the IDs
        of all assets in ``quotes`` as ``assets`` to also avoid shuffling other assets' rows.
        """
        date_filter = is_in_dates("quote_date", days)
        existing = self.read().filter(date_filter)
        if assets is not None:
            existing = lookup_join(existing, assets, assets.columns, "left_semi")
        return filter_new_rows(
            quotes.filter(date_filter), existing, self.asset_class.quote_key
        )

    def _append_last_archived(self) -> None:
        snapshot = self.archive.snapshot()
        tag = f"archive {snapshot.version}"
        if snapshot.version and self.appended.snapshot().tag != tag:
            latest_batch = self.archive.read(snapshot.since(snapshot.version - 1)).drop(
                *YEAR_MONTH
            )
            self.appended.append(
                latest_batch.withColumn("loaded_at", F.current_timestamp()), tag
            )


class DailyPrices:
    """GOLD daily prices for one asset class, stored in a ``gold`` folder next to its RAW table."""

    def __init__(self, raw: RawQuotes, calendar: MarketCalendar):
        self.raw, self.calendar = raw, calendar
        self.table = KeyedTable(
            raw.initial.sparkSession, f"{raw.folder}/gold", ASSET_KEY, MAX_WRITES
        )

    def rebuild(self) -> "DailyPrices":
        """Recompute prices for all assets. Required when the calendar or initial rows change."""
        raw_version = self.raw.appended.version
        self.table.replace(self._prices(self.raw.read()), _lineage_tag(raw_version))
        return self

    def catch_up(self) -> "DailyPrices":
        """Recompute prices only for assets with rows appended by any job since the last update."""
        if not self.table.exists():
            return self.rebuild()
        snapshot = self.raw.appended.snapshot()
        unprocessed = snapshot.since(int(self.table.tag.split()[0]))
        if unprocessed.folders:
            new_quotes = self.raw.appended.read(unprocessed)
            assets = new_quotes.select(self.raw.asset_class.id_column).distinct()
            histories = lookup_join(
                self.raw.read(), assets, assets.columns, "left_semi"
            )
            self.table.upsert(self._prices(histories), _lineage_tag(snapshot.version))
        return self

    def _prices(self, raw_quotes: DataFrame) -> DataFrame:
        source_column = self.raw.asset_class.source_column
        return build_daily_prices(
            get_class_quotes(self.raw.asset_class, raw_quotes, source_column),
            self.calendar,
            source_column,
        )


def _lineage_tag(raw_version: int) -> str:
    """Return a tag with the RAW version and a UUID, so a rebuild is never treated as a replay."""
    return f"{raw_version} {uuid.uuid4().hex}"


class CorrectedQuotes:
    """Stock quotes with one row per symbol and date, with corrections applied as upserts."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = MonthlyTable(spark, path, "quote_date")

    def load(self, stock_quotes: DataFrame) -> "CorrectedQuotes":
        """Load the latest RAW row per symbol and date. Later calls add only newly appended rows."""
        if not self.table.exists():
            quotes = get_latest_per_key(stock_quotes, STOCK.quote_key, by=LOAD_ORDER)
            inserts = quotes.selectExpr(
                *STOCK.quote_key, *QUOTE_VALUE_COLUMNS, "'inserted' AS outcome"
            )
            self._store(inserts, collect_distinct_dates(stock_quotes, "quote_date"))
            return self
        appended = stock_quotes.filter("row_id IS NULL")
        existing = self.table.read(
            months_of=collect_distinct_dates(appended, "quote_date")
        )
        return self.merge(filter_new_rows(appended, existing, STOCK.quote_key))

    def merge(self, quotes: DataFrame) -> "CorrectedQuotes":
        """Upsert one quote per symbol and date. Nulls do not overwrite existing values."""
        quotes = materialize(quotes.select(*STOCK.quote_key, *QUOTE_VALUE_COLUMNS))
        days = collect_distinct_dates(quotes, "quote_date")
        self._store(_apply_corrections(self.table.read(months_of=days), quotes), days)
        return self

    def last_changes(self) -> DataFrame:
        """Return all quotes with their outcome in the latest merge: inserted, updated or kept."""
        outcome = f"if(merge_no = {self.table.version}, outcome, 'kept') AS outcome"
        return self.table.read().selectExpr(
            *STOCK.quote_key, *QUOTE_VALUE_COLUMNS, outcome
        )

    def _store(self, df: DataFrame, days: Sequence[date]) -> None:
        self.table.replace_months(
            df.withColumn("merge_no", F.lit(self.table.version + 1)), days
        )


def _apply_corrections(existing: DataFrame, updates: DataFrame) -> DataFrame:
    has_changes = " OR ".join(
        f"(new.{name} IS NOT NULL AND NOT new.{name} <=> old.{name})"
        for name in QUOTE_VALUE_COLUMNS
    )
    joined = existing.alias("old").join(updates.alias("new"), STOCK.quote_key, "full")
    return joined.selectExpr(
        *STOCK.quote_key,
        *(
            f"coalesce(new.{name}, old.{name}) AS {name}"
            for name in QUOTE_VALUE_COLUMNS
        ),
        f"""CASE WHEN old.merge_no IS NULL THEN 'inserted' WHEN {has_changes} THEN 'updated'
            ELSE 'kept' END AS outcome""",
    )
