"""Streaming ingestion of movement lines into RAW, and incremental merges into the GOLD ledger."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.dates import is_in_dates, month_number, month_numbers
from tallyweave.functions.extract_names import file_date
from tallyweave.operators.bounded import collect_distinct_dates, materialise
from tallyweave.operators.columns import (
    decimals_as_doubles,
    with_columns_evaluated_once,
)
from tallyweave.operators.fill import with_valid_to
from tallyweave.operators.joins import lookup_join
from tallyweave.operators.merge import aggregate_file_versions, merge_latest_versions
from tallyweave.plans.bank.ledger import CELL_KEY
from tallyweave.plans.bank.lines import (
    CLIENT_KEY,
    reject_reason,
    ledger_day,
    to_movement_lines,
    to_opening_lines,
)
from tallyweave.session import run_concurrently
from tallyweave.sources.monthly import MONTH_COLUMN
from tallyweave.sources.tables import Table, rebalance_for_write
from tallyweave.streaming.stages import AppendStage, UpdateStage, run_stages


class MovementIngest:
    """Loads incoming movement lines into RAW and quarantines the invalid ones.

    RAW and the quarantine are the ``zone=raw`` and ``zone=quarantine`` partitions of ``output/lines``,
    so each line is parsed once and a micro-batch is committed to both atomically.
    """

    def __init__(self, movements: DataFrame, output: str):
        lines = with_columns_evaluated_once(
            to_movement_lines(movements).drop("kind"),
            file_date=file_date("source_file"),
            ledger_day=ledger_day(),
        )
        undated_reason = F.when(F.isnull("file_date"), "undated_file")
        lines = lines.withColumn(
            "reason",
            F.coalesce(undated_reason, reject_reason(lines, F.col("ledger_day"))),
        )
        partition_columns = {
            "zone": F.expr("if(reason IS NULL, 'raw', 'quarantine')"),
            MONTH_COLUMN: month_number("ledger_day"),
        }
        self.lines = AppendStage(
            lines.withColumns(partition_columns),
            output,
            "lines",
            list(partition_columns),
        )

    def run(self) -> "MovementIngest":
        """Load the lines that have arrived since the last run."""
        run_stages(self.lines)
        return self

    def raw(self) -> DataFrame:
        """Return the valid lines loaded into RAW."""
        return self.lines.read().filter("zone = 'raw'").drop("zone", "reason")

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines, each with its rejection ``reason``."""
        return self.lines.read().filter("zone = 'quarantine'").drop("zone")

    def totals(self) -> DataFrame:
        """Return the line count and total amount in RAW per file and day."""
        grouped = self.raw().groupBy("source_file", "ledger_day", "file_date")
        return decimals_as_doubles(
            grouped.agg(F.count("*").alias("n_lines"), F.sum("amount").alias("total"))
        )


class StreamingLedger:
    """Incrementally updates the ledger cells in ``output/gold`` as movement lines arrive.

    New RAW rows trigger a merge: their files are re-aggregated, as a file may span micro-batches, and
    merged with the stored cells, keeping the latest version. Earlier files are re-read only for the
    days on which a resent file has superseded lines. The small ``output/file_days`` table identifies
    those days. GOLD is partitioned by day, and a micro-batch overwrites only the days its files cover.
    The opening balances must be the same in every run; their invalid lines go to
    ``output/opening_quarantine``.
    """

    def __init__(self, movements: DataFrame, opening_balances: DataFrame, output: str):
        spark = movements.sparkSession
        self.output = output
        self.ingest = MovementIngest(movements, output)
        self.gold = Table(spark, f"{output}/gold", partition_by=["ledger_day"])
        self._file_days = Table(spark, f"{output}/file_days")
        opening = with_columns_evaluated_once(
            to_opening_lines(opening_balances), ledger_day=ledger_day()
        )
        self._opening_lines = opening.withColumn(
            "reason", reject_reason(opening, F.col("ledger_day"))
        )
        self._opening = self._opening_lines.filter("reason IS NULL").selectExpr(
            *CELL_KEY, "date(NULL) AS file_date", "amount"
        )

    def run(self) -> "StreamingLedger":
        """Ingest new lines, then merge them into GOLD."""
        run_concurrently(self.gold.spark, self._seed, self.ingest.run)
        # A resent file supersedes the original even if all its own lines are quarantined.
        dated_lines = self.ingest.lines.arrivals().filter("file_date IS NOT NULL")
        file_days_stream = dated_lines.select("source_file", "file_date", "ledger_day")
        run_stages(UpdateStage(file_days_stream, self.output, "gold", self._update))
        return self

    def read(self) -> DataFrame:
        """Return each ledger cell with its validity interval.

        Only the interval start is stored, so adding a day never rewrites earlier partitions.
        """
        intervals = with_valid_to(self.gold.read(), CLIENT_KEY, "ledger_day")
        return intervals.selectExpr(
            *CLIENT_KEY, "ledger_day AS valid_from", "valid_to", "amount"
        )

    def _seed(self) -> None:
        if not self.gold.exists():
            invalid_lines = self._opening_lines.filter("reason IS NOT NULL")
            Table(self.gold.spark, f"{self.output}/opening_quarantine").replace(
                invalid_lines
            )
            self._store(
                merge_latest_versions(_to_file_versions(self._opening), CELL_KEY),
                days=[],
            )

    def _store(
        self, cells: DataFrame, days: list[date], tag: str | None = None
    ) -> None:
        self.gold.replace_partitions(
            rebalance_for_write(cells, ["ledger_day"]), tag, also=days
        )

    def _update(self, batch_df: DataFrame, tag: str) -> None:
        seen_file_days = materialise(batch_df.distinct())
        file_dates = collect_distinct_dates(seen_file_days, "file_date")
        in_batch = F.isnotnull("file_date") & is_in_dates("file_date", file_dates)
        if self._file_days.exists():
            seen_file_days = seen_file_days.union(self._file_days.read()).distinct()
        file_days = self._file_days.replace(seen_file_days, tag).read()
        current_files = file_days.groupBy("file_date").agg(
            F.max("source_file").alias("source_file")
        )
        current_files = materialise(current_files.drop("file_date"))
        affected = materialise(file_days.filter(in_batch))
        superseded = lookup_join(affected, current_files, ["source_file"], "left_anti")
        is_stale = in_batch | is_in_dates(
            "ledger_day", collect_distinct_dates(superseded, "ledger_day")
        )
        self._merge(
            collect_distinct_dates(affected, "ledger_day"), is_stale, current_files, tag
        )

    def _merge(
        self, days: list[date], is_stale: Column, current_files: DataFrame, tag: str
    ) -> None:
        """For ``days``, recompute stale versions from ``current_files`` and reuse the rest from GOLD."""
        day_filter = is_in_dates("ledger_day", days)
        raw = self.ingest.raw().filter(F.col(MONTH_COLUMN).isin(month_numbers(days)))
        movements, opening = (
            lines.filter(day_filter & is_stale) for lines in (raw, self._opening)
        )
        movements = lookup_join(movements, current_files, ["source_file"]).select(
            opening.columns
        )
        stored = self.gold.read(self.gold.snapshot().within(days)).filter(~is_stale)
        versions = _to_file_versions(movements.union(opening)).unionByName(stored)
        self._store(merge_latest_versions(versions, CELL_KEY), days, tag)


def _to_file_versions(lines: DataFrame) -> DataFrame:
    return decimals_as_doubles(
        aggregate_file_versions(lines.filter("amount IS NOT NULL"), CELL_KEY)
    )
