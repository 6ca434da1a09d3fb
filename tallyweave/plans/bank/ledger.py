"""The calendar-order ledger and its dense, sparse and wide representations."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.dates import date_array, date_literal
from tallyweave.functions.extract_names import file_date
from tallyweave.operators.bounded import collect_distinct_dates, materialise
from tallyweave.operators.columns import decimals_as_doubles
from tallyweave.operators.fill import (
    forward_fill,
    expand_to_calendar,
    validity_intervals,
)
from tallyweave.operators.joins import lookup_join
from tallyweave.operators.merge import aggregate_file_versions, merge_latest_versions
from tallyweave.plans.bank.lines import (
    CLIENT_KEY,
    FILE_KEY,
    reject_reason,
    filter_active_files,
    ledger_day,
)

CELL_KEY = [*CLIENT_KEY, "ledger_day"]


class Ledger:
    """Reconciles bank lines in stages, so that each report can start from the stage it needs.

    * A *kept* line has a tax id and a valid date, and comes from the opening or an active file.
    * A *client* is a (name, tax id) pair, matched exactly.
    * A *version* is one file's aggregated amount for a client and day.
    * A *cell* is the latest version, by file date, that has a non-null amount.

    A movement replaces the client's balance for its day; it is not added to it.
    """

    def __init__(self, lines: DataFrame):
        self.lines = lines

    @cached_property
    def file_days(self) -> DataFrame:
        """Lookup table with one row per active file and day that has a kept line.

        File names and dates are parsed here, once per distinct string rather than once per line.
        """
        date_strings = self.lines.groupBy(*FILE_KEY, "data_ref").agg(
            F.count("cpf").alias("with_cpf")
        )
        parsed = date_strings.withColumn("ledger_day", ledger_day())
        is_valid = F.expr("with_cpf > 0 AND ledger_day IS NOT NULL")
        days = F.collect_list(F.when(is_valid, F.struct("data_ref", "ledger_day")))
        active_files = filter_active_files(
            parsed.groupBy(*FILE_KEY).agg(days.alias("days"))
        )
        return materialise(
            active_files.select(*FILE_KEY, "file_date", F.inline("days"))
        )

    @cached_property
    def calendar(self) -> list[date]:
        """The sorted distinct dates of the kept lines."""
        return collect_distinct_dates(self.file_days, "ledger_day")

    @cached_property
    def kept(self) -> DataFrame:
        """The kept lines with their ``file_date`` (null for the opening file) and ``ledger_day``."""
        return lookup_join(
            self.lines.filter("cpf IS NOT NULL"),
            self.file_days,
            [*FILE_KEY, "data_ref"],
        )

    @cached_property
    def skipped(self) -> DataFrame:
        """The lines excluded from ``kept``, each with a rejection ``reason``."""
        lines = lookup_join(self.lines, self.file_days, [*FILE_KEY, "data_ref"], "left")
        undated_reason = F.when(F.isnull(file_date("source_file")), "undated_file")
        reason = F.coalesce(
            reject_reason(lines, ledger_day()), undated_reason, F.lit("replaced_file")
        )
        return lines.filter("cpf IS NULL OR ledger_day IS NULL").select(
            *self.lines.columns, reason.alias("reason")
        )

    @cached_property
    def versions(self) -> DataFrame:
        """One row per client, day and file, partitioned by client.

        Aggregating before repartitioning limits skew from high-volume clients. Downstream
        aggregations and windows by client then need no further shuffle.
        """
        return aggregate_file_versions(self.kept, CELL_KEY).repartition(*CLIENT_KEY)

    def days(self, *extra_aggs: Column) -> DataFrame:
        """Return one row per client and day with a kept line; ``amount`` is null if no cell exists."""
        return merge_latest_versions(self.versions, CELL_KEY, *extra_aggs)

    def cells(self) -> DataFrame:
        """Return each cell with its file date and the number of files that reported an amount."""
        return self.days(F.count("amount").alias("n_versions")).filter(
            "amount IS NOT NULL"
        )


def dense_ledger(ledger: Ledger) -> DataFrame:
    """Forward-fill each client's position across every day of the ledger's calendar."""
    filled = forward_fill(ledger.days(), CLIENT_KEY, "ledger_day", "amount")
    calendar = date_array(ledger.calendar)
    return expand_to_calendar(
        decimals_as_doubles(filled), CLIENT_KEY, "ledger_day", "amount", calendar
    )


def sparse_ledger(ledger: Ledger) -> DataFrame:
    """Return positions as validity intervals; size scales with changes, not clients times days."""
    return decimals_as_doubles(
        validity_intervals(ledger.days(), CLIENT_KEY, "ledger_day", "amount")
    )


def pivot_positions(ledger: Ledger, reporting_days: Sequence[date]) -> DataFrame:
    """Pivot each client's position as of each reporting day into a ``d_YYYYMMDD`` column."""
    cell_day = F.when(F.col("amount").isNotNull(), F.col("ledger_day"))
    positions = [
        F.max_by("amount", F.when(cell_day <= date_literal(day), cell_day)).alias(
            f"d_{day:%Y%m%d}"
        )
        for day in reporting_days
    ]
    return decimals_as_doubles(ledger.days()).groupBy(*CLIENT_KEY).agg(*positions)
