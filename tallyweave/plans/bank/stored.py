"""Jobs that write the ledger, either as a full rebuild or incrementally by file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.errors import ReplacedFile
from tallyweave.operators.columns import decimals_as_doubles
from tallyweave.operators.merge import aggregate_file_versions, file_precedence
from tallyweave.plans.bank.controls import (
    find_incomplete_lines,
    count_missing_required_values,
)
from tallyweave.plans.bank.ledger import CELL_KEY, Ledger, dense_ledger, sparse_ledger
from tallyweave.plans.bank.lines import get_active_files
from tallyweave.scratch import materialize
from tallyweave.session import run_concurrently
from tallyweave.sources.extracts import nullify_malformed_values
from tallyweave.sources.keyed import KeyedTable
from tallyweave.sources.monthly import MonthlyTable
from tallyweave.sources.tables import Table


def publish_ledger(lines: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output/ledger`` with the dense ledger and ``output/quarantine`` with skipped lines."""
    spark, ledger = lines.sparkSession, Ledger(lines)
    dense_df = dense_ledger(ledger)
    table, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{output}/ledger").replace(dense_df),
        lambda: Table(spark, f"{output}/quarantine").replace(ledger.skipped),
    )
    return table.read()


def publish_intervals(lines: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output/intervals`` with the sparse ledger."""
    table = Table(lines.sparkSession, f"{output}/intervals")
    return table.replace(sparse_ledger(Ledger(lines))).read()


def enforce_required_values(lines: DataFrame, output: str) -> DataFrame:
    """Write lines without a tax id or valid date to ``output/quarantine``; return counts per file."""
    Table(lines.sparkSession, f"{output}/quarantine").replace(
        find_incomplete_lines(lines)
    )
    return count_missing_required_values(lines)


def quarantine_malformed(raw_lines: DataFrame, path: str) -> DataFrame:
    """Quarantine the source file name and raw text of malformed lines, and return all lines.

    Malformed lines are retained with null values, so their file still supersedes earlier versions.
    Rescanning a file replaces its quarantine records.
    """
    lines = materialize(nullify_malformed_values(raw_lines))
    malformed_lines = lines.filter("malformed IS NOT NULL").select(
        "source_file", "malformed"
    )
    files = lines.select("source_file").distinct()
    KeyedTable(lines.sparkSession, path, files.columns).upsert(
        malformed_lines, also=files
    )
    return lines


class StoredLedger:
    """A persisted table of ledger cells, updated incrementally by merging in new files.

    Each cell stores its file date, so earlier files are never reread, and files may arrive out of
    order or more than once. The table also records which file was merged for each date. A merge
    never deletes cells, so it rejects a resent file that would supersede an already merged one;
    ``streaming.movements`` retains the lines and can retract them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = MonthlyTable(spark, path, "ledger_day")

    def merged_files(self) -> dict[str, str]:
        """Return the merged file paths, keyed by file date or ``opening``."""
        return self.table.columns()["file_date"].metadata if self.table.exists() else {}

    def merge(self, lines: DataFrame) -> "StoredLedger":
        """Upsert complete files, rewriting only the affected months.

        A stored cell is treated as another version, and an incoming file with the same date takes
        precedence over it. Files superseded by an already merged file are skipped.
        """
        merged_paths = self.merged_files()
        superseded_paths = []
        for file in get_active_files(lines).collect():
            current_path = merged_paths.setdefault(
                str(file.file_date or "opening"), file.source_file
            )
            if current_path < file.source_file:
                raise ReplacedFile(
                    f"{file.source_file} replaces the merged {current_path}; "
                    "build the cells anew from all files"
                )
            if current_path > file.source_file:
                superseded_paths.append(file.source_file)
        incoming = Ledger(lines.filter(~F.col("source_file").isin(superseded_paths)))
        versions = aggregate_file_versions(incoming.kept, CELL_KEY).filter(
            "amount IS NOT NULL"
        )
        versions = versions.withColumn("stored", F.lit(0))
        if self.table.exists():
            stored_cells = self.table.read(months_of=incoming.calendar).withColumn(
                "stored", F.lit(1)
            )
            versions = versions.union(stored_cells.select(*versions.columns))
        cells = versions.groupBy(*CELL_KEY).agg(
            F.max_by(
                "amount", file_precedence().cast("bigint") * 2 - F.col("stored")
            ).alias("amount"),
            F.max("file_date").alias("file_date", metadata=merged_paths),
            F.expr("max(amount) FILTER (WHERE stored = 1) AS previous_amount"),
            F.lit(self.table.version + 1).alias("merge_no"),
        )
        self.table.replace_months(cells, incoming.calendar)
        return self

    def last_changes(self) -> DataFrame:
        """Return all cells with their amount before the last merge and that merge's outcome."""
        previous_amount = F.expr(
            f"if(merge_no = {self.table.version}, previous_amount, amount)"
        )
        outcome = (
            F.when(F.isnull(previous_amount), "inserted")
            .when(previous_amount != F.col("amount"), "updated")
            .otherwise("kept")
        )
        changes = self.table.read().select(
            *CELL_KEY,
            "amount",
            previous_amount.alias("previous_amount"),
            outcome.alias("outcome"),
        )
        return decimals_as_doubles(changes)
