"""File-order reconciliation, for consumers of the wide table with one column per date.

Values are used as delivered. A date is a *label*: an unparsed string, with ``null`` for a missing
date. Labels are sorted by the first file that contains them, then lexicographically, and the
forward fill follows that order. A client with a null name or tax id gets a separate row per file.
``ledger`` implements the calendar-order rules, and ``audits`` reports where the two differ.
"""

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.dates import date_array, parse_date
from tallyweave.functions.extract_names import DAY_FORMAT
from tallyweave.functions.text import quoted, text_array
from tallyweave.operators.bounded import collect_distinct_dates, materialise
from tallyweave.operators.columns import (
    collect_column_specs,
    decimals_as_doubles,
    deduplicate_column_names,
)
from tallyweave.operators.fill import forward_fill_array
from tallyweave.operators.joins import lookup_join
from tallyweave.operators.merge import aggregate_file_amount, merge_latest_versions
from tallyweave.operators.ranking import number_rows
from tallyweave.plans.bank.lines import CLIENT_KEY, FILE_KEY, get_active_files
from tallyweave.scratch import materialize, coalesce_like
from tallyweave.sources.extracts import ExtractFolder, require_well_formed
from tallyweave.sources.tables import WRITE_COLUMN, Table

NULL_LABEL = "null"
WIDE_ROW_KEY = [*CLIENT_KEY, "lone_rank"]


def rank_files(lines: DataFrame) -> DataFrame:
    """Return the active files with ``file_rank``: 0 for the opening file, then 1, 2, ... by date."""
    files = materialise(get_active_files(lines))
    date_rank = F.array_position(
        date_array(collect_distinct_dates(files, "file_date")), F.col("file_date")
    )
    return materialise(
        files.withColumn("file_rank", F.coalesce(date_rank.cast("int"), F.lit(0)))
    )


def label_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Return the lines of active files with their ``label`` and ``file_rank``.

    Pass a precomputed ``rank_files`` result as ``files`` to avoid an extra scan of the lines.
    """
    files = rank_files(lines) if files is None else files
    return lookup_join(lines, files, FILE_KEY).withColumn(
        "label", F.coalesce("data_ref", F.lit(NULL_LABEL))
    )


def number_labels(labelled_lines: DataFrame) -> DataFrame:
    """Return one row per label, with ``label_no`` giving its column order in the wide table."""
    labels = labelled_lines.groupBy("label").agg(
        F.min("file_rank").alias("first_rank"), F.count("*").alias("n_lines")
    )
    return number_rows(
        labels, ["first_rank", F.col("label") != NULL_LABEL, "label"], "label_no"
    )


def build_label_calendar(lines: DataFrame) -> DataFrame:
    """List the wide table's date columns, numbered in both file order and calendar order."""
    labels = number_labels(label_lines(lines))
    labels = materialise(
        labels.withColumn("ledger_day", parse_date("label", DAY_FORMAT))
    )
    calendar = date_array(collect_distinct_dates(labels, "ledger_day"))
    return labels.select(
        "label",
        "ledger_day",
        "first_rank",
        F.col("label_no").cast("int"),
        F.array_position(calendar, F.col("ledger_day")).cast("int").alias("day_no"),
        "n_lines",
    )


def compute_file_totals(lines: DataFrame) -> DataFrame:
    """Aggregate each file to one line per client and label, the grain that the merge needs."""
    labelled_lines = lines.fillna({"data_ref": NULL_LABEL})
    group_keys = [name for name in lines.columns if name != "amount"]
    return labelled_lines.groupBy(*group_keys).agg(
        aggregate_file_amount(is_opening=F.col("kind") == "opening")
    )


def build_wide_table(totals: DataFrame) -> DataFrame:
    """Merge, forward-fill and pivot the output of ``compute_file_totals``.

    The result has ``Nome``, ``CPF``, one column per label, and ``lone_rank``, which is the file
    rank for rows with a null key and -1 otherwise. A label that cannot be used unchanged as a
    column name is preserved in the column's metadata.
    """
    date_strings = _get_file_date_strings(totals)
    files = rank_files(date_strings)
    labels = number_labels(label_lines(date_strings, files))
    label_values = [
        row.label
        for row in sorted(
            collect_column_specs(labels, "dates"), key=lambda r: r.label_no
        )
    ]

    labelled_lines = label_lines(decimals_as_doubles(totals), files)
    null_key_rank = F.expr("if(nome IS NULL OR cpf IS NULL, file_rank, -1)")
    versions = lookup_join(
        labelled_lines.withColumn("lone_rank", null_key_rank), labels, ["label"]
    )
    cells = merge_latest_versions(
        versions.repartition(*WIDE_ROW_KEY), [*WIDE_ROW_KEY, "label_no"]
    )
    filled = forward_fill_array(
        cells, ["lone_rank", *CLIENT_KEY], "label_no", "amount", len(label_values)
    )

    def build_amount_column(index: int, name: str) -> Column:
        metadata = {} if name == label_values[index] else {"label": label_values[index]}
        return F.expr(f"amount[{index}]").alias(name, metadata=metadata)

    column_names = deduplicate_column_names(
        label_values, taken=[*WIDE_ROW_KEY, WRITE_COLUMN]
    )
    amounts = [
        build_amount_column(index, name) for index, name in enumerate(column_names)
    ]
    return filled.select(
        F.expr("nome AS Nome"), F.expr("cpf AS CPF"), *amounts, "lone_rank"
    )


def wide_to_long(wide_df: DataFrame) -> DataFrame:
    """Unpivot a wide table to one row per input row and label, including null amounts."""
    label_fields = wide_df.schema.fields[len(CLIENT_KEY) : -1]
    amounts = F.array(*(quoted(field.name) for field in label_fields))
    labels = text_array(
        field.metadata.get("label", field.name) for field in label_fields
    )
    cells = wide_df.select(
        "Nome", "CPF", "lone_rank", F.posexplode(amounts.cast("array<double>"))
    )
    return cells.toDF(*WIDE_ROW_KEY, "index", "amount").select(
        *WIDE_ROW_KEY,
        F.get(labels, "index").alias("label"),
        (F.col("index") + 1).alias("label_no"),
        "amount",
    )


def reconcile_folder(
    folder: ExtractFolder, output: str, strict_types: bool = False
) -> DataFrame:
    """Validate and reconcile a folder's extracts, and overwrite the wide table at ``output``.

    Prints the first 20 rows and the elapsed time, and returns the written table.
    """
    start_time = time.monotonic()
    totals = require_well_formed(compute_file_totals(folder.scan(strict_types)))
    wide_df = Table(folder.spark, output).replace(build_wide_table(totals)).read()
    wide_df.drop("lone_rank").show(20)
    print(f"Reconciled {folder.path} in {time.monotonic() - start_time:.1f} seconds")
    return wide_df


def _get_file_date_strings(lines: DataFrame) -> DataFrame:
    """Get each file's distinct date strings in one pass, for ordering both files and labels."""
    date_strings = materialize(lines.select(*FILE_KEY, "data_ref").distinct())
    # The result usually fits in one partition; coalescing lets Spark group it without a shuffle.
    return coalesce_like(date_strings, date_strings)
