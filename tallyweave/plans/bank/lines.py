"""Bank lines: the common input schema for opening balances and movements in every job.

A line has ``kind``, ``source_file``, ``nome`` (the holder's name), ``cpf`` (the tax id), an exact
``amount`` and ``data_ref`` (the raw date string). Lines read from text files may also have
``malformed``, the raw text of a line that does not match the schema.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.dates import parse_date
from tallyweave.functions.extract_names import DAY_FORMAT, OPENING_FILE, file_date
from tallyweave.functions.numbers import money
from tallyweave.operators.columns import with_columns_evaluated_once
from tallyweave.operators.ranking import get_latest_per_key

CLIENT_KEY = ["nome", "cpf"]
FILE_KEY = ["kind", "source_file"]


def to_opening_lines(opening_balances: DataFrame) -> DataFrame:
    """Convert the ``opening_balances`` table to bank lines."""
    return _lines(opening_balances, "opening", F.lit(OPENING_FILE), "saldo_inicial_cc")


def to_movement_lines(movements: DataFrame) -> DataFrame:
    """Convert the ``movements`` table to bank lines."""
    return _lines(movements, "movement", F.col("source_file"), "movimentacao_dia")


def to_bank_lines(opening_balances: DataFrame, movements: DataFrame) -> DataFrame:
    """Convert both tables to bank lines and union them."""
    return to_opening_lines(opening_balances).union(to_movement_lines(movements))


def ledger_day() -> Column:
    """Parse ``data_ref`` as a date, returning null if it is missing or invalid."""
    return parse_date("data_ref", DAY_FORMAT)


def missing_value_reason(parsed_day: Column) -> Column:
    """Return a reason code for the first missing or invalid required value, or null if none."""
    return (
        F.when(F.isnull("cpf"), "no_cpf")
        .when(F.isnull("data_ref"), "no_date")
        .when(F.isnull(parsed_day), "bad_date")
    )


def reject_reason(lines: DataFrame, parsed_day: Column) -> Column:
    """Return ``malformed_line`` for an unparseable line, otherwise ``missing_value_reason``."""
    if "malformed" not in lines.columns:
        return missing_value_reason(parsed_day)
    return F.when(F.isnotnull("malformed"), "malformed_line").otherwise(
        missing_value_reason(parsed_day)
    )


def filter_active_files(files: DataFrame) -> DataFrame:
    """Filter ``files`` (one row per file) to the active files and add their ``file_date``.

    Active files are the opening file and, for each date, the movement file with the greatest path:
    a resent file fully supersedes the original. Movement files with undated names are excluded.
    """
    dated_files = with_columns_evaluated_once(files, file_date=file_date("source_file"))
    eligible_files = dated_files.filter("kind = 'opening' OR file_date IS NOT NULL")
    return get_latest_per_key(eligible_files, ["file_date"], by=["source_file"])


def get_active_files(lines: DataFrame) -> DataFrame:
    """Return the active files in ``lines``: the opening file and at most one file per date."""
    return filter_active_files(lines.select(*FILE_KEY).distinct())


def split_by_file_date(
    lines: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split the lines of active files by file date: on or before ``cutoff_date``, and after it.

    The opening file goes in the first part. Both parts filter on file name, so predicate pushdown
    lets the Parquet scan skip the other files.
    """
    earlier_files, later_files = [], []
    for file in get_active_files(lines).collect():
        is_after_cutoff = file.file_date is not None and file.file_date > cutoff_date
        (later_files if is_after_cutoff else earlier_files).append(file.source_file)
    source_file = F.col("source_file")
    return lines.filter(source_file.isin(earlier_files)), lines.filter(
        source_file.isin(later_files)
    )


def _lines(df: DataFrame, kind: str, source_file: Column, amount_col: str) -> DataFrame:
    return df.select(
        F.lit(kind).alias("kind"),
        source_file.alias("source_file"),
        *CLIENT_KEY,
        money(amount_col).alias("amount"),
        "data_ref",
        *({"malformed"} & set(df.columns)),
    )
