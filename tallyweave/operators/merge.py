"""Merge dated files, keeping the latest non-null value per key.

Rows have an ``amount`` and the ``file_date`` of their source file. The opening snapshot has a
null ``file_date`` and precedes every dated file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_DATE_SENTINEL = -(2**31)


def file_precedence(file_date: Column | str = "file_date") -> Column:
    """Return a non-null sort key for files: the opening snapshot first, then by date."""
    return F.coalesce(F.unix_date(file_date), F.lit(_MIN_DATE_SENTINEL))


def aggregate_file_amount(is_opening: Column) -> Column:
    """Aggregate a file's lines to an ``amount``: the max opening balance or sum of movements."""
    balance = F.max(F.when(is_opening, F.col("amount")))
    return F.coalesce(balance, F.sum("amount")).alias("amount")


def aggregate_file_versions(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate lines to one amount per key and file.

    The amount is null if all input amounts are null. Lines are partially aggregated before the
    shuffle, and even a hot key ends up with one row per file.
    """
    return lines.groupBy(*keys, "file_date").agg(
        aggregate_file_amount(is_opening=F.isnull("file_date"))
    )


def merge_latest_versions(
    versions: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest non-null amount per key, with the date of its source file.

    A single aggregation replaces a chain of full outer joins, one per file. Keys with only null
    amounts are kept with a null amount. ``extra_aggs`` are additional aggregates over the versions.
    """
    has_amount = F.col("amount").isNotNull()
    return versions.groupBy(*keys).agg(
        F.max_by("amount", F.when(has_amount, file_precedence())).alias("amount"),
        F.max(F.when(has_amount, F.col("file_date"))).alias("file_date"),
        *extra_aggs,
    )
