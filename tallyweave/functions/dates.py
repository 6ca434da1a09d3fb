"""Strict date parsing and calendar arithmetic."""

import re
from calendar import monthrange
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweave.functions.text import matches, text_array

SECONDS_PER_DAY = 86_400


def parse_date(text: Column | str, pattern: str) -> Column:
    """Parse ``text`` as a date using ``pattern`` (``dd``, ``MM``, ``yyyy`` and separators).

    Returns null unless the text matches the pattern exactly and is a valid date. Unlike
    ``try_to_date``, this does not depend on the session's parser policy.
    """
    regex = re.sub("[dMy]", "[0-9]", re.escape(pattern).replace("yyyy", "(?!0000)yyyy"))
    parts = [
        F.substring(text, pattern.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    ]
    matches_format = (F.octet_length(text) == len(pattern)) & matches(text, regex)
    return F.when(matches_format, F.concat_ws("-", *parts).try_cast("date"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return the month as a yyyyMM integer (e.g. 202401), used as a partition value."""
    return F.year(day) * 100 + F.month(day)


def month_numbers(days: Iterable[date]) -> list[int]:
    """Return the sorted, distinct ``month_number`` values of the given dates."""
    return sorted({day.year * 100 + day.month for day in days})


def days_of_months(months: Iterable[date]) -> list[date]:
    """Return all days of the months containing the given dates."""
    return [
        month.replace(day=day + 1)
        for month in months
        for day in range(monthrange(month.year, month.month)[1])
    ]


def date_literal(day: date | None) -> Column:
    """Build a date literal, passed as a string to avoid time zone and legacy calendar shifts."""
    return F.lit(day and day.isoformat()).cast("date")


def is_in_dates(column: str, days: Iterable[date]) -> Column:
    """Check whether a date column is in ``days``; supports predicate pushdown to Parquet."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return F.expr(f"{column} IN ({literals})" if literals else "false")


def date_array(days: Iterable[date]) -> Column:
    """Build a constant array of dates."""
    return text_array(day.isoformat() for day in days).cast("array<date>")
