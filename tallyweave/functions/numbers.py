"""Parse numeric strings and handle NaN and infinite doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweave.functions.text import as_column, matches

# No plus sign, exponent or surrounding whitespace: Spark's cast is laxer than the source formats.
INTEGER = r"-?[0-9]{1,14}"
NUMBER = INTEGER + r"(?:\.[0-9]+)?"
POSITIVE = r"(?=[0.]*+[1-9])" + NUMBER

# Fourteen integer digits: a larger bank amount is invalid and is treated as missing.
MONEY = "decimal(16,2)"


def number(text: Column | str, data_type: str = "double") -> Column:
    """Parse ``text`` as a number; decimal types round half away from zero."""
    return F.when(matches(text, NUMBER), as_column(text).try_cast(data_type))


def positive_number(text: Column | str, data_type: str = "double") -> Column:
    """Parse ``text`` as a number; null unless it is positive before rounding."""
    return F.when(matches(text, POSITIVE), as_column(text).try_cast(data_type))


def whole_number(text: Column | str) -> Column:
    """Parse ``text`` as an integer; null if it contains a decimal point."""
    return F.when(matches(text, INTEGER), as_column(text).try_cast("bigint"))


def strip_number_formatting(text: Column | str) -> Column:
    """Remove dollar signs, commas, percent signs and spaces from a scraped number."""
    for char in "$,% ":
        text = F.replace(text, F.lit(char))
    return text


def money(amount: Column | str) -> Column:
    """Cast a double to a two-place decimal; NaN, infinite and out-of-range values become null."""
    return as_column(amount).try_cast(MONEY)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite doubles with null."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def is_positive(value: Column | str) -> Column:
    """Check for a finite, positive double. Spark orders NaN above infinity, so NaN fails too."""
    value = as_column(value)
    return (value > 0) & (value < float("inf"))
