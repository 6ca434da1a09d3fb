"""String matching and normalization helpers."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def as_column(value: Column | str) -> Column:
    """Return a Column given either a Column or a column name."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name that came from data and may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_array(texts: Iterable[str]) -> Column:
    """Build a constant string array from a single literal to avoid one JVM call per string."""
    return F.from_json(F.lit(json.dumps(list(texts))), "array<string>")


def matches(text: Column | str, pattern: str) -> Column:
    """Check for a full regex match; unlike ``$``, this does not ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def fold_name(name: Column | str) -> Column:
    """Normalize a person's name by removing spaces and lowercasing; accents are preserved."""
    return F.lower(F.replace(name, F.lit(" ")))


def path_from_uri(uri: Column) -> Column:
    """Decode a percent-encoded path from Spark's file metadata, preserving plus signs."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(uri)


def strip_byte_order_mark(text: Column | str) -> Column:
    """Strip the leading byte order mark (BOM) that some editors add to UTF-8 files."""
    return F.ltrim(text, F.lit(BYTE_ORDER_MARK))
