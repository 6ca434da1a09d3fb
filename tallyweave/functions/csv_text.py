"""Strict RFC 4180 parsing of CSV text.

``from_csv`` needs a fixed schema and silently repairs bad quoting. These expressions accept records
with any number of fields and detect malformed ones. All quantifiers are possessive, so matching
takes linear time and constant stack on records of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweave.functions.text import matches

_FIELD = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_RECORD = f"(?>{_FIELD})(?:,(?>{_FIELD}))*+"
_OPEN_RECORD = f'(?:(?>{_FIELD}),)*+"(?:[^"]++|"")*+'


def split_records(file_text: Column) -> Column:
    """Split a file, or a chunk aligned to record boundaries, into records.

    Where no valid record starts, the rest of the line becomes one record. A truncated line or an
    unbalanced quote therefore yields one malformed record without consuming those after it.
    """
    line_end = r"(?:\r?\n|\z)"
    return F.regexp_extract_all(
        file_text, F.lit(rf"(?!\z)({_RECORD}|[^\n]*?){line_end}"), 1
    )


def may_end_in_quotes(line: Column) -> Column:
    """Check whether a line may end inside a quoted field, based on that line alone.

    True if the line can open a quoted field, false if it definitely ends a record, and null if it
    leaves the quoting state unchanged.
    """
    continues_field = ~line.contains('"') | matches(
        F.concat(F.lit('"'), line), _OPEN_RECORD
    )
    return F.when(matches(line, _OPEN_RECORD), True).when(~continues_field, False)


def raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes; null if the record is not valid CSV."""
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    is_valid = matches(record, _RECORD)
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(is_plain, F.split(record, ",")).when(is_valid, fields)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``raw_fields`` element and unescape doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
