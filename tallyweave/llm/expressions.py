"""Helpers for operators that process a whole text in a single column expression."""

import json
import uuid
import zlib
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of the ``text`` column, truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer may otherwise inline the expression into a lambda and evaluate it per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode a nested value as a single literal; ``lit`` would build it element by element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_local_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame that can be scanned without a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def make_lookup(
    entries: Mapping[str, Any], value_type: str
) -> Callable[[Column], Column]:
    """Build a constant-time lookup function that returns null for missing keys.

    Uses hash buckets because a lookup in a plain map literal is a linear scan.
    """
    buckets: list[dict] = [{} for _ in range(len(entries) + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    hash_table = nested_literal(buckets, f"array<map<string, {value_type}>>")
    return lambda key: F.try_element_at(
        F.get(hash_table, (F.crc32(key.cast("binary")) % len(buckets)).cast("int")), key
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan (e.g. running sum or max) by stride doubling, in O(n log n)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(F.get(acc, i - stride), value)
            ),
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        nullable = F.transform(array, lambda _, i: F.get(array, i))
        return F.aggregate(steps, nullable, scan_step)

    return let(values, scan)


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any columns with the same names."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def stable_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by hash, independently of partitioning.

    A pre-filter sends only about ``2 * max_rows`` rows to the task that applies the final limit.
    """
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(1 << 62))
    candidates_df = df.filter(row_hash / (1 << 62) <= 2 * max_rows / max(df.count(), 1))
    return candidates_df.distinct().orderBy(row_hash).limit(max_rows)
