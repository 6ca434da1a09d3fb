"""Collect small results to the driver, only after checking their size on the executors."""

from datetime import date
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tallyweave.functions.text import quoted
from tallyweave.scratch import materialize

MAX_ROWS_SETTING = "spark.tallyweave.smallTableRows"
DEFAULT_MAX_ROWS = 250_000
MAX_BYTES = 32 * 1024 * 1024
TINY_INPUT_BYTES = 8 * 1024 * 1024
PREFETCH_ROWS = 10_000

_known_large_dfs: WeakSet = WeakSet()


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for reuse; the result is safe to broadcast if ``isLocal()`` is true.

    The data is written to a scratch table, where its row count and byte size are measured. It is
    collected into a local DataFrame only if both are within the limits.
    """
    if df.isLocal() or df in _known_large_dfs:
        return df
    spark = df.sparkSession
    max_rows = int(spark.conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS)))
    row_size_sql = "+".join(
        _size_in_bytes_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    collected = (
        _try_collect_small(df, row_size_sql) if max_rows >= PREFETCH_ROWS else None
    )
    if collected is None:
        scratch_df = materialize(df)
        if scratch_df.selectExpr(
            f"count(*) > {max_rows} OR sum({row_size_sql}) > {MAX_BYTES}"
        ).first()[0]:
            _known_large_dfs.add(scratch_df)
            return scratch_df
        collected = scratch_df.toArrow()
    return create_local_table(spark, collected, df.schema)


def _try_collect_small(df: DataFrame, row_size_sql: str) -> pa.Table | None:
    """Collect a small result directly when its inputs are too small to justify a scratch table.

    The executors null out oversized rows and apply a row limit, so at most ``MAX_BYTES`` reach the
    driver. Returns None if the inputs are too large, a row is oversized or the row limit is hit.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    if (
        sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
        > TINY_INPUT_BYTES
    ):
        return None
    is_within_limit = F.expr(f"{row_size_sql} <= {MAX_BYTES // PREFETCH_ROWS}")
    row_or_null = F.when(is_within_limit, F.struct("*").cast(df.schema.toNullable()))
    collected = df.select(row_or_null).limit(PREFETCH_ROWS).toArrow()[0]
    if collected.null_count or len(collected) == PREFETCH_ROWS:
        return None
    return pa.table(collected.flatten(), df.columns)


def _size_in_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's memory size: 8 bytes plus any variable-length content."""
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = [
            _size_in_bytes_sql(f"{expr}.{quoted(f.name)}", f.dataType)
            for f in data_type
        ]
        return "+".join(["8L", *field_sizes])
    if isinstance(data_type, ArrayType):
        element_size = _size_in_bytes_sql("item", data_type.elementType)
        return f"coalesce(aggregate({expr}, 8L, (total, item) -> total + {element_size}), 8L)"
    if isinstance(data_type, MapType):
        keys_size = _size_in_bytes_sql(
            f"map_keys({expr})", ArrayType(data_type.keyType)
        )
        return f"{keys_size} + {_size_in_bytes_sql(f'map_values({expr})', ArrayType(data_type.valueType))}"
    return "8L"


def create_local_table(
    spark: SparkSession, table: pa.Table, schema: StructType
) -> DataFrame:
    """Create a local DataFrame, marking columns without nulls as non-nullable for cheaper joins."""
    fields = [
        StructField(f.name, f.dataType, table[f.name].null_count > 0) for f in schema
    ]
    return spark.createDataFrame(table, StructType(fields))


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return the sorted, distinct non-null dates in a column.

    Safe to collect because the number of possible dates is bounded regardless of the row count.
    """
    if not isinstance(df.schema[column].dataType, DateType):
        raise TypeError(f"{column} is not a date column")
    dates_df = df.select(column).filter(F.col(column).isNotNull())
    return sorted(
        {
            day
            for (day,) in (dates_df if df.isLocal() else dates_df.distinct()).collect()
        }
    )
