"""Rank and select rows without sorting a whole group in one task."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyweave.operators.bounded import create_local_table, materialise
from tallyweave.operators.joins import lookup_join
from tallyweave.scratch import materialize

Order = Sequence[Column | str]


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``by`` columns.

    This uses an aggregation, so each task emits one row per key regardless of duplicates.
    Select the required columns first: Spark does not prune those that are unused downstream.
    """
    other_cols = [name for name in df.columns if name not in keys and name not in by]
    latest = df.groupBy(*keys).agg(F.max(F.struct(*by, *other_cols)).alias("_latest"))
    return latest.select(
        *(name if name in keys else f"_latest.{name}" for name in df.columns)
    )


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For a small ``n`` Spark also applies the limit before the shuffle, so each task emits at most
    ``n`` rows of a hot group. Above that pushdown threshold, all rows are ranked.
    """
    pushdown_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > pushdown_threshold:
        ranked = rank_in_groups(df, group_cols, order_by, rank_col).filter(
            F.col(rank_col) <= n
        )
        return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def rank_in_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    rank_col: str,
    size: str | None = None,
) -> DataFrame:
    """Number rows from 1 within groups of any size, or globally if ``group_cols`` is empty.

    Range partitioning splits the sorted table into partitions of similar size, so a large group
    spans many tasks. If given, ``size`` names an output column for the group's row count.
    ``order_by`` should be a total ordering, because tied rows cannot be split across partitions.
    """
    sort_key = [*group_cols, *order_by]
    sorted_df = df.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key)
    return number_presorted_rows(
        sorted_df, group_cols, F.spark_partition_id(), rank_col, size
    )


def number_presorted_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    run_id: Column,
    rank_col: str,
    size: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1 in their existing order, without a shuffle.

    A run is a contiguous sequence of a group's rows that one task reads in order, such as a file
    split, and ``run_id`` orders the runs. A row's number is its position in its run plus the
    group's row count in earlier runs. The only window processes one row per run.
    """
    indexed = materialize(
        df.withColumns({"_run": run_id, "_at": F.monotonically_increasing_id()})
    )
    run_stats = indexed.groupBy(*group_cols, "_run").agg(
        F.count("*").alias("n"), F.max("_at").alias("last")
    )
    window = Window.partitionBy(*group_cols)
    offsets = run_stats.select(
        *group_cols,
        "_run",
        (F.sum("n").over(window.orderBy("_run")) - F.col("last")).alias("_shift"),
        *([F.sum("n").over(window).alias(size)] if size else []),
    )
    ranked = lookup_join(indexed, offsets, [*group_cols, "_run"])
    return ranked.withColumn(rank_col, F.col("_at") + F.col("_shift")).drop(
        "_run", "_at", "_shift"
    )


def number_rows(df: DataFrame, order_by: Order, rank_col: str) -> DataFrame:
    """Add 1-based row numbers to a typically small table, such as a list of files or polls.

    The result is cheap to reuse: a local table if it is small, otherwise materialized to storage.
    """
    df = materialise(df)
    if not df.isLocal():
        return rank_in_groups(df, [], order_by, rank_col)
    table = df.coalesce(1).sortWithinPartitions(*order_by).toArrow()
    table = table.append_column(
        rank_col, pa.array(range(1, table.num_rows + 1), pa.int64())
    )
    return create_local_table(
        df.sparkSession, table, StructType([*df.schema]).add(rank_col, "long")
    )


def with_previous_value(
    df: DataFrame, order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the previous row's ``value_col`` as ``output_col``; null for the first row."""
    numbered = number_rows(df, order_by, "_no")
    lagged = numbered.select(
        (F.col("_no") + 1).alias("_no"), F.col(value_col).alias(output_col)
    )
    return numbered.join(lagged, "_no", "left").drop("_no")


def compute_exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tie_break_col: str,
    quantiles: dict[str, float],
) -> DataFrame:
    """Compute the row count ``n``, the ``mean`` and the named, interpolated quantiles per group.

    Spark's ``percentile`` holds all values of a group in one task. This ranks rows across tasks
    and interpolates each quantile between the two nearest ranks. ``tie_break_col`` orders rows
    with equal values, so that a very common value is also spread across tasks.
    """
    ranked = rank_in_groups(
        df, group_cols, [value_col, tie_break_col], "_rank", size="n"
    )
    row_index, n = F.col("_rank") - 1, F.col("n")

    def interpolate_quantile(q: float) -> Column:
        position = (n - 1) * q
        lower = F.max(F.when(row_index == F.floor(position), F.col(value_col)))
        upper = F.max(F.when(row_index == F.ceil(position), F.col(value_col)))
        return lower + (upper - lower) * (position - F.floor(position))

    return ranked.groupBy(*group_cols, "n").agg(
        F.avg(value_col).alias("mean"),
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items()),
    )
