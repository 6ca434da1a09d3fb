"""Forward fill for long-format data.

Windows are partitioned by key over rows already aggregated to one per day, so the calendar length
bounds each sort. Dense output is built by exploding each row over the days until the next row,
never by joining keys to a calendar.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def timeline_window(keys: Sequence[str], *order_by: Column | str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``order_by``.

    List the highest-cardinality key last. It becomes the leading sort column, and sorting is
    fastest when that column decides most comparisons.
    """
    return Window.partitionBy(*reversed(keys)).orderBy(*order_by)


def with_valid_to(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Add an exclusive ``valid_to``: the start of the key's next row, or null for its last row."""
    return df.withColumn(
        "valid_to", F.lead(time_col).over(timeline_window(keys, time_col))
    )


def validity_intervals(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse consecutive equal values into ``valid_from``/``valid_to`` rows, skipping nulls."""
    changed = ~F.col(value_col).eqNullSafe(
        F.lag(value_col).over(timeline_window(keys, time_col))
    )
    starts = (
        df.filter(F.col(value_col).isNotNull())
        .withColumn("_changed", changed)
        .filter("_changed")
    )
    return with_valid_to(starts, keys, time_col).select(
        *keys, F.col(time_col).alias("valid_from"), "valid_to", value_col
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Fill nulls with the key's last preceding non-null value.

    Adds ``since`` (the ``time_col`` of the row supplying the value), ``valid_to`` and ``is_first``.
    """
    window = timeline_window(keys, time_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(
        *keys,
        time_col,
        F.last(value_col, ignorenulls=True).over(running_window).alias(value_col),
        F.max(F.when(F.col(value_col).isNotNull(), F.col(time_col)))
        .over(running_window)
        .alias("since"),
        F.lead(time_col).over(window).alias("valid_to"),
        F.lag(time_col).over(window).isNull().alias("is_first"),
    )


def expand_to_calendar(
    filled: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    calendar: Column,
) -> DataFrame:
    """Expand the result of ``forward_fill`` to one row per key and ``calendar`` entry.

    ``calendar`` is a sorted array containing every ``time_col`` value of the key. Entries before
    the key's first value get null. ``carried`` is true where the value was forward-filled.
    """
    start = F.when(F.col("is_first"), 1).otherwise(
        F.array_position(calendar, F.col(time_col))
    )
    end = F.coalesce(
        F.array_position(calendar, F.col("valid_to")), F.size(calendar) + 1
    )
    covered = F.slice(calendar, start.cast("int"), (end - start).cast("int"))
    entry = F.col("_entry")
    return filled.withColumn("_entry", F.explode(covered)).select(
        *keys,
        entry.alias(time_col),
        F.when(F.col("since") <= entry, F.col(value_col)).alias(value_col),
        F.coalesce(F.col("since") < entry, F.lit(False)).alias("carried"),
    )


def forward_fill_array(
    df: DataFrame, keys: Sequence[str], index_col: str, value_col: str, width: int
) -> DataFrame:
    """Return one row per key, with ``value_col`` as a forward-filled array of length ``width``.

    ``index_col`` is a row's 1-based position in the array. The cost per key is linear in the
    width, whereas filling each pivoted column from the previous would nest ``width`` expressions.
    """
    filled = forward_fill(df, keys, index_col, value_col)
    run_length = F.coalesce("valid_to", F.lit(width + 1)) - F.col(index_col)
    run = F.struct(
        index_col, F.array_repeat(value_col, run_length.cast("int")).alias("entries")
    )
    runs = F.sort_array(F.collect_list(run))["entries"]
    leading_nulls = F.array_repeat(F.lit(None), (F.min(index_col) - 1).cast("int"))
    return filled.groupBy(*keys).agg(
        F.concat(leading_nulls, F.flatten(runs)).alias(value_col)
    )


def running_totals(
    daily_df: DataFrame, date_col: str, metric_cols: Sequence[str]
) -> DataFrame:
    """Replace each metric with its cumulative sum by date, defaulting to 0.

    ``daily_df`` must have one row per date. The window is unpartitioned and runs in a single task,
    but its input is bounded by the number of dates rather than the source data volume.
    """
    running_window = Window.orderBy(date_col)
    return daily_df.withColumns(
        {
            name: F.coalesce(F.sum(name).over(running_window), F.lit(0))
            for name in metric_cols
        }
    )
