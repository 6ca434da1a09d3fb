"""Gap detection for daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_missing_days(
    expected_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    expected_days: Column,
) -> DataFrame:
    """Add arrays of ``stored`` and ``missing`` days to each key in ``expected_df``.

    ``expected_days`` is the array of days the key should have; ``missing`` preserves its order.
    Stored rows are aggregated to one set of days per key before the shuffle. The calendar length
    bounds that set, and no key-by-day grid is built.
    """
    stored_days = stored_df.groupBy(*keys).agg(F.collect_set(date_col).alias("stored"))
    return (
        expected_df.join(stored_days, list(keys), "left")
        .withColumn("stored", F.coalesce("stored", F.array()))
        .withColumn("missing", F.array_except(expected_days, "stored"))
    )


def day_ranges(df: DataFrame, keys: Sequence[str], days_col: str) -> DataFrame:
    """Collapse each key's sorted array of distinct days into maximal ranges of consecutive days."""
    exploded = df.select(*keys, F.posexplode(days_col).alias("_index", "_day"))
    run_id = (F.unix_date("_day") - F.col("_index")).alias("_run")
    ranges = exploded.groupBy(*keys, run_id).agg(
        F.min("_day").alias("from_date"),
        F.max("_day").alias("to_date"),
        F.count("*").alias("n_days"),
    )
    return ranges.drop("_run")


def find_missing_days(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return one row per key and ``missing_day``, with the gap's ``previous`` and ``next`` days."""
    next_day = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    day_pairs = df.select(*keys, date_col).distinct().withColumn("next", next_day)
    gaps = day_pairs.withColumnRenamed(date_col, "previous").filter(
        F.datediff("next", "previous") > 1
    )
    gap_days = F.sequence(F.unix_date("previous") + 1, F.unix_date("next") - 1)
    return gaps.withColumn("missing_day", F.explode(gap_days)).withColumn(
        "missing_day", F.date_from_unix_date("missing_day")
    )


def filter_new_rows(
    df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in ``stored_df``.

    Stored keys are deduplicated first, so each is shuffled at most once per task.
    """
    return df.join(stored_df.select(*keys).distinct(), list(keys), "left_anti")
