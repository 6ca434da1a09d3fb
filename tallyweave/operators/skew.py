"""Detect skewed shuffle partitions without shuffling the keys.

Pre-aggregation requires extra shuffles, which only pay off for hot keys. A plan can pre-aggregate
just the rows that hash to a skewed partition, and shuffle all other rows once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.joins import (
    DEFAULT_HOT_ROWS,
    HOT_ROWS_SETTING,
    get_shuffle_partitions,
)

# A partition is skewed above this multiple of the mean row count per partition.
SKEW_FACTOR = 1.5


def shuffle_partition_id(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return each row's partition id in a shuffle by ``keys``, aliased as ``task``."""
    return F.pmod(F.hash(*keys), F.lit(get_shuffle_partitions(df))).alias("task")


def find_skewed_partitions(counts: DataFrame) -> list[int]:
    """Return the ids of partitions whose row counts exceed both the skew and hot key thresholds.

    ``counts`` has a partition id ``task`` and a row ``count``. Collects one total per partition.
    """
    partition_sizes = dict(counts.groupBy("task").sum("count").collect())
    hot_key_threshold = int(
        counts.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
    )
    threshold = max(
        hot_key_threshold,
        SKEW_FACTOR * sum(partition_sizes.values()) / get_shuffle_partitions(counts),
    )
    return sorted(
        partition_id
        for partition_id, size in partition_sizes.items()
        if size > threshold
    )
