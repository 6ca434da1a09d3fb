"""Many-to-one joins that handle skew from hot keys.

Joins are null-safe: null keys match each other, as they do in ``groupBy``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.bounded import materialise

HOT_ROWS_SETTING = "spark.tallyweave.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join.

    Keys that are non-nullable in ``right`` use plain equality, which is cheaper.
    """
    right_keys = {key: f"_other_{key}" for key in keys}
    operators = {key: "<=>" if right.schema[key].nullable else "=" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} {operators[key]} {right_keys[key]}" for key in keys)
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if it is small and a salted join otherwise."""
    lookup = materialise(lookup)
    if lookup.isLocal():
        return null_safe_join(df, F.broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, how)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int | None = None
) -> DataFrame:
    """Find keys with more than ``threshold`` rows, for ``salted_join``. Reads only key columns."""
    return _salt_counts(df.groupBy(F.xxhash64(*keys)).count(), threshold)


def hot_keys_by_count(
    counts: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Find hot keys like ``find_hot_keys``, using precomputed row counts per key."""
    return _salt_counts(counts.select(F.xxhash64(*keys), count_col), None)


def _salt_counts(counts: DataFrame, threshold: int | None) -> DataFrame:
    """Return each hot key's hash and a number of salts proportional to its row count."""
    threshold = threshold or int(
        counts.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
    )
    hot = counts.toDF("_key", "size").filter(F.col("size") > threshold)
    num_salts = F.least(
        F.ceil(F.sum("size") / threshold), F.lit(get_shuffle_partitions(counts))
    ).cast("int")
    return materialise(hot.groupBy("_key").agg(num_salts.alias("_salts")))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key in proportion to its row count.

    Only the lookup rows of hot keys are replicated, so ``lookup`` may be as large as ``df``. The
    salt is derived from a row's input partition id, so it spreads even identical rows and is stable
    across task retries. Pass ``hot`` if ``find_hot_keys`` is cheaper to run on another table; it
    affects only the load balance, never the result.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    if hot.isLocal() and hot.isEmpty():
        return null_safe_join(df, lookup, keys, how)
    num_partitions = get_shuffle_partitions(df)
    key_hash = F.xxhash64(*keys)
    salted = df.withColumns(
        {"_key": key_hash, "_salt": F.spark_partition_id() % num_partitions}
    )
    replicated = lookup.withColumn("_key", key_hash)
    if hot.isLocal():
        salted, replicated = (
            null_safe_join(side, F.broadcast(hot), ["_key"], "left")
            for side in (salted, replicated)
        )
    else:
        salted_hot = hot.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
        )
        salted = null_safe_join(salted, salted_hot, ["_key", "_salt"], "left")
        replicated = null_safe_join(replicated, hot, ["_key"], "left")
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = salted.withColumn("_salt", F.col("_salt") % num_salts).drop(
        "_key", "_salts"
    )
    replicated = replicated.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(
        salted, replicated.drop("_key", "_salts"), [*keys, "_salt"], how
    ).drop("_salt")
