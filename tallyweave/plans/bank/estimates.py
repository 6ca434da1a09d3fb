"""Approximate movement statistics. Each runs in a single pass and shuffles sketches instead of rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.errors import SettingError
from tallyweave.functions.dates import month_start
from tallyweave.operators.columns import with_columns_evaluated_once
from tallyweave.plans.bank.lines import ledger_day

# 2^14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 1000
# A frequent-items sketch tracking n items has a count error below this value * row count / n.
FREQUENT_ITEMS_ERROR = 3.5
MAX_TRACKED_ITEMS = 1_000_000
SKETCH_MERGE_BUCKETS = 256


def estimate_active_clients(movement_lines: DataFrame) -> DataFrame:
    """Estimate distinct tax ids per day, per month and overall, along with exact line counts."""
    date_sketches = (
        movement_lines.filter("cpf IS NOT NULL")
        .groupBy("data_ref")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("cpf", DISTINCT_SKETCH_BITS).alias("ids"),
        )
    )
    days = with_columns_evaluated_once(date_sketches, day=ledger_day()).filter(
        "day IS NOT NULL"
    )
    periods = days.withColumn("month", month_start("day")).selectExpr(
        "*", "stack(3, 'day', day, 'month', month, 'all', NULL) AS (grain, period)"
    )
    estimates = periods.groupBy("grain", "period").agg(
        F.coalesce("period", F.min("day")).alias("period_start"),
        F.sum("n").alias("n_lines"),
        F.hll_union_agg("ids").alias("ids"),
    )
    # Union each sketch with itself, since an unmerged sketch's estimate depends on update order.
    active_count = F.hll_sketch_estimate(F.hll_union("ids", "ids"))
    return estimates.select(
        "grain", "period_start", "n_lines", active_count.alias("active_cpfs")
    )


def estimate_amount_quantiles(movement_lines: DataFrame) -> DataFrame:
    """Estimate quantiles of absolute credit and debit amounts per file to expose unit or sign errors."""
    amounts = with_columns_evaluated_once(
        movement_lines, signed=F.col("amount").cast("double")
    ).filter("signed <> 0")
    direction = F.expr("if(signed > 0, 'credit', 'debit') AS direction")
    stats = amounts.groupBy("source_file", direction).agg(
        F.count("*").alias("n_lines"),
        F.percentile_approx(F.abs("signed"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
            "q"
        ),
        F.max(F.abs("signed")).alias("largest"),
    )
    quantiles = ["q[0] AS p50", "q[1] AS p90", "q[2] AS p99"]
    return stats.selectExpr(
        "source_file", "direction", "n_lines", *quantiles, "largest"
    )


def find_heavy_hitters(movement_lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Return all tax ids with at least ``share`` of the lines, and none with less than half that.

    The sketch is sized to keep the error below a quarter of ``share`` for any row order, and the
    threshold is three quarters of ``share``. Sketches are merged in two stages so that no single
    task has to merge them all.
    """
    if not 4 * FREQUENT_ITEMS_ERROR / MAX_TRACKED_ITEMS <= share <= 1:
        raise SettingError(f"a share of {share} is beyond what a sketch can track")
    sketch_size = math.ceil(4 * FREQUENT_ITEMS_ERROR / share)
    bucket_sketches = (
        movement_lines.filter("cpf IS NOT NULL")
        .select("cpf", (F.spark_partition_id() % SKETCH_MERGE_BUCKETS).alias("lane"))
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(cpf, {sketch_size}) AS sketch"),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant so empty input yields no rows; a global aggregate would fail to merge.
    merged = bucket_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
        F.sum("n").alias("total_lines"),
    )
    items = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {sketch_size}))", "total_lines"
    )
    estimates = items.toDF("cpf", "est_lines", "total_lines")
    return estimates.filter(F.col("est_lines") >= F.col("total_lines") * share * 0.75)
