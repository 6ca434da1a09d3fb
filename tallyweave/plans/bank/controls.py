"""Per-file control totals and checks that reconcile every line before and after the merge."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.operators.bounded import materialise
from tallyweave.operators.columns import decimals_as_doubles
from tallyweave.operators.joins import lookup_join
from tallyweave.operators.merge import aggregate_file_versions
from tallyweave.operators.skew import find_skewed_partitions, shuffle_partition_id
from tallyweave.plans.bank.lines import (
    CLIENT_KEY,
    FILE_KEY,
    ledger_day,
    get_active_files,
    missing_value_reason,
)
from tallyweave.scratch import materialize

_CELL_KEY = ["cpf", "data_ref", "nome"]


def compute_movement_totals(movement_lines: DataFrame) -> DataFrame:
    """Sum amounts per file, client and date string; the total is null if all amounts are null."""
    totals = movement_lines.groupBy("source_file", *CLIENT_KEY, "data_ref").agg(
        F.sum("amount").alias("total"),
        F.count("*").alias("n_lines"),
        F.count("amount").alias("n_amounts"),
    )
    return decimals_as_doubles(totals)


def get_max_opening_balances(opening_lines: DataFrame) -> DataFrame:
    """The highest opening balance per client and date text, and whether others disagree."""
    balances = opening_lines.groupBy(*CLIENT_KEY, "data_ref").agg(
        F.max("amount").alias("balance"),
        F.count("*").alias("n_lines"),
        F.expr("coalesce(min(amount) < max(amount), false) AS conflicting"),
    )
    return decimals_as_doubles(balances)


def merge_with_snapshot(
    opening_lines: DataFrame, movement_lines: DataFrame
) -> DataFrame:
    """Join each client's opening balance to its total in the latest active file containing it.

    The full outer join keeps unmatched clients from both sides, and ``merged`` prefers the new
    amount. As in any SQL join, a client with a null name or tax id matches nothing.
    """
    opening_balances = opening_lines.groupBy(*CLIENT_KEY).agg(
        F.max("amount").alias("old_amount"), F.lit(True).alias("in_old")
    )
    active_lines = lookup_join(
        movement_lines, get_active_files(movement_lines), FILE_KEY
    )
    latest_totals = (
        aggregate_file_versions(active_lines, CLIENT_KEY)
        .groupBy(*CLIENT_KEY)
        .agg(
            F.max_by("amount", "file_date").alias("new_amount"),
            F.lit(True).alias("in_new"),
        )
    )
    merged = opening_balances.join(latest_totals, CLIENT_KEY, "full").selectExpr(
        *CLIENT_KEY,
        "CASE WHEN in_old AND in_new THEN 'both' WHEN in_old THEN 'old' ELSE 'new' END AS presence",
        "old_amount",
        "new_amount",
        "coalesce(new_amount, old_amount) AS merged",
    )
    return decimals_as_doubles(merged)


def find_incomplete_lines(lines: DataFrame) -> DataFrame:
    """Return the lines missing a tax id or a valid date, each with a ``reason``."""
    return lines.withColumn("reason", missing_value_reason(ledger_day())).filter(
        "reason IS NOT NULL"
    )


def count_missing_required_values(lines: DataFrame) -> DataFrame:
    """Count nulls per column, invalid dates and the resulting rejected lines for each file."""
    per_date = lines.groupBy(*FILE_KEY, "data_ref").agg(
        F.count("*").alias("n"),
        *(F.count_if(F.isnull(name)).alias(name) for name in ("nome", "cpf", "amount")),
    )
    return (
        per_date.withColumn("day", ledger_day())
        .groupBy(*FILE_KEY)
        .agg(
            F.sum("n").alias("n_lines"),
            *(F.sum(name).alias(f"null_{name}") for name in ("nome", "cpf", "amount")),
            F.expr("sum(if(data_ref IS NULL, n, 0)) AS null_date"),
            F.expr("sum(if(data_ref IS NOT NULL AND day IS NULL, n, 0)) AS bad_date"),
            F.expr("sum(if(day IS NULL, n, cpf)) AS n_rejected"),
        )
    )


def compute_control_totals(movement_lines: DataFrame) -> DataFrame:
    """Compute per-file totals by line outcome, plus counts of late and duplicate lines.

    One shuffle by client and date string co-locates each line with its duplicates and later
    versions. Only lines in skewed partitions are pre-aggregated; the scan that lists the files
    also detects those partitions.
    """
    partition_id = shuffle_partition_id(movement_lines, _CELL_KEY)
    counts = materialize(movement_lines.groupBy(*FILE_KEY, partition_id).count())
    active_files = materialise(get_active_files(counts))
    is_skewed = partition_id.isin(find_skewed_partitions(counts))
    non_skewed = movement_lines.filter(~is_skewed).withColumns(
        {"n": F.lit(1), "repeated": F.lit(0)}
    )
    preaggregated = _preaggregate_lines(movement_lines.filter(is_skewed))
    outcomes = _aggregate_by_outcome(non_skewed, active_files).union(
        _aggregate_by_outcome(preaggregated, active_files)
    )

    def sum_if(col_name: str, condition: str) -> Column:
        return F.expr(f"coalesce(sum({col_name}) FILTER (WHERE {condition}), 0)")

    totals = outcomes.groupBy("source_file").agg(
        F.sum("n").alias("n_lines"),
        sum_if("n", "fate = 'ignored'").alias("n_ignored"),
        sum_if("n", "fate = 'rejected'").alias("n_rejected"),
        sum_if("n", "fate = 'empty'").alias("n_empty"),
        sum_if("n", "fate = 'superseded'").alias("n_superseded"),
        sum_if("n", "fate = 'effective'").alias("n_effective"),
        sum_if("amount", "fate = 'effective'").alias("effective_total"),
        sum_if("n", "fate = 'effective' AND day < file_date").alias("n_late"),
        F.sum("repeated").alias("n_repeated"),
    )
    return decimals_as_doubles(totals)


def _preaggregate_lines(lines: DataFrame) -> DataFrame:
    """Aggregate lines per file, client and date string, keeping null amounts in a separate row."""
    distinct_lines = lines.groupBy(*FILE_KEY, *_CELL_KEY, "amount").agg(
        F.count("*").alias("n")
    )
    return distinct_lines.groupBy(
        *FILE_KEY, *_CELL_KEY, F.isnull("amount").alias("is_empty")
    ).agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(n - 1) AS repeated"),
        F.expr("sum(amount * n) AS amount"),
    )


def _aggregate_by_outcome(df: DataFrame, active_files: DataFrame) -> DataFrame:
    """Aggregate ``df`` by file, date string and outcome (``fate``), adding the parsed ``day``.

    Each input row represents ``n`` lines, of which ``repeated`` are known duplicates.
    """
    cell_window = Window.partitionBy(*_CELL_KEY).orderBy("amount", *FILE_KEY)
    unbounded_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_file_date = F.max(F.expr("if(amount IS NULL, NULL, file_date)")).over(
        unbounded_window
    )
    # Identical lines share a rank, and only the first has a row number equal to that rank.
    is_duplicate = F.row_number().over(cell_window) > F.rank().over(cell_window)
    outcome = (
        F.when(F.isnull("cpf"), "rejected")
        .when(F.isnull("amount"), "empty")
        .when(F.col("file_date") < latest_file_date, "superseded")
        .otherwise("effective")
    )
    classified = lookup_join(df, active_files, FILE_KEY, "left").withColumns(
        {"fate": outcome, "is_copy": is_duplicate}
    )
    per_date = classified.groupBy("source_file", "file_date", "data_ref", "fate").agg(
        F.sum("n").alias("n"),
        F.expr("sum(if(is_copy, n, repeated)) AS repeated"),
        F.sum("amount").alias("amount"),
    )
    # An inactive file or invalid date overrides the line's outcome. Applying this after the
    # aggregation parses far fewer dates.
    override = F.when(F.isnull("file_date"), "ignored").when(
        F.isnull("day"), "rejected"
    )
    return per_date.withColumn("day", ledger_day()).withColumn(
        "fate", F.coalesce(override, "fate")
    )
