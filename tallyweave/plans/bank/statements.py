"""Client-level and bank-wide ledger reports.

These work on the cells and their validity intervals, without building the dense ledger.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.dates import (
    date_literal,
    month_number,
    month_numbers,
    month_start,
)
from tallyweave.operators.columns import decimals_as_doubles
from tallyweave.operators.fill import running_totals, timeline_window, with_valid_to
from tallyweave.plans.bank.ledger import CELL_KEY, Ledger
from tallyweave.plans.bank.lines import CLIENT_KEY


def closing_positions(ledger: Ledger) -> DataFrame:
    """Return each client's first and last cell and status: ``new``, ``dormant`` or ``active``."""
    days = ledger.days(
        F.bool_or(F.isnull("file_date")).alias("opened"),
        F.bool_or(F.isnotnull("file_date")).alias("moved"),
    )
    cell_day = F.when(F.isnotnull("amount"), F.col("ledger_day"))
    status = F.when(~F.bool_or("opened"), "new").when(~F.bool_or("moved"), "dormant")
    return (
        decimals_as_doubles(days)
        .groupBy(*CLIENT_KEY)
        .agg(
            status.otherwise("active").alias("status"),
            F.count("amount").alias("n_cells"),
            F.min(cell_day).alias("first_day"),
            F.min_by("amount", cell_day).alias("first_amount"),
            F.max(cell_day).alias("closing_day"),
            F.max_by("amount", cell_day).alias("closing_amount"),
        )
    )


def compute_daily_totals(ledger: Ledger) -> DataFrame:
    """For each day, count clients with a position and with a negative one, and sum all positions.

    Each cell contributes only its delta from the client's previous cell; the totals are the
    cumulative sum of those deltas over the calendar.
    """
    preceding_window = timeline_window(CLIENT_KEY, "ledger_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_amount = F.last("amount", ignorenulls=True).over(preceding_window)
    deltas = (
        ledger.days()
        .withColumn("earlier", F.when(F.isnotnull("amount"), previous_amount))
        .groupBy("ledger_day")
        .agg(
            F.expr("count(amount) - count(earlier) AS n_clients"),
            F.expr("count(amount) AS n_reported"),
            F.expr("count_if(amount < 0) - count_if(earlier < 0) AS n_negative"),
            F.expr("sum(amount - coalesce(earlier, 0)) AS total"),
        )
    )
    totals = running_totals(deltas, "ledger_day", ["n_clients", "n_negative", "total"])
    return decimals_as_doubles(totals)


def monthly_statements(ledger: Ledger) -> DataFrame:
    """Aggregate daily positions per client and month, through the ledger's last day."""
    last_day = date_literal(max(ledger.calendar, default=None))
    intervals = with_valid_to(ledger.cells(), CLIENT_KEY, "ledger_day").withColumn(
        "through", F.coalesce(F.date_sub("valid_to", 1), last_day)
    )
    one_month = F.expr("INTERVAL 1 MONTH")
    months = F.sequence(month_start("ledger_day"), month_start("through"), one_month)
    day_diff = F.datediff(
        F.least("through", F.last_day("month_start")),
        F.greatest("ledger_day", "month_start"),
    )
    monthly_intervals = intervals.withColumn(
        "month_start", F.explode(months)
    ).withColumn("held", day_diff + 1)
    statements = monthly_intervals.groupBy(*CLIENT_KEY, "month_start").agg(
        F.sum("held").alias("n_days"),
        F.expr("sum(if(amount < 0, held, 0)) AS negative_days"),
        F.max_by("amount", "ledger_day").alias("closing"),
        F.min("amount").alias("lowest"),
        F.max("amount").alias("highest"),
        F.expr("double(sum(amount * held)) / sum(held) AS mean_amount"),
    )
    return decimals_as_doubles(statements)


def running_balances(ledger: Ledger) -> DataFrame:
    """The additive reading: the highest opening balance plus the reconciled nets up to each day."""
    client_window = timeline_window(CLIENT_KEY, "ledger_day")
    full_window = client_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days = ledger.days(F.expr("max(if(file_date IS NULL, amount, NULL)) AS opening"))
    net_amounts = days.withColumn(
        "opening", F.coalesce(F.max("opening").over(full_window), F.lit(0))
    ).filter("file_date IS NOT NULL")
    balance = F.col("opening") + F.sum("amount").over(client_window)
    return decimals_as_doubles(
        net_amounts.select(
            *CELL_KEY, "opening", F.col("amount").alias("net"), balance.alias("balance")
        )
    )


def pivot_monthly_net_amounts(
    movement_lines: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Pivot each client's reconciled net amounts into one ``mYYYY_MM`` column per month.

    Each entry in ``months`` can be any date within the month.
    """
    month_key = month_number("ledger_day")
    reporting_keys = month_numbers(months)

    def sum_amount_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("amount")))

    net_amounts = (
        Ledger(movement_lines)
        .days()
        .groupBy(*CLIENT_KEY)
        .agg(
            *(
                sum_amount_if(month_key == n).alias(f"m{n // 100}_{n % 100:02d}")
                for n in reporting_keys
            ),
            sum_amount_if(~month_key.isin(reporting_keys)).alias("other_months"),
            F.sum("amount").alias("all_months"),
        )
    )
    return decimals_as_doubles(net_amounts)
