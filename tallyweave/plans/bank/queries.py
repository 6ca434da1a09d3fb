"""Entry points that run the ledger jobs and reports on a folder of input tables.

These wrappers write job output to a scratch folder; call the jobs directly to retain it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyweave.operators.columns import decimals_as_doubles
from tallyweave.plans.bank import (
    anomalies,
    audits,
    controls,
    estimates,
    file_order,
    identity,
    statements,
    stored,
)
from tallyweave.plans.bank.ledger import Ledger, pivot_positions
from tallyweave.plans.bank.lines import (
    to_movement_lines,
    to_opening_lines,
    split_by_file_date,
)
from tallyweave.scratch import create_scratch_folder
from tallyweave.sources.inputs import load

REPORTING_DAYS = (
    date(2023, 12, 20),
    date(2023, 12, 25),
    date(2023, 12, 31),
    date(2024, 1, 31),
    date(2024, 2, 18),
)
REPORTING_MONTHS = (date(2023, 12, 1), date(2024, 1, 1), date(2024, 2, 1))
FIRST_LOAD_THROUGH = date(2024, 1, 31)


def ledger_ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dense daily ledger, quarantining rejected lines."""
    return stored.publish_ledger(
        _lines(spark, data_dir), create_scratch_folder(spark, "ledger")
    )


def ledger_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ledger as validity intervals of unchanged amounts."""
    return stored.publish_intervals(
        _lines(spark, data_dir), create_scratch_folder(spark, "ledger")
    )


def ledger_wide(
    spark: SparkSession, data_dir: str, days: Sequence[date] = REPORTING_DAYS
) -> DataFrame:
    """Return each client's position on the reporting days, with one column per day."""
    return pivot_positions(_load_ledger(spark, data_dir), days)


def latest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest amount for each client and day, with the date of its source file."""
    return decimals_as_doubles(_load_ledger(spark, data_dir).cells())


def ledger_upsert(
    spark: SparkSession, data_dir: str, cutoff_date: date = FIRST_LOAD_THROUGH
) -> DataFrame:
    """Store the ledger through ``cutoff_date``, upsert the later files, and return the changes."""
    ledger = stored.StoredLedger(spark, create_scratch_folder(spark, "ledger"))
    for batch in split_by_file_date(_lines(spark, data_dir), cutoff_date):
        ledger.merge(batch)
    return ledger.last_changes()


def ledger_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's closing position and status (new, dormant or active)."""
    return statements.closing_positions(_load_ledger(spark, data_dir))


def ledger_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all client positions for each day."""
    return statements.compute_daily_totals(_load_ledger(spark, data_dir))


def ledger_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's closing, minimum, maximum and mean position per month."""
    return statements.monthly_statements(_load_ledger(spark, data_dir))


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balances by adding reconciled movements to the opening balance, not replacing it."""
    return statements.running_balances(_load_ledger(spark, data_dir))


def movement_pivot_sum(
    spark: SparkSession, data_dir: str, months: Sequence[date] = REPORTING_MONTHS
) -> DataFrame:
    """Return each client's net movements, with one column per reporting month."""
    return statements.pivot_monthly_net_amounts(
        _load_movement_lines(spark, data_dir), months
    )


def ledger_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's size and closing total as of each file."""
    return audits.summarize_ledger_versions(_load_ledger(spark, data_dir))


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every amount that was overwritten by a later file."""
    return audits.find_restatements(_load_ledger(spark, data_dir))


def resent_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each resent movement file against the file it superseded."""
    return audits.diff_resent_files(_load_movement_lines(spark, data_dir))


def fill_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions that are incorrect when forward-filled in file order."""
    return audits.diff_fill_orders(_load_ledger(spark, data_dir))


def date_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date columns that the wide table will have."""
    return file_order.build_label_calendar(_lines(spark, data_dir))


def movement_daily_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum movements per file, client and date."""
    return controls.compute_movement_totals(_load_movement_lines(spark, data_dir))


def opening_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest opening balance per client and date, with conflicting duplicates flagged."""
    return controls.get_max_opening_balances(_opening(spark, data_dir))


def full_outer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the opening snapshot with each client's latest movement total."""
    return controls.merge_with_snapshot(
        _opening(spark, data_dir), _load_movement_lines(spark, data_dir)
    )


def required_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that lack a required value, and count them per file."""
    return stored.enforce_required_values(
        _lines(spark, data_dir), create_scratch_folder(spark, "checks")
    )


def extract_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals that account for each movement file's lines."""
    return controls.compute_control_totals(_load_movement_lines(spark, data_dir))


def client_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax ids with multiple spellings of the holder's name."""
    return identity.find_name_conflicts(_lines(spark, data_dir))


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients that may be the same account holder, for manual review."""
    return identity.build_identity_groups(_lines(spark, data_dir))


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tax ids with movements per day, per month and overall."""
    return estimates.estimate_active_clients(_load_movement_lines(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate credit and debit quantiles for each movement file."""
    return estimates.estimate_amount_quantiles(_load_movement_lines(spark, data_dir))


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which tax ids account for at least 0.1% of all movement lines."""
    return estimates.find_heavy_hitters(_load_movement_lines(spark, data_dir))


def movement_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each movement line and restatement is for its client."""
    return anomalies.compute_anomaly_scores(_load_ledger(spark, data_dir))


def _opening(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_opening_lines(load(spark, data_dir, "opening_balances"))


def _load_movement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_movement_lines(load(spark, data_dir, "movements"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _opening(spark, data_dir).union(_load_movement_lines(spark, data_dir))


def _load_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    return Ledger(_lines(spark, data_dir))
