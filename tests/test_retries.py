"""Tests for task retries after a mid-task failure, such as executor loss."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyweave.plans.bank import queries as bank
from tallyweave.plans.bank.lines import to_bank_lines
from tallyweave.plans.bank.stored import publish_ledger
from tallyweave.plans.deliveries import queries as deliveries
from tallyweave.plans.deliveries.scan import load_lines
from tallyweave.sources.inputs import load, load_all
from tallyweave.specification import load_specification
from tests.compare import assert_same, run_sql


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_task_retries_before_salted_joins_do_not_drop_rows(
    strained, dirty_dir, tmp_path
):
    opening, movements = load_all(strained, dirty_dir, "opening_balances", "movements")
    ledger = publish_ledger(
        to_bank_lines(opening, fail_first_task_attempt(movements)), str(tmp_path)
    )
    assert_same(ledger, run_sql(load_specification(bank.ledger_ffill), dirty_dir))


def test_write_task_retries_do_not_duplicate_rows(spark, dirty_dir, tmp_path):
    lines = load_lines(
        fail_first_task_attempt(load(spark, dirty_dir, "extract_files")), str(tmp_path)
    )
    assert_same(lines, run_sql(load_specification(deliveries.extract_scan), dirty_dir))
