"""Tests for the calendar-order ledger jobs. All account holders and tax IDs are synthetic."""

from datetime import date
from itertools import permutations

import pytest

from tallyweave.errors import ReplacedFile
from tallyweave.plans.bank import audits, statements
from tallyweave.plans.bank.ledger import Ledger, dense_ledger, pivot_positions
from tallyweave.plans.bank.lines import to_bank_lines, to_movement_lines
from tallyweave.plans.bank.stored import (
    StoredLedger,
    enforce_required_values,
    publish_ledger,
)
from tallyweave.sources.extracts import ExtractFolder, require_well_formed
from tallyweave.sources.tables import Table
from tests.compare import rows_of
from tests.extracts import MONTH_END_EXTRACTS
from tests.stops import stop_at
from tests.tables import write_files

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)


def make_movement_row(
    file_date: date, ledger_day: date, amount: float | None, folder: str = "dados"
) -> tuple:
    return (
        f"{folder}/movimentacao_{file_date:%d_%m_%Y}.txt",
        "Ana",
        1,
        amount,
        f"{ledger_day:%d/%m/%Y}",
    )


@pytest.fixture
def lines(table):
    return lambda *rows: to_movement_lines(table("movements", rows))


@pytest.fixture
def flawed(table):
    resent = make_movement_row(JANUARY, JANUARY, 1.0, "reenvio")
    movements = [
        resent,
        make_movement_row(JANUARY, JANUARY, 2.0),
        (resent[0], "Ana", None, 3.0, "31/01/2024"),
        (resent[0], "Ana", 1, 4.0, None),
        ("dados/movimentacao_ontem.txt", "Ana", 1, 5.0, "31/01/2024"),
    ]
    opening = table("opening_balances", [("Ana", 1, 6.0, "2024-01-01")])
    return to_bank_lines(opening, table("movements", movements))


def test_calendar_order_fill_does_not_leak_future_values(spark, tmp_path):
    ledger = Ledger(
        require_well_formed(
            ExtractFolder(spark, write_files(tmp_path, MONTH_END_EXTRACTS)).scan()
        )
    )
    assert [amount for *_, amount, _ in rows_of(dense_ledger(ledger))] == [
        100,
        100,
        10,
        50,
        5,
        5,
    ]
    assert rows_of(audits.diff_fill_orders(ledger)) == [
        ("Ana", 1, date(2022, 4, 30), 100.0, 10.0, True),
        ("Bob", 2, date(2022, 5, 1), 5.0, 50.0, False),
    ]


def test_sums_stay_exact_beyond_double_precision_and_long_range(lines):
    large_movements = [make_movement_row(JANUARY, JANUARY, 9e13)] * 2000 + [
        make_movement_row(FEBRUARY, FEBRUARY, -9e13)
    ] * 2000
    balances = statements.running_balances(
        Ledger(lines(*large_movements, make_movement_row(JANUARY, JANUARY, 0.01)))
    )
    assert [balance for *_, balance in rows_of(balances)] == [1.8e17, 0.01]


def test_pivot_reports_accept_arbitrary_days_and_months(lines):
    movements = lines(
        make_movement_row(JANUARY, JANUARY, 1.0), make_movement_row(MARCH, MARCH, 2.0)
    )
    pivoted = pivot_positions(Ledger(movements), [date(2024, 1, 1), FEBRUARY])
    assert pivoted.first().asDict() == {
        "nome": "Ana",
        "cpf": 1,
        "d_20240101": None,
        "d_20240201": 1,
    }
    net_amounts = statements.pivot_monthly_net_amounts(movements, [MARCH]).first()
    assert (net_amounts.m2024_03, net_amounts.other_months, net_amounts.all_months) == (
        2.0,
        1.0,
        3.0,
    )


def test_every_skipped_line_is_quarantined_with_its_reason(spark, tmp_path, flawed):
    assert rows_of(publish_ledger(flawed, str(tmp_path))) == [
        ("Ana", 1, JANUARY, 1.0, False)
    ]
    quarantine = Table(spark, f"{tmp_path}/quarantine").read()
    assert rows_of(
        quarantine.filter("source_file IS NOT NULL").select("amount", "reason")
    ) == [
        (2, "replaced_file"),
        (3, "no_cpf"),
        (4, "no_date"),
        (5, "undated_file"),
        (6, "bad_date"),
    ]


def test_required_value_report_matches_quarantine_counts(spark, tmp_path, flawed):
    report = enforce_required_values(flawed, str(tmp_path))
    quarantine_counts = (
        Table(spark, f"{tmp_path}/quarantine").read().groupBy("source_file").count()
    )
    rejected_counts = rows_of(
        report.filter("n_rejected > 0").select("source_file", "n_rejected")
    )
    assert rejected_counts == rows_of(quarantine_counts)
    assert [count for _, count in rejected_counts] == [2, 1]


def test_failed_rebuild_preserves_ledger_and_rerun_replaces_it(spark, tmp_path, lines):
    original_rows = rows_of(
        publish_ledger(lines(make_movement_row(JANUARY, JANUARY, 1.0)), str(tmp_path))
    )
    new_lines = lines(make_movement_row(MARCH, MARCH, 2.0))
    with stop_at("/ledger"):
        publish_ledger(new_lines, str(tmp_path))
    assert rows_of(Table(spark, f"{tmp_path}/ledger").read()) == original_rows
    assert rows_of(publish_ledger(new_lines, str(tmp_path))) == [
        ("Ana", 1, MARCH, 2.0, False)
    ]


def test_merge_is_order_independent(spark, tmp_path, lines):
    january_lines = lines(
        make_movement_row(JANUARY, JANUARY, 1.0),
        make_movement_row(JANUARY, FEBRUARY, 2.0),
    )
    march_lines = lines(
        make_movement_row(MARCH, JANUARY, 3.0),
        make_movement_row(MARCH, FEBRUARY, None),
        make_movement_row(MARCH, MARCH, 4.0),
    )
    for index, (first_batch, second_batch) in enumerate(
        permutations([january_lines, march_lines])
    ):
        ledger = (
            StoredLedger(spark, f"{tmp_path}/{index}")
            .merge(first_batch)
            .merge(second_batch)
        )
        cells = ledger.last_changes().select("ledger_day", "amount")
        assert rows_of(cells) == [(JANUARY, 3.0), (FEBRUARY, 2.0), (MARCH, 4.0)]


def test_merge_is_atomic_and_idempotent(spark, tmp_path, lines):
    ledger = StoredLedger(spark, str(tmp_path))
    ledger.merge(
        lines(
            make_movement_row(JANUARY, JANUARY, 1.0),
            make_movement_row(FEBRUARY, FEBRUARY, 2.0),
        )
    )
    updates = lines(
        make_movement_row(MARCH, FEBRUARY, 3.0), make_movement_row(MARCH, MARCH, 4.0)
    )

    def collect_changes() -> list[tuple]:
        sorted_changes = ledger.last_changes().orderBy("ledger_day")
        return sorted_changes.select("amount", "previous_amount", "outcome").collect()

    with stop_at(str(tmp_path)):
        ledger.merge(updates)
    assert collect_changes() == [(1, None, "inserted"), (2, None, "inserted")]
    ledger.merge(updates)
    assert collect_changes() == [
        (1, 1, "kept"),
        (3, 2, "updated"),
        (4, None, "inserted"),
    ]
    ledger.merge(updates)
    assert collect_changes() == [(1, 1, "kept"), (3, 3, "kept"), (4, 4, "kept")]


def test_superseded_file_never_overwrites_resent_file_in_any_merge_order(
    spark, tmp_path, lines
):
    original = lines(
        make_movement_row(MARCH, JANUARY, 1.0), make_movement_row(MARCH, FEBRUARY, 5.0)
    )
    resent = lines(make_movement_row(MARCH, JANUARY, 2.0, "reenvio"))

    def collect_amounts(ledger: StoredLedger) -> list[tuple]:
        return rows_of(ledger.last_changes().select("amount"))

    ledger = StoredLedger(spark, f"{tmp_path}/resent first").merge(resent)
    assert (
        collect_amounts(ledger.merge(original))
        == collect_amounts(ledger.merge(original.union(resent)))
        == [(2.0,)]
    )
    ledger = StoredLedger(spark, f"{tmp_path}/resent last").merge(original)
    with pytest.raises(ReplacedFile, match="reenvio/.* replaces the merged dados/"):
        ledger.merge(resent)
    assert collect_amounts(ledger) == [(1.0,), (5.0,)]


def test_audit_diffs_each_file_version_against_previous_version(lines):
    versions = lines(
        *(
            make_movement_row(MARCH, MARCH, amount, folder)
            for folder, amount in zip("abcd", (1, 2, 2, 3))
        )
    )
    audit = audits.diff_resent_files(versions)
    actual = audit.selectExpr(
        "left(old_file, 1)", "left(new_file, 1)", "old_amount", "new_amount"
    )
    assert rows_of(actual) == [("a", "b", 1.0, 2.0), ("c", "d", 2.0, 3.0)]
