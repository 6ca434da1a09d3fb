"""Tests comparing sketch estimates with exact results on sample tables and synthetic rows."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tallyweave.errors import SettingError
from tallyweave.plans.bank import estimates, queries
from tallyweave.specification import prepend_ctes
from tests.compare import rows_of, run_sql


@pytest.fixture(params=["large_dir", "dirty_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(query: str, data_dir: str) -> list[tuple]:
    statement = f"WITH line AS (FROM bank_line WHERE kind = 'movement') {query}"
    return rows_of(run_sql(prepend_ctes(statement, ["bank"]), data_dir))


def test_active_client_estimates_are_within_five_percent(spark, data_dir):
    exact = run_exact_query(
        """, used AS (FROM line WHERE cpf IS NOT NULL AND ledger_day IS NOT NULL)
        SELECT 'day', ledger_day, count(*), count(DISTINCT cpf) FROM used GROUP BY ALL
        UNION ALL
        SELECT 'month', date_trunc('month', ledger_day)::DATE, count(*), count(DISTINCT cpf)
        FROM used GROUP BY ALL
        UNION ALL
        SELECT 'all', min(ledger_day), count(*), count(DISTINCT cpf) FROM used HAVING count(*) > 0
        """,
        data_dir,
    )
    estimated = rows_of(queries.approx_active_clients(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_estimate_is_unaffected_by_duplicates_and_repartitioning(spark):
    lines = spark.range(40_000, numPartitions=1).selectExpr(
        "id AS cpf", "concat('0', length(string(id)), '/01/2024') AS data_ref"
    )
    baseline, with_duplicates = (
        rows_of(estimates.estimate_active_clients(df).drop("n_lines"))
        for df in (lines, lines.union(lines).repartition(7))
    )
    assert baseline == with_duplicates


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    exact = run_exact_query(
        """SELECT source_file, if(amount > 0, 'credit', 'debit'),
            list_sort(list(abs(amount)::DOUBLE))
        FROM line WHERE amount <> 0 GROUP BY ALL""",
        data_dir,
    )
    estimated = rows_of(queries.approx_amount_quantiles(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (_, _, n, *quantiles, max_amount), (_, _, amounts) in zip(estimated, exact):
        assert (n, max_amount) == (len(amounts), amounts[-1])
        assert quantiles == sorted(quantiles)
        for q, amount in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert min_rank <= max_rank
            assert min_rank - 0.005 * n - 1 <= q * n <= max_rank + 0.005 * n + 1


def assert_heavy_hitters(actual: list[tuple], counts: Counter) -> None:
    total = counts.total()
    assert {cpf for cpf, n in counts.items() if n >= 0.001 * total} <= {
        row[0] for row in actual
    }
    for cpf, estimate, total_lines in actual:
        assert total_lines == total
        assert counts[cpf] >= 0.0005 * total >= abs(estimate - counts[cpf])


def test_heavy_hitters_include_all_frequent_clients_and_exclude_rare_ones(
    spark, data_dir
):
    counts = run_exact_query(
        "SELECT cpf, count(*) FROM line WHERE cpf IS NOT NULL GROUP BY cpf", data_dir
    )
    assert_heavy_hitters(
        rows_of(queries.approx_heavy_clients(spark, data_dir)), Counter(dict(counts))
    )


def test_finds_heavy_hitter_at_threshold_in_high_cardinality_input(spark):
    lines = spark.range(1_000_000, numPartitions=3).selectExpr(
        "CASE WHEN id < 1000 THEN -1 WHEN id >= 999501 THEN -2 ELSE id END AS cpf"
    )
    counts = Counter({-1: 1000, -2: 499}) + Counter(range(1000, 999_501))
    assert_heavy_hitters(rows_of(estimates.find_heavy_hitters(lines)), counts)


@pytest.mark.parametrize("share", [0, 1e-9, 2])
def test_out_of_range_share_raises_setting_error(spark, share):
    with pytest.raises(SettingError):
        estimates.find_heavy_hitters(spark.range(1).toDF("cpf"), share)
