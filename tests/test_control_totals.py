"""Tests for movement file control totals. All account holders and tax IDs are synthetic."""

import re

import pytest

from tallyweave.operators.skew import find_skewed_partitions, shuffle_partition_id
from tallyweave.plans.bank.controls import compute_control_totals
from tallyweave.plans.bank.lines import to_movement_lines
from tallyweave.sources.inputs import SCHEMAS, load
from tests.compare import get_query_plan, rows_of
from tests.tables import create_df

FIRST = "a/movimentacao_01_02_2024.txt"
REPLACED = "a/movimentacao_02_02_2024.txt"
UNDATED = "a/movimentacao_ontem.txt"
RESENT = "b/movimentacao_02_02_2024.txt"
MOVEMENT_DATE = "01/02/2024"
EDGE_CASE_LINES = [
    *[(FIRST, "Ana", 1, 1.5, MOVEMENT_DATE)] * 2,
    *[(FIRST, "Ana", 1, None, MOVEMENT_DATE)] * 2,
    (FIRST, "Ana", 1, 2.0, MOVEMENT_DATE),
    (FIRST, "ana", 1, 4.0, MOVEMENT_DATE),
    (FIRST, None, 1, 8.0, MOVEMENT_DATE),
    (FIRST, "Ana", 1, None, "31/02/2024"),
    *[(FIRST, None, None, None, None)] * 2,
    (REPLACED, "ana", 1, 16.0, MOVEMENT_DATE),
    (REPLACED, "Ana", 1, 1.5, MOVEMENT_DATE),
    *[(UNDATED, "Ana", 1, 1.5, MOVEMENT_DATE)] * 2,
    (UNDATED, "Ana", None, 1.5, MOVEMENT_DATE),
    (RESENT, "Ana", 1, 1.5, MOVEMENT_DATE),
    (RESENT, "ana", 1, None, MOVEMENT_DATE),
    (RESENT, None, 1, 32.0, MOVEMENT_DATE),
    (RESENT, "", 1, 64.0, "02/02/2024"),
]
EDGE_CASE_TOTALS = [
    (FIRST, 10, 0, 3, 2, 4, 1, 4.0, 0, 3),
    (REPLACED, 2, 2, 0, 0, 0, 0, 0.0, 0, 0),
    (UNDATED, 3, 3, 0, 0, 0, 0, 0.0, 0, 1),
    (RESENT, 4, 0, 0, 1, 0, 3, 97.5, 2, 0),
]


def totals_of(spark, rows):
    return compute_control_totals(
        to_movement_lines(create_df(spark, SCHEMAS["movements"], rows))
    )


def count_client_shuffles(df) -> int:
    return len(re.findall(r"\) Exchange\nInput .*\bcpf#", get_query_plan(df)))


def test_unskewed_input_is_shuffled_once(spark, sample_dir):
    totals = compute_control_totals(
        to_movement_lines(load(spark, sample_dir, "movements"))
    )
    assert count_client_shuffles(totals) == 1


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_null_and_duplicate_lines_count_in_first_matching_category(request, session):
    assert (
        rows_of(totals_of(request.getfixturevalue(session), EDGE_CASE_LINES))
        == EDGE_CASE_TOTALS
    )


def test_empty_input_produces_no_totals(spark):
    assert rows_of(totals_of(spark, [])) == []


def test_skewed_client_day_is_pre_aggregated(strained):
    hot_key_rows = [
        (RESENT, "Ana", 1, float(n % 10), MOVEMENT_DATE) for n in range(100)
    ]
    totals = totals_of(strained, EDGE_CASE_LINES + hot_key_rows)
    assert re.search(r"hashpartitioning\(.*\bcpf#.*\bamount#", get_query_plan(totals))
    assert rows_of(totals) == [
        *EDGE_CASE_TOTALS[:-1],
        (RESENT, 104, 0, 0, 1, 0, 103, 547.5, 102, 90),
    ]


def test_only_hot_key_partition_is_flagged_as_skewed(strained):
    uniform_df = strained.range(3000).selectExpr("id AS key")
    skewed_df = uniform_df.union(strained.range(3000).selectExpr("bigint(NULL) AS key"))
    partition_id = shuffle_partition_id(uniform_df, ["key"])
    null_keys_df = (
        skewed_df.repartition("key")
        .selectExpr("key", "spark_partition_id()")
        .filter("key IS NULL")
    )
    assert find_skewed_partitions(uniform_df.groupBy(partition_id).count()) == []
    assert find_skewed_partitions(skewed_df.groupBy(partition_id).count()) == [
        null_keys_df.first()[1]
    ]
