"""Tests for the shared operators: parity with plain Python and partition balance under key skew."""

from collections import defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.errors import TooManyColumns
from tallyweave.functions.dates import date_array
from tallyweave.operators import bounded, columns, fill, gaps, joins, merge, ranking
from tallyweave.operators.components import connected_components
from tests.compare import get_query_plan, rows_of, has_same_rows
from tests.tables import create_df


def day(n: int) -> date:
    return date(2024, 2, 25) + timedelta(n)


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def unmerged(spark):
    """Return a session with 16 shuffle partitions and AQE disabled so they are not coalesced."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(joins.HOT_ROWS_SETTING, "1000")
    return session


@pytest.fixture
def sparse_values():
    rng = Random(1)
    return [
        (key, position, rng.choice([1.0, 1.0, 2.0, None]))
        for key in [*"abcdefgh", None]
        for position in range(1, 9)
        if rng.random() < 0.4
    ]


def compute_expected_forward_fill(values: list[tuple]) -> dict[str, list[tuple]]:
    """Return (position, value, is_forward_filled) for positions 1 to 8 of each key."""
    observed = {
        (key, position): value for key, position, value in values if value is not None
    }
    filled = defaultdict(list)
    for key in {key for key, _, _ in values}:
        value = None
        for position in range(1, 9):
            value = observed.get((key, position), value)
            filled[key].append(
                (position, value, value is not None and (key, position) not in observed)
            )
    return filled


def test_dense_forward_fill_matches_reference(spark, sparse_values):
    df = create_df(spark, "key string, at int, value double", sparse_values)
    filled_df = fill.forward_fill(df, ["key"], "at", "value")
    dense_df = fill.expand_to_calendar(
        filled_df, ["key"], "at", "value", F.expr("sequence(1, 8)")
    )
    expected = compute_expected_forward_fill(sparse_values)
    assert has_same_rows(
        dense_df, [(key, *cell) for key in expected for cell in expected[key]]
    )


def test_array_forward_fill_matches_reference(spark, sparse_values):
    df = create_df(spark, "key string, at int, value double", sparse_values)
    assert dict(fill.forward_fill_array(df, ["key"], "at", "value", 8).collect()) == {
        key: [value for _, value, _ in cells]
        for key, cells in compute_expected_forward_fill(sparse_values).items()
    }


def test_validity_intervals_merge_equal_values_across_nulls(spark):
    values = [
        ("a", 1, None),
        ("a", 2, 5),
        ("a", 3, None),
        ("a", 4, 5),
        ("a", 7, 6),
        ("b", 1, None),
    ]
    df = create_df(spark, "key string, at int, value int", values)
    assert rows_of(fill.validity_intervals(df, ["key"], "at", "value")) == [
        ("a", 2, 7, 5),
        ("a", 7, None, 6),
    ]


def test_merge_selects_latest_file_with_non_null_amount(spark):
    lines = [
        ("highest opening", None, -5),
        ("highest opening", None, -9),
        ("zero sum wins", None, 7),
        ("zero sum wins", day(1), 3),
        ("zero sum wins", day(1), -3),
        ("null loses", day(1), 4),
        ("null loses", day(2), None),
        ("only null", day(2), None),
    ]
    df = create_df(spark, "key string, file_date date, amount bigint", lines)
    assert rows_of(
        merge.merge_latest_versions(merge.aggregate_file_versions(df, ["key"]), ["key"])
    ) == [
        ("highest opening", -5, None),
        ("null loses", 4, day(1)),
        ("only null", None, None),
        ("zero sum wins", 0, day(1)),
    ]


def test_missing_days_collapse_into_contiguous_ranges(spark):
    keys_df = create_df(spark, "key string", [("holes",), ("never",), ("complete",)])
    existing_rows = [("holes", day(n)) for n in (1, 1, 2, 9)] + [
        ("complete", day(n)) for n in range(7)
    ]
    expected_days = date_array(map(day, range(7)))
    missing_df = gaps.with_missing_days(
        keys_df,
        create_df(spark, "key string, day date", existing_rows),
        ["key"],
        "day",
        expected_days,
    )
    assert rows_of(gaps.day_ranges(missing_df, ["key"], "missing")) == [
        ("holes", day(0), day(0), 1),
        ("holes", day(3), day(6), 4),
        ("never", day(0), day(6), 7),
    ]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_broadcast_and_salted_lookup_joins_return_same_rows(request, session):
    spark = request.getfixturevalue(session)
    df = create_df(
        spark, "key string, n int", [("a", 1), ("a", 1), (None, 2), (None, 3), ("b", 4)]
    )
    lookup_df = create_df(
        spark, "key string, found int", [("a", 10), (None, 20), ("c", 30)]
    ).distinct()
    matched = [(None, 2, 20), (None, 3, 20), ("a", 1, 10), ("a", 1, 10)]
    expected = {
        "inner": matched,
        "left": [*matched, ("b", 4, None)],
        "left_semi": [row[:2] for row in matched],
        "left_anti": [("b", 4)],
    }
    for how, expected_rows in expected.items():
        joined_df = joins.lookup_join(df, lookup_df, ["key"], how)
        assert ("Broadcast" in get_query_plan(joined_df)) == (session == "spark")
        assert rows_of(joined_df) == expected_rows


def test_salting_spreads_hot_key_across_partitions(unmerged):
    df = unmerged.range(30_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = unmerged.range(30_000).selectExpr("id AS key", "id AS found")
    salted_df = joins.salted_join(df, lookup_df, ["key"])
    assert get_max_partition_fraction(df.join(lookup_df, "key")) > 1 / 3
    assert get_max_partition_fraction(salted_df) < 1 / 6
    assert salted_df.filter("key = found").count() == 30_000


@pytest.mark.parametrize("small_rows", ["250000", "10"])
def test_all_hot_keys_are_salted_in_proportion_to_row_count(unmerged, small_rows):
    unmerged.conf.set(joins.HOT_ROWS_SETTING, "10")
    unmerged.conf.set(bounded.MAX_ROWS_SETTING, small_rows)
    df = unmerged.range(30_100, numPartitions=16).selectExpr(
        "if(id < 100, 0, id % 1500) AS key"
    )
    hot_keys_df = joins.find_hot_keys(df, ["key"])
    assert sorted(num_salts for _, num_salts in hot_keys_df.collect()) == [2] * 1499 + [
        12
    ]
    lookup_df = unmerged.range(1500).selectExpr("id AS key", "id AS found")
    assert (
        joins.salted_join(df, lookup_df, ["key"], hot=hot_keys_df)
        .filter("key = found")
        .count()
        == 30_100
    )


@pytest.mark.parametrize(
    "shape", ["{}", "array(struct(array({}, NULL)))", "map(1, binary({}))"]
)
def test_oversized_rows_are_not_collected_to_driver(spark, monkeypatch, shape):
    df = spark.range(40).selectExpr(
        shape.format("repeat(string(id), 500000)") + " AS `a.b`"
    )
    original_to_arrow = type(df).toArrow

    def to_arrow_with_size_check(source_df: DataFrame):
        arrow_table = original_to_arrow(source_df)
        assert arrow_table.nbytes < 10_000
        return arrow_table

    monkeypatch.setattr(type(df), "toArrow", to_arrow_with_size_check)
    materialised_df = bounded.materialise(df)
    assert not materialised_df.isLocal() and materialised_df.count() == 40


def test_large_lookup_is_computed_once(strained):
    call_count = strained.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda key: call_count.add(1) or key, "long")
    lookup_df = strained.range(50).select(counting_udf("id").alias("id"))
    assert joins.lookup_join(strained.range(80), lookup_df, ["id"]).count() == 50
    assert call_count.value == 50


def test_distributed_ranking_matches_window_function(unmerged):
    df = unmerged.range(5000).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL ELSE id % 50 END AS team",
        "id * 7919 % 100 AS score",
        "id",
    )
    ranked_df = ranking.rank_in_groups(
        df, ["team"], [F.desc("score"), "id"], "rank", size="n"
    )
    assert rows_of(ranked_df) == rows_of(
        df.selectExpr(
            "*",
            "count(*) OVER (PARTITION BY team)",
            "row_number() OVER (PARTITION BY team ORDER BY score DESC, id)",
        )
    )


def test_top_n_matches_above_and_below_window_group_limit_threshold(spark):
    session = spark.newSession()
    df = session.range(100).selectExpr("id % 3 AS team", "id")
    below_threshold_df = ranking.get_top_n_per_group(
        df, ["team"], [F.desc("id")], 4, "place"
    )
    assert "Partial" in get_query_plan(below_threshold_df)
    session.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "3")
    above_threshold_df = ranking.get_top_n_per_group(
        df, ["team"], [F.desc("id")], 4, "place"
    )
    assert rows_of(above_threshold_df) == rows_of(below_threshold_df)


def test_exact_quantiles_match_numpy_on_skewed_values(unmerged):
    rng = Random(2)
    groups = {
        "tied": [rng.choice([5.0, 5.0, rng.random() * 9]) for _ in range(3000)],
        None: [1.0, 2.0, 10.0, 11.0],
        "single": [3.0],
    }
    values = [
        (name, value, n) for name in groups for n, value in enumerate(groups[name])
    ]
    df = create_df(unmerged, "name string, value double, id int", values)
    quantiles = {"low": 0.1, "median": 0.5, "top": 1.0}
    actual = ranking.compute_exact_quantiles(
        df, ["name"], "value", "id", quantiles
    ).collect()
    assert {row.name: [row.n, row.low, row.median, row.top] for row in actual} == {
        name: pytest.approx([len(group), *np.quantile(group, list(quantiles.values()))])
        for name, group in groups.items()
    }


def test_connected_components_of_long_chain_star_and_ring(unmerged):
    chain = list(range(300))
    star = range(1000, 3000)
    ring = [-1, -2, -3]
    Random(3).shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((star[9], leaf) for leaf in star)]
    edges += [*zip(ring, ring[1:] + ring[:1]), (-2, -1), (5000, 5000)]
    unmerged.conf.set("spark.sql.shuffle.partitions", "2")
    components = defaultdict(set)
    for node, label in connected_components(
        create_df(unmerged, "a bigint, b bigint", edges)
    ).collect():
        components[label].add(node)
    assert sorted(components.values(), key=len) == [set(ring), set(chain), set(star)]


def test_column_names_are_deduplicated_case_insensitively():
    names = columns.deduplicate_column_names(
        ["a", "A", "", "a_2", "CPF"], taken=["cpf"]
    )
    assert names == ["a", "A_2", "unnamed", "a_2_2", "CPF_2"]


def test_exceeding_column_limit_raises_instead_of_truncating(spark):
    session = spark.newSession()
    session.conf.set(columns.MAX_COLUMNS_SETTING, "3")
    assert len(columns.collect_column_specs(session.range(3), "dates")) == 3
    with pytest.raises(TooManyColumns, match="more than 3 different dates"):
        columns.collect_column_specs(session.range(4), "dates")


def test_parsed_column_is_not_inlined_into_filters(spark):
    parsed_df = columns.with_columns_evaluated_once(
        spark.range(3), digest=F.expr("md5(string(id))")
    )
    assert (
        get_query_plan(parsed_df.filter("digest > 'a' AND digest < 'd'")).count("md5(")
        == 1
    )
