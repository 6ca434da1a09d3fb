"""Validate every deterministic query against its SQL specification."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyweave.catalog import QUERIES
from tallyweave.specification import load_specification
from tests.compare import assert_same, get_query_plan, run_sql

# The Spark session and input directory fixtures for each scenario.
FIXTURES_BY_SCENARIO = {
    "sample": ("spark", "sample_dir"),
    "odd": ("spark", "odd_dir"),
    "dirty": ("spark", "dirty_dir"),
    "strained": ("strained", "dirty_dir"),
    "empty": ("spark", "empty_dir"),
}
# These queries raise MissingInput when there are no input files, which is tested separately.
QUERIES_REQUIRING_FILES = {"consolidate_survey_files", "survey_table_replace"}
CASES = [
    (name, setting)
    for setting in FIXTURES_BY_SCENARIO
    for name, query in QUERIES.items()
    if load_specification(query)
    and not (setting == "empty" and name in QUERIES_REQUIRING_FILES)
]


@pytest.fixture(scope="module")
def results(request):
    """Run the selected cases concurrently, since a small query uses only one core."""

    def run_case(name, session, data_dir):
        result_df = QUERIES[name](session, data_dir)
        return (
            get_query_plan(result_df),
            result_df.toArrow(),
            run_sql(load_specification(QUERIES[name]), data_dir),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["setting"]): pool.submit(
            run_case,
            case["name"],
            *map(request.getfixturevalue, FIXTURES_BY_SCENARIO[case["setting"]])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "setting"), CASES)
def test_query_matches_sql_specification(results, name, setting):
    plan, actual, expected = results[name, setting].result()
    assert_same(actual, expected)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    if setting == "strained":
        assert "BroadcastExchange" not in plan
