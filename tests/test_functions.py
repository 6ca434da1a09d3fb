"""Tests for the column expressions using synthetic edge-case input."""

import csv
import io
from collections.abc import Callable
from datetime import date
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweave.functions import csv_text, dates, extract_names, numbers, text


@pytest.fixture(params=["spark", "strained"])
def check(request) -> Callable[[Callable[[Column], Column], dict], None]:
    """Return a helper that checks an expression against ``{input: expected}`` in each session."""
    session = request.getfixturevalue(request.param)

    def assert_results(expression, cases):
        df = session.createDataFrame(pa.table({"value": list(cases)}))
        results = [
            result for (result,) in df.select(expression(F.col("value"))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_results


def test_parse_date_requires_exact_format_and_valid_date(check):
    invalid = [
        "29/02/2023",
        "1/02/2024",
        "01/02/24",
        "01-02-2024",
        "01/02/2024\n",
        " 1/02/2024",
    ]
    invalid += ["01/13/2024", "01/02/0000", "01/02/+024", "٠١/02/2024", "", None]
    valid = {"29/02/2024": date(2024, 2, 29), "10/10/1582": date(1582, 10, 10)}
    check(
        lambda value: dates.parse_date(value, "dd/MM/yyyy"),
        valid | dict.fromkeys(invalid),
    )


def test_utc_date_ignores_session_time_zone(check):
    cases = {-1: date(1969, 12, 31), 0: date(1970, 1, 1), 86_399: date(1970, 1, 1)}
    check(lambda seconds: dates.utc_date(F.timestamp_seconds(seconds)), cases)


def test_number_parsing_accepts_only_digits_with_optional_minus_and_fraction(check):
    invalid = ["+1", "1e3", "1,5", ".5", "5.", " 1", "1\n", "NaN", "1" * 15, "", None]
    check(numbers.number, {"-0.25": -0.25, "007": 7.0} | dict.fromkeys(invalid))
    check(numbers.whole_number, {"-12": -12, "12.0": None, "9" * 14: 10**14 - 1})
    check(
        numbers.positive_number,
        {"0.001": 0.001, "0.000": None, "-1": None, "010": 10.0},
    )


def test_decimals_round_half_away_from_zero(check):
    cases = {
        "$1,204.505": Decimal("1204.51"),
        "-0.005 %": Decimal("-0.01"),
        "N/A": None,
    }
    check(
        lambda value: numbers.number(
            numbers.strip_number_formatting(value), "decimal(18,2)"
        ),
        cases,
    )


def test_money_rounds_to_cents_or_returns_null(check):
    invalid_cases = dict.fromkeys([1e14, -1e14, float("inf"), float("nan"), None])
    check(
        numbers.money,
        {0.1 + 0.2: Decimal("0.30"), -1.005: Decimal("-1.01")} | invalid_cases,
    )


def test_only_finite_doubles_above_zero_are_positive(check):
    check(
        numbers.is_positive,
        {1e-300: True, 0.0: False, float("inf"): False, float("nan"): False},
    )


def test_extract_kind_is_determined_by_basename(check):
    cases = {
        "a/tabela_saldo_inicial.txt": "opening",
        "a/nova_movimentacao_v2_01_02_2024.txt": "movement",
        "a/movimentacao_30_02_2024.txt": "undated",
        "a/movimentacao01_02_2024.txt": "undated",
        "a/Movimentacao_01_02_2024.txt": "other",
        "movimentacao/saldo_01_02_2024.txt": "other",
        "a/b/tabela_saldo_inicial.txt": "ignored",
        "tabela_saldo_inicial.txt": "ignored",
        "a/movimentacao_01_02_2024.txt\n": "ignored",
    }
    check(extract_names.extract_kind, cases)


def test_file_date_is_parsed_at_any_directory_depth(check):
    cases = {
        "movimentacao_01_02_2024.txt": date(2024, 2, 1),
        "a/b/movimentacao_29_02_2024.txt": date(2024, 2, 29),
        "movimentacao_01/_02_2024.txt": None,
        "a/movimentacao_01_02_2024_txt": None,
    }
    check(extract_names.file_date, cases)


def test_name_normalization_preserves_accents(check):
    check(text.fold_name, {" ZOÉ  Lima": "zoélima", "Zoe\tLima": "zoe\tlima"})


def test_encoded_paths_are_decoded(check):
    check(text.path_from_uri, {"a%20b+c%25.csv": "a b+c%.csv", "a+b.csv": "a+b.csv"})


def test_fields_written_by_csv_module_round_trip(check):
    rng, cases = Random(0), {}
    for _ in range(300):
        fields = [
            "".join(rng.choices('a,"\n\r \\é', k=rng.randrange(5))) for _ in range(4)
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        cases[buffer.getvalue().removesuffix("\r\n")] = fields
    check(
        lambda record: F.transform(csv_text.raw_fields(record), csv_text.unquote), cases
    )


def test_malformed_quoting_invalidates_record(check):
    check(
        csv_text.raw_fields,
        dict.fromkeys(['a,"cut', 'a"b', '"a"b', ' "a"', "a\nb", '"a""']),
    )


def test_large_field_does_not_cause_stack_overflow(check):
    record = '1,"' + 'ab""' * 200_000 + '",2'
    check(lambda value: F.size(csv_text.raw_fields(value)), {record: 3})


def test_unterminated_quote_does_not_consume_subsequent_records(check):
    cases = {'a,"b\nc"\r\n1,"cut\n\n2,"x, y"': ['a,"b\nc"', '1,"cut', "", '2,"x, y"']}
    check(csv_text.split_records, cases)
