"""Tests comparing the ML models with simple baselines on held-out data."""

import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyweave.catalog import QUERIES
from tallyweave.errors import FailedCheck
from tallyweave.plans.bank.anomalies import compute_anomaly_scores
from tallyweave.plans.bank.ledger import Ledger
from tallyweave.plans.bank.lines import to_bank_lines, to_movement_lines
from tallyweave.plans.market import risk
from tallyweave.plans.market.assets import get_asset_quotes
from tallyweave.plans.survey.charts import get_records_with_pay
from tallyweave.plans.survey.pay_model import predict_latest_year
from tallyweave.plans.survey.records import SurveyFiles
from tallyweave.sources.inputs import load, load_all
from tallyweave.specification import load_specification
from tests.compare import assert_same, rows_of, run_sql
from tests.dirty import generate_dirty_tables
from tests.tables import create_df, write_tables

ASSET_KEY_COLUMNS = ["asset_class", "asset_id"]
QUOTES_SCHEMA = "asset_class string, asset_id string, quote_date date, price double"
MODELS = {
    "survey_pay_model": "predicted_pay",
    "asset_risk_clusters": "cluster_no",
    "volatility_forecast": "predicted",
    "movement_anomaly_scores": "score",
}


@pytest.fixture(scope="module")
def returns(large_dir) -> pd.DataFrame:
    return run_sql(
        load_specification(QUERIES["gold_daily_returns"]), large_dir
    ).to_pandas()


@pytest.mark.parametrize("name", MODELS)
def test_output_is_finite_for_dirty_input_and_empty_for_empty_input(
    spark, tmp_path, empty_dir, name
):
    tables = generate_dirty_tables(seed=3)
    # The last month needs enough quotes to compute its volatility.
    for table_name in ("stock_quotes", "coin_quotes"):
        tables[table_name] = [
            row for row in tables[table_name] if row[2] < date(2024, 3, 1)
        ]
    dirty_df, empty_df = (
        QUERIES[name](spark, d) for d in (write_tables(tmp_path, tables), empty_dir)
    )
    values = [value for (value,) in rows_of(dirty_df.select(MODELS[name]))]
    assert values and all(math.isfinite(value) and value >= 0 for value in values)
    assert empty_df.dtypes == dirty_df.dtypes and empty_df.isEmpty()


def test_pay_model_beats_country_mean_baseline_by_ten_percent(spark, sample_dir):
    files = SurveyFiles(load(spark, sample_dir, "survey_records"), "survey/")
    pay_pdf = get_records_with_pay(files, "country").fillna("no answer").toPandas()
    pay_pdf["log_pay"] = np.log(pay_pdf.annual_pay)
    is_latest = pay_pdf.survey_year == pay_pdf.survey_year.max()
    train_pdf = pay_pdf[~is_latest]
    test_pdf = pay_pdf[is_latest].merge(
        predict_latest_year(files).toPandas(), validate="1:1"
    )
    country_means = test_pdf.country.map(train_pdf.groupby("country").log_pay.mean())

    def mean_absolute_error(predicted: pd.Series) -> float:
        return (predicted - test_pdf.log_pay).abs().mean()

    assert len(test_pdf) == is_latest.sum() > 300
    baseline_mae = mean_absolute_error(country_means.fillna(train_pdf.log_pay.mean()))
    assert mean_absolute_error(np.log(test_pdf.predicted_pay)) < 0.9 * baseline_mae


def test_pay_model_handles_high_cardinality_country_feature(table):
    rng = Random(5)
    country_effects = [rng.gauss(10, 1) for _ in range(5000)]
    role_effects = [0.0, 0.5, 1.0]
    respondents = [(n % 5000, rng.randrange(3)) for n in range(42_000)]
    log_pay = np.array(
        [
            country_effects[c] + role_effects[role] + rng.gauss(0, 0.1)
            for c, role in respondents
        ]
    )
    lines = ["survey_year,country,job_role,annual_pay"] + [
        f"{2020 + (n >= 40_000)},c{country},r{role},{math.exp(log_pay[n]):.2f}"
        for n, (country, role) in enumerate(respondents)
    ]
    files = SurveyFiles(
        table("survey_records", [("a.csv", *line) for line in enumerate(lines)])
    )
    predicted = np.log([pay for *_, pay in rows_of(predict_latest_year(files))])
    country_means = log_pay[:40_000].reshape(8, 5000).mean(axis=0)
    actual = log_pay[40_000:]
    assert (
        abs(predicted - actual).mean() < 0.9 * abs(country_means[:2000] - actual).mean()
    )


def test_pay_model_has_no_leakage_from_target_year(table):
    def predict_pay(*records: str) -> list[float | None]:
        lines = enumerate(["survey_year,country,annual_pay", *records])
        files = SurveyFiles(
            table("survey_records", [("a.csv", *line) for line in lines])
        )
        return [pay for *_, pay in rows_of(predict_latest_year(files))]

    train_records = ["2020,Low,10", "2020,High,1000"] * 20
    low, unseen, high = predict_pay(
        *train_records, "2021,Low,1", "2021,New,1", "2021,High,1"
    )
    assert 9 < low < unseen < high < 1100
    perturbed = predict_pay(
        *train_records, "2021,Low,9999", "2021,New,5", "2021,High,7"
    )
    assert perturbed == pytest.approx([low, unseen, high])
    assert predict_pay("2020,Low,10", "2021,New,1") == pytest.approx([10])
    assert predict_pay("2021,Low,1") == [None]


def assert_converged_and_tighter_than_volatility_bands(
    clusters_pdf: pd.DataFrame,
) -> None:
    features = clusters_pdf[["mean_return", "volatility"]].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_inertia(labels: np.ndarray) -> float:
        return compute_squared_distances(labels)[range(len(labels)), labels].sum()

    clusters = clusters_pdf.cluster_no.to_numpy()
    bands = points[:, 1].argsort().argsort() * 5 // len(points)
    assert set(clusters) == set(range(5))
    assert (
        compute_squared_distances(clusters).argmin(axis=1) == clusters
    ).mean() >= 0.98
    assert compute_inertia(clusters) <= compute_inertia(bands)
    assert clusters_pdf.groupby("cluster_no").volatility.mean().is_monotonic_increasing


def test_risk_clusters_use_return_statistics_of_all_eligible_assets(
    spark, large_dir, returns
):
    clusters_pdf = (
        QUERIES["asset_risk_clusters"](spark, large_dir)
        .toPandas()
        .sort_values(ASSET_KEY_COLUMNS)
    )
    asset_stats = returns.groupby(ASSET_KEY_COLUMNS).daily_return.agg(
        ["mean", "std", "count"]
    )
    expected = asset_stats.query("count >= 20")[["mean", "std"]].to_numpy()
    assert clusters_pdf[["mean_return", "volatility"]].to_numpy() == pytest.approx(
        expected
    )
    assert_converged_and_tighter_than_volatility_bands(clusters_pdf)


def test_clustering_is_robust_to_price_outlier(spark, large_dir):
    quotes_df = get_asset_quotes(
        *load_all(spark, large_dir, "stock_quotes", "coin_quotes")
    )
    prices = enumerate([1e-9] + [1.0] * 20)
    outlier_quotes = [
        ("coin", "made-up", date(2024, 1, 1) + timedelta(n), price)
        for n, price in prices
    ]
    clusters_df = risk.cluster_assets_by_risk(
        quotes_df.union(create_df(spark, QUOTES_SCHEMA, outlier_quotes))
    )
    assert_converged_and_tighter_than_volatility_bands(clusters_df.toPandas())


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_cluster_count_matches_number_of_distinct_risk_profiles(spark, kinds):
    amplitudes = [0] * 200 + list(range(kinds))
    quotes = [
        ("coin", str(asset), date(2024, 1, 1) + timedelta(n), 8.0 + amplitude * (n % 2))
        for asset, amplitude in enumerate(amplitudes)
        for n in range(21)
    ]
    clusters_df = risk.cluster_assets_by_risk(create_df(spark, QUOTES_SCHEMA, quotes))
    assert {cluster_no for *_, cluster_no in rows_of(clusters_df)} == set(range(kinds))


def test_clustering_raises_when_it_does_not_converge(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(risk, "MOST_STARTS", 1)
    monkeypatch.setattr(risk, "_share_at_home", lambda *_: 0.5)
    with pytest.raises(FailedCheck, match="no 5 settled clusters"):
        QUERIES["asset_risk_clusters"](spark, sample_dir)


@pytest.mark.parametrize("first_day", [date(2024, 1, 1), date(2023, 12, 1)])
def test_forecast_with_short_history_beats_previous_month_baseline(
    spark, large_dir, first_day
):
    quotes_df = get_asset_quotes(
        *load_all(spark, large_dir, "stock_quotes", "coin_quotes")
    )
    forecast_pdf = risk.forecast_volatility(
        quotes_df.where(F.col("quote_date") >= first_day)
    ).toPandas()
    mae = (
        forecast_pdf[["predicted", "previous"]]
        .sub(forecast_pdf.actual, axis=0)
        .abs()
        .mean()
    )
    assert len(forecast_pdf) >= 500 and mae.predicted < 0.97 * mae.previous


def test_volatility_forecast_beats_previous_month_baseline(spark, large_dir, returns):
    forecast_pdf = (
        QUERIES["volatility_forecast"](spark, large_dir)
        .toPandas()
        .sort_values(ASSET_KEY_COLUMNS)
    )
    month = pd.to_datetime(returns.quote_date).dt.to_period("M")
    monthly_stats = returns.groupby([*ASSET_KEY_COLUMNS, month]).daily_return.agg(
        ["std", "count"]
    )
    volatilities = monthly_stats.query("count >= 10")["std"].unstack()
    expected = volatilities[[month.max() - 1, month.max()]].dropna()
    assert forecast_pdf[["previous", "actual"]].to_numpy() == pytest.approx(
        expected.to_numpy()
    )
    mae = (
        forecast_pdf[["predicted", "previous"]]
        .sub(forecast_pdf.actual, axis=0)
        .abs()
        .mean()
    )
    assert len(forecast_pdf) >= 500 and mae.predicted < mae.previous


def test_volatility_forecast_has_no_leakage_from_target_month(spark, sample_dir):
    quotes_df = get_asset_quotes(
        *load_all(spark, sample_dir, "stock_quotes", "coin_quotes")
    )
    (target_month,) = quotes_df.agg(F.trunc(F.max("quote_date"), "month")).first()
    factor = F.when(F.col("quote_date") >= target_month, F.day("quote_date")).otherwise(
        1
    )
    original_df, perturbed_df = (
        risk.forecast_volatility(df).drop("actual")
        for df in (quotes_df, quotes_df.withColumn("price", F.col("price") * factor))
    )
    assert_same(original_df, perturbed_df)


def test_flags_injected_anomalies_but_not_normal_movements(table):
    rng = Random(4)

    def make_line(file_day: int, day: int, cpf: int, amount: float) -> tuple:
        file = f"dados/movimentacao_{file_day:02d}_01_2024.txt"
        return file, "Made Up", cpf, round(amount, 2), f"{day:02d}/01/2024"

    normal = [
        make_line(day, day, cpf, 10 ** (1 + cpf % 4) * rng.lognormvariate(0, 0.4))
        for day in range(1, 21)
        for cpf in range(20)
    ]
    before_restatement = [
        make_line(21, 21, 1, 95.5),
        make_line(21, 21, 2, 900.0),
        make_line(21, 21, 5, 100.0),
    ]
    anomalous = [
        make_line(22, 22, 0, 10_000.0),
        make_line(22, 21, 1, -95.5),
        make_line(22, 21, 2, 9.0),
    ]
    benign = [make_line(22, 22, 3, 10_000.0), make_line(22, 21, 5, 120.0)]
    movements_df = table("movements", normal + before_restatement + anomalous + benign)

    scores_df = compute_anomaly_scores(Ledger(to_movement_lines(movements_df)))

    assert rows_of(scores_df.where("flagged").select("cpf", "item", "reason")) == [
        (0, "line", "outsized"),
        (1, "restatement", "sign_flip"),
        (2, "restatement", "unit_slip"),
    ]


def test_each_retained_movement_and_restatement_is_scored_once(strained, dirty_dir):
    ledger = Ledger(
        to_bank_lines(*load_all(strained, dirty_dir, "opening_balances", "movements"))
    )
    audit_trail = run_sql(load_specification(QUERIES["restatement_audit"]), dirty_dir)
    assert dict(compute_anomaly_scores(ledger).groupBy("item").count().collect()) == {
        "line": ledger.kept.where("kind = 'movement' AND amount IS NOT NULL").count(),
        "restatement": len(audit_trail["old_file_date"].drop_null()),
    }
