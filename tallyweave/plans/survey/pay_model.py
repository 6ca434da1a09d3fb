"""Predict pay in the latest survey year with a model trained on earlier years.

The model is a ridge regression of log pay on the answers: each answer multiplies pay by a learned
factor, and missing or unseen answers have no effect.
"""

from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.numbers import number
from tallyweave.functions.text import quoted
from tallyweave.plans.survey.charts import (
    MULTIPLE_CHOICE,
    choices,
    get_records_with_pay,
)
from tallyweave.plans.survey.records import RECORD_KEY, SurveyFiles
from tallyweave.scratch import materialize

CATEGORICAL_FEATURES = ("country", "job_role", "org_size", "work_mode")
NUMERIC_FEATURES = ("years_coding", "hours/week", "job sat. (0-10)")
# Feature limit for the single-pass normal equation solver. Above it, L-BFGS finds the same optimum.
MAX_SINGLE_PASS_FEATURES = 512
# Regularization strength in pseudo-records. Shrinks factors towards 1 so rare answers do not overfit.
PRIOR_RECORDS = 2
# Pay outliers beyond this many robust standard deviations are downweighted (Huber's constant).
HUBER_THRESHOLD = 1.345
# Bound on absolute log pay that keeps its exponential finite and positive as a double.
LOG_PAY_LIMIT = 700.0


def predict_latest_year(files: SurveyFiles) -> DataFrame:
    """Return ``predicted_pay`` for each latest-year record with pay; null if there are no earlier years."""
    records_df = get_records_with_pay(
        files, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, *MULTIPLE_CHOICE
    )
    # Saturate experience to model diminishing returns and limit the influence of outliers.
    years = F.greatest(number("years_coding"), F.lit(0))
    experience = years / (years + 10)
    records_df = materialize(
        records_df.select(
            *RECORD_KEY,
            "survey_year",
            "annual_pay",
            _tokenize_answers().alias("tokens"),
            experience.alias("experience"),
        )
    )
    first_year, last_year = records_df.agg(
        F.min("survey_year"), F.max("survey_year")
    ).first()
    if first_year == last_year:
        return records_df.selectExpr(
            *RECORD_KEY, "annual_pay", "double(NULL) AS predicted_pay"
        )

    is_training_year = F.col("survey_year") < last_year
    vectorizer_model = CountVectorizer(
        inputCol="tokens", outputCol="answers", binary=True, vocabSize=2**31 - 2
    ).fit(records_df.filter(is_training_year))
    assembler = VectorAssembler(
        inputCols=["answers", "experience"], outputCol="features"
    )
    features_df = assembler.transform(vectorizer_model.transform(records_df))
    label = F.ln("annual_pay").alias("label")
    training_df = (
        features_df.filter(is_training_year)
        .select("features", label)
        .dropna()
        .persist()
    )
    try:
        model = _fit(training_df, len(vectorizer_model.vocabulary))
    finally:
        training_df.unpersist()
    return model.transform(features_df.filter(~is_training_year)).select(
        *RECORD_KEY,
        "annual_pay",
        F.exp(_clip_log_pay(F.col("prediction"))).alias("predicted_pay"),
    )


def _fit(training_df: DataFrame, n_features: int) -> LinearRegressionModel:
    """Fit the regression, then refit with Huber weights to downweight large residuals."""
    regression = LinearRegression(
        solver="normal" if n_features <= MAX_SINGLE_PASS_FEATURES else "l-bfgs",
        standardization=False,
        regParam=PRIOR_RECORDS / training_df.count(),
    )
    residuals_df = (
        regression.fit(training_df)
        .transform(training_df)
        .select("features", "label", F.expr("abs(label - prediction) AS miss"))
    )
    # The median absolute error of a normal distribution is 0.6745 standard deviations.
    threshold = (
        HUBER_THRESHOLD * residuals_df.approxQuantile("miss", [0.5], 0.001)[0] / 0.6745
        + 1e-9
    )
    weighted_df = residuals_df.withColumn(
        "weight", threshold / F.greatest("miss", F.lit(threshold))
    )
    return regression.setWeightCol("weight").fit(weighted_df)


def _tokenize_answers() -> Column:
    """Encode a record's answers as ``question=answer`` tokens, bucketing numbers on a log2 scale."""

    def make_token(name: str, answer: Column) -> Column:
        return F.concat_ws("=", F.lit(name), answer)

    def bucketize(name: str) -> Column:
        answer = F.col(quoted(name))
        return F.coalesce(
            F.floor(F.log2(F.abs(number(answer)) + 1)).cast("string"), answer
        )

    def tokenize_choices(name: str) -> Column:
        return F.transform(
            choices(F.coalesce(name, F.lit(""))),
            lambda choice: make_token(name, choice),
        )

    scalar_tokens = [make_token(name, F.col(name)) for name in CATEGORICAL_FEATURES]
    scalar_tokens += [make_token(name, bucketize(name)) for name in NUMERIC_FEATURES]
    return F.concat(F.array(*scalar_tokens), *map(tokenize_choices, MULTIPLE_CHOICE))


def _clip_log_pay(log_pay: Column) -> Column:
    return F.least(F.greatest(log_pay, F.lit(-LOG_PAY_LIMIT)), F.lit(LOG_PAY_LIMIT))
