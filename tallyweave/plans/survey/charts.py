"""Aggregate the consolidated survey into datasets for charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.numbers import positive_number, whole_number
from tallyweave.operators.bounded import materialise
from tallyweave.operators.joins import lookup_join
from tallyweave.operators.ranking import compute_exact_quantiles
from tallyweave.plans.survey.records import RECORD_KEY, SurveyFiles
from tallyweave.scratch import materialize

MULTIPLE_CHOICE = ("languages", "data_stores")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def choices(answer: Column | str) -> Column:
    """Split a semicolon-separated answer into distinct, trimmed, non-empty choices."""
    trimmed_choices = F.transform(F.split(answer, ";"), lambda choice: F.trim(choice))
    return F.array_remove(F.array_distinct(trimmed_choices), "")


def get_records_with_pay(files: SurveyFiles, *extra_columns: str) -> DataFrame:
    """Return records with an integer ``survey_year`` and positive ``annual_pay``, plus ``extra_columns``."""
    records_df = files.select("survey_year", "annual_pay", *extra_columns).withColumns(
        {
            "survey_year": whole_number("survey_year"),
            "annual_pay": positive_number("annual_pay"),
        }
    )
    return records_df.filter("survey_year IS NOT NULL AND annual_pay IS NOT NULL")


def compute_answer_shares(
    files: SurveyFiles, questions: Sequence[str] = MULTIPLE_CHOICE
) -> DataFrame:
    """Compute each choice's count, share of those who answered, and rank per year and question.

    Free text makes choice cardinality unbounded, so the choices are not sorted. Ranks are computed
    from the distinct counts instead, of which n answers can produce at most sqrt(2n).
    """
    question_structs = [
        F.struct(F.lit(q).alias("question"), F.col(q).alias("text")) for q in questions
    ]
    answers_df = (
        files.select("survey_year", *questions)
        .select(
            whole_number("survey_year").alias("survey_year"),
            F.inline(F.array(*question_structs)),
        )
        .dropna()
    )
    group_keys = ["survey_year", "question"]
    counts_df = materialise(
        answers_df.select(
            *group_keys, F.posexplode(choices("text")).alias("index", "choice")
        )
        .groupBy(*group_keys, "choice")
        .agg(
            F.count("*").alias("n_chosen"), F.expr("count_if(index = 0) AS named_first")
        )
    )
    distinct_counts_df = counts_df.groupBy(*group_keys, "n_chosen").agg(
        F.count("*").alias("ties"), F.sum("named_first").alias("named_first")
    )
    group_window = Window.partitionBy(*group_keys)
    cumulative_choices = F.sum("ties").over(group_window.orderBy(F.desc("n_chosen")))
    ranks_df = distinct_counts_df.select(
        *group_keys,
        "n_chosen",
        F.sum("named_first").over(group_window).alias("n_answered"),
        (cumulative_choices - F.col("ties") + 1).alias("choice_rank"),
    )
    return lookup_join(counts_df, ranks_df, [*group_keys, "n_chosen"]).selectExpr(
        *group_keys,
        "choice",
        "n_chosen",
        "n_answered",
        "n_chosen / n_answered AS share",
        "choice_rank",
    )


def summarize_pay_by_country(files: SurveyFiles) -> DataFrame:
    """Compute mean pay and exact quartiles per year and country."""
    group_keys = ["survey_year", "country"]
    pay_df = get_records_with_pay(files, "country").select(
        *group_keys, "annual_pay", F.hash(*RECORD_KEY).alias("id")
    )
    quartiles_df = compute_exact_quantiles(
        materialize(pay_df), group_keys, "annual_pay", "id", QUARTILES
    )
    return quartiles_df.withColumnsRenamed({"n": "n_answers", "mean": "mean_pay"})
