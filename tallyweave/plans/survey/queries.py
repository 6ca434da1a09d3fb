"""Entry points that run the survey jobs and reports on a directory of input tables.

Jobs write their tables to a scratch directory unless the session configures a target table.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.plans.survey import charts, pay_model, quality
from tallyweave.plans.survey.consolidate import Settings, consolidate
from tallyweave.plans.survey.records import SurveyFiles
from tallyweave.scratch import create_scratch_folder
from tallyweave.sources.inputs import load
from tallyweave.sources.tables import Table

PILOT_PREFIX = "survey_pilot/"


def consolidate_survey_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the survey table with all files under the prefix and return its published columns."""
    output_dir = create_scratch_folder(spark, "survey")
    target = Settings.of(spark).target(spark, output_dir)
    quarantine = Table(spark, f"{output_dir}/broken")
    return consolidate(_files(spark, data_dir), target, quarantine).published()


def survey_table_replace(
    spark: SparkSession, data_dir: str, new_prefix: str = PILOT_PREFIX
) -> DataFrame:
    """Load the survey table, overwrite it from ``new_prefix`` and return row and non-null counts."""
    output_dir = create_scratch_folder(spark, "survey")
    target = Settings.of(spark).target(spark, output_dir)
    quarantine = Table(spark, f"{output_dir}/broken")
    consolidate(_files(spark, data_dir), target, quarantine)
    return consolidate(
        _files(spark, data_dir, new_prefix), target, quarantine
    ).fill_counts()


def survey_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed records from all files in the store and report record counts per file."""
    files = _files(spark, data_dir, prefix="")
    Table(spark, f"{create_scratch_folder(spark, 'survey')}/broken").replace(
        files.broken()
    )
    return quality.build_file_report(files)


def survey_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header differences between the survey files."""
    return quality.detect_header_drift(_files(spark, data_dir))


def survey_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and completeness of every column across all files."""
    return quality.profile_columns(_files(spark, data_dir))


def survey_repeated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find respondents loaded more than once, as exact duplicates or as corrections."""
    return quality.find_duplicate_responses(_files(spark, data_dir))


def survey_answer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of respondents who chose each language and data store per year."""
    return charts.compute_answer_shares(_files(spark, data_dir))


def survey_pay_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pay quartiles per year and country."""
    return charts.summarize_pay_by_country(_files(spark, data_dir))


def survey_pay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted pay for the latest year, training on earlier years."""
    return pay_model.predict_latest_year(_files(spark, data_dir))


def _files(
    spark: SparkSession, data_dir: str, prefix: str | None = None
) -> SurveyFiles:
    prefix = Settings.of(spark).prefix if prefix is None else prefix
    return SurveyFiles(load(spark, data_dir, "survey_records"), prefix)
