"""Consolidation job: union the files under a prefix and overwrite one table with the result."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.errors import MissingInput
from tallyweave.functions.numbers import NUMBER, INTEGER, number, whole_number
from tallyweave.functions.text import matches, quoted, text_array
from tallyweave.operators.columns import collect_column_specs, deduplicate_column_names
from tallyweave.plans.survey.records import SurveyFiles
from tallyweave.session import run_concurrently
from tallyweave.sources.jdbc import JdbcTable
from tallyweave.sources.tables import WRITE_COLUMN, Table

SETTING_PREFIX = "spark.tallyweave.survey."

# The schema exposed to downstream consumers: output column -> (CSV header name, data type).
PUBLISHED_COLUMNS = {
    "respondent": ("respondent", "bigint"),
    "survey_year": ("survey_year", "bigint"),
    "country": ("country", "string"),
    "job_role": ("job_role", "string"),
    "org_size": ("org_size", "string"),
    "work_mode": ("work_mode", "string"),
    "years_coding": ("years_coding", "string"),
    "languages": ("languages", "string"),
    "data_stores": ("data_stores", "string"),
    "annual_pay": ("annual_pay", "double"),
    "hours_per_week": ("hours/week", "double"),
    "job_sat": ("job sat. (0-10)", "double"),
    "remarks": ("remarks", "string"),
}


@dataclass(frozen=True)
class Settings:
    """Source location and target table for the consolidation job.

    If the ``jdbc`` options include a ``url``, ``table`` is the name of a database table; otherwise
    it is the path of a Parquet table.
    """

    source: str | None = None
    prefix: str = "survey/"
    table: str | None = None
    jdbc: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> "Settings":
        """Read ``spark.tallyweave.survey.source``, ``.prefix``, ``.table`` and ``.jdbc.*``."""
        survey_conf = _get_settings_by_prefix(SETTING_PREFIX, spark.conf.getAll)
        prefix = survey_conf.get("prefix", cls.prefix)
        return cls(
            survey_conf.get("source"),
            prefix,
            survey_conf.get("table"),
            _get_settings_by_prefix("jdbc.", survey_conf),
        )

    def target(self, spark: SparkSession, output_dir: str) -> Table | JdbcTable:
        """Return the target table, defaulting to ``survey`` (under ``output_dir`` for Parquet)."""
        if "url" in self.jdbc:
            return JdbcTable(spark, self.table or "survey", self.jdbc)
        return Table(spark, self.table or f"{output_dir}/survey")


@dataclass(frozen=True)
class Consolidated:
    """The target table read back after the write. Renamed columns keep their ``header`` in metadata."""

    rows: DataFrame

    @property
    def names(self) -> list[str]:
        """The original CSV header name of each column."""
        return [
            column.metadata.get("header", column.name) for column in self.rows.schema
        ]

    def published(self) -> DataFrame:
        """Select ``PUBLISHED_COLUMNS``, with nulls for missing columns and values of the wrong type."""
        dtypes_by_header = dict(zip(self.names, self.rows.dtypes))
        parsers = {"bigint": whole_number, "double": number}
        output_columns = []
        for alias, (header, target_type) in PUBLISHED_COLUMNS.items():
            column, stored_type = dtypes_by_header.get(header, (None, None))
            value = F.lit(None) if column is None else F.col(quoted(column))
            if stored_type == "string" and target_type in parsers:
                value = parsers[target_type](value)
            elif (stored_type, target_type) == ("double", "bigint"):
                value = F.when(value == F.rint(value), value)
            output_columns.append(value.cast(target_type).alias(alias))
        return self.rows.select(*output_columns)

    def fill_counts(self) -> DataFrame:
        """Return each column's non-null count along with the table's row count."""
        counts = F.array(*(F.count(quoted(column)) for column in self.rows.columns))
        totals_df = self.rows.agg(F.count("*").alias("n_rows"), counts.alias("counts"))
        exploded_counts = F.explode(F.map_from_arrays(text_array(self.names), "counts"))
        return totals_df.select(
            exploded_counts.alias("column_name", "n_filled"), "n_rows"
        ).select("column_name", "n_rows", "n_filled")


def consolidate(
    files: SurveyFiles, target: Table | JdbcTable, quarantine: Table
) -> Consolidated:
    """Overwrite the data and schema of ``target`` with the loaded records and all their columns.

    An all-numeric column is stored with a numeric type unless that would change the published
    values, by reformatting a string column or by accepting ``1.0`` as an integer.
    """
    spark = files.records.sparkSession
    names = files.column_names
    if not names:
        reason = "no file" if files.records.isEmpty() else "no file with a valid header"
        raise MissingInput(f"the prefix {files.prefix!r} matches {reason}")

    def write_target() -> None:
        answers_df = files.answers(names)
        columns = [
            F.col("answers")[index]
            .cast(data_type)
            .alias(stored_names[name], metadata={"header": name})
            for index, (name, data_type) in enumerate(
                zip(names, _infer_storage_types(answers_df, names))
            )
        ]
        target.replace(answers_df.select(*columns))

    # Databases do not store column metadata, so a published column keeps its name in a collision.
    prioritized_names = sorted(
        names, key=lambda name: name not in dict(PUBLISHED_COLUMNS.values())
    )
    stored_names = dict(
        zip(
            prioritized_names,
            deduplicate_column_names(prioritized_names, [WRITE_COLUMN]),
        )
    )
    run_concurrently(spark, write_target, lambda: quarantine.replace(files.broken()))
    return Consolidated(target.read())


def _get_settings_by_prefix(prefix: str, settings: Mapping[str, str]) -> dict[str, str]:
    return {
        key.removeprefix(prefix): v
        for key, v in settings.items()
        if key.startswith(prefix)
    }


def _infer_storage_types(answers_df: DataFrame, names: list[str]) -> list[str]:
    values_df = answers_df.select(
        F.posexplode("answers").alias("place", "answer")
    ).dropna()
    canonical_integer = F.col("answer").try_cast("bigint").cast("string")
    value_format = (
        F.when(~matches("answer", NUMBER), "text")
        .when(
            ~matches("answer", INTEGER),
            F.expr("if(double(answer) % 1 = 0, 'dotted', 'fraction')"),
        )
        .when(F.col("answer") != canonical_integer, "padded")
        .otherwise("whole")
    )
    formats_df = values_df.select("place", value_format.alias("form")).distinct()
    formats_by_index = dict(
        collect_column_specs(
            formats_df.groupBy("place").agg(F.collect_set("form")), "column names"
        )
    )

    def infer_type(name: str, formats: set[str]) -> str:
        lossy_formats = {
            "string": {"padded", "dotted", "fraction"},
            "bigint": {"dotted"},
        }
        published_type = dict(PUBLISHED_COLUMNS.values()).get(name)
        if not formats or formats & {"text", *lossy_formats.get(published_type, ())}:
            return "string"
        return "double" if formats & {"dotted", "fraction"} else "bigint"

    return [
        infer_type(name, set(formats_by_index.get(index, ())))
        for index, name in enumerate(names)
    ]
