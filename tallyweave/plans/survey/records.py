"""Parse each CSV record using the header of its source file."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.csv_text import raw_fields, unquote
from tallyweave.functions.text import text_array
from tallyweave.operators.bounded import materialise
from tallyweave.operators.columns import (
    collect_column_specs,
    with_columns_evaluated_once,
)
from tallyweave.operators.joins import lookup_join

RECORD_KEY = ["object_key", "record_no"]

# Strings treated as null, matching the default NA values in pandas.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


class SurveyFiles:
    """The CSV files whose key starts with ``prefix``, unioned by column name.

    Spark's CSV reader applies one header to all files in a directory by position, and unioning one
    read per header grows the query plan with the file count. This class treats headers as data: each
    record is joined to its file's column positions, so one plan handles any number of layouts.
    """

    def __init__(
        self,
        records: DataFrame,
        prefix: str = "",
        null_markers: Sequence[str] = NULL_MARKERS,
    ):
        self.prefix = prefix
        self.records = records.where(F.col("object_key").startswith(prefix))
        self.no_answer = list(null_markers)

    @cached_property
    def headers(self) -> DataFrame:
        """The column ``names`` of each file that has a non-empty, valid header."""
        names = F.transform(raw_fields(F.col("record_text")), unquote)
        headers_df = self.records.where("record_no = 0 AND record_text <> ''")
        return materialise(
            with_columns_evaluated_once(headers_df, names=names)
            .select("object_key", "names")
            .dropna()
        )

    @cached_property
    def columns(self) -> DataFrame:
        """One row per file and ``column_name``, with the position of its first occurrence."""
        names_df = self.headers.select(
            "*", F.explode(F.array_distinct("names")).alias("column_name")
        )
        return names_df.selectExpr(
            "object_key",
            "column_name",
            "int(array_position(names, column_name)) AS column_no",
        )

    @cached_property
    def column_names(self) -> list[str]:
        """All column names, in order of first occurrence across the files."""
        first_occurrence = F.min(F.struct("object_key", "column_no")).alias("first")
        column_specs = collect_column_specs(
            self.columns.groupBy("column_name").agg(first_occurrence), "column names"
        )
        return [
            row.column_name for row in sorted(column_specs, key=lambda row: row.first)
        ]

    def checked(self, names: Sequence[str] = ()) -> DataFrame:
        """Parse and validate all non-header records, adding ``fields`` and a ``status``.

        A record is ``blank`` if empty, ``broken`` if it is invalid CSV, has too many fields or has
        no header, and ``loaded`` otherwise. ``places`` holds the field index of each of ``names``.
        """
        return self._checked(F.transform(text_array(names), _column_index))

    def _checked(self, positions: Column) -> DataFrame:
        layouts_df = self.headers.select(
            "object_key", F.size("names").alias("n_columns"), positions.alias("places")
        )
        records_df = lookup_join(
            self.records.where("record_no <> 0"), layouts_df, ["object_key"], "left"
        )
        status = """CASE
            WHEN record_text = '' THEN 'blank'
            WHEN array_size(fields) <= n_columns THEN 'loaded'
            ELSE 'broken' END"""
        parsed_df = with_columns_evaluated_once(
            records_df, fields=raw_fields(F.col("record_text"))
        )
        return parsed_df.withColumn("status", F.expr(status))

    def broken(self) -> DataFrame:
        """Return the malformed records to quarantine, with their key, raw text and a ``reason``."""
        reason = """CASE
            WHEN n_columns IS NULL THEN 'no_header'
            WHEN fields IS NULL THEN 'invalid_csv'
            ELSE 'too_many_fields' END AS reason"""
        return (
            self.checked()
            .where("status = 'broken'")
            .selectExpr(*RECORD_KEY, "record_text", reason)
        )

    def answers(self, names: Sequence[str]) -> DataFrame:
        """Return loaded records with an ``answers`` array for ``names``; missing answers are null."""
        loaded_df = self.checked(names).where("status = 'loaded'")
        answers = F.transform("places", self._answer)
        return with_columns_evaluated_once(loaded_df, answers=answers).select(
            *RECORD_KEY, "answers"
        )

    def named_answers(self) -> DataFrame:
        """Return loaded records with non-null ``answers`` as (column_name, answer), sorted by name.

        Column names are stored as values rather than in the schema, so their number is unlimited.
        """

        def build_entry(column: Column) -> Column:
            name = column["name"]
            answer = self._answer(column["place"])
            return F.struct(name.alias("column_name"), answer.alias("answer"))

        positions = F.transform(
            F.sort_array(F.array_distinct("names")),
            lambda name: F.struct(
                name.alias("name"), _column_index(name).alias("place")
            ),
        )
        non_null_answers = F.filter(
            F.transform("places", build_entry),
            lambda entry: entry["answer"].isNotNull(),
        )
        loaded_df = self._checked(positions).where("status = 'loaded'")
        return with_columns_evaluated_once(loaded_df, answers=non_null_answers).select(
            *RECORD_KEY, "answers"
        )

    def select(self, *names: str) -> DataFrame:
        """Return loaded records with one string column for each of ``names``."""
        answers = [
            F.col("answers")[index].alias(name) for index, name in enumerate(names)
        ]
        return self.answers(names).select(*RECORD_KEY, *answers)

    def _answer(self, position: Column) -> Column:
        null_markers = self.no_answer + [
            '"' + marker.replace('"', '""') + '"' for marker in self.no_answer
        ]
        field = F.get("fields", position)
        return F.when(~field.isin(null_markers), unquote(field))


def _column_index(name: Column) -> Column:
    return F.array_position("names", name).cast("int") - 1
