"""Parse extract text into typed rows, with a reject reason for each invalid line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.dates import parse_date
from tallyweave.functions.extract_names import DAY_FORMAT, SEPARATOR
from tallyweave.functions.numbers import MONEY, NUMBER
from tallyweave.functions.text import matches
from tallyweave.operators.columns import (
    decimals_as_doubles,
    with_columns_evaluated_once,
)
from tallyweave.plans.deliveries.files import FILE_KEY, HAS_SCHEMA, classify_files
from tallyweave.session import run_concurrently
from tallyweave.sources.tables import Table

LINE_COLUMNS = [*FILE_KEY, "line_no", "kind"]
VALUE_COLUMNS = ["nome", "cpf", "amount", "ledger_day"]


def split_text_lines() -> Column:
    """Split ``file_text`` into an array of lines on LF or CRLF."""
    return F.split(F.replace("file_text", F.lit("\r\n"), F.lit("\n")), "\n")


def scan_lines(classified_files: DataFrame) -> DataFrame:
    """Parse the opening and movement extracts into one row per data line.

    ``reject`` names the first check that a line fails. For valid lines it is null and
    ``VALUE_COLUMNS`` hold the parsed fields. Does not trigger a shuffle.
    """
    extracts = classified_files.filter(HAS_SCHEMA)
    lines = extracts.select(
        "*", F.posexplode(split_text_lines()).alias("index", "line")
    )
    lines = with_columns_evaluated_once(
        lines.filter("index > 0 AND line <> ''"), fields=F.split("line", SEPARATOR)
    )
    name, cpf, amount, day = (
        F.get("fields", index) for index in range(len(VALUE_COLUMNS))
    )
    reject_reason = (
        F.when(~F.col("has_header"), "header")
        .when(F.size("fields") != len(VALUE_COLUMNS), "field_count")
        .when(~matches(cpf, "[0-9]{1,11}"), "cpf")
        .when(~matches(amount, f"(?:{NUMBER})?"), "amount")
    )
    return with_columns_evaluated_once(
        lines, misfit=reject_reason, ledger_day=parse_date(day, DAY_FORMAT)
    ).select(
        *FILE_KEY,
        F.expr("bigint(index + 1) AS line_no"),
        "kind",
        "file_date",
        F.nullif(name, F.lit("")).alias("nome"),
        cpf.try_cast("bigint").alias("cpf"),
        F.nullif(amount, F.lit("")).try_cast(MONEY).alias("amount"),
        "ledger_day",
        F.expr("coalesce(misfit, if(ledger_day IS NULL, 'date', NULL)) AS reject"),
        F.expr(
            "if(misfit IS NULL AND ledger_day IS NOT NULL, NULL, line) AS rejected_text"
        ),
    )


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines to quarantine with their source location, reject reason and original text."""
    return parsed_lines.filter("reject IS NOT NULL").select(
        *LINE_COLUMNS, "reject", "rejected_text"
    )


def load_lines(files: DataFrame, output_dir: str) -> DataFrame:
    """Write valid lines to ``output_dir/lines`` and rejected lines to ``output_dir/quarantine``.

    Reads both tables back and returns their union, which covers every data line.
    """
    spark = files.sparkSession
    parsed_lines = scan_lines(classify_files(files))
    valid_lines = parsed_lines.filter("reject IS NULL").select(
        *LINE_COLUMNS, *VALUE_COLUMNS
    )
    lines, quarantine = run_concurrently(
        spark,
        lambda: Table(spark, f"{output_dir}/lines").replace(valid_lines).read(),
        lambda: Table(spark, f"{output_dir}/quarantine")
        .replace(get_rejected_lines(parsed_lines))
        .read(),
    )
    return decimals_as_doubles(lines).unionByName(
        quarantine.drop("rejected_text"), allowMissingColumns=True
    )
