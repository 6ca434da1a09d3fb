"""Classify and validate delivery files by name, modification time and header."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.extract_names import expected_header, extract_kind, file_date
from tallyweave.operators.columns import with_columns_evaluated_once
from tallyweave.operators.gaps import find_missing_days
from tallyweave.operators.joins import salted_join

FILE_KEY = ["delivery_id", "file_path"]
# Files sharing this key are versions of one logical file; the one with the greatest path is active.
LOGICAL_FILE_KEY = ["delivery_id", "kind", "file_date"]
HAS_SCHEMA = "kind IN ('opening', 'movement')"


def classify_files(files: DataFrame) -> DataFrame:
    """Add ``kind``, ``file_date`` and ``has_header``, which is null for kinds without a schema."""
    classified = with_columns_evaluated_once(
        files, kind=extract_kind("file_path"), file_date=file_date("file_path")
    )
    text = F.col("file_text")
    header = expected_header(F.col("kind"))
    has_header = text == header
    for line_end in ("\n", "\r\n"):
        has_header |= text.startswith(F.concat(header, F.lit(line_end)))
    return classified.withColumns(
        {
            "file_date": F.expr("if(kind = 'movement', file_date, NULL)"),
            "has_header": has_header,
        }
    )


def manifest(files: DataFrame) -> DataFrame:
    """List every file with its kind, its merge rank, and whether it has been superseded."""
    classified = classify_files(files).select(*FILE_KEY, "kind", "file_date")
    merge_rank = F.count("file_date").over(
        Window.partitionBy("delivery_id").orderBy("file_date")
    )
    logical_files = (
        classified.filter(HAS_SCHEMA)
        .groupBy(*LOGICAL_FILE_KEY)
        .agg(F.max("file_path").alias("counted_path"))
        .withColumn("merge_rank", merge_rank.cast("int"))
    )
    return salted_join(classified, logical_files, LOGICAL_FILE_KEY, "left").selectExpr(
        *classified.columns,
        "merge_rank",
        "coalesce(file_path < counted_path, false) AS replaced",
    )


def validate_deliveries(files: DataFrame) -> DataFrame:
    """Report each delivery's first error that would fail a strict run, and the offending file."""
    logical_files = (
        classify_files(files)
        .groupBy(*LOGICAL_FILE_KEY)
        .agg(
            F.count("*").alias("n"),
            F.min("file_path").alias("least_path"),
            F.expr("min(file_path) FILTER (WHERE NOT has_header) AS bad_header"),
        )
    )
    check_results = logical_files.groupBy("delivery_id").agg(
        F.expr("sum(n) AS n_files"),
        F.expr("sum(if(kind = 'ignored', 0, n)) AS n_extracts"),
        F.expr("min(least_path) FILTER (WHERE kind = 'undated') AS bad_name"),
        F.expr("min(bad_header) AS bad_header"),
        F.expr("bool_or(kind = 'opening') AS has_opening"),
        F.expr(
            f"min(least_path) FILTER (WHERE n > 1 AND {HAS_SCHEMA}) AS repeated_file"
        ),
    )
    status_sql = """CASE
        WHEN n_extracts < 2 THEN 'too_few_files'
        WHEN bad_name IS NOT NULL THEN 'bad_name'
        WHEN bad_header IS NOT NULL THEN 'bad_header'
        WHEN NOT has_opening THEN 'no_opening'
        WHEN repeated_file IS NOT NULL THEN 'repeated_file'
        ELSE 'ok' END"""
    offending_file = F.when(
        ~F.col("verdict").isin("too_few_files", "no_opening"),
        F.coalesce("bad_name", "bad_header", "repeated_file"),
    )
    return check_results.withColumn("verdict", F.expr(status_sql)).select(
        "delivery_id",
        "n_files",
        "n_extracts",
        "verdict",
        offending_file.alias("culprit"),
    )


def missing_days(files: DataFrame) -> DataFrame:
    """Find dates with no movement file between each delivery's first and last movement files."""
    movements = classify_files(files).filter("kind = 'movement'")
    return find_missing_days(movements, ["delivery_id"], "file_date").selectExpr(
        "delivery_id",
        "missing_day",
        "previous AS previous_file_date",
        "next AS next_file_date",
    )


def get_latest_file_per_folder(files: DataFrame) -> DataFrame:
    """Return each folder's last modified file (non-recursive), breaking ties by greatest path."""
    folder = F.regexp_extract("file_path", r"(?s)\A(.*)/", 1).alias("folder")
    file_info = F.struct(
        "modified_at", "file_path", F.octet_length("file_text").alias("n_bytes")
    )
    folders = files.groupBy("delivery_id", folder).agg(
        F.max(file_info).alias("newest"), F.count("*").alias("n_files")
    )
    return folders.selectExpr(
        "delivery_id",
        "folder",
        "newest.file_path",
        "newest.modified_at",
        "bigint(newest.n_bytes) AS n_bytes",
        "n_files",
    )
