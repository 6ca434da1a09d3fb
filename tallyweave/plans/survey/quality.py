"""Survey data quality checks: record counts, header drift, column profiles and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.numbers import NUMBER, INTEGER
from tallyweave.functions.text import matches
from tallyweave.operators.bounded import materialise
from tallyweave.operators.joins import lookup_join, get_shuffle_partitions
from tallyweave.plans.survey.records import SurveyFiles

RESPONSE_KEY = ["survey_year", "respondent"]


def build_file_report(files: SurveyFiles) -> DataFrame:
    """Count the blank, malformed, loaded, short and duplicate records in each file."""
    record_counts_df = (
        files.checked()
        .groupBy(
            "object_key",
            "status",
            F.expr("status = 'loaded' AND array_size(fields) < n_columns AS is_short"),
            F.expr("if(status = 'loaded', record_text, NULL) AS text"),
        )
        .agg(F.count("*").alias("n"))
        .drop("text")
    )
    file_keys_df = files.records.where("record_no = 0").select("object_key")
    column_counts_df = files.headers.selectExpr(
        "object_key", "size(names) AS n_columns"
    )
    metrics_df = record_counts_df.unionByName(
        file_keys_df, allowMissingColumns=True
    ).unionByName(column_counts_df, allowMissingColumns=True)
    return metrics_df.groupBy("object_key").agg(
        F.max("n_columns").alias("n_columns"),
        F.expr("sum(coalesce(n, 0)) AS n_records"),
        F.expr("sum(if(status = 'blank', n, 0)) AS n_blank"),
        F.expr("sum(if(status = 'broken', n, 0)) AS n_broken"),
        F.expr("sum(if(status = 'loaded', n, 0)) AS n_loaded"),
        F.expr("sum(if(is_short, n, 0)) AS n_short"),
        F.expr("sum(if(status = 'loaded', n - 1, 0)) AS n_repeated"),
    )


def detect_header_drift(files: SurveyFiles) -> DataFrame:
    """Classify every known column as ``missing``, ``moved`` or ``usual`` in each file."""
    usual_positions_df = (
        files.columns.groupBy("column_name", "column_no")
        .count()
        .groupBy("column_name")
        .agg(F.expr("min(struct(-count, column_no)).column_no AS usual_no"))
    )
    # Cross join files with column names: broadcast the names if few, else replicate them per task.
    usual_positions_df = materialise(usual_positions_df)
    n_tasks = (
        1
        if usual_positions_df.isLocal()
        else get_shuffle_partitions(usual_positions_df)
    )
    replicated_df = usual_positions_df.withColumn(
        "task", F.explode(F.sequence(F.lit(0), F.lit(n_tasks - 1)))
    )
    salted_headers_df = files.headers.withColumn(
        "task", F.pmod(F.hash("object_key"), F.lit(n_tasks))
    )
    column_no = "int(nullif(array_position(names, column_name), 0)) AS column_no"
    positions_df = lookup_join(salted_headers_df, replicated_df, ["task"]).selectExpr(
        "object_key", "column_name", column_no, "usual_no"
    )
    status = "CASE WHEN column_no = usual_no THEN 'usual' WHEN column_no > 0 THEN 'moved' END"
    return positions_df.withColumn(
        "status", F.coalesce(F.expr(status), F.lit("missing"))
    )


def profile_columns(files: SurveyFiles) -> DataFrame:
    """Profile each column's completeness, cardinality and inferred data type.

    As in pandas, an integer column containing nulls is inferred as ``double``.
    """
    # Append a null entry to every record so that the same pass also counts the records.
    entries = F.concat("answers", F.array(F.lit(None)))
    profiles_df = materialise(
        files.named_answers()
        .select(F.inline(entries))
        .groupBy("column_name", "answer")
        .agg(F.count("*").alias("n"))
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_filled"),
            F.count("answer").alias("n_distinct"),
            F.max(F.length("answer")).alias("max_length"),
            F.bool_and(matches("answer", NUMBER)).alias("all_numbers"),
            F.bool_and(matches("answer", INTEGER)).alias("all_whole"),
        )
    )
    n_records = sum(
        row.n_filled for row in profiles_df.where("column_name IS NULL").collect()
    )
    file_counts_df = files.columns.groupBy("column_name").agg(
        F.count("*").alias("n_files")
    )
    count_columns = ["n_filled", "n_null", "n_distinct"]
    column_type = """CASE
        WHEN NOT all_numbers THEN 'text'
        WHEN all_whole AND n_null = 0 THEN 'bigint'
        ELSE 'double' END AS column_type"""
    return (
        file_counts_df.join(profiles_df, "column_name", "left")
        .fillna(0, ["n_filled", "n_distinct"])
        .withColumn("n_null", n_records - F.col("n_filled"))
        .selectExpr("column_name", column_type, "n_files", *count_columns, "max_length")
    )


def find_duplicate_responses(files: SurveyFiles) -> DataFrame:
    """Find respondents loaded more than once in a year; a single version means exact duplicates.

    Records are compared by a hash of their answers in a canonical column order, so differences in
    layout or quoting do not count as a new version, and long remarks are not shuffled.
    """
    hashed_df = files.named_answers().selectExpr(
        *(f"map_from_entries(answers)['{name}'] AS {name}" for name in RESPONSE_KEY),
        "object_key",
        "unhex(sha2(to_json(answers), 256)) AS version",
    )
    responses_df = (
        hashed_df.dropna(subset=RESPONSE_KEY)
        .groupBy(*RESPONSE_KEY)
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("object_key").alias("n_files"),
            F.count_distinct("version").alias("n_versions"),
            F.min("object_key").alias("first_file"),
        )
    )
    return responses_df.where("n_records > 1")
