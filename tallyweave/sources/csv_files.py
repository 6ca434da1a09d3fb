"""Read CSV files of any schema and size into one row per record.

Quoted fields may contain line breaks, so Spark's multi-line reader uses one task per file. This
module reads files as plain lines, which can be split across tasks, and then regroups the lines
into chunks that are guaranteed to start at a record boundary.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweave.errors import MissingInput
from tallyweave.functions.csv_text import may_end_in_quotes, split_records
from tallyweave.functions.text import strip_byte_order_mark
from tallyweave.operators.joins import lookup_join
from tallyweave.operators.ranking import number_presorted_rows
from tallyweave.sources.filesystem import FileSystem, escape_glob

BLOCK_LINES = 10_000


def read_csv_records(
    spark: SparkSession,
    base_path: str,
    prefix: str = "",
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Read the files under ``base_path`` whose key (relative path) starts with ``prefix``.

    Returns ``object_key``, ``record_no`` (0 is the header) and ``record_text``.
    """
    lines_df = _read_numbered_lines(spark, base_path, prefix)
    lines_df = _assign_chunks(
        lines_df.withColumn("block", F.expr(f"line_no div {block_lines}"))
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    chunks_df = lines_df.groupBy("object_key", "piece").agg(
        F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).alias("text")
    )
    records_df = chunks_df.select(
        "object_key",
        "piece",
        F.explode(split_records(F.col("text"))).alias("record_text"),
    )
    return number_presorted_rows(
        records_df, ["object_key"], F.col("piece"), "place"
    ).selectExpr("object_key", "place - 1 AS record_no", "record_text")


def _read_numbered_lines(spark: SparkSession, base_path: str, prefix: str) -> DataFrame:
    fs = FileSystem(spark, base_path)
    entries = [
        e for e in fs.find(base_path, escape_glob(prefix) + "*") if not e.is_hidden
    ]
    if not entries:
        raise MissingInput(f"the prefix {prefix!r} matches no file in {base_path}")
    paths = [escape_glob(entry.path) for entry in entries]
    lines_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        fs.scanned_path_below(base_path).alias("object_key"),
        "_metadata.file_block_start",
        "value",
    )
    line = F.when(F.col("line_no") == 1, strip_byte_order_mark("value")).otherwise(
        F.col("value")
    )
    return number_presorted_rows(
        lines_df, ["object_key"], F.col("file_block_start"), "line_no"
    ).select("object_key", "line_no", line.alias("line"))


def _assign_chunks(lines_df: DataFrame) -> DataFrame:
    """Add the chunk ID ``piece``: the line's block, or an earlier block whose quote may still be open."""
    flagged_df = lines_df.withColumn("is_open", may_end_in_quotes(F.col("line")))
    blocks_df = flagged_df.groupBy("object_key", "block").agg(
        F.expr(
            "max_by(is_open, line_no) FILTER (WHERE is_open IS NOT NULL) AS ends_open"
        ),
        F.expr("min(line_no) FILTER (WHERE NOT is_open) AS first_closed"),
    )
    preceding_window = (
        Window.partitionBy("object_key")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    may_start_in_quotes = F.last("ends_open", ignorenulls=True).over(preceding_window)
    boundaries_df = blocks_df.withColumn(
        "cut", F.when(may_start_in_quotes, F.col("first_closed")).otherwise(0)
    )
    previous_chunk = F.max(F.when(F.isnotnull("cut"), F.col("block"))).over(
        preceding_window
    )
    boundaries_df = boundaries_df.select(
        "object_key", "block", "cut", previous_chunk.alias("earlier_piece")
    )
    return lookup_join(lines_df, boundaries_df, ["object_key", "block"]).withColumn(
        "piece", F.expr("if(line_no > cut, block, earlier_piece)")
    )
