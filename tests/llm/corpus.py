"""Helpers for building small test corpora. All texts here are synthetic."""

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import create_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we yé zü ño".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\x0b\x0c",
    "one",
    "Two  words",
    "İstanbul ÉCOLE ǅ K \u212a straße",
    "no\u00a0break\u2003wide\u0085next\x1cfield",
    "nul\x00inside \ufeffmark 😀😀 漢字かな ▁low ▁▁line",
    "x" * 5000,
    "same line\nsame line\n \nsame line\r\nsame line",
    "a a a a a a a a a a a a",
]


def prose(rng: Random, n_words: int) -> str:
    """Generate sentences and lines of synthetic words, some of which occur frequently."""
    parts, remaining = [], 0
    for position in range(n_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 3, 3, 4])))
        word, remaining = (
            (word.capitalize(), rng.randint(4, 16))
            if remaining == 0
            else (word, remaining)
        )
        remaining = 0 if position == n_words - 1 else remaining - 1
        parts.append(word + (" " if remaining else rng.choice([". ", ". ", ".\n"])))
    return "".join(parts).rstrip()


def tokenize_text(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into tokens, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return rows(spark, enumerate(texts), partitions)


def rows(spark: SparkSession, pairs: Iterable[tuple], partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return create_df(spark, "doc_id bigint, text string", list(pairs)).repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names require quoting or collide with the operator's internal columns."""
    return df.withColumns({name: F.lit("mine") for name in ("a.b", "odd name", *names)})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dictionaries indexed by the ``key`` column, which must be unique."""
    records = df.toArrow().to_pylist()
    assert len({row[key] for row in records}) == len(records)
    return {row[key]: row for row in records}


def read_sample_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of a sample table."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))
