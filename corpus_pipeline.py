"""From raw documents to token ids for training: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the session, the previous stage's output, and the directory of the input tables.
All stages but the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.llm.decontamination import drop_contaminated
from tallyweave.llm.expressions import temp_column_name, text_or_empty
from tallyweave.llm.jaccard import drop_near_duplicates
from tallyweave.llm.quality import drop_low_quality
from tallyweave.llm.secret_samples import generate_labelled_samples
from tallyweave.llm.secrets import redact_secrets, train_randomness_model
from tallyweave.llm.tables import load
from tallyweave.llm.tokenizer import Tokenizer, tokenize
from tallyweave.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty ones."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark; documents without words are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets and update ``n_chars`` where the text changed; no rows are dropped."""
    model = train_randomness_model(generate_labelled_samples(docs))
    original_col = temp_column_name()
    redacted = redact_secrets(docs.withColumn(original_col, F.col("text")), model)
    length = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", length).drop(original_col)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag."""
    encoded = tokenize(docs, Tokenizer(spark), decode=True)
    lossless = F.col("decoded") == text_or_empty()
    return encoded.withColumn("lossless", lossless).drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result to shared storage."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
