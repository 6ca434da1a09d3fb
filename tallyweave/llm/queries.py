"""Queries that run each corpus operator on its full input table with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.llm.archive_reader import locate_records, read_records, resolve_revisits
from tallyweave.llm.archive_writer import PAGE_ID_HEADER, write_archives
from tallyweave.llm.decontamination import find_contamination
from tallyweave.llm.jaccard import cluster_near_duplicates
from tallyweave.llm.language_model import train_language_model
from tallyweave.llm.license_texts import UNKNOWN, generate_labelled_paragraphs
from tallyweave.llm.licenses import scan_licenses, train_license_model
from tallyweave.llm.main_text import extract_main_text, train_extractor
from tallyweave.llm.page_layouts import generate_labelled_pages
from tallyweave.llm.quality import assess_quality
from tallyweave.llm.repeated_spans import remove_repeated_spans
from tallyweave.llm.secret_samples import generate_labelled_samples
from tallyweave.llm.secrets import (
    KINDS,
    PATTERN_KINDS,
    find_secrets,
    train_randomness_model,
)
from tallyweave.llm.tables import load
from tallyweave.llm.tokenizer import Tokenizer, tokenize
from tallyweave.scratch import materialize, create_scratch_folder


def _list_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)


def web_archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read back each record's metadata."""
    archives = write_archives(
        load(spark, sf_dir, "pages"), create_scratch_folder(spark, "web-archives")
    )
    records = materialize(read_records(locate_records(archives), with_payloads=False))

    def extract_page_id(headers_col: str) -> Column:
        return F.try_element_at(headers_col, F.lit(PAGE_ID_HEADER.lower())).cast("long")

    return resolve_revisits(records).select(
        extract_page_id("headers").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("original_headers").alias("refers_to"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic metrics, probability of being good, and ``kept`` flag."""
    quality_df = assess_quality(
        load(spark, sf_dir, "documents").select("doc_id", "text")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_df.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def bloom_lm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's trigram log probability, holding out 1/7 of them from training."""
    docs = load(spark, sf_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    ).eqNullSafe(2)
    model = train_language_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.statistics.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    return tokenize(
        load(spark, sf_dir, "documents"), Tokenizer(spark), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        _list_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its degree in the similarity graph."""
    return cluster_near_duplicates(load(spark, sf_dir, "documents"))


def html_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    model = train_extractor(generate_labelled_pages(spark))
    return extract_main_text(load(spark, sf_dir, "pages"), model).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words overlapping benchmark passages and the matched items for each document."""
    contamination_df = find_contamination(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _list_digest(F.col("items")).alias("items_sha256"),
        "contaminated",
    )


def sentence_span_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's deduplicated text and the number of spans and words removed."""
    return remove_repeated_spans(load(spark, sf_dir, "documents")).select(
        "doc_id",
        "text",
        F.size("removed").cast("long").alias("n_removed_spans"),
        "n_removed_words",
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with a checksum of the pattern matches."""
    docs = load(spark, sf_dir, "documents")

    def format_spans(*kinds: str) -> Column:
        spans = F.filter("secrets", lambda span: span["kind"].isin(*kinds))
        return F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    return find_secrets(
        docs, train_randomness_model(generate_labelled_samples(docs))
    ).select(
        "doc_id",
        *(
            F.size(format_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        _list_digest(format_spans(*PATTERN_KINDS)).alias("base_sha256"),
        F.array_join(format_spans(*KINDS), ",").alias("spans"),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's confirmed licence families, and all detected notices as JSON."""
    model = train_license_model(generate_labelled_paragraphs(spark))
    unknown_notices = F.filter("notices", lambda notice: notice["family"] == UNKNOWN)
    return scan_licenses(load(spark, sf_dir, "documents"), model).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.size("notices").cast("long").alias("n_notices"),
        F.size(unknown_notices).cast("long").alias("n_unknown"),
        F.to_json("notices").alias("notices"),
    )
