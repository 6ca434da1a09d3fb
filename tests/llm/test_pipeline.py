"""Test the pipeline end to end on a corpus that exercises every stage."""

import os
from random import Random

import pyarrow.parquet as pq
import sentencepiece

import corpus_pipeline
from tallyweave.llm.tokenizer import DEFAULT_MODEL
from tallyweave.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, prose
from tests.tables import create_arrow_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"


def write_corpus(data_dir, texts: list, benchmark_texts: list) -> str:
    docs = [
        (n, text, None, "web", text and len(text) or 0, "mine")
        for n, text in enumerate(texts)
    ]
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, docs + docs[:1]),
        data_dir / "documents.parquet",
    )
    benchmark = create_arrow_table(
        "item_id bigint, text string", enumerate(benchmark_texts)
    )
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = Random(1)
    clean_texts = [prose(rng, 150) for _ in range(29)] + [prose(rng, 3000)]
    benchmark_text = prose(rng, 20)
    # This is a dummy password.
    sensitive_text = f"{prose(rng, 90)} password=hunter22 é"
    low_quality_text = prose(rng, 90).replace(" ", "### ")
    duplicates = [clean_texts[3], clean_texts[4] + " One more."]
    texts = [
        *clean_texts,
        sensitive_text,
        f"{prose(rng, 90)} {benchmark_text}",
        *duplicates,
        low_quality_text,
        *EDGE_CASE_TEXTS,
    ]
    data_dir = write_corpus(tmp_path, texts, [benchmark_text])

    docs, doc_ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_by_stage == [
        [0, *range(34)],
        [*range(32)],
        [*range(31)],
        [*range(31)],
    ]

    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )
    encoded = collect_by_id(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir))
    for doc_id, text in enumerate(
        [*clean_texts, sensitive_text.replace("password=hunter22", "[REDACTED]")]
    ):
        row = encoded[doc_id]
        assert row["lossless"] and (row["ids"], row["n_chars"]) == (
            reference_tokenizer.encode(text),
            len(text),
        )


def test_pipeline_returns_empty_result_when_all_documents_are_filtered_out(
    spark, tmp_path
):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [None], []))
    assert result_df.collect() == [] and "ids" in result_df.columns
