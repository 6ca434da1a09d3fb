"""Test the Bloom filter language model against a reference model with exact n-gram counts."""

import math
import os
import re
import zlib
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyweave.llm import language_model, queries
from tallyweave.llm.bloom_counts import DistinctKeys, shard_bounds
from tallyweave.llm.language_model import train_language_model
from tallyweave.llm.words import assign_buckets
from tallyweave.scratch import SHUFFLE_CLEANUP_SETTING
from tallyweave.workers import map_batches
from tests.compare import assert_same, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    rows,
    read_sample_rows,
    with_conflicting_columns,
    tokenize_text,
)

END, START = " end", " start"


class ExactModel:
    def __init__(self, texts: list):
        self.counts = Counter({(START,): len(texts), (START, START): len(texts)})
        self.words = Counter(
            token for text in texts for token in [*tokenize_text(text), END]
        )
        self.total = self.words.total()
        for text in texts:
            self.counts.update(
                trigram[-n:] for trigram in self.trigrams(text) for n in (1, 2, 3)
            )

    @staticmethod
    def trigrams(text: str | None) -> list[tuple]:
        tokens = [START, START, *tokenize_text(text), END]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def quantised(self, ngram: tuple) -> float:
        count = self.counts[ngram]
        if len(ngram) == 1 or ngram[-1] == START or not count:
            return count
        bucket_midpoint = (3 * 2 ** (count.bit_length() - 1) - 1) / 2
        return min(
            bucket_midpoint, self.quantised(ngram[1:]), self.quantised(ngram[:-1])
        )

    def scores(self, text: str | None) -> dict:
        trigrams = self.trigrams(text)
        base_score = 0
        score = 0
        for trigram in trigrams:
            probability = (self.words[trigram[2]] + 1) / (
                self.total + len(self.words) + 1
            )
            base_score += math.log10(probability)
            for ngram in (trigram[1:], trigram):
                context_count = self.quantised(ngram[:-1])
                smoothing = 6 * max(context_count, 1) ** 0.8
                probability = (self.quantised(ngram) + smoothing * probability) / (
                    context_count + smoothing
                )
            score += math.log10(probability)
        n_known = sum(self.words[trigram[2]] > 0 for trigram in trigrams)
        return {
            "n_tokens": len(trigrams),
            "n_known": n_known,
            "base_score": base_score,
            "score": score,
        }


def test_oversized_filter_matches_exact_quantised_scores(spark):
    rng = Random(1)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *[prose(rng, 60)] * 9,
        *(prose(rng, 200) for _ in range(20)),
    ]
    texts = [*train_texts, prose(rng, 300), "never seen"]
    model = train_language_model(
        make_documents(spark, train_texts), bits_per_entry=20_000
    )
    actual = collect_by_id(model.score(make_documents(spark, texts)))
    exact_model = ExactModel(train_texts)
    for doc_id, text in enumerate(texts):
        assert actual[doc_id] == pytest.approx(
            {"doc_id": doc_id, **exact_model.scores(text)}
        )


def test_query_has_exact_base_scores_and_low_approximation_error(spark, odd_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(odd_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    exact_model = ExactModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    )
    actual = collect_by_id(queries.bloom_lm_scores(spark, odd_dir))
    total_abs_error = 0
    total_abs_score = 0
    for doc_id, text in texts.items():
        expected = exact_model.scores(text)
        total_abs_score += abs(expected["score"])
        total_abs_error += abs(actual[doc_id].pop("score") - expected.pop("score"))
        expected |= {
            "doc_id": doc_id,
            "held_out": doc_id in held_out_ids,
            "train_tokens": exact_model.total,
        }
        assert actual[doc_id] == pytest.approx(expected, rel=1e-9)
    assert total_abs_error < 0.01 * total_abs_score


def test_learned_word_order_scores_higher_than_shuffled_order(spark):
    rng = Random(2)
    phrases = [prose(rng, 4) for _ in range(50)]
    *train_texts, unseen_text = (
        " ".join(rng.choices(phrases, k=30)) for _ in range(80)
    )
    shuffled_text = " ".join(rng.sample(unseen_text.split(), 120))
    model = train_language_model(make_documents(spark, train_texts))
    actual = collect_by_id(
        model.score(make_documents(spark, [unseen_text, shuffled_text]))
    )
    assert actual[0]["base_score"] == pytest.approx(actual[1]["base_score"])
    assert actual[0]["score"] > 0.6 * actual[0]["base_score"] > actual[1]["score"]


def test_sharded_scoring_matches_broadcast_scoring(spark):
    rng = Random(3)
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (None, "one two"),
        (50, prose(rng, 300_000)),
    ]
    docs = with_conflicting_columns(rows(spark, records), "score", "shard", "block")
    for train_df in (docs, docs.filter("doc_id = 4")):
        model = train_language_model(train_df)
        assert_same(model.score(docs, broadcast_bytes=0), model.score(docs))
    assert model.score(docs).count() == len(records)


def test_training_and_scoring_handle_empty_input(spark):
    docs = make_documents(spark, ["some words"])
    model = train_language_model(docs.limit(0))
    for broadcast_bytes in (1 << 20, -1):
        assert [tuple(row) for row in model.score(docs, broadcast_bytes).collect()] == [
            (0, 3, 0, 0.0, 0.0)
        ]
        assert model.score(docs.limit(0), broadcast_bytes).collect() == []


def test_broadcast_scoring_does_not_shuffle(spark, odd_dir, monkeypatch):
    model = train_language_model(make_documents(spark, ["some words"]))
    plans = []
    monkeypatch.setattr(
        language_model, "materialize", lambda df: plans.append(get_query_plan(df))
    )
    model.score(spark.read.parquet(f"{odd_dir}/documents.parquet"))
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_workers_release_broadcast_filter_memory(spark):
    def emit_worker_pid(batches):
        for _ in batches:
            yield pa.record_batch({"pid": [os.getpid()]})

    def get_anon_rss_bytes(pid: int) -> int:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[
                    1
                ]
            )
            << 10
        )

    docs = make_documents(spark, [" ".join(map(str, range(2_000)))] * 3)
    model = train_language_model(docs, bits_per_entry=100_000)
    worker_pids = map_batches(
        spark.range(64, numPartitions=64), emit_worker_pid, "pid long"
    ).collect()
    rss_before = {pid: get_anon_rss_bytes(pid) for (pid,) in worker_pids}
    model.score(docs)
    assert (
        max(get_anon_rss_bytes(pid) - rss for pid, rss in rss_before.items())
        < model.size / 2
    )


def test_model_stores_at_most_eight_shards_per_file(spark):
    model = train_language_model(make_documents(spark, [prose(Random(4), 2_000)]))
    shards_per_file = model.table.groupBy("_metadata.file_path").count().collect()
    assert sum(row["count"] for row in shards_per_file) == model.statistics.shards
    assert max(row["count"] for row in shards_per_file) <= 8


def test_sharded_scoring_cleans_up_shuffle_files(spark):
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for root in disk_block_manager.localDirsString()
            for file in Path(root).glob("*/shuffle_*")
        }

    docs = make_documents(spark, EDGE_CASE_TEXTS)
    files_before = list_shuffle_files()
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    scores_df = train_language_model(docs).score(docs, broadcast_bytes=0)
    assert len(scores_df.collect()) == len(EDGE_CASE_TEXTS)
    assert list_shuffle_files() <= files_before
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting


def test_sharded_scoring_matches_broadcast_across_arrow_batches(spark):
    session, rng = spark.newSession(), Random(5)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    docs = make_documents(
        session, [f"{prose(rng, 500)} " * 100 for _ in range(40)], partitions=2
    )
    model = train_language_model(docs.filter("doc_id % 4 > 0"), order=4)
    assert collect_by_id(model.score(docs, broadcast_bytes=0)) == collect_by_id(
        model.score(docs)
    )


def test_key_deduplication_handles_high_bit_collisions_and_shard_boundaries():
    high_bits = [0, 2**32 // 3, 2**32 // 3 + 1, 2**32 - 1]
    keys = np.array(
        [high << 32 | low for low in (7, 7, 0, 7) for high in high_bits], np.uint64
    )
    distinct = DistinctKeys(keys)
    assert len(distinct.keys) < len(keys)
    assert distinct.spread(distinct.keys).tolist() == keys.tolist()
    shard_ids, bounds = shard_bounds(9, distinct.keys)
    assert shard_ids.tolist() == [0, 2, 3, 8]
    assert (
        np.repeat(shard_ids, np.diff(bounds)).tolist()
        == assign_buckets(distinct.keys, 9).tolist()
    )
