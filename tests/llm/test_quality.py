"""Test quality metrics against a Python reference, and the label model against ground truth."""

import re
from collections import Counter
from random import Random

import pytest

from tallyweave.llm import quality, queries
from tests.compare import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.tables import create_df


def compute_expected_metrics(text: str | None) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_metrics_match_reference_on_edge_cases_and_long_texts(spark):
    rng = Random(1)
    repetitive_texts = [" ".join(rng.choices("abA", k=n)) for n in (5, 6, 9, 30, 200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "<a> #1 & $2 | 3%*",
        prose(rng, 100_000) * 2,
    ]
    actual = collect_by_id(quality.assess_quality(make_documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert compute_expected_metrics(text).items() <= actual[doc_id].items()
        assert not (actual[doc_id]["base_failed"] and actual[doc_id]["kept"])


def test_predictions_agree_with_held_out_labels(spark, odd_dir):
    actual = collect_by_id(queries.quality_rules(spark, odd_dir))
    for doc in read_sample_rows(odd_dir, "documents"):
        assert (
            compute_expected_metrics(doc["text"]).items()
            <= actual[doc["doc_id"]].items()
        )
    confusion_matrix = Counter(
        (label["quality"], actual[label["doc_id"]]["kept"])
        for label in read_sample_rows(odd_dir, "labels")
        if not actual[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, True] > 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 19 * confusion_matrix[0, True]


def test_label_model_recovers_accuracies_and_downweights_noisy_rule(spark):
    rng = Random(2)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.85, "noisy": 0.55}

    def simulate_votes(true_label: int) -> tuple:
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies.values()
        ]
        return tuple(vote if rng.random() < 0.8 else 0 for vote in votes)

    vote_rows = [simulate_votes(1 if rng.random() < 0.7 else -1) for _ in range(20_000)]
    rules = [quality.Rule(name, f"{name} < 0", f"{name} > 0") for name in accuracies]
    model = quality.fit_label_model(
        create_df(spark, "a int, b int, c int, noisy int", vote_rows), rules
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.posterior([1, 0, 0, -1]) > 0.9 > 0.3 > model.posterior([-1, 0, 0, 1])


def test_drop_low_quality_preserves_columns_duplicates_and_clean_documents(spark):
    rng = Random(3)
    clean_records = [(n, prose(rng, rng.choice([12, 40, 900]))) for n in range(60)]
    clean_records += [clean_records[0], (None, prose(rng, 50))]
    low_quality_records = [
        (100, prose(rng, 80).replace(" ", " | ")),
        (101, None),
        (102, "too short"),
    ]
    for records in (clean_records, clean_records + low_quality_records, []):
        docs = with_conflicting_columns(
            rows(spark, records), "kept", "n_words", "quality"
        )
        filtered_df = quality.drop_low_quality(docs)
        assert filtered_df.columns == docs.columns
        expected = [
            (*record, *["mine"] * 5) for record in records if record in clean_records
        ]
        assert Counter(map(tuple, filtered_df.collect())) == Counter(expected)


def test_quality_metrics_use_no_shuffle_or_python_udfs(spark, odd_dir):
    plan = get_query_plan(
        quality.add_quality_metrics(spark.read.parquet(f"{odd_dir}/documents.parquet"))
    )
    assert not re.search("Exchange|Python|Arrow", plan)
