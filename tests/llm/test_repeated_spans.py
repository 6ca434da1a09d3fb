"""Test span deduplication against a sequential scan of all sentences and word windows."""

import re
from collections import Counter
from random import Random

import pytest

from tallyweave.llm import queries
from tallyweave.llm.repeated_spans import SpanSize, remove_repeated_spans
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


def find_sentence_spans(text: str) -> list[tuple[int, int]]:
    spans, start = [], None
    for word_match in re.finditer(
        r"([^\x20\x09-\x0D]+)([\x20\x09-\x0D]*)", text + "\n"
    ):
        start = word_match.start() if start is None else start
        if "\n" in word_match[2] or re.search(r"""[.!?]["')\]]?\Z""", word_match[1]):
            spans.append((start, word_match.end(1)))
            start = None
    return spans


def compute_expected_deduplication(
    texts: list, size: SpanSize = SpanSize()
) -> list[list[str]]:
    seen, deduplicated = set(), []
    for text in texts:
        sentences = [
            tuple(tokenize_text(text[a:b])) for a, b in find_sentence_spans(text or "")
        ]

        def meets_min_size(start: int, end: int) -> bool:
            n_words = sum(map(len, sentences[start:end]))
            return (
                n_words >= size.long_words
                or end - start >= size.sentences
                and n_words >= size.words
            )

        duplicate_sentence_ids = set()
        for start in range(len(sentences)):
            for end in range(
                start + 1, min(start + size.long_words, len(sentences)) + 1
            ):
                if meets_min_size(start, end) and not (
                    meets_min_size(start + 1, end) and meets_min_size(start, end - 1)
                ):
                    span = tuple(sentences[start:end])
                    duplicate_sentence_ids.update(
                        range(start, end) if span in seen else ()
                    )
                    seen.add(span)

        words = [word for sentence in sentences for word in sentence]
        sentence_ids = [i for i, sentence in enumerate(sentences) for _ in sentence]
        removed_positions = {
            pos
            for pos, sentence_id in enumerate(sentence_ids)
            if sentence_id in duplicate_sentence_ids
        }
        for start in range(len(words) - size.window_words + 1):
            positions = range(start, start + size.window_words)
            window = " ".join(words[start : positions.stop])
            if window in seen:
                overlaps = Counter(sentence_ids[start : positions.stop])
                removed_positions.update(
                    p
                    for p in positions
                    if not overlaps[sentence_ids[p]]
                    == 1
                    < len(sentences[sentence_ids[p]])
                )
            seen.add(window)
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
    return deduplicated


def test_query_matches_reference_on_sample_corpus(spark, odd_dir):
    docs = sorted(read_sample_rows(odd_dir, "documents"), key=lambda doc: doc["doc_id"])
    actual = collect_by_id(queries.sentence_span_dedup(spark, odd_dir))
    for doc, expected_words in zip(
        docs, compute_expected_deduplication([doc["text"] for doc in docs]), strict=True
    ):
        row = actual[doc["doc_id"]]
        assert tokenize_text(row["text"]) == expected_words
        assert row["n_removed_words"] == len(tokenize_text(doc["text"])) - len(
            expected_words
        )
        assert row["n_removed_spans"] > 0 or row["text"] == doc["text"]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_keeps_only_first_occurrence_of_frequent_passage(request, session):
    rng = Random(1)
    passage = prose(rng, 55).replace("\n", " ")
    parts = [
        (prose(rng, 30), passage * (n % 3 == 1), prose(rng, 30)) for n in range(300)
    ]
    texts = [f"{head} {middle}\n{tail}" for head, middle, tail in parts]
    actual = collect_by_id(
        remove_repeated_spans(
            make_documents(request.getfixturevalue(session), texts, 7)
        )
    )
    for doc_id, (head, middle, tail) in enumerate(parts):
        removed_spans = [{"start": len(head) + 1, "end": len(head) + 1 + len(passage)}]
        expected = (
            (f"{head}\n{tail}", removed_spans)
            if middle and doc_id > 1
            else (texts[doc_id], [])
        )
        assert (actual[doc_id]["text"], actual[doc_id]["removed"]) == expected


@pytest.mark.parametrize("session, partitions", [("spark", 1), ("strained", 7)])
def test_removes_entire_51_word_duplicate_starting_mid_sentence(
    request, session, partitions
):
    def make_passage(n: int) -> str:
        sentence_len = (12, 20, 30, 100)[n % 4]
        return " ".join(
            f"é{n}w{i}" + "." * (i % sentence_len == sentence_len - 1)
            for i in range(51)
        )

    originals = [f"It began {make_passage(n)} and ended." for n in range(100)]
    duplicates = [f"Then came {make_passage(n)} once more." for n in range(100)]
    docs = make_documents(
        request.getfixturevalue(session), originals + duplicates, partitions
    )
    actual = collect_by_id(remove_repeated_spans(docs))
    assert [actual[n]["text"] for n in range(200)] == originals + [
        "Then came once more."
    ] * 100
    for n in range(100):
        assert actual[100 + n]["removed"] == [
            {"start": 10, "end": 10 + len(make_passage(n))}
        ]


def test_deduplicates_variable_length_excerpts_and_periodic_texts(spark):
    rng, texts = Random(4), []
    for n in range(200):
        source, start = prose(rng, 200), rng.randrange(60)
        excerpt = " ".join(source.split()[start : start + 45 + n % 40])
        texts += [source, f"{prose(rng, 20)} So {excerpt} then. {prose(rng, 20)}"]
    for period in range(1, 70):
        texts.append(" ".join(f"p{period}w{i % period}" for i in range(51 + period)))
    actual = collect_by_id(remove_repeated_spans(make_documents(spark, texts)))
    assert [
        tokenize_text(actual[n]["text"]) for n in range(len(texts))
    ] == compute_expected_deduplication(texts)
    assert {actual[n]["n_removed_words"] for n in range(400, len(texts))} == {51}


def test_deduplication_matches_reference_on_edge_cases_and_long_texts(spark):
    rng = Random(2)
    long_text = prose(rng, 50_000)
    sentence = " ".join(f"w{n}" for n in range(60))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{long_text}\n{long_text}",
        sentence,
        f'"So!" {sentence.upper()}',
    ]
    texts += ["Go on. " * 200, "Yes. No. Thanks.", "Yes. No. Thanks."]
    actual = collect_by_id(remove_repeated_spans(make_documents(spark, texts)))
    for doc_id, expected_words in enumerate(compute_expected_deduplication(texts)):
        assert tokenize_text(actual[doc_id]["text"]) == expected_words
    assert [actual[n]["text"] for n in range(2 * len(EDGE_CASE_TEXTS) + 1)] == [
        *EDGE_CASE_TEXTS * 2,
        long_text,
    ]


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    text = prose(Random(3), 60)
    records = [(1, text), (1, text), (1, text), (2, text), (None, text), (2, "other")]
    docs = with_conflicting_columns(
        rows(spark, records, partitions=2), "removed", "key", "place"
    )
    actual = (
        remove_repeated_spans(docs)
        .select("doc_id", "text", "n_removed_words", "key")
        .collect()
    )
    expected = [*[(1, text, 0)] * 3, (2, "", 60), (None, "", 60), (2, "other", 0)]
    assert Counter(map(tuple, actual)) == Counter((*row, "mine") for row in expected)
    assert remove_repeated_spans(docs.limit(0)).collect() == []
