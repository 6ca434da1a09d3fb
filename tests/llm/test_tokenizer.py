"""Test the prefix-table tokenizer against the SentencePiece library."""

import os
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyweave.errors import SettingError
from tallyweave.llm import queries
from tallyweave.llm.tokenizer import DEFAULT_MODEL, Tokenizer, Vocabulary, tokenize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    prose,
    rows,
    read_sample_rows,
    with_conflicting_columns,
)

MODEL_PROTO = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_proto=MODEL_PROTO)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(MODEL_PROTO)


def assert_matches_sentencepiece(vocabulary: Vocabulary, texts: list) -> None:
    expected = [REFERENCE_TOKENIZER.encode(text or "") for text in texts]
    token_ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == expected
    assert vocabulary.decode(token_ids).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) for ids in expected
    ]


def test_matches_sentencepiece_on_edge_cases_and_repeated_characters(vocabulary):
    runs = [
        f"{c * n}{suffix}"
        for c in " ▁=-a.\n"
        for n in range(70)
        for suffix in ("", "x")
    ]
    assert_matches_sentencepiece(
        vocabulary, [*EDGE_CASE_TEXTS, *runs, "<s> </s> <unk> <0x41>", "\ufffd"]
    )


def test_matches_sentencepiece_on_all_pieces_and_random_concatenations(vocabulary):
    rng = Random(1)
    pieces = [
        REFERENCE_TOKENIZER.id_to_piece(token_id)
        for token_id in range(len(REFERENCE_TOKENIZER))
    ]
    concatenations = [
        "".join(rng.choices(pieces, k=6)).replace("▁", "") for _ in range(5000)
    ]
    assert_matches_sentencepiece(
        vocabulary, [*pieces, *concatenations, "".join(concatenations)]
    )


@settings(deadline=None, max_examples=200, database=None)
@given(texts=st.lists(st.text() | st.text(" ▁abe\n😀"), max_size=4))
def test_matches_sentencepiece_on_arbitrary_text(vocabulary, texts):
    assert_matches_sentencepiece(vocabulary, texts)


def test_decode_matches_sentencepiece_on_non_canonical_id_sequences(vocabulary):
    rng = Random(2)
    edge_case_ids = [0, 1, 2, 35, 259, 28705, 272, 131, 198, 229, 243, 162, 155, 300]
    id_lists = [rng.choices(edge_case_ids, k=rng.randrange(7)) for _ in range(3000)]
    decoded = vocabulary.decode(
        pa.array([*id_lists, None], pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == [*map(REFERENCE_TOKENIZER.decode, id_lists), ""]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.decode(pa.array([[len(REFERENCE_TOKENIZER)]], pa.list_(pa.int32())))


def test_rejects_model_that_collapses_whitespace():
    normalising_proto = MODEL_PROTO + b"\x1a\x02\x20\x01"
    with pytest.raises(SettingError, match="no normalisation"):
        Vocabulary(normalising_proto)


def test_tokenize_preserves_rows_and_handles_edge_cases(spark):
    tokenizer = Tokenizer(spark)
    records = [*enumerate(EDGE_CASE_TEXTS), (1, ""), (None, prose(Random(3), 300_000))]
    docs = with_conflicting_columns(rows(spark, records), "ids", "n_tokens")
    actual = tokenize(docs, tokenizer).toArrow().to_pylist()
    assert len(actual) == len(records)
    for row in actual:
        assert row["ids"] == REFERENCE_TOKENIZER.encode(row["text"] or "")
        assert (row["n_tokens"], row["a.b"]) == (len(row["ids"]), "mine")
    assert tokenize(docs.limit(0), tokenizer).collect() == []
    decoded_df = tokenize(docs.filter("doc_id = 5"), tokenizer).select(
        tokenizer.decode(F.col("ids"))
    )
    assert decoded_df.first()[0] == EDGE_CASE_TEXTS[5]
    invalid_utf8_df = spark.sql("SELECT string(x'61ff62') AS text")
    assert tokenize(
        invalid_utf8_df, tokenizer
    ).first().ids == REFERENCE_TOKENIZER.encode(b"a\xffb")


def test_round_trip_query_matches_sentencepiece(spark, odd_dir):
    actual = collect_by_id(queries.sentencepiece_round_trip(spark, odd_dir))
    for doc in read_sample_rows(odd_dir, "documents"):
        token_ids = REFERENCE_TOKENIZER.encode(doc["text"] or "")
        assert actual.pop(doc["doc_id"]) == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(token_ids),
            "ids_sha256": sha256(",".join(map(str, token_ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(
                REFERENCE_TOKENIZER.decode(token_ids).encode()
            ).hexdigest(),
        }
    assert not actual
