"""Tests comparing the array and expression helpers with plain Python equivalents."""

from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyweave.llm import expressions
from tallyweave.llm.batches import slices_by_size
from tallyweave.llm.words import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, tokenize_text


def test_tokenization_matches_regex_and_hashes_depend_only_on_spelling():
    similar_words = [
        letter.join(["q" * n, "r" * (70 - n)]) for n in range(70) for letter in "ab"
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(Random(1), 900),
        " ".join(similar_words),
        "a a\x00 a\x00\x00",
        "end",
    ]
    words = Words(pa.array(["left out", *texts])[1:])
    expected = [word.encode() for text in texts for word in tokenize_text(text)]
    assert words.counts.tolist() == [len(tokenize_text(text)) for text in texts]
    assert words.spelling(np.arange(len(words))).to_pylist() == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_slices_cover_input_and_end_after_oversized_element():
    assert list(slices_by_size(np.array([4, 4, 4, 50, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
    assert list(slices_by_size(np.array([], int), 10)) == []


def test_prefix_scan_computes_running_sums_for_any_length(spark):
    arrays = [list(range(3, 3 + n)) for n in (0, 1, 2, 3, 8, 9, 100)]
    df = spark.createDataFrame(pa.table({"values": arrays}))
    sums = df.select(
        expressions.prefix_scan(F.col("values"), lambda a, b: a + b)
    ).collect()
    assert [row[0] for row in sums] == [list(accumulate(values)) for values in arrays]


def test_lookup_returns_value_or_null_for_missing_key(spark):
    entries = {f"clé {n}": n for n in range(50)}
    lookup = expressions.make_lookup(entries, "int")
    actual = spark.range(100).select(lookup(F.format_string("clé %d", "id"))).collect()
    assert [row[0] for row in actual] == [*range(50), *[None] * 50]
