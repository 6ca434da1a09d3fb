"""Test the token-group similarity join against pairwise comparison of shingle sets."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyweave.llm import queries
from tallyweave.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tallyweave.llm.shingles import screen_candidates
from tallyweave.llm.token_groups import MAX_MEMBERS, Group
from tests.compare import has_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    rows,
    read_sample_rows,
    with_conflicting_columns,
    tokenize_text,
)


def reference_jaccard_join(
    records: list[tuple], shingle_size: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row_index, (_, text) in enumerate(records):
        words = tokenize_text(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append({tuple(words[i : i + shingle_size]) for i in starts})
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(row_index)
    neighbours = []
    for a, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            b for shingle in shingles for b in inverted_index[shingle] if b != a
        )
        union_sizes = {
            b: len(shingles) + len(shingle_sets[b]) - n for b, n in overlaps.items()
        }
        neighbours.append(
            {
                b
                for b, n in overlaps.items()
                if 100 * n >= threshold_pct * union_sizes[b]
            }
        )
    component_ids = {}
    for a in range(len(records)):
        visited, frontier = set(), {a} - component_ids.keys()
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[b] for b in frontier)) - visited
        doc_ids = [records[b][0] for b in visited if records[b][0] is not None]
        component_ids |= dict.fromkeys(visited, min(doc_ids, default=None))
    return [
        (record[0], len(shingle_sets[a]), component_ids[a], len(neighbours[a]))
        for a, record in enumerate(records)
    ]


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_query_matches_reference_on_sample_corpus(spark, odd_dir):
    records = [
        (doc["doc_id"], doc["text"]) for doc in read_sample_rows(odd_dir, "documents")
    ]
    assert has_same_rows(
        queries.jaccard_components(spark, odd_dir), reference_jaccard_join(records)
    )


def test_clustering_handles_large_clusters_chains_boilerplate_and_edge_cases(strained):
    rng = Random(1)
    base_text = prose(rng, 100)
    boilerplate = prose(rng, 60)
    long_text = prose(rng, 60_000)
    chain_words = prose(rng, 500).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\nWORDS",
        long_text,
        apply_random_edits(rng, long_text, 900),
    ]
    texts += [
        apply_random_edits(rng, base_text, rng.randrange(4))
        for _ in range(3 * MAX_MEMBERS)
    ]
    texts += [f"{boilerplate} {prose(rng, rng.randint(3, 25))}" for _ in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 10)]
    # The first pair shares six of seven shingles, exactly at the threshold; the second is below it.
    texts += [
        "a b c d e f g h i j k",
        "b c d e f g h i j k l",
        "m n o p q r s",
        "n o p q r s t",
    ]
    records = [
        *enumerate(texts),
        (4, "one"),
        (None, base_text),
        (None, "alone"),
        (5, "same id"),
    ]
    docs = with_conflicting_columns(
        rows(strained, records, partitions=5), "digest", "anchor", "component_id"
    )
    assert has_same_rows(cluster_near_duplicates(docs), reference_jaccard_join(records))


@pytest.mark.parametrize(("width", "percent"), [(1, 80), (2, 40)])
def test_clustering_handles_short_texts_with_only_frequent_shingles(
    spark, width, percent
):
    rng = Random(width)
    vocabulary = "abcdefghijklmnop"
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 9))) for _ in range(400)]
    result_df = cluster_near_duplicates(make_documents(spark, texts), width, percent)
    assert has_same_rows(
        result_df, reference_jaccard_join(list(enumerate(texts)), width, percent)
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rng = Random(2)
    text, other_text = prose(rng, 80), prose(rng, 80)
    expected = [
        (3, text),
        (8, None),
        (9, ""),
        (9, ""),
        (None, other_text),
        (7, "unique"),
    ]
    duplicates = [
        (3, text),
        (4, apply_random_edits(rng, text, 1)),
        (None, text),
        (None, other_text),
        (7, text),
    ]
    docs = with_conflicting_columns(
        rows(spark, expected + duplicates), "digest", "leads"
    )
    result_df = drop_near_duplicates(docs)
    assert result_df.columns == docs.columns
    assert has_same_rows(result_df, [(*record, *["mine"] * 4) for record in expected])


def test_clustering_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []


def test_screen_candidates_excludes_texts_sharing_only_boilerplate(spark):
    rng = Random(3)
    boilerplate = prose(rng, 20)
    texts = [f"{boilerplate} {prose(rng, 200)}" for _ in range(50)]
    docs = make_documents(spark, [*texts, texts[7]]).withColumn(
        "digest", F.unhex(F.md5("text"))
    )
    candidates_df = screen_candidates(docs, 5, 75).filter("anchor IS NOT NULL")
    assert has_same_rows(candidates_df.select("doc_id"), [(7,), (50,)])


def test_group_is_pruned_when_similarity_bound_is_below_threshold():
    class FailOnAccessArray(np.ndarray):
        def __getitem__(self, _):
            pytest.fail("the group was opened")

    ones = np.ones((1, 10), bool)
    query_group = Group(0, np.ones(1, int), np.arange(10), ones)
    assert not list(
        query_group.links_to(
            Group(
                1, query_group.copies, np.arange(3, 13), ones.view(FailOnAccessArray)
            ),
            75,
        )
    )
    similar_group = Group(1, np.array([4]), np.arange(1, 11), ones)
    assert list(query_group.links_to(similar_group, 75)) == [(0, 0, 4), (1, 0, 1)]
