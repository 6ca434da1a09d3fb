"""Test multi-pattern contamination search against a brute-force sliding-window reference."""

from random import Random

import pyarrow as pa
import pytest

from tallyweave.llm import queries
from tallyweave.llm.decontamination import (
    Searcher,
    drop_contaminated,
    find_contamination,
)
from tallyweave.specification import load_specification
from tests.compare import assert_same, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    rows,
    run_sql,
    with_conflicting_columns,
    tokenize_text,
)
from tests.tables import create_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id bigint, text string"


def reference_overlap_search(
    text: str | None, items: list[tuple], window_size: int = 10
) -> tuple:
    words = tokenize_text(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_text(item, WORD_PATTERN)
        width = min(window_size, len(item))
        windows = {
            tuple(item[i : i + width]) for i in range(len(item) - width + 1) if width
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in windows:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("seed", range(12))
def test_search_finds_all_matches_with_small_vocabulary(seed):
    rng = Random(seed)
    window_size = [3, 10, 13][seed % 3]

    def generate_text(n_words: int) -> str:
        return " ".join(
            rng.choices(["a", "B", "b", "ç", "d1"][: 3 + seed % 3], k=n_words)
        )

    items = [
        (str(n), generate_text(rng.choice([2, 5, 7, 9, 10, 11, 60]))) for n in range(8)
    ]
    texts = [generate_text(rng.randrange(700)) for _ in range(20)] + [
        item for _, item in items
    ]
    actual = Searcher(*zip(*items), window_size).search(pa.array(texts)).to_pylist()
    for row, text in zip(actual, texts, strict=True):
        assert tuple(row.values()) == reference_overlap_search(text, items, window_size)


@pytest.mark.parametrize("part_bytes", [1 << 20, 400])
def test_single_and_multi_pass_search_match_reference_on_edge_cases(spark, part_bytes):
    rng = Random(1)
    long_item = prose(rng, 40)
    other_item = prose(rng, 25)
    items = [
        (10, long_item),
        (9, long_item),
        (9, long_item),
        (None, other_item),
        (3, "Two, WORDS!"),
        (4, None),
    ]
    items += [(5, ""), (6, "?!"), (3, "漢字かな")]
    prefix = " ".join(long_item.split()[:5])
    continuation = " ".join(long_item.split()[5:14])
    texts = [
        *EDGE_CASE_TEXTS,
        other_item,
        prefix,
        continuation,
        f"{prose(rng, 200_000)} {long_item.upper()} {long_item}",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, partitions=1), "items", "n_hit"
    )
    actual = collect_by_id(
        find_contamination(
            docs, create_df(spark, ITEMS_SCHEMA, items), part_bytes=part_bytes
        )
    )
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        assert (
            row["n_words"],
            row["hit_words"],
            row["items"],
        ) == reference_overlap_search(text, items)
        assert (row["n_hit"], row["contaminated"]) == (
            len(row["hit_words"]),
            row["n_hit"] > 0,
        )


def test_drop_contaminated_preserves_columns_and_duplicates_and_handles_empty_inputs(
    spark,
):
    records = [(1, "clean"), (1, "clean"), (None, None), (2, "the answer is here")]
    docs = with_conflicting_columns(rows(spark, records), "contaminated")
    items_df = create_df(spark, ITEMS_SCHEMA, [(1, "Answer is")])
    clean_df = drop_contaminated(docs, items_df)
    assert clean_df.columns == docs.columns
    assert sorted(row.text or "" for row in clean_df.collect()) == [
        "",
        "clean",
        "clean",
    ]
    assert drop_contaminated(docs, items_df.limit(0)).count() == 4
    assert find_contamination(docs.limit(0), items_df).collect() == []


def test_query_matches_reference_sql_without_shuffle(spark, odd_dir):
    result_df = queries.benchmark_contamination(spark, odd_dir)
    assert "Exchange" not in get_query_plan(result_df)
    assert_same(
        result_df, run_sql(load_specification(queries.benchmark_contamination), odd_dir)
    )
