"""Detect benchmark passages in documents using word-level Wu-Manber multi-pattern search.

Each cursor hashes the last block of words in its current window. A shift table gives the distance
it can skip without missing a match, so most words are never hashed. When the shift is zero, the
patterns ending in that block are filtered by their first block, and the remaining candidates are
compared with the text byte by byte (Wu and Manber, 1994).

Documents are not shuffled. The patterns are broadcast in size-limited parts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.batches import make_chunked_udf, slices_by_size, to_list_array
from tallyweave.llm.expressions import temp_column_name, with_fields
from tallyweave.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    sizes_to_bounds,
    extend,
    expand_ranges,
    assign_buckets,
)
from tallyweave.scratch import materialize
from tallyweave.workers import batch_by_weight

WINDOW = 10
PART_BYTES = 16 << 20

_SEARCH_RESULT_TYPE = (
    "struct<n_words: long, hit_words: array<int>, items: array<string>>"
)
# Cursors start this many words apart and advance together, one vectorised operation per step.
_LANE = 128
_COMPARISONS_PER_BATCH = 1 << 20


class _Patterns:
    """Wu-Manber tables for patterns of one length.

    Lengths are kept separate because the shortest pattern would otherwise limit every shift.
    """

    def __init__(self, words: Words, starts: np.ndarray, length: int):
        self.length = length
        self.block = min(3, math.ceil(length / 3))
        tokens = words.spelling(expand_ranges(starts, np.full(len(starts), length)))
        encoded = tokens.dictionary_encode().indices.to_numpy().view(f"V{4 * length}")
        _, first_idx, pattern_ids = np.unique(
            encoded, return_index=True, return_inverse=True
        )
        self.starts = starts[first_idx]
        pattern_item_pairs = np.unique(pattern_ids << 32 | words.text_of(starts))
        self.items = (pattern_item_pairs & 0xFFFFFFFF).astype(np.int32)
        self.item_bounds = sizes_to_bounds(np.bincount(pattern_item_pairs >> 32))

        max_shift = length - self.block + 1
        self.shifts = np.full(
            16 * len(self.starts) + 1024, min(max_shift, 255), np.uint8
        )
        for offset in range(max(0, max_shift - 255), max_shift):
            self.shifts[self._slots(words, self.starts + offset)] = (
                max_shift - 1 - offset
            )
        keys = self._bucket_keys(words, self.starts)
        self.by_bucket = np.argsort(keys).astype(np.int32)
        self.bucket_keys = keys[self.by_bucket]

    def _slots(self, words: Words, starts: np.ndarray) -> np.ndarray:
        hashes = words.hashes(starts)
        for offset in range(1, self.block):
            hashes = extend(hashes, words.hashes(starts + offset))
        return assign_buckets(hashes, len(self.shifts))

    def _bucket_keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        suffix = self._slots(words, starts + self.length - self.block)
        return suffix << 32 | self._slots(words, starts)

    def _stops(self, words: Words) -> np.ndarray:
        """Return the start positions of candidate windows: zero shift and within a single text."""
        num_windows = max(0, len(words) - self.length + 1)
        cursors = np.arange(0, num_windows, _LANE)
        limits = np.minimum(cursors + _LANE, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(words, cursors + self.length - self.block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        starts = np.concatenate(candidates)
        return starts[words.text_of(starts) == words.text_of(starts + self.length - 1)]

    def occurrences(
        self, words: Words, pattern_words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (start positions, pattern ids) for the matches in ``words``.

        ``pattern_words`` must be the words that the patterns were built from.
        """
        candidates = self._stops(words)
        keys = self._bucket_keys(words, candidates)
        bucket_starts = np.searchsorted(self.bucket_keys, keys)
        sizes = np.searchsorted(self.bucket_keys, keys, "right") - bucket_starts
        for chunk in slices_by_size(sizes, _COMPARISONS_PER_BATCH):
            starts = np.repeat(candidates[chunk], sizes[chunk])
            patterns = self.by_bucket[expand_ranges(bucket_starts[chunk], sizes[chunk])]
            for offset in range(self.length):
                expected = pattern_words.spelling(self.starts[patterns] + offset)
                is_match = np.asarray(
                    pc.equal(words.spelling(starts + offset), expected)
                )
                starts = starts[is_match]
                patterns = patterns[is_match]
            yield starts, patterns


class Searcher:
    """Searches texts for benchmark n-grams of ``window`` words. Shorter items must match whole."""

    def __init__(
        self, item_ids: list[str | None], texts: list[str], window: int = WINDOW
    ):
        self._item_ids = pa.array(item_ids, pa.string())
        self._words = words = Words(
            pa.array(texts, pa.large_string()), NOT_ALPHANUMERIC
        )
        lengths = np.minimum(words.counts, window)
        self._tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            items = np.flatnonzero(lengths == length)
            starts = expand_ranges(
                words.bounds[items], words.counts[items] - length + 1
            )
            self._tables.append(_Patterns(words, starts, length))

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count, matched word positions and matched item ids."""
        words = Words(texts, NOT_ALPHANUMERIC)
        is_hit = np.zeros(len(words), bool)
        text_item_pairs = [np.empty(0, np.int64)]
        for table in self._tables:
            for starts, patterns in table.occurrences(words, self._words):
                for offset in range(table.length):
                    is_hit[starts + offset] = True
                text_pattern_pairs = np.unique(words.text_of(starts) << 32 | patterns)
                text_idx, pattern_idx = np.divmod(text_pattern_pairs, 1 << 32)
                item_starts = table.item_bounds[pattern_idx]
                sizes = table.item_bounds[pattern_idx + 1] - item_starts
                for chunk in slices_by_size(sizes, _COMPARISONS_PER_BATCH):
                    items = table.items[expand_ranges(item_starts[chunk], sizes[chunk])]
                    text_item_pairs.append(
                        np.unique(
                            np.repeat(text_idx[chunk], sizes[chunk]) << 32 | items
                        )
                    )

        text_idx, item_idx = np.divmod(
            np.unique(np.concatenate(text_item_pairs)), 1 << 32
        )
        hits = np.flatnonzero(is_hit)
        positions = (hits - words.bounds[words.text_of(hits)]).astype(np.int32)
        columns = {
            "n_words": pa.array(words.counts),
            "hit_words": to_list_array(positions, np.searchsorted(hits, words.bounds)),
            "items": to_list_array(
                self._item_ids.take(item_idx),
                np.searchsorted(text_idx, range(len(texts) + 1)),
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _build_searchers(
    benchmark: DataFrame, window: int, part_bytes: int
) -> Iterator[Searcher]:
    items_df = benchmark.filter("text <> ''").select(
        F.col("item_id").cast("string"),
        "text",
        (F.octet_length("text") + 64).alias("size"),
    )
    # The driver fetches one partition at a time, so none should be much larger than part_bytes.
    num_parts = math.ceil((items_df.agg(F.sum("size")).first()[0] or 0) / part_bytes)
    if num_parts == 0:
        yield Searcher([], [], window)
    rows = (
        items_df.repartition(num_parts) if num_parts > 1 else items_df
    ).toLocalIterator()
    for part in batch_by_weight(rows, lambda row: row.size, part_bytes):
        yield Searcher(
            [row.item_id for row in part], [row.text for row in part], window
        )


def _add_search_results(
    docs: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> tuple[DataFrame, str]:
    """Add a ``_SEARCH_RESULT_TYPE`` column and return the DataFrame and the column's name."""
    spark = docs.sparkSession
    result_col = temp_column_name()
    part_col = temp_column_name()

    def build_search_expr(searcher: Searcher) -> Column:
        searcher_bc = spark.sparkContext.broadcast(searcher)
        return make_chunked_udf(
            spark, lambda texts: searcher_bc.value.search(texts), _SEARCH_RESULT_TYPE
        )("text")

    searchers = _build_searchers(benchmark, window, part_bytes)
    docs = docs.withColumn(result_col, build_search_expr(next(searchers)))
    for searcher in searchers:
        merged = F.col(result_col)
        for field in ("hit_words", "items"):
            union = F.array_union(F.col(result_col)[field], F.col(part_col)[field])
            merged = merged.withField(field, union)
        searched_df = materialize(docs).withColumn(
            part_col, build_search_expr(searcher)
        )
        docs = searched_df.withColumn(result_col, merged).drop(part_col)
    return docs, result_col


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Flag the words in each ``text`` that overlap a ``benchmark`` (item_id, text) item.

    A match is ``window`` consecutive words of an item, or the whole item if it is shorter. Words
    are runs of ASCII letters, digits and non-ASCII characters; ASCII case is ignored. Adds
    ``n_words``, ``hit_words`` (zero-based positions), ``n_hit``, ``items`` (distinct matched ids,
    as sorted strings) and ``contaminated``, overwriting any columns with those names. A benchmark
    larger than ``part_bytes`` takes one pass over the documents per part, with the same result.

    Null and empty texts have no words: such documents are clean and such items match nothing. An
    item with a null id still matches but is omitted from ``items``. Duplicate documents are
    preserved, duplicate items count once, and either DataFrame may be empty.
    """
    searched_df, result_col = _add_search_results(docs, benchmark, window, part_bytes)
    result = F.col(result_col)
    report = F.struct(
        result["n_words"].alias("n_words"),
        F.sort_array(result["hit_words"]).alias("hit_words"),
        F.size(result["hit_words"]).cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.array_compact(result["items"]))).alias("items"),
        (F.size(result["hit_words"]) > 0).alias("contaminated"),
    )
    return with_fields(searched_df, report).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the schema unchanged."""
    searched_df, result_col = _add_search_results(docs, benchmark, window, part_bytes)
    return searched_df.filter(F.size(F.col(result_col)["hit_words"]) == 0).drop(
        result_col
    )
