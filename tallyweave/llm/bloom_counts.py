"""N-gram counts for a corpus, stored in a log-frequency Bloom filter (Talbot and Osborne, 2007).

A count c is quantised to the level 1 + floor(log2 c), and the n-gram is inserted once for each
level up to its own. A lookup probes levels 1, 2, ... until the first miss. It never underestimates
the level, and the probability of overestimating decays geometrically. All bits of an entry lie in
one 64-bit cell, so each probe needs a single memory access.

The filter is hash-partitioned into shards, whose number grows with the corpus. Each task
pre-aggregates its n-grams and packs them per shard before the shuffle, so frequent n-grams do not
cause skew. Unigrams are also counted exactly, keyed by their 64-bit hashes.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyweave.llm.batches import pack, split_text_batches, unpack
from tallyweave.llm.words import (
    Words,
    sizes_to_bounds,
    extend,
    mix,
    run_starts,
    assign_buckets,
)
from tallyweave.workers import batch_by_weight, map_batches

# End-of-text marker, also used to pad the n-gram context at the start of a text.
END_TOKEN = np.uint64(0x5BD1E9955BD1E995)
SHARD_SCHEMA = (
    "shard long, cells binary, words binary, word_counts binary, n_tokens long"
)

_PACKET_SCHEMA = "shard long, words binary, word_counts binary, singles binary, repeats binary, counts binary"
_TOKENS_PER_FLUSH = 1_500_000
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_HALF_BITS = np.uint64(32)
_TWO_BIT_MASKS = np.array(
    [1 << (code >> 6) | 1 << (code & 63) for code in range(4096)], np.uint64
)


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes, with ``END_TOKEN`` appended to each text, and the text offsets."""
    words = Words(texts)
    tokens = np.insert(words.hashes(), words.bounds[1:], END_TOKEN)
    return tokens, words.bounds + np.arange(len(texts) + 1)


def previous(
    values: np.ndarray, bounds: np.ndarray, fill_value: float | np.uint64
) -> np.ndarray:
    """Lag ``values`` by one token within each text, using ``fill_value`` for the first token."""
    shifted = np.roll(values, 1)
    shifted[bounds[:-1]] = fill_value
    return shifted


def hash_ngrams(tokens: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """Hash the n-grams ending at each token. Row n - 2 holds the n-grams of length n."""
    rows = [tokens]
    for length in range(2, order + 1):
        rows.append(
            extend(previous(rows[-1], bounds, END_TOKEN) + np.uint64(length), tokens)
        )
    return np.stack(rows[1:])


class DistinctKeys:
    """Keys deduplicated to avoid repeated lookups, and ordered by shard.

    Keys are sorted by their upper 32 bits and original index, so a few duplicates may remain when
    different keys share their upper 32 bits.
    """

    def __init__(self, keys: np.ndarray):
        sort_keys = keys & ~_LOW_32_MASK
        sort_keys |= np.arange(len(keys), dtype=np.uint32)
        sort_keys.sort()
        sort_keys &= _LOW_32_MASK
        self._places = sort_keys.view(np.int64)
        keys = keys[self._places]
        self._starts = run_starts(keys)
        self.keys = keys[self._starts]

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per deduplicated key to one value per input key, in input order."""
        expanded = np.empty(len(self._places), values.dtype)
        expanded[self._places] = values[np.cumsum(self._starts) - 1]
        return expanded


def shard_bounds(num_shards: int, *sorted_keys: np.ndarray) -> list[np.ndarray]:
    """Return the ids of the shards the keys map to, followed by their offsets in each key array."""
    count = np.uint64(num_shards)
    min_prefixes = (
        (np.arange(num_shards, dtype=np.uint64) << _HALF_BITS) + count - np.uint64(1)
    ) // count
    bounds = [
        np.append(np.searchsorted(keys, min_prefixes << _HALF_BITS), len(keys))
        for keys in sorted_keys
    ]
    shard_ids = np.flatnonzero(np.diff(sum(bounds)))
    return [
        shard_ids,
        *(offsets[np.append(shard_ids, num_shards)] for offsets in bounds),
    ]


def _bloom_positions(
    keys: np.ndarray, level: int, num_cells: int | np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each key's cell index within its shard and its four-bit mask for the given level."""
    hashes = mix(keys & _LOW_32_MASK | np.uint64(level << 32))
    signed = hashes.view(np.int64)
    return (
        assign_buckets(hashes, num_cells),
        _TWO_BIT_MASKS[signed & 4095] | _TWO_BIT_MASKS[signed >> 12 & 4095],
    )


@dataclass(frozen=True)
class Counts:
    """An in-memory subset of the shards. Shard ``held[i]`` starts at cell ``cell_bounds[i]``."""

    shards: int
    held: np.ndarray
    cell_bounds: np.ndarray
    cells: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray

    @classmethod
    def of(cls, rows: Iterable[Mapping], num_shards: int) -> "Counts":
        """Build from ``SHARD_SCHEMA`` rows. Only keys in those shards may be looked up."""
        rows = sorted(rows, key=lambda row: row["shard"])
        dtypes = {"cells": np.uint64, "words": np.uint64, "word_counts": np.int64}
        return cls(
            num_shards,
            np.array([row["shard"] for row in rows]),
            sizes_to_bounds([len(row["cells"]) // 8 for row in rows]),
            *(
                np.frombuffer(b"".join(row[c] for row in rows), t)
                for c, t in dtypes.items()
            ),
        )

    @classmethod
    def of_shard(cls, row: Mapping) -> "Counts":
        """Build from a single shard, where n-gram lookups need only the hash's lower 32 bits."""
        return cls.of([{**row, "shard": 0}], 1)

    def of_words(self, words: np.ndarray) -> np.ndarray:
        """Return the exact count of each word."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        indices = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[indices] == words, self.word_counts[indices], 0)

    def levels(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's level (0 if absent) by probing until the first miss."""
        shard_idx = np.searchsorted(self.held, assign_buckets(ngrams, self.shards))
        starts = self.cell_bounds[shard_idx]
        sizes = np.diff(self.cell_bounds)[shard_idx]
        levels = np.zeros(len(ngrams), np.uint8)
        active = np.flatnonzero(sizes)
        for level in range(1, 64):
            cell_idx, masks = _bloom_positions(ngrams[active], level, sizes[active])
            active = active[self.cells[starts[active] + cell_idx] & masks == masks]
            if not len(active):
                break
            levels[active] = level
        return levels


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of the count range that each level represents."""
    return np.array([0, *((3 * 2.0**power - 1) / 2 for power in range(63))])[levels]


def count_ngrams(
    texts_df: DataFrame, order: int, num_shards: int, bits_per_entry: int
) -> DataFrame:
    """Count the n-grams in ``text`` and return one ``SHARD_SCHEMA`` row per non-empty shard."""

    def pre_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = (
            hash_tokens(chunk["text"]) for chunk in split_text_batches(batches)
        )
        for chunks in batch_by_weight(
            tokenized, lambda chunk: len(chunk[0]), _TOKENS_PER_FLUSH
        ):
            yield _build_packets(
                *_count_keys(np.concatenate([tokens for tokens, _ in chunks])),
                *_count_keys(
                    np.concatenate(
                        [hash_ngrams(*chunk, order).ravel() for chunk in chunks]
                    )
                ),
                num_shards,
            )

    def merge_packets(packets: pa.Table) -> pa.Table:
        return _build_shard(packets, bits_per_entry)

    packets_df = map_batches(texts_df.select("text"), pre_aggregate, _PACKET_SCHEMA)
    return packets_df.groupBy("shard").applyInArrow(merge_packets, SHARD_SCHEMA)


def _count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys.sort()
    starts = run_starts(keys)
    counts = np.diff(np.flatnonzero(np.append(starts, True)).astype(np.uint32))
    return keys[starts], counts


def _build_packets(
    words: np.ndarray,
    word_counts: np.ndarray,
    ngrams: np.ndarray,
    counts: np.ndarray,
    num_shards: int,
) -> pa.RecordBatch:
    """Pack partial counts into one row per shard.

    Within a shard, n-gram hashes are truncated to 32 bits. The resulting collisions are far rarer
    than the filter's own false positives.
    """
    singles = ngrams[counts == 1]
    repeats = ngrams[counts > 1]
    shard_ids, word_bounds, single_bounds, repeat_bounds = shard_bounds(
        num_shards, words, singles, repeats
    )
    return pa.record_batch(
        {
            "shard": shard_ids,
            "words": pack(words, word_bounds),
            "word_counts": pack(word_counts, word_bounds),
            "singles": pack(singles.astype(np.uint32), single_bounds),
            "repeats": pack(repeats.astype(np.uint32), repeat_bounds),
            "counts": pack(counts[counts > 1], repeat_bounds),
        }
    )


def _sum_by_key(
    sorted_keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(run_starts(sorted_keys))
    return sorted_keys[starts], np.add.reduceat(counts, starts, dtype=np.int64)


def _build_shard(packets: pa.Table, bits_per_entry: int) -> pa.Table:
    words = unpack(packets["words"], np.uint64)
    sort_idx = np.argsort(words)
    words, word_counts = _sum_by_key(
        words[sort_idx], unpack(packets["word_counts"], np.uint32)[sort_idx]
    )

    singles, repeats, counts = (
        unpack(packets[name], np.uint32) for name in ("singles", "repeats", "counts")
    )
    packed = np.concatenate([singles, repeats], dtype=np.uint64) << _HALF_BITS
    packed[: len(singles)] |= np.uint64(1)
    packed[len(singles) :] |= counts
    packed.sort()
    ngrams, counts = _sum_by_key(
        (packed >> _HALF_BITS).astype(np.uint32), packed.astype(np.uint32)
    )
    levels = np.frexp(counts)[1]
    cells = np.zeros(-(-int(levels.sum()) * bits_per_entry // 64), np.uint64)
    for start in range(0, len(ngrams), 1 << 18):
        keys = ngrams[start : start + (1 << 18)]
        key_levels = levels[start : start + (1 << 18)]
        for level in range(1, key_levels.max() + 1):
            keys = keys[key_levels >= level]
            key_levels = key_levels[key_levels >= level]
            np.bitwise_or.at(
                cells, *_bloom_positions(keys.astype(np.uint64), level, len(cells))
            )
    return pa.table(
        {
            "shard": packets["shard"][:1],
            "cells": [cells.tobytes()],
            "words": [words.tobytes()],
            "word_counts": [word_counts.tobytes()],
            "n_tokens": [int(word_counts.sum())],
        }
    )
