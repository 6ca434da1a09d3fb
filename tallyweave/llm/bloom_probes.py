"""Distributed word and n-gram lookups against a sharded Bloom filter.

Texts are stored in compressed blocks. Each block sends its distinct keys to their shards, and the
responses preserve request order, so they can omit the keys. A Python worker holds one block or one
shard in memory at a time, regardless of corpus and filter size.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.batches import pack, chunk_slices, split_text_batches
from tallyweave.llm.bloom_counts import (
    Counts,
    DistinctKeys,
    hash_ngrams,
    shard_bounds,
    hash_tokens,
)
from tallyweave.llm.words import sizes_to_bounds, to_buffers, run_starts
from tallyweave.workers import batch_by_weight, map_batches

BLOCK_BYTES = 4 << 20

_REQUEST_BYTES = 128 << 10
_EMPTY_SHARD = {"cells": b"", "words": b"", "word_counts": b""}


class Probes:
    """The distinct words and n-grams to look up for batches of ``doc_id`` and ``text``."""

    def __init__(self, batches: Iterable[pa.RecordBatch], order: int):
        self._ids, tokens, self._bounds = zip(
            *((batch["doc_id"], *hash_tokens(batch["text"])) for batch in batches)
        )
        self.ngrams = DistinctKeys(
            np.hstack(
                [hash_ngrams(*batch, order) for batch in zip(tokens, self._bounds)]
            ).ravel()
        )
        self.words = DistinctKeys(np.concatenate(tokens))

    def answered(self, word_counts: np.ndarray, levels: np.ndarray) -> Iterator[tuple]:
        """Yield each batch's doc ids, text offsets, and per-token word counts and n-gram levels."""
        word_counts = self.words.spread(word_counts)
        levels = self.ngrams.spread(levels).reshape(-1, len(word_counts))
        batch_bounds = sizes_to_bounds([bounds[-1] for bounds in self._bounds])
        for ids, bounds, (start, end) in zip(
            self._ids, self._bounds, pairwise(batch_bounds)
        ):
            yield ids, bounds, word_counts[start:end], levels[:, start:end]


def build_text_blocks(texts_df: DataFrame) -> DataFrame:
    """Pack documents into rows with a compressed ``texts`` payload and a ``block`` id.

    The ids are non-deterministic, so materialize the result before using it.
    """

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for chunks in batch_by_weight(
            split_text_batches(batches), lambda chunk: chunk.nbytes, BLOCK_BYTES
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunks[0].schema, options=options) as writer:
                writer.write_table(pa.Table.from_batches(chunks))
            yield pa.record_batch({"texts": [sink.getvalue().to_pybytes()]})

    blocks_df = map_batches(texts_df, compress, "texts binary")
    return blocks_df.withColumn("block", F.monotonically_increasing_id())


def query_shards(
    blocks_df: DataFrame, shards_df: DataFrame, order: int, num_shards: int
) -> DataFrame:
    """Return each block row followed by its shard responses, as input for ``read_responses``."""
    requests_df = map_batches(
        blocks_df,
        lambda batches: _build_requests(batches, order, num_shards),
        "shard long, block long, words binary, ngrams binary",
    )
    responses_df = map_batches(
        _colocate_packets(shards_df.drop("n_tokens"), requests_df, "shard", "block"),
        _build_responses,
        "block long, shard long, word_counts binary, levels binary",
    )
    return _colocate_packets(blocks_df, responses_df, "block", "shard")


def read_responses(batches: Iterable[pa.RecordBatch], order: int) -> Iterator[tuple]:
    """Yield the ``Probes.answered`` results for every block in a ``query_shards`` partition."""
    for group in _group_sorted_batches(batches, "block"):
        table = pa.Table.from_batches(group)
        word_counts, _ = _unpack_with_bounds(
            table["word_counts"][1:].combine_chunks(), np.int64
        )
        levels, _ = _unpack_with_bounds(table["levels"][1:].combine_chunks(), np.uint8)
        yield from _load_probes(table["texts"][0], order).answered(word_counts, levels)


def _colocate_packets(
    targets_df: DataFrame, packets_df: DataFrame, key_col: str, sender_col: str
) -> DataFrame:
    """Partition packets with their target row, which sorts first because its sender is null."""
    combined_df = packets_df.unionByName(targets_df, allowMissingColumns=True)
    return combined_df.repartition(key_col).sortWithinPartitions(key_col, sender_col)


def _group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group batch slices by ``key_col``. The input must already be sorted by that column."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(batch[key_col].to_numpy())), len(batch)]
        )
    )
    return (
        group for _, group in groupby(slices, lambda rows: rows[key_col][0].as_py())
    )


def _unpack_with_bounds(
    packets: pa.Array, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``pack``, returning the flat values and their offsets."""
    data, bounds = to_buffers(packets)
    return data.view(dtype), bounds // np.dtype(dtype).itemsize


def _load_probes(texts: pa.BinaryScalar, order: int) -> Probes:
    return Probes(pa.ipc.open_stream(texts.as_buffer()), order)


def _build_requests(
    batches: Iterable[pa.RecordBatch], order: int, num_shards: int
) -> Iterator[pa.RecordBatch]:
    def pack_requests(block_id: pa.Scalar, probes: Probes) -> pa.RecordBatch:
        shard_ids, word_bounds, ngram_bounds = shard_bounds(
            num_shards, probes.words.keys, probes.ngrams.keys
        )
        return pa.record_batch(
            {
                "shard": shard_ids,
                "block": pa.repeat(block_id, len(shard_ids)),
                "words": pack(probes.words.keys, word_bounds),
                "ngrams": pack(probes.ngrams.keys.astype(np.uint32), ngram_bounds),
            }
        )

    for batch in batches:
        for block_id, texts in zip(batch["block"], batch["texts"]):
            yield pack_requests(block_id, _load_probes(texts, order))


def _build_responses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in _group_sorted_batches(batches, "shard"):
        first_batch = next(group)
        if first_batch["block"][0].is_valid:
            shard = Counts.of_shard(_EMPTY_SHARD)
        else:
            shard = Counts.of_shard(*first_batch[:1].to_pylist())
            first_batch = first_batch[1:]
        for requests in chain([first_batch], group):
            for chunk in chunk_slices(requests["ngrams"], _REQUEST_BYTES):
                yield _answer(shard, requests[chunk])


def _answer(shard: Counts, requests: pa.RecordBatch) -> pa.RecordBatch:
    words, word_bounds = _unpack_with_bounds(requests["words"], np.uint64)
    ngrams, ngram_bounds = _unpack_with_bounds(requests["ngrams"], np.uint32)
    return pa.record_batch(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "word_counts": pack(shard.of_words(words), word_bounds),
            "levels": pack(shard.levels(ngrams.astype(np.uint64)), ngram_bounds),
        }
    )
