"""Shingle sets and a lossless prefilter that excludes most texts from the similarity join.

If more than 1 - t of a text's shingles are unique to it, it cannot be t-similar to any other text.
To find such texts, each block of texts hash-partitions its shingles into buckets, and each bucket
returns the duplicates it received. Only a fixed fraction of the hash space is shuffled, at 32 bits
per shingle. Unsampled shingles and hash collisions count as shared, so they can only cause false
positives. Shingles are deduplicated within each block so that frequent ones do not skew a bucket.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.batches import (
    ROW_BYTES,
    to_list_array,
    pack,
    split_text_batches,
    unpack,
)
from tallyweave.llm.words import (
    Words,
    sizes_to_bounds,
    extend,
    expand_ranges,
    run_starts,
    assign_buckets,
)
from tallyweave.workers import batch_by_weight, map_batches

_TEXT_BYTES_PER_BUCKET = 16 << 20
# Together with the per-row weight, this keeps a block within the 16-bit limit of 65,535 texts.
_SHINGLES_PER_BLOCK = 2_500_000
_MULTIPLE_OWNERS = 0xFFFF
_NO_ANCHOR = np.iinfo(np.int64).max


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = Words(texts)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], shingle_size - 1), 0)
    hashes = padded
    for step in range(1, shingle_size):
        hashes = extend(hashes[:-1], padded[step:])
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    hashes = hashes[
        expand_ranges(
            words.bounds[:-1] + np.arange(len(texts)) * (shingle_size - 1), counts
        )
    ]
    bounds = sizes_to_bounds(counts)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    is_first = run_starts(hashes)
    is_first[bounds[:-1][counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first)
    return hashes[distinct_indices], np.searchsorted(distinct_indices, bounds)


def screen_candidates(
    texts: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Map each (doc_id, digest, text) row to (doc_id, digest, n_shingles, anchor).

    The anchor is null if the text cannot meet the similarity threshold with any other row.
    Otherwise it is a min-hash of the text's shared shingles, so similar texts tend to have the
    same anchor.
    """
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_buckets = 4 * spark.sparkContext.defaultParallelism
    n_buckets = max(math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET), min_buckets)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    result_schema = f"doc_id {id_type}, digest binary, n_shingles long, anchor long"
    packet_schema = "bucket long, block long, shingles binary, owners binary, "
    packet_schema += f"roll array<struct<{result_schema}, unmatched long>>"

    def emit_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingled = (
            (batch.drop_columns("text"), *shingle_sets(batch["text"], shingle_size))
            for batch in split_text_batches(batches)
        )
        blocks = batch_by_weight(
            shingled, lambda s: ROW_BYTES * len(s[0]) + len(s[1]), _SHINGLES_PER_BLOCK
        )
        for block in blocks:
            yield _build_packets(
                block, n_buckets, sent_share=min(1, 2 * (100 - threshold_pct) / 100)
            )

    def assign_block_anchors(packets: pa.Table) -> pa.Table:
        return _assign_anchors(packets, threshold_pct)

    # Sort so that blocks are deterministic across task retries.
    sorted_df = texts.sortWithinPartitions("digest", "doc_id")
    packets_df = map_batches(
        sorted_df.withColumn("place", F.monotonically_increasing_id()),
        emit_packets,
        packet_schema,
    )
    shared_df = packets_df.groupBy("bucket").applyInArrow(
        _filter_shared_shingles, packet_schema
    )
    return shared_df.groupBy("block").applyInArrow(assign_block_anchors, result_schema)


def _anchors(shingles: np.ndarray, bucket_ids: np.ndarray) -> np.ndarray:
    return shingles.astype(np.int64) << 30 ^ bucket_ids


def _build_packets(
    block: list[tuple], n_buckets: int, sent_share: float
) -> pa.RecordBatch:
    """Build one packet per bucket, holding shingles and the indices of the texts that own them.

    One of the packets also carries the block's per-text metadata in ``roll``.
    """
    rows = pa.concat_batches([batch for batch, _, _ in block])
    sizes = np.concatenate([np.diff(bounds) for _, _, bounds in block])
    hashes = np.concatenate([hashes for _, hashes, _ in block])
    is_sampled = hashes.astype(np.uint8) < 256 * sent_share
    hashes, owners = (
        hashes[is_sampled],
        np.repeat(np.arange(len(rows), dtype="u2"), sizes)[is_sampled],
    )
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    shingles = hashes.astype(np.uint32)
    bucket_ids = assign_buckets(hashes, n_buckets)
    is_first = run_starts(hashes)
    is_unique = is_first & np.roll(is_first, -1)

    anchors = np.full(len(rows), _NO_ANCHOR)
    np.minimum.at(
        anchors,
        owners[~is_unique],
        _anchors(shingles[~is_unique], bucket_ids[~is_unique]),
    )
    unmatched_counts = np.bincount(owners[is_unique], minlength=len(rows))
    metadata = pa.StructArray.from_arrays(
        [rows["doc_id"], rows["digest"], sizes, anchors, unmatched_counts],
        ["doc_id", "digest", "n_shingles", "anchor", "unmatched"],
    )
    block_id = rows["place"][0].as_py()
    metadata_bucket = int.from_bytes(rows["digest"][0].as_py()) % n_buckets
    output_buckets = np.union1d(bucket_ids[run_starts(bucket_ids)], [metadata_bucket])
    bounds = np.append(
        np.searchsorted(bucket_ids[is_first], output_buckets), is_first.sum()
    )
    owners[~is_unique] = _MULTIPLE_OWNERS
    return pa.record_batch(
        {
            "bucket": output_buckets,
            "block": np.full(len(output_buckets), block_id),
            "shingles": pack(shingles[is_first], bounds),
            "owners": pack(owners[is_first], bounds),
            "roll": to_list_array(
                metadata,
                sizes_to_bounds((output_buckets == metadata_bucket) * len(metadata)),
            ),
        }
    )


def _packet_sizes(packets: pa.Table) -> np.ndarray:
    return pc.binary_length(packets["owners"]).to_numpy() // 2


def _filter_shared_shingles(packets: pa.Table) -> pa.Table:
    """Filter one bucket's packets to the shingles that also occur in another block."""
    shingles = unpack(packets["shingles"], np.uint32)
    owners = unpack(packets["owners"], np.uint16)
    sorted_keys = np.sort(
        shingles.astype(np.uint64) << 32 | np.arange(len(shingles), dtype=np.uint64)
    )
    is_first = run_starts(sorted_keys >> 32)
    shared_indices = np.sort(
        sorted_keys[~(is_first & np.roll(is_first, -1))].astype(np.uint32)
    )
    shared_indices = shared_indices[owners[shared_indices] != _MULTIPLE_OWNERS]
    bounds = np.searchsorted(shared_indices, sizes_to_bounds(_packet_sizes(packets)))
    columns = {
        "shingles": pack(shingles[shared_indices], bounds),
        "owners": pack(owners[shared_indices], bounds),
    }
    return pa.table(
        {name: columns.get(name, packets[name]) for name in packets.column_names}
    )


def _assign_anchors(packets: pa.Table, threshold_pct: int) -> pa.Table:
    metadata = pa.Table.from_struct_array(pc.list_flatten(packets["roll"]))
    owners = unpack(packets["owners"], np.uint16)
    bucket_ids = np.repeat(packets["bucket"].to_numpy(), _packet_sizes(packets))
    anchors = metadata["anchor"].to_numpy().copy()
    sizes = metadata["n_shingles"].to_numpy()
    np.minimum.at(
        anchors, owners, _anchors(unpack(packets["shingles"], np.uint32), bucket_ids)
    )
    unique_counts = metadata["unmatched"].to_numpy() - np.bincount(
        owners, minlength=len(metadata)
    )
    is_pruned = (100 * (sizes - unique_counts) < threshold_pct * sizes) | (sizes == 0)
    result = metadata.select(["doc_id", "digest", "n_shingles"])
    return result.append_column("anchor", pa.array(anchors, mask=is_pruned))
