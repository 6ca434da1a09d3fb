"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

The model interpolates: P(w | h) = (c(hw) + s P(w | shorter h)) / (c(h) + s), down to add-one
smoothed unigrams. As in Witten-Bell smoothing, s is the number of distinct words that follow h; it
is estimated from c(h) by Heaps' law instead of being stored. An n-gram's count is capped by the
counts of its lower-order n-grams, which corrects most of the filter's errors.

A filter within ``broadcast_bytes`` is broadcast, so scoring needs no shuffle. A larger one stays
sharded, and each text block's distinct probes are shuffled to the shards. The scores are the same.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.errors import SettingError
from tallyweave.llm import bloom_counts, bloom_probes
from tallyweave.llm.batches import split_text_batches
from tallyweave.llm.bloom_counts import Counts, previous
from tallyweave.llm.words import assign_buckets
from tallyweave.scratch import materialize, releasing_shuffles
from tallyweave.workers import release_worker_memory, batch_by_weight, map_batches

BROADCAST_BYTES = 256 << 20
TEXT_BYTES_PER_SHARD = 8 << 20

_MIN_SHARDS = 32
_PART_BYTES = 16 << 20
# Each shard or block is a multi-megabyte row that compresses poorly. Spark reads thousands of rows
# from a file at once, and a compression codec would hold off-heap buffers for whole pages of them.
_LARGE_ROW_WRITE_OPTIONS = {
    "maxRecordsPerFile": 8,
    "compression": "none",
    "parquet.page.size.row.check.min": 1,
}
_TURNS = 3
_HEAPS_FACTOR, _HEAPS_POWER = 6.0, 0.8
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class Statistics:
    """Model dimensions and corpus totals needed for scoring, in addition to the counts."""

    order: int
    shards: int
    n_texts: int
    n_tokens: int
    n_distinct: int

    def score(
        self,
        doc_ids: pa.Array,
        offsets: np.ndarray,
        word_counts: np.ndarray,
        levels: np.ndarray,
    ):
        """Return a batch of ids and ``_SCORE_SCHEMA`` columns from word counts and n-gram levels."""
        counts = word_counts
        unigram_probs = probs = (word_counts + 1) / (
            self.n_tokens + self.n_distinct + 1
        )
        for expected in map(bloom_counts.expected_counts, levels):
            context_counts = previous(counts, offsets, self.n_texts)
            counts = np.minimum(expected, np.minimum(counts, context_counts))
            n_successors = _HEAPS_FACTOR * np.maximum(context_counts, 1) ** _HEAPS_POWER
            probs = (counts + n_successors * probs) / (context_counts + n_successors)
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat(
                    word_counts > 0, offsets[:-1], dtype=np.int64
                ),
                "base_score": np.add.reduceat(np.log10(unigram_probs), offsets[:-1]),
                "score": np.add.reduceat(np.log10(probs), offsets[:-1]),
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    """A table of Bloom filter shards in the scratch directory, with its byte size and statistics."""

    table: DataFrame
    size: int
    statistics: Statistics

    def score(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Score each row of ``docs`` (doc_id, text); other columns are ignored.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
        (log10 probability under add-one smoothed unigrams) and ``score`` (under the n-gram model).
        A null or empty text is a single end token. Ids may be null or duplicated, and the input
        may be empty.
        """
        texts = docs.select("doc_id", "text")
        id_type = texts.schema["doc_id"].dataType.simpleString()
        if self.size > broadcast_bytes:
            with releasing_shuffles(docs.sparkSession):
                return self._score_at_shards(texts, id_type)
        return self._score_by_broadcast(texts, id_type)

    def _score_by_broadcast(self, texts: DataFrame, id_type: str) -> DataFrame:
        """Score by broadcasting the shards in parts, so the driver never holds the whole filter.

        The scores are materialized eagerly so that the executors can release the memory.
        """
        statistics = self.statistics
        sc = texts.sparkSession.sparkContext
        broadcasts = []
        shard_to_part = np.full(statistics.shards, -1, np.int16)
        shards = self.table.toLocalIterator()
        for rows in batch_by_weight(
            shards, lambda row: len(row.cells) + 2 * len(row.words), _PART_BYTES
        ):
            shard_to_part[[row.shard for row in rows]] = len(broadcasts)
            broadcasts.append(sc.broadcast(Counts.of(rows, statistics.shards)))
            rows.clear()

        def query_broadcasts(
            lookup: Callable[[Counts, np.ndarray], np.ndarray], keys: np.ndarray
        ) -> np.ndarray:
            part_ids = shard_to_part[assign_buckets(keys, statistics.shards)]
            results = np.zeros(len(keys), np.int64)
            for part_id, broadcast in enumerate(broadcasts):
                indices = np.flatnonzero(part_ids == part_id)
                results[indices] = lookup(broadcast.value, keys[indices])
            return results

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                probes = bloom_probes.Probes([batch], statistics.order)
                word_counts = query_broadcasts(Counts.of_words, probes.words.keys)
                levels = query_broadcasts(Counts.levels, probes.ngrams.keys)
                yield from starmap(
                    statistics.score, probes.answered(word_counts, levels)
                )

        try:
            scores = materialize(
                map_batches(texts, score_batches, f"doc_id {id_type}, {_SCORE_SCHEMA}")
            )
        finally:
            for broadcast in broadcasts:
                broadcast.destroy()
        if self.size > _PART_BYTES:
            release_worker_memory(texts.sparkSession)
        return scores

    def _score_at_shards(self, texts: DataFrame, id_type: str) -> DataFrame:
        """Score by shuffling probes to the shards, in several passes to limit disk usage.

        Probes are larger than their texts, so only one pass's probes are on disk at a time. Each
        pass also shuffles the filter, so inputs smaller than the filter use a single pass.
        """
        statistics = self.statistics

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return starmap(
                statistics.score, bloom_probes.read_responses(batches, statistics.order)
            )

        def score_blocks(blocks: DataFrame) -> DataFrame:
            responses = bloom_probes.query_shards(
                blocks, self.table, statistics.order, statistics.shards
            )
            return materialize(
                map_batches(
                    responses, score_batches, f"doc_id {id_type}, {_SCORE_SCHEMA}"
                )
            )

        blocks = bloom_probes.build_text_blocks(texts).withColumn(
            "turn", F.spark_partition_id() % _TURNS
        )
        blocks = materialize(blocks, **_LARGE_ROW_WRITE_OPTIONS)
        if blocks.count() * bloom_probes.BLOCK_BYTES <= self.size:
            return score_blocks(blocks.drop("turn"))
        blocks_by_pass = (
            blocks.filter(F.col("turn") == pass_id).drop("turn")
            for pass_id in range(_TURNS)
        )
        return reduce(DataFrame.union, map(score_blocks, blocks_by_pass))


def train_language_model(
    docs: DataFrame, order: int = 3, bits_per_entry: int = 10
) -> LanguageModel:
    """Count the n-grams of up to ``order`` (2 or more) tokens in every ``text``, without pruning.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Null
    texts are treated as empty, and duplicate rows are counted each time. A model trained on an
    empty table scores every text as 0. Ten bits per entry give a false positive rate of about 2%.
    """
    if order < 2:
        raise SettingError("the order of an n-gram model must be 2 or more")
    with releasing_shuffles(docs.sparkSession):
        n_texts, text_bytes = docs.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        n_shards = max(_MIN_SHARDS, math.ceil((text_bytes or 0) / TEXT_BYTES_PER_SHARD))
        ngram_counts = bloom_counts.count_ngrams(docs, order, n_shards, bits_per_entry)
        table = materialize(ngram_counts, **_LARGE_ROW_WRITE_OPTIONS)
        totals = table.agg(
            F.sum("n_tokens"), F.sum(F.length("words")), F.sum(F.length("cells"))
        )
        n_tokens, word_bytes, cell_bytes = (total or 0 for total in totals.first())
    statistics = Statistics(order, n_shards, n_texts, n_tokens, word_bytes // 8)
    return LanguageModel(table, cell_bytes + 2 * word_bytes, statistics)
