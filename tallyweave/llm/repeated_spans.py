"""Removing passages that occurred before anywhere in a corpus, by sliding spans of sentences.

Every run of consecutive sentences that is just long enough to be no coincidence is hashed, and the
hashes of all documents meet in one shuffle. The first occurrence of a span stays; the sentences
under every later one go. A task settles the repeats among its own spans before it sends them, so a
passage that a third of the corpus shares reaches its reducer once per block of texts.

A repeat may also start or end inside a sentence, so every window of 51 words is a span as well.
To spare the shuffle a row per word, a lossless screen comes first: equal windows have equal
anchors, and only the windows whose anchor occurs twice are sent.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.llm.batches import text_pieces
from tallyweave.llm.expressions import let, spare_name, with_fields
from tallyweave.llm.words import Words, bounds_of, extend, ranges, run_starts
from tallyweave.operators.joins import lookup_join
from tallyweave.workers import gathered, map_batches, ship_library

_SPANS_PER_BLOCK = 1_000_000
_STOPS = np.frombuffer(b".!?", np.uint8)
_CLOSERS = np.frombuffer(b"\"')]", np.uint8)
_CUT = pa.struct(
    [
        ("text", pa.string()),
        ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("n_removed_words", pa.int64()),
    ]
)
_CUT_TYPE = "struct<text string, removed array<struct<start int, end int>>, n_removed_words long>"


@dataclass(frozen=True)
class SpanSize:
    """A span has at least ``sentences`` and ``words``; with ``long_words``, any sentences do.

    Three sentences alone would not do: "Yes. No. Thanks." repeats by chance. Any ``window_words``
    consecutive words are a span too, wherever their sentences start and end.
    """

    sentences: int = 3
    words: int = 20
    long_words: int = 35
    window_words: int = 51


def _sentence_bounds(words: Words) -> np.ndarray:
    """A sentence ends with its line, or with a word that ends in a stop and perhaps a closer."""
    data = np.frombuffer(words.data, np.uint8)
    last = words.ends - 1
    last -= np.isin(data[last], _CLOSERS)
    is_bound = np.append(True, np.isin(data[last], _STOPS))
    is_bound[np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))] = True
    return np.flatnonzero(is_bound)


def _sequence_hashes(hashes: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    places = ranges(np.full(len(sizes), seed << 40), sizes).astype(np.uint64)
    return np.add.reduceat(extend(places, hashes), bounds_of(sizes)[:-1])


def _sliding(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """The hash or minimum of every ``width`` consecutive values, by doubling strides."""
    done = 1
    while done < width:
        stride = min(done, width - done)
        values = combine(values[:-stride], values[stride:])
        done = done + stride
    return values


def _located(words: Words, first: np.ndarray, end: np.ndarray) -> dict[str, np.ndarray]:
    """Ranges of words as the byte offsets ``start`` and ``end`` in text number ``row``."""
    row = words.text_of(first)
    return {
        "row": row,
        "start": (words.starts[first] - words.text_starts[row]).astype(np.int32),
        "end": (words.ends[end - 1] - words.text_starts[row]).astype(np.int32),
    }


def _spans(piece: pa.RecordBatch, size: SpanSize) -> dict[str, np.ndarray]:
    """The shortest span that starts and the shortest that ends with each sentence.

    Together they cover all of any repeated run that is long enough. ``hash`` and ``check`` identify
    the words in 96 bits.
    """
    words = Words(piece["text"])
    bounds = _sentence_bounds(words)
    edges = np.arange(len(bounds))
    after, long_after = (
        np.searchsorted(bounds, bounds + n) for n in (size.words, size.long_words)
    )
    before, long_before = (
        np.searchsorted(bounds, bounds - n, "right") - 1
        for n in (size.words, size.long_words)
    )
    ends = np.minimum(np.maximum(after, edges + size.sentences), long_after)
    starts = np.maximum(np.minimum(before, edges - size.sentences), long_before)
    forward = np.flatnonzero(ends < len(bounds))
    backward = np.flatnonzero((starts >= 0) & (ends[starts] != edges))
    first = np.append(forward, starts[backward])
    end = np.append(ends[forward], backward)
    row = words.text_of(bounds[first])
    whole = bounds[end] <= words.bounds[row + 1]
    first, end = first[whole], end[whole]

    sentences = _sequence_hashes(words.hashes(), np.diff(bounds), 0)[
        ranges(first, end - first)
    ]
    return {
        **_located(words, bounds[first], bounds[end]),
        "hash": _sequence_hashes(sentences, end - first, 1).view(np.int64),
        "check": _sequence_hashes(sentences, end - first, 2).astype(np.int32),
    }


def _stretches(piece: pa.RecordBatch, size: SpanSize) -> dict[str, np.ndarray]:
    """The stretches of consecutive windows that have one anchor, each with the anchor's hash.

    Of all runs of half a window's length within it, the anchor is the first with the least hash.
    Equal windows at two places therefore lie in two stretches with equal hashes.
    """
    words = Words(piece["text"])
    half = (size.window_words + 1) // 2
    halves = _sliding(words.hashes(), half, extend)
    counts = np.maximum(words.counts - size.window_words + 1, 0)
    first = ranges(words.bounds[:-1], counts)
    anchors = _sliding(halves, size.window_words - half + 1, np.minimum)[first]
    opens = run_starts(np.repeat(np.arange(len(counts)), counts), anchors)
    # In a text that loops, the anchor that slides out of the window is followed by an equal one.
    opens[1:] |= (halves[first] == anchors)[:-1]
    return {
        **_located(words, first[opens], first[np.roll(opens, -1)] + size.window_words),
        "hash": anchors[opens].view(np.int64),
        "check": np.zeros(opens.sum(), np.int32),
    }


def _windows(piece: pa.RecordBatch, size: SpanSize) -> dict[str, np.ndarray]:
    """Every window within the ``stretches`` of each text.

    The sentence next to a copied passage often has the same nearest word by chance, so a window's
    place leaves out an outermost word that is all it holds of a longer sentence.
    """
    words = Words(piece["text"])
    stretches = piece["stretches"]
    offsets = np.repeat(words.text_starts[:-1], stretches.value_lengths().to_numpy())
    limits = np.divmod(stretches.flatten().to_numpy(), 1 << 32)
    low, high = (np.searchsorted(words.starts, offsets + limit) for limit in limits)
    first = ranges(low, high - low - size.window_words + 1)
    end = first + size.window_words
    is_bound = np.zeros(len(words) + 1, bool)
    is_bound[_sentence_bounds(words)] = True
    lone_first = is_bound[first + 1] & ~is_bound[first]
    lone_last = is_bound[end - 1] & ~is_bound[end]
    of_words = words.hashes()
    hashes, checks = (
        _sliding(extend(of_words, np.uint64(seed)), size.window_words, extend)[first]
        for seed in (1, 2)
    )
    return {
        **_located(words, first + lone_first, end - lone_last),
        "hash": hashes.view(np.int64),
        "check": checks.astype(np.int32),
    }


def _span_rows(
    batches: Iterable[pa.RecordBatch], find: Callable, size: SpanSize
) -> Iterator[pa.RecordBatch]:
    """The spans that ``find`` gives for texts that arrive in order.

    ``check`` is null for a known repeat, and ``recurs`` is true for the span that it repeats.
    """

    def of_piece(piece: pa.RecordBatch) -> pa.RecordBatch:
        spans = find(piece, size)
        order = np.lexsort((spans["start"], spans["row"]))
        rows = piece.select(["doc_id", "key"]).take(spans["row"][order])
        place = spans["start"].astype(np.int64) << 32 | spans["end"]
        columns = {"place": place, "hash": spans["hash"], "check": spans["check"]}
        for name, values in columns.items():
            rows = rows.append_column(name, pa.array(values[order]))
        return rows

    for held in gathered(map(of_piece, text_pieces(batches)), len, _SPANS_PER_BLOCK):
        block = pa.concat_batches(held)
        order = np.argsort(block["hash"].to_numpy(), kind="stable")
        key, place, hashes, checks = (
            column.to_numpy()[order] for column in block.columns[1:]
        )
        first = np.maximum.accumulate(
            np.arange(len(order)) * run_starts(hashes, checks)
        )
        is_later = np.empty(len(order), bool)
        is_later[order] = (key != key[first]) | (place != place[first])
        recurs = np.zeros(len(order), bool)
        recurs[order[first[is_later[order]]]] = True
        # Known repeats need not meet their twins, so they go where their document's key leads.
        spread = np.where(is_later, block["key"].to_numpy(), block["hash"].to_numpy())
        unsettled = pa.array(block["check"].to_numpy(), mask=is_later)
        block = pa.record_batch(
            [*block.columns[:3], spread, unsettled], block.column_names
        )
        yield from pa.table(block.append_column("recurs", pa.array(recurs))).to_batches(
            100_000
        )


def _in_order() -> list[Column]:
    return [F.col("doc_id").asc_nulls_last(), F.col("key")]


def _span_table(texts: DataFrame, find: Callable, size: SpanSize) -> DataFrame:
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return map_batches(
        texts.sortWithinPartitions(_in_order()),
        lambda batches: _span_rows(batches, find, size),
        f"doc_id {id_type}, key long, place long, hash long, check int, recurs boolean",
    )


def _joined(places: Column) -> Column:
    """Sorted places with overlapping ones made one. No span lies inside an earlier one."""

    def end(place: Column) -> Column:
        return place.bitwiseAND(0xFFFFFFFF)

    def gap_before(i: Column) -> Column:
        apart = F.shiftright(F.get(places, i), 32) > end(F.get(places, i - 1))
        return F.coalesce(apart, F.lit(True))

    firsts = F.filter(places, lambda _, i: gap_before(i))
    lasts = F.filter(places, lambda _, i: gap_before(i + 1))
    return F.zip_with(firsts, lasts, lambda first, last: first - end(first) + end(last))


def _joined_set(place: Column) -> Column:
    return let(F.sort_array(F.collect_set(place)), _joined)


def _screened(texts: DataFrame, size: SpanSize) -> DataFrame:
    """The texts that may hold a window that occurs twice, with the ``stretches`` where it may."""
    meetings = F.count("*").over(Window.partitionBy("hash", "check"))
    stretches = _span_table(texts, _stretches, size).withColumn("meetings", meetings)
    shared = stretches.filter("check IS NULL OR recurs OR meetings > 1")
    by_text = shared.groupBy("doc_id", "key").agg(
        _joined_set(F.col("place")).alias("stretches")
    )
    return lookup_join(texts, by_text, ["doc_id", "key"], "inner")


def _cut(text: bytes | None, places: list[int] | None) -> dict:
    """Take sorted spans out of a text; of the white space around a cut, more line breaks win."""
    if not places:
        return {"text": None, "removed": [], "n_removed_words": 0}
    merged: list[list[int]] = []
    for start, end in (divmod(place, 1 << 32) for place in places):
        if merged and not text[merged[-1][1] : start].strip():
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])

    kept = [text[: merged[0][0]]]
    removed = []
    n_words = 0
    characters = len(kept[0].decode())
    for (start, end), (following, _) in zip(merged, [*merged[1:], (len(text), None)]):
        passage = text[start:end]
        rest = text[end:following]
        n_words += len(passage.split())
        removed.append({"start": characters, "end": characters + len(passage.decode())})
        characters = removed[-1]["end"] + len(rest.decode())
        left, right = kept[-1].rstrip(), rest.lstrip()
        gaps = kept[-1][len(left) :], rest[: len(rest) - len(right)]
        gap = max(gaps, key=lambda space: space.count(b"\n")) if left and right else b""
        kept[-1:] = [left, gap, right]
    return {
        "text": b"".join(kept).decode(),
        "removed": removed,
        "n_removed_words": n_words,
    }


def _cut_all(texts: pa.Array, places: pa.Array) -> pa.Array:
    pairs = zip(texts.cast(pa.binary()), places)
    return pa.array((_cut(text.as_py(), some.as_py()) for text, some in pairs), _CUT)


def remove_repeated_spans(docs: DataFrame, size: SpanSize = SpanSize()) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, ...) with later copies of passages cut from ``text``.

    Spans are equal if their words are, with A-Z in lower case. The first occurrence is the earliest
    in the document with the least id; null ids come last, and a hash orders different texts with
    one id. Adds ``removed`` (code point ranges of the old text) and ``n_removed_words``, in place
    of any columns of those names.

    A repeat of ``size.window_words`` or more is cut even inside sentences, but a sentence that
    shares only its first or last word with it stays whole.

    A text that loses everything becomes empty; null, empty and short texts stay as they are. Rows
    that repeat both id and text are one document and get the same result.
    """
    key = spare_name()
    places = spare_name()
    cut = spare_name()
    text = F.make_valid_utf8(F.col("text").cast("string"))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    texts = keyed.select("doc_id", key, text).toDF("doc_id", "key", "text")
    sentences = _span_table(texts, _spans, size).withColumn("is_window", F.lit(False))
    windows = _span_table(_screened(texts, size), _windows, size)
    spans = sentences.unionByName(windows.withColumn("is_window", F.lit(True)))
    turn = F.rank().over(
        Window.partitionBy("hash", "check").orderBy(*_in_order(), "place")
    )
    later = spans.withColumn("turn", turn).filter("check IS NULL OR turn > 1")
    # Spans of one kind can lie inside those of the other, so each kind is joined by itself.
    kinds = (
        F.when(F.col("is_window") == kind, F.col("place")) for kind in (False, True)
    )
    doomed = later.groupBy("doc_id", F.col("key").alias(key)).agg(
        F.sort_array(F.concat(*map(_joined_set, kinds))).alias(places)
    )

    ship_library(docs.sparkSession)
    cut_all = F.arrow_udf(_cut_all, _CUT_TYPE).asNondeterministic()
    judged = lookup_join(keyed, doomed, ["doc_id", key], "left").withColumn(
        cut, cut_all(F.when(F.isnotnull(places), text), places)
    )
    result = F.col(cut).withField("text", F.coalesce(F.col(cut)["text"], "text"))
    return with_fields(judged, result).drop(key, places, cut)
