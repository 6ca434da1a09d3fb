"""SentencePiece encoding and decoding for BPE models, using dynamic programming over prefixes.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is compatible,
meaning it encodes to itself when concatenated (Berglund and van der Merwe, 2023). Each prefix of a
text therefore has one possible last piece: the Aho-Corasick match ending there that is compatible
with the last piece of the preceding prefix. Token ids are recovered by backtracking through that
table. Runtime is linear in the text length regardless of word length, and no shuffle is needed.
"""

import math
import os
import re
from array import array
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.errors import SettingError
from tallyweave.llm.batches import make_chunked_udf, to_list_array
from tallyweave.llm.expressions import text_or_empty, with_fields
from tallyweave.llm.words import from_buffers, sizes_to_bounds, to_buffers

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
_CHUNK_CACHE_SIZE = 300_000
_MAX_CACHED_CHUNK_LENGTH = 64
_PAIR_CACHE_SIZE = 1 << 18
_INVALID_BYTE = re.compile("[\udc80-\udcff]")
# Used to detect unsupported models that normalise text or segment it differently.
_VALIDATION_TEXT = (
    "  Unbelievably ﬁne\tＡ\u0301  tokenizations,\n12 345 \U0001faff <s> "
)


class Vocabulary:
    """The vocabulary of a BPE model with byte fallback, a dummy prefix and no normalisation.

    The sentencepiece library is only used to load and validate the model. Other model types are
    rejected.
    """

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._scores: dict[str, float] = {}
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        self._automaton = ahocorasick.Automaton()
        self._joinable = np.zeros(1 << 16, bool)
        surfaces = [
            self._register(processor, piece_id) for piece_id in range(len(processor))
        ]
        self._automaton.make_automaton()
        # Never split before a UTF-8 continuation byte.
        self._joinable.reshape(256, 256)[:, 0x80:0xC0] = True
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._spaced = np.zeros(len(surfaces), bool)
        self._spaced[
            [piece_id for piece, piece_id in self._ids.items() if piece[0] == " "]
        ] = True
        self._chunks: dict[bytes, bytes] = {}
        self._merges = lru_cache(2 * len(surfaces))(self._trace_merges)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._test_pair)
        if len(self._byte_ids) < 256 or (
            self.encode(pa.array([_VALIDATION_TEXT]))[0].as_py()
            != processor.encode(_VALIDATION_TEXT)
        ):
            raise SettingError(
                "the model must be BPE with byte fallback and no normalisation"
            )

    def _register(
        self, processor: sentencepiece.SentencePieceProcessor, piece_id: int
    ) -> bytes:
        """Add a piece to the lookup tables and return its decoded bytes."""
        piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
        if processor.is_control(piece_id):
            return b""
        if processor.is_unknown(piece_id):
            return _UNKNOWN_TEXT.encode()
        if processor.is_byte(piece_id):
            self._byte_ids[int(piece[1:-1], 16)] = piece_id
            return bytes([int(piece[1:-1], 16)])
        self._ids[piece], self._scores[piece] = piece_id, processor.get_score(piece_id)
        self._automaton.add_word(piece, piece)
        surface = piece.encode()
        for first, second in zip(surface, surface[1:]):
            self._joinable[first << 8 | second] = True
        return surface

    def _trace_merges(self, piece: str) -> list[tuple[float, str, str]] | None:
        """Return (next merge score, first symbol, last symbol) for each step in building a piece.

        Returns None if merging the piece's characters does not produce the piece.
        """
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(scores)
            if best_score == -math.inf:
                return None
            steps.append((best_score, symbols[0], symbols[-1]))
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return [*steps, (-math.inf, piece, piece)]

    def _test_pair(self, left: str, right: str) -> bool:
        """Return True if both pieces are built before any merge across their boundary applies.

        Ties are broken in favour of the leftmost merge.
        """
        right_steps = self._merges(right)
        if right_steps is None or not left:
            return right_steps is not None
        left_steps, i, j = self._merges(left), 0, 0
        while True:
            (left_score, _, tail), (right_score, head, _) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_score = self._scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        is_compatible = self._compatible
        # last_piece[n] is the final piece of text[:n]: one character unless a longer piece fits.
        last_piece, resolved_end = ["", *text], -1
        for end, piece in self._automaton.iter(text):
            if (
                end != resolved_end
                and len(piece) > 1
                and is_compatible(last_piece[end + 1 - len(piece)], piece)
            ):
                last_piece[end + 1], resolved_end = piece, end

        ids, end = array("i"), len(text)
        while end:
            piece = last_piece[end]
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            end -= len(piece)
        packed_ids = ids[::-1].tobytes()
        if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
            self._chunks[chunk] = packed_ids
        return packed_ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, without BOS or EOS tokens.

        Texts are split between bytes that are never adjacent within a piece, and each distinct
        chunk is encoded once.
        """
        texts = pc.replace_substring(
            texts.cast(pa.string()).fill_null(""), _SPACE_MARK, " "
        )
        prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
        data, text_bounds = to_buffers(pc.binary_join_element_wise(prefixes, texts, ""))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = from_buffers(data, chunk_bounds).dictionary_encode()

        if len(self._chunks) > _CHUNK_CACHE_SIZE:
            self._chunks.clear()
        get_cached = self._chunks.get
        encoded = [
            get_cached(c) or self._encode_chunk(c)
            for c in chunks.dictionary.to_numpy(False)
        ]
        ids, id_bounds = to_buffers(
            pa.array(encoded, pa.large_binary()).take(chunks.indices)
        )
        return to_list_array(
            ids.view(np.int32),
            id_bounds[np.searchsorted(chunk_bounds, text_bounds)] // 4,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids, replacing each invalid UTF-8 byte with U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            raise ValueError("an id is null or not in the vocabulary")
        data, piece_bounds = to_buffers(self._surfaces.take(ids))
        bounds = piece_bounds[
            sizes_to_bounds(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        starts, ends = bounds[:-1].copy(), bounds[1:]
        is_nonempty = starts < ends
        first_visible = np.searchsorted(piece_bounds, starts[is_nonempty], "right") - 1
        starts[is_nonempty] += self._spaced[ids[first_visible]]
        # Control tokens produce no output, but a multi-byte character cannot span one.
        control_offsets = piece_bounds[:-1][np.diff(piece_bounds) == 0]

        def decode_range(start: int, end: int) -> str:
            offsets = [
                start,
                *control_offsets[slice(*control_offsets.searchsorted((start, end)))],
                end,
            ]
            return "".join(
                _decode_utf8(data[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])
            )

        return pa.array(list(map(decode_range, starts, ends)), pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))


_vocabulary_cache: dict[bytes, Vocabulary] = {}


def _get_vocabulary(model: bytes) -> Vocabulary:
    """Return the model's vocabulary, caching the latest one and its encoded chunks per process."""
    if model not in _vocabulary_cache:
        _vocabulary_cache.clear()
        _vocabulary_cache[model] = Vocabulary(model)
    return _vocabulary_cache[model]


class Tokenizer:
    """Column functions for a model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Only the driver needs the file; its contents are broadcast to the executors.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        model = Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        _get_vocabulary(model)
        self._spark = spark
        self._model = spark.sparkContext.broadcast(model)

    def encode(self, text: Column) -> Column:
        """Encode text as token ids.

        Null or empty text yields an empty array. Invalid UTF-8 is replaced with U+FFFD.
        """
        model = self._model
        encode_udf = make_chunked_udf(
            self._spark,
            lambda texts: _get_vocabulary(model.value).encode(texts),
            "array<int>",
        )
        return encode_udf(F.make_valid_utf8(text))

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in one UDF call, returning a struct of ``ids`` and ``decoded``."""
        model = self._model

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            vocabulary = _get_vocabulary(model.value)
            ids = vocabulary.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, vocabulary.decode(ids)], ["ids", "decoded"]
            )

        result_type = "struct<ids: array<int>, decoded: string>"
        return make_chunked_udf(self._spark, encode_and_decode, result_type)(
            F.make_valid_utf8(text)
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text. A null list yields an empty string; an invalid id raises."""
        model = self._model
        decode_udf = make_chunked_udf(
            self._spark,
            lambda id_lists: _get_vocabulary(model.value).decode(id_lists),
            "string",
        )
        return decode_udf(ids)


def tokenize(docs: DataFrame, tokenizer: Tokenizer, decode: bool = False) -> DataFrame:
    """Tokenize each full ``text``, adding ``ids``, ``n_tokens`` and optionally ``decoded``.

    Existing columns with those names are replaced. Null and empty texts yield no ids. Rows are
    processed independently, so duplicate rows, nulls in other columns and empty tables pass through.
    """
    if decode:
        encoded_df = with_fields(docs, tokenizer.round_trip(text_or_empty()))
    else:
        encoded_df = docs.withColumn("ids", tokenizer.encode(text_or_empty()))
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))
