"""Vectorised word splitting and hashing that avoids creating a Python object per word."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD = 48


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def extend(hashes: np.ndarray, values: np.ndarray | np.uint64) -> np.ndarray:
    """Combine each sequence hash with one more element."""
    return mix(hashes * _GOLDEN_RATIO_64 + values)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start .. start + size - 1`` of each range."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def assign_buckets(hashes: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Range-partition hashes evenly into ``n_buckets`` by their upper 32 bits, preserving order."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(
        np.int64
    )


def to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_buffers(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from data and offsets; the zero-copy inverse of ``to_buffers``."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


@cache
def _word_byte_table(separators: bytes) -> bytes:
    return bytes(code not in separators for code in range(256))


class Words:
    """The words in a batch of texts, ASCII-lowercased and indexed across the whole batch.

    Text i contains words ``bounds[i]`` up to ``bounds[i + 1]``; a null text has none. Word j is
    ``data[starts[j]:ends[j]]``. In ``data``, text i starts at ``text_starts[i]`` and is followed by
    a line feed. ``separators`` must be ASCII and include the line feed.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        empty, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        filled = texts.cast(pa.large_binary()).fill_null(empty)
        data, self.text_starts = to_buffers(
            pc.binary_join_element_wise(filled, empty, line_feed)
        )
        # Pad so that an 8-byte read from the start of any word stays in bounds.
        self.data = data.tobytes().lower() + b"\n" * 8
        is_word_byte = np.frombuffer(
            self.data.translate(_word_byte_table(separators)), bool
        )
        self._edges = np.append(
            np.flatnonzero(np.diff(is_word_byte, prepend=False)), len(self.data)
        )
        self.starts, self.ends = self._edges[:-1:2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given words."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def spelling(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the given words."""
        return from_buffers(self.data, self._edges).take(2 * word_indices)

    def hashes(self, word_indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each of the given words, or of all words by default."""
        starts = self.starts[word_indices]
        lengths = self.ends[word_indices] - starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        first_block = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = extend(lengths.astype(np.uint64), first_block)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            remaining = lengths[pending] - offset
            block = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = extend(hashes[pending], block)
            pending = pending[remaining > 8]
        for i, start, length in zip(pending, starts[pending], lengths[pending]):
            hashes[i] = xxhash.xxh3_64_intdigest(self.data[start : start + length])
        return hashes
