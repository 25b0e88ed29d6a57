"""Vectorised word splitting and hashing for batches of texts, using NumPy to avoid Python loops in tasks."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables of the bytes that count as part of a word. All bytes of non-ASCII characters do.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS = bytes(bytes([byte]).isalpha() or byte > 127 for byte in range(256))
LETTERS_AND_DIGITS = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

# The constants of the SplitMix64 generator.
_GAMMA, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

# Surrounds every text, so that neither a word nor an 8-byte read crosses into the next text.
_PADDING = "\n" + " " * 7
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values ^= values >> 27
    values *= _SECOND_FACTOR
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with these lengths, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each run ``values[offsets[i]:offsets[i + 1]]``. Runs may be empty."""
    return np.diff(lengths_to_offsets(values)[offsets])


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words that begins at each index in ``starts``."""
    factors = mix64(np.arange(1, size + 1, dtype=np.uint64) * _GAMMA) | 1
    acc = np.zeros(len(starts), np.uint64)
    for offset, factor in enumerate(factors):
        acc += hashes[offset:][starts] * factor
    return mix64(acc)


class Words:
    """A batch of texts split into words. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes = NOT_SPACE):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), _PADDING, ""
        )
        text_offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
        self.data = _PADDING.encode() + padded.buffers()[2][: text_offsets[-1]]
        self.byte_offsets = text_offsets + len(_PADDING)
        self.in_word = self.flag_bytes(alphabet)
        self._edges = np.flatnonzero(self.in_word[1:] != self.in_word[:-1]) + 1
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def flag_bytes(self, table: bytes) -> np.ndarray:
        """Return a boolean mask over ``data``, given a 256-entry lookup table of zeros and ones."""
        return np.frombuffer(self.data.translate(table), np.bool_)

    def numbers_at_bytes(self, width: int) -> np.ndarray:
        """Return a zero-copy view of the ``width``-byte unsigned integer at each byte offset in ``data``."""
        return np.ndarray(
            len(self.data) - width + 1, f"<u{width}", self.data, strides=(1,)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span of ``data``, reading eight bytes at a time."""
        blocks = self.numbers_at_bytes(8)
        lengths = ends - starts
        acc = mix64(
            blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        if len(long_spans := np.flatnonzero(lengths > 8)):
            n_tail_blocks = (lengths[long_spans] - 1) // 8
            block_offsets = 8 * concat_ranges(1, n_tail_blocks)
            span_indices = np.repeat(long_spans, n_tail_blocks)
            tail_hashes = mix64(
                blocks[starts[span_indices] + block_offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - block_offsets, 8)]
            )
            acc[long_spans] += np.add.reduceat(
                mix64(tail_hashes + block_offsets.astype(np.uint64) * _GAMMA),
                lengths_to_offsets(n_tail_blocks)[:-1],
            )
        return mix64(acc)

    def gram_counts(self, size: int) -> np.ndarray:
        """Return the number of n-grams of ``size`` words in each text."""
        return np.maximum(self.counts - size + 1, 0)

    def gram_starts(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of ``size`` words that does not cross a text boundary."""
        return concat_ranges(self.offsets[:-1], self.gram_counts(size))

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as an Arrow string array."""
        if not len(indices):
            return pa.array([], pa.string())
        boundaries = pa.py_buffer(self._edges.astype(np.int32))
        data = pa.py_buffer(self.data)
        return pa.StringArray.from_buffers(len(self._edges) - 1, boundaries, data).take(
            2 * indices
        )
