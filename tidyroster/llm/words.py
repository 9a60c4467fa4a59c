"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidyroster.llm.arrays import (
    to_binary_array,
    get_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
)

# Appended to each text to terminate its last word and keep 8-byte loads in bounds.
_PADDING = b" " * 8

# The odd number nearest to 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to uint64 values so that each input bit affects all output bits."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    return values ^ (values >> np.uint64(32))


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining halves that may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of ``width`` consecutive word hashes."""
    return mix64(sliding_reduce(hashes, width, lambda left, right: mix64(left) + right))


class Words:
    """A batch of texts tokenized on ASCII whitespace. Null texts have no words.

    Words are indexed across the batch: text ``i`` has ``counts[i]`` words, starting at
    ``first[i]``. Word ``j`` is ``data[starts[j]:ends[j]]``. Text ``i``, including trailing padding,
    is ``data[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        empty, padding = (
            pa.scalar(value, pa.large_binary()) for value in (b"", _PADDING)
        )
        binary_texts = texts.cast(pa.large_binary()).fill_null(empty)
        self.data, self.bounds = get_byte_buffer(
            pc.binary_join_element_wise(binary_texts, empty, padding)
        )
        self._inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        word_boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        word_offsets = np.searchsorted(self.starts, self.bounds)
        self.first = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def values(self) -> pa.Array:
        """Return the words as a binary array."""
        return to_binary_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        uint64_view = np.ndarray(
            max(0, len(self.data) - 7), "<u8", self.data, strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = (ends - starts).view(np.uint64)
            chunks = uint64_view[starts] << (
                np.uint64(64) - np.uint64(8) * np.minimum(remaining, 8)
            )
            return mix64(chunks + remaining * _MULTIPLIER)

        hashes = hash_chunks(self.starts, self.ends)
        long_indices = np.flatnonzero(self.ends - self.starts > 8)
        if len(long_indices):
            starts = self.starts[long_indices]
            ends = self.ends[long_indices]
            tail_counts = (ends - starts - 1) // 8
            tail_starts = np.repeat(starts, tail_counts) + 8 * concat_ranges(
                np.ones_like(tail_counts), tail_counts
            )
            tail_hashes = hash_chunks(tail_starts, np.repeat(ends, tail_counts))
            hashes[long_indices] = mix64(hashes[long_indices]) + np.add.reduceat(
                tail_hashes, lengths_to_offsets(tail_counts)[:-1]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window in a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.first, counts
        )

    def passage(self, text_index: int, start: int, stop: int) -> bytes:
        """Return words ``start:stop`` of one text, preserving the whitespace between them."""
        first = self.first[text_index]
        return self.data[
            self.starts[first + start] : self.ends[first + stop - 1]
        ].tobytes()
