"""A compressed word-level FM-index of one shard, with vectorized search over many passages.

The index (Ferragina and Manzini, 2000) stores the Burrows-Wheeler transform in a wavelet tree.
Matching statistics come from backward search, which falls back to the enclosing interval of the LCP
array when a match cannot be extended (Ohlebusch, Gog and Kuegel, 2010).
"""

from __future__ import annotations

import numpy as np

from tidyroster.llm.arrays import lengths_to_offsets

# Terminates each passage and represents out-of-vocabulary words. It never matches.
SEPARATOR = 0

# Query text is split into lanes of this many words, which are searched in lockstep.
_LANE_WORDS = 192


class BitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._cells = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._cells))
        self._low_bits = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
        self.size = len(bits)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block = positions >> 6
        masked_bits = self._cells[block] & self._low_bits[positions & 63]
        return self._before[block] + np.bitwise_count(masked_bits)


class WaveletTree:
    """A wavelet tree for rank queries over a sequence that uses every symbol in ``0..k``.

    Each node splits its symbols in half by frequency, so frequent words have short paths and the
    tree stores at most two bits per word more than the words' entropy.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.smaller = offsets = lengths_to_offsets(np.bincount(symbols))
        low = np.array([0])
        high = np.array([len(offsets) - 1])
        levels, node_count = [], 0
        while len(low):
            middle = np.searchsorted(
                offsets[:-1] + offsets[1:], offsets[low] + offsets[high]
            )
            split = np.clip(middle, low + 1, high - 1)
            sizes = offsets[high] - offsets[low]
            goes_right = symbols >= np.repeat(split, sizes)
            node_count += len(low)

            # The next level lists all left children, then all right children. Leaves store no bits.
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            children = np.where(
                is_internal, node_count + np.cumsum(is_internal) - 1, -1
            ).reshape(2, -1)
            symbols = np.concatenate([symbols[~goes_right], symbols[goes_right]])
            symbols = symbols[np.repeat(is_internal, offsets[high] - offsets[low])]
            low, high = low[is_internal], high[is_internal]
            levels.append((goes_right, sizes, split, children.T.ravel()))

        bits, sizes, self._split, self._children = map(np.concatenate, zip(*levels))
        self.bits = BitVector(bits)
        self._first_bit = lengths_to_offsets(sizes)
        self._ones_before = self.bits.rank(self._first_bit)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before ``positions[i]``."""
        ranks = np.empty_like(positions)
        query_ids = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        while len(query_ids):
            goes_right = symbols >= self._split[node]
            ones = (
                self.bits.rank(self._first_bit[node] + positions)
                - self._ones_before[node]
            )
            ranks[query_ids] = positions = np.where(goes_right, ones, positions - ones)
            node = self._children[2 * node + goes_right]
            active = np.flatnonzero(node >= 0)
            if len(active) < len(node):
                query_ids, node = query_ids[active], node[active]
                symbols = symbols[active]
                positions = positions[active]
        return ranks


def build_suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array sorted on at least the first ``depth`` symbols, by prefix doubling.

    Also returns the longest common prefix (LCP) of adjacent suffixes, capped at ``depth - 1``.
    """
    size = len(text)
    ranks = [np.pad(text + 1, (0, 2 * depth)).astype(np.int32)]
    for level in range(max(1, (depth - 1).bit_length())):
        half = 1 << level
        pairs = ranks[-1][:size].astype(np.int64) << 32 | ranks[-1][half : half + size]
        suffix_array = np.argsort(pairs)
        ranks.append(np.zeros_like(ranks[0]))
        ranks[-1][suffix_array] = np.cumsum(
            np.diff(pairs[suffix_array], prepend=0) != 0
        )

    lcp = np.zeros(size - 1, np.int64)
    for level in reversed(range(len(ranks) - 1)):
        equal = (
            ranks[level][suffix_array[:-1] + lcp]
            == ranks[level][suffix_array[1:] + lcp]
        )
        lcp += equal * (1 << level)
    return suffix_array, np.minimum(lcp, depth - 1)


def _nearest_smaller(depths: np.ndarray) -> np.ndarray:
    """Return the indices of the previous and next smaller value for each depth."""
    nearest = np.zeros((2, len(depths)), np.int32)
    indices = np.arange(len(depths), dtype=np.int32)
    for depth in range(depths.max(), -1, -1):
        is_smaller = depths < depth
        deepest = indices[~is_smaller]
        indices = indices[is_smaller]
        depths = depths[is_smaller]
        next_pos = np.searchsorted(indices, deepest)
        nearest[:, deepest] = indices[next_pos - 1], indices[next_pos]
    return nearest


class _RangeMinimum:
    """A sparse table that answers non-empty range minimum queries with two overlapping lookups."""

    def __init__(self, values: np.ndarray) -> None:
        self._table = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self._table)):
            half = 1 << (level - 1)
            prev_row = self._table[level - 1]
            np.minimum(
                prev_row[:-half], prev_row[half:], out=self._table[level, :-half]
            )

    def least(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._table[level, low], self._table[level, high - (1 << level)]
        )


class FMIndex:
    """An FM-index of ``text`` that finds matches of up to ``depth`` symbols.

    ``text`` uses all of ``1..k`` for words and ends each passage with ``SEPARATOR``. ``doc_ranks``
    gives, for each symbol, the rank of its document in order of precedence.
    """

    def __init__(self, text: np.ndarray, doc_ranks: np.ndarray, depth: int) -> None:
        suffix_array, lcp = build_suffix_array(text, depth)
        self.depth = depth
        self.transform = WaveletTree(text[suffix_array - 1])
        self._everything = np.array([[0], [len(text)]])
        self._shared = np.pad(lcp, 1, constant_values=-1).astype(
            np.min_scalar_type(-depth)
        )
        self._enclosing = _nearest_smaller(self._shared)
        self._owners = _RangeMinimum(
            doc_ranks.astype(np.min_scalar_type(doc_ranks.max()))[suffix_array]
        )

    def matching_statistics(
        self, text: np.ndarray, doc_ranks: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position, capped at ``depth``.

        Only occurrences in documents ranked before that position's ``doc_ranks`` value count.
        """
        statistics = np.zeros(len(text), np.int32)
        # Start each backward scan far enough past the lane's end that no match is truncated.
        lane_start = np.arange(0, len(text), _LANE_WORDS)
        pos = np.minimum(lane_start + _LANE_WORDS + self.depth - 1, len(text)) - 1
        interval = np.repeat(self._everything, len(pos), axis=1)
        length = np.zeros(len(pos), np.int64)
        while len(pos):
            symbols = text[pos]
            extended = self._prepend(symbols, interval)
            found = (symbols != SEPARATOR) & (extended[0] < extended[1])
            found[found] = (
                self._owners.least(*extended[:, found]) < doc_ranks[pos[found]]
            )
            needs_reset = ~found & ((symbols == SEPARATOR) | (length == 0))
            interval = np.where(
                found, extended, np.where(needs_reset, self._everything, interval)
            )
            length = np.where(needs_reset, 0, length + found)

            found_in_lane = found & (pos < lane_start + _LANE_WORDS)
            statistics[pos[found_in_lane]] = length[found_in_lane]
            interval, length = self._shorten(
                interval, length, stuck=~(found | needs_reset)
            )
            pos = pos - (found | needs_reset)
            if not (active := pos >= lane_start).all():
                lane_start = lane_start[active]
                pos = pos[active]
                interval = interval[:, active]
                length = length[active]
        return statistics

    def _prepend(self, symbols: np.ndarray, interval: np.ndarray) -> np.ndarray:
        """Return each match's suffix interval after prepending a symbol (one backward search step)."""
        ranks = self.transform.rank(np.tile(symbols, 2), interval.ravel())
        return self.transform.smaller[symbols] + ranks.reshape(2, -1)

    def _shorten(
        self, interval: np.ndarray, length: np.ndarray, stuck: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Shorten ``stuck`` matches to their parent LCP interval, and full-depth ones by one word."""
        left_lcp, right_lcp = self._shared[interval]
        parent_lcp = np.maximum(left_lcp, right_lcp)
        length = np.where(stuck, parent_lcp, np.minimum(length, self.depth - 1))
        parent_interval = self._enclosing[:, np.where(left_lcp >= right_lcp, *interval)]
        return np.where(length == parent_lcp, parent_interval, interval), length
