"""An FM-index over many short symbol sequences, with search vectorized across a batch of patterns.

The sequences and their suffix array are discarded once the index is built. The index retains the Burrows-Wheeler
transform, bit-packed in a wavelet tree, and the parent-interval links used to fall back to a shorter prefix on a mismatch
(Ohlebusch, Gog and Kügel, "Computing matching statistics on compressed full-text indexes", SPIRE 2010).
"""

from __future__ import annotations

import numpy as np

from ledgerflow.llm.arrays import lengths_to_offsets


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        masks = ((1 << (positions & 63)) - 1).view(np.uint64)
        return self._ones_before.take(word_indices) + np.bitwise_count(
            self._words.take(word_indices) & masks
        )


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit, in the pointer-free wavelet matrix layout."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols >> bit & 1).astype(bool)
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count all smaller symbols plus equal symbols before the given position (LF mapping)."""
        for bit, level in enumerate(self._levels):
            ones = level.rank(positions)
            zeros = positions - ones
            positions = zeros + (symbols >> bit & 1) * (level.zeros + ones - zeros)
        return positions


class FmIndex:
    """An FM-index over sequences of positive ``symbols``. Sequences flagged ``is_repeated`` count as multiple copies."""

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, is_repeated: np.ndarray
    ):
        text = np.insert(symbols.astype(np.int32), lengths_to_offsets(lengths)[1:], 0)
        suffix_array, lcp = _build_suffix_array(text)
        self._size, self._largest = len(text), text.max()
        self._transform = WaveletTree(text[suffix_array - 1])
        self._repeated = BitVector(np.repeat(is_repeated, lengths + 1)[suffix_array])
        self._common = lcp.astype(np.min_scalar_type(lcp.max()))
        self._wider_from = _previous_smaller(lcp)
        self._wider_to = self._size - _previous_smaller(lcp[::-1].copy())[::-1]

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, twice: bool = False
    ) -> np.ndarray:
        """Return the length of the longest indexed substring starting at each position of each pattern.

        With ``twice``, the substring must occur at least twice, so an indexed pattern must also match elsewhere.
        Uses backward search: each pattern tracks the suffix array interval of its current match, and each step
        either prepends the next symbol or, if that leaves too few occurrences, shortens the match.
        """
        statistics = np.zeros(len(symbols), np.int64)
        offsets = lengths_to_offsets(lengths[lengths > 0])
        starts, positions = offsets[:-1], offsets[1:] - 1
        bounds = np.array([[0], [self._size]]).repeat(len(positions), axis=1)
        match_lengths = np.zeros(len(positions), np.int64)
        while len(positions):
            next_bounds = self._transform.sorted_rank(symbols[positions], bounds)
            low, high = next_bounds + self._repeated.rank(next_bounds)
            can_extend = (high - low > twice) & (symbols[positions] <= self._largest)
            statistics[positions[can_extend]] = match_lengths[can_extend] + 1
            positions = positions - (can_extend | (match_lengths == 0))

            boundary = np.where(
                self._common[bounds[0]] >= self._common[bounds[1]], *bounds
            )
            bounds = np.where(
                can_extend,
                next_bounds,
                [self._wider_from[boundary], self._wider_to[boundary]],
            )
            match_lengths = np.where(
                can_extend, match_lengths + 1, self._common[boundary]
            )
            is_active = positions >= starts
            starts = starts[is_active]
            positions = positions[is_active]
            bounds = bounds[:, is_active]
            match_lengths = match_lengths[is_active]
        return statistics


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and its longest common prefix (LCP) array, zero-padded at both ends.

    Each 0 is treated as a unique sentinel, so comparisons never cross the end of a sequence.
    """
    ends = np.flatnonzero(text == 0)
    ranks = [text + len(ends)]
    ranks[0][ends] = np.arange(len(ends))
    while True:
        keys = ranks[-1].astype(np.int64) << 32 | np.roll(
            ranks[-1], -(1 << len(ranks) - 1)
        )
        suffix_array = np.argsort(keys)
        is_new_key = np.diff(keys[suffix_array]) != 0
        if is_new_key.all():
            break
        ranks.append(np.empty_like(text))
        ranks[-1][suffix_array] = lengths_to_offsets(is_new_key)

    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.pad(lcp, 1).astype(np.int32)


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each positive value (0 otherwise), using pointer jumping."""
    unresolved = np.flatnonzero(values)
    links = np.zeros(len(values), np.int32)
    links[unresolved] = unresolved - 1
    while len(
        unresolved := unresolved[values[links[unresolved]] >= values[unresolved]]
    ):
        links[unresolved] = links[links[unresolved]]
    return links
