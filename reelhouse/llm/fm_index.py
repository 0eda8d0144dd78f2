"""An FM-index over one shard of words, built within a task and supporting batched phrase search."""

from __future__ import annotations

import numpy as np

from reelhouse.operators.batches import (
    flag_value_changes,
    find_run_starts,
    register_module_by_value,
)

register_module_by_value(__name__)

_SAMPLE_INTERVAL = 16


class FmIndex:
    """An FM-index over a sequence of symbols in the range [1, `n_symbols`)."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % _SAMPLE_INTERVAL == 0
        self._n_rows = len(text)
        self._preceding = _WaveletTree(text[suffix_array - 1], n_symbols)
        self._is_sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open range of rows matching each phrase symbols[end - length : end]."""
        bounds = np.repeat([[0], [self._n_rows]], len(ends), axis=1)
        active = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[
                (lengths[active] >= step) & (bounds[0, active] < bounds[1, active])
            ]
            bounds[:, active] = self._preceding.rank(
                bounds[:, active], symbols[ends[active] - step]
            )
        return bounds

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for n_steps in range(_SAMPLE_INTERVAL):
            is_sampled = self._is_sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + n_steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.rank(rows[~is_sampled])
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends in a unique 0 sentinel.

    Uses prefix doubling, with each pass sorting only the suffixes that are still tied.
    """
    rank = text.astype(np.int64)
    order = np.arange(len(text))
    tied = np.arange(len(text))
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_run_start = flag_value_changes(keys[key_order])
        order[tied], rank[suffixes] = suffixes, tied[find_run_starts(is_run_start)]
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_length *= 2
    return order


class _RankBitVector:
    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        counts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(counts) - counts
        self.n_zeros = len(bits) - counts.sum()

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(self._words[word_idx] & mask)


class _WaveletTree:
    """A wavelet tree stored as one bit vector per level, as in a wavelet matrix.

    Symbols are partitioned least significant bit first, so they are sorted after the last level.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._levels = []
        for level in range((n_symbols - 1).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(_RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal ones before each position (the LF mapping).

        `symbols` defaults to the symbols stored at `positions`.
        """
        for level, bits in enumerate(self._levels):
            is_bit_set = bits.at(positions) if symbols is None else symbols >> level & 1
            n_ones = bits.rank(positions)
            positions = np.where(is_bit_set, bits.n_zeros + n_ones, positions - n_ones)
        return positions
