"""Per-task kernel that matches an in-memory block of sparse probes against streamed target blocks.

All vectors list their terms in the same order, rarest first, so a pair's cosine similarity depends
only on the suffixes starting at their first shared term. Two exact upper bounds prune most pairs
before scoring: one from the product of the suffix norms, and one from how many terms they can share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelhouse.operators.batches import (
    slice_by_budget,
    flag_value_changes,
    concat_ranges,
    register_module_by_value,
)
from reelhouse.operators.similarity.rule import SIMILARITY_TOLERANCE, NeighbourCriteria

register_module_by_value(__name__)

_SUFFIX_NORM_LEVELS = 32
# Term frequency ranks at which the next 64-bit sketch word starts. Terms with similar frequencies
# have similar weights, so per-word bounds are tighter than a single overall bound.
_WORD_STARTS = (64, 400, 2500)
_SKETCH_WORDS = len(_WORD_STARTS) + 1
_SKETCH_BITS = 64 * _SKETCH_WORDS
_SINGLE_BIT_MASKS = np.packbits(np.eye(_SKETCH_BITS, dtype=bool), axis=1).view(
    np.uint64
)
# Bounds are stored as float32, so they are inflated by more than the possible rounding error.
_BOUND_SAFETY_FACTOR = np.float32(1.001)
# Norms within a sketch are rounded up to one of this many steps, so that they fit in a byte.
_QUANTIZATION_STEPS = 250
# These batch sizes keep the working arrays in the CPU cache.
_PAIRS_PER_BATCH = 1 << 15
_PROBE_ENTRIES_PER_BATCH = 1 << 12
_PROBES_PER_BATCH = 256

# Column arrays: (probe row index, target id, similarity, n_shared).
Matches = list[np.ndarray]


def match_blocks(
    held: pa.RecordBatch, passing: Iterable[pa.RecordBatch], rule: NeighbourCriteria
) -> Iterator[pa.RecordBatch]:
    """Yield the top matches for each probe in `held` from the target blocks in `passing`.

    Matches must meet the probe's `floor` threshold, which is raised as better matches are found.
    """
    probes, thresholds = (
        _SuffixSummaries(held, _assign_sketch_bits(held)),
        np.asarray(held["floor"]).copy(),
    )
    top_matches = [
        np.empty(0, dtype) for dtype in (np.int64, np.int64, np.float64, np.int32)
    ]

    def to_record_batch(row: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        names = ["id", "neighbour_id", "similarity", "n_shared"]
        return pa.record_batch([probes.ids[row], *columns], names=names)

    for block_idx, block in enumerate(passing):
        index = _InvertedIndex(probes, block)
        if rule.k is None:
            yield from (
                to_record_batch(*matches) for matches in index.matches(thresholds, rule)
            )
        else:
            if block_idx == 0 and not rule.higher_ids_only:
                thresholds = np.maximum(
                    thresholds, index.guaranteed(rule.k) - SIMILARITY_TOLERANCE
                )
            merged = [
                np.concatenate(parts)
                for parts in zip(top_matches, *index.matches(thresholds, rule))
            ]
            top_matches = _select_top_matches(merged, thresholds, rule)
        del index
    yield to_record_batch(*top_matches)


def _select_top_matches(
    matches: Matches, thresholds: np.ndarray, rule: NeighbourCriteria
) -> Matches:
    """Return each probe's top matches, raising `thresholds` in place for probes that have `k`."""
    selected, rank = rule.best(*matches[:3])
    kth_match = selected[rank == rule.k]
    thresholds[matches[0][kth_match]] = matches[2][kth_match]
    return [column[selected] for column in matches]


def _assign_sketch_bits(block: pa.RecordBatch) -> np.ndarray:
    """Assign each term a sketch bit, round-robin so that the most frequent terms do not collide."""
    by_frequency = np.argsort(-np.bincount(block["terms"].flatten().indices))
    rank = np.argsort(by_frequency)
    return 64 * np.searchsorted(_WORD_STARTS, rank, "right") + rank % 64


class _SuffixSummaries:
    """A block's entries, each with a summary of the vector suffix starting at that entry.

    `reach` is the suffix's L2 norm. `sketch` is a bitmap of the subsequent terms, and `heaviest`
    holds, for each sketch word, the largest combined norm of the terms mapped to a single bit.
    Terms with a negative bit index are excluded.
    """

    def __init__(self, block: pa.RecordBatch, bits: np.ndarray):
        terms = block["terms"].flatten()
        rows = np.arange(len(block), dtype=np.int32)
        self.ids = np.asarray(block["id"])
        self.vocabulary = terms.dictionary
        self.bits = bits
        selected = (
            slice(None) if (bits >= 0).all() else (bits >= 0)[np.asarray(terms.indices)]
        )
        self.code = np.asarray(terms.indices)[selected]
        self.weight = np.asarray(block["weights"].flatten())[selected]
        self.row = np.repeat(rows, block["terms"].value_lengths())[selected]
        self.end = np.searchsorted(self.row, rows, "right")
        self.length = np.diff(self.end, prepend=0)

        self.reach = np.empty(len(self.row), np.float32)
        self.sketch = np.empty((len(self.row), _SKETCH_WORDS), np.uint64)
        self.heaviest = np.empty(self.sketch.shape, np.uint8)
        for chunk in slice_by_budget(self.length + _SKETCH_BITS // 2):
            self._sum_up(chunk)

    def entries_of(self, rows: slice) -> slice:
        return slice(
            self.end[rows.start] - self.length[rows.start], self.end[rows.stop - 1]
        )

    def _sum_up(self, rows: slice) -> None:
        """Compute suffix summaries in a vectorized reverse scan, one lane per row, longest first.

        A *layer* holds the entries at the same offset from the end of their row.
        """
        entries = self.entries_of(rows)
        length = self.length[rows]
        widths = len(length) - np.cumsum(np.bincount(length))[:-1]
        layers = [(slice(end - n, end), n) for end, n in zip(np.cumsum(widths), widths)]
        lane = concat_ranges(np.zeros_like(widths), widths)
        last_entry = self.end[rows][np.argsort(-length)] - 1 - entries.start
        order = last_entry[lane] - np.repeat(np.arange(len(widths)), widths)
        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))

        def exclusive_scan(combine: np.ufunc, values: np.ndarray) -> np.ndarray:
            result = np.zeros_like(values)
            for (prev_layer, _), (layer, n) in zip(layers, layers[1:]):
                combine(
                    result[prev_layer][:n], values[prev_layer][:n], out=result[layer]
                )
            return result

        squares = np.square(
            self.weight[entries].astype(np.float32) * _BOUND_SAFETY_FACTOR
        )[order]
        self.reach[entries] = np.sqrt(exclusive_scan(np.add, squares) + squares)[
            inverse
        ]
        bit = self.bits.take(self.code[entries])[order]
        self.sketch[entries] = exclusive_scan(
            np.bitwise_or, _SINGLE_BIT_MASKS.take(bit, 0)
        ).take(inverse, 0)
        cell = bit * len(length) + lane
        bit_sums = np.zeros(len(length) * _SKETCH_BITS, np.float32)
        for layer, _ in layers:
            bit_sums[cell[layer]] = squares[layer] = (
                squares[layer] + bit_sums[cell[layer]]
            )
        quantized = np.zeros((len(bit), _SKETCH_WORDS), np.uint8)
        word_idx = np.arange(0, quantized.size, _SKETCH_WORDS) + (bit >> 6)
        quantized.ravel()[word_idx] = np.ceil(
            np.sqrt(squares) * _QUANTIZATION_STEPS
        ).astype(np.uint8)
        self.heaviest[entries] = exclusive_scan(np.maximum, quantized).take(inverse, 0)


class _InvertedIndex:
    """Index of a target block by probe term, with postings in order of descending suffix norm."""

    def __init__(self, probes: _SuffixSummaries, block: pa.RecordBatch):
        probe_codes = pc.index_in(
            block["terms"].flatten().dictionary, probes.vocabulary
        )
        probe_codes = np.asarray(probe_codes.fill_null(-1))
        targets = _SuffixSummaries(block, np.append(probes.bits, -1)[probe_codes])
        self.probes = probes
        self.code = probe_codes[targets.code]
        self.ids = targets.ids
        self.row = targets.row
        self.end = targets.end
        self.column = np.zeros(len(probes.vocabulary), np.int32)

        rank = self._rank(self.code, targets.reach)
        self.bounds = np.zeros(
            len(probes.vocabulary) * _SUFFIX_NORM_LEVELS + 1, np.int32
        )
        np.add.at(self.bounds[1:], rank, np.int32(1))
        np.cumsum(self.bounds, out=self.bounds)
        rank <<= 32
        rank += np.arange(len(rank), dtype=np.int32)
        rank.sort()
        rank &= 0xFFFFFFFF
        self.weight = targets.weight
        self.posting_entry = rank.astype(np.int32)
        self.posting_weight = (
            targets.weight.astype(np.float32)[rank] * _BOUND_SAFETY_FACTOR
        )
        self.posting_heaviest = targets.heaviest.take(rank, 0)
        self.posting_sketch = targets.sketch.take(rank, 0)

    def guaranteed(self, k: int) -> np.ndarray:
        """Return a similarity lower bound per probe that k + 1 targets meet on a single term."""
        offsets = self.bounds[::_SUFFIX_NORM_LEVELS]
        order = np.argsort(2.0 * self.code - self.weight)
        cutoff = np.zeros(len(offsets) - 1)
        has_enough = np.diff(offsets) > k
        cutoff[has_enough] = self.weight[order[offsets[:-1][has_enough] + k]]
        lower_bounds = np.zeros(len(self.probes.ids))
        np.maximum.at(
            lower_bounds, self.probes.row, cutoff[self.probes.code] * self.probes.weight
        )
        return lower_bounds

    def matches(
        self, thresholds: np.ndarray, rule: NeighbourCriteria
    ) -> Iterator[Matches]:
        """Yield the top matches that meet `thresholds`, one batch of probes at a time."""
        probes = self.probes
        min_cost = _PROBE_ENTRIES_PER_BATCH // _PROBES_PER_BATCH
        for rows in slice_by_budget(
            np.maximum(probes.length, min_cost), _PROBE_ENTRIES_PER_BATCH
        ):
            entries = probes.entries_of(rows)
            row = probes.row[entries] - rows.start
            code = probes.code[entries].astype(np.int64)
            min_score = (thresholds[rows] - SIMILARITY_TOLERANCE).astype(np.float32)[
                row
            ]
            min_norm = min_score / (probes.reach[entries] + SIMILARITY_TOLERANCE)
            offsets = self.bounds[code * _SUFFIX_NORM_LEVELS]
            n_postings = (self.bounds[self._rank(code, min_norm) + 1] - offsets) * (
                min_norm <= 1
            )
            # Keep a probe's entries in one chunk, so all of a pair's shared terms are seen at once.
            cost = np.bincount(row, n_postings).astype(np.int64)[
                row
            ] * flag_value_changes(row)
            pending = []
            for chunk in slice_by_budget(cost, _PAIRS_PER_BATCH):
                hits = np.flatnonzero(n_postings[chunk]) + chunk.start
                pending.append(
                    self._hopeful(
                        hits + entries.start,
                        offsets[hits],
                        n_postings[hits],
                        min_score[hits],
                    )
                )
                if (
                    chunk.stop == len(cost)
                    or 8 * sum(map(len, pending)) > _PAIRS_PER_BATCH
                ):
                    yield self._scored(
                        rows, np.sort(np.concatenate(pending)), thresholds, rule
                    )
                    pending = []

    def _hopeful(
        self,
        entry: np.ndarray,
        offsets: np.ndarray,
        n_postings: np.ndarray,
        min_score: np.ndarray,
    ) -> np.ndarray:
        """Return the candidate pairs whose sketch-based upper bound meets `min_score`.

        Each pair is packed into an int64: probe row in the high 32 bits, target entry in the low.
        """
        probes = self.probes
        posting = concat_ranges(offsets, n_postings)
        shared_bits = np.repeat(probes.sketch.take(entry, 0), n_postings, 0)
        shared_bits &= self.posting_sketch.take(posting, 0)
        norm_products = np.repeat(
            probes.heaviest.take(entry, 0).astype(np.uint16), n_postings, 0
        )
        norm_products *= self.posting_heaviest.take(posting, 0)
        scale = np.full(_SKETCH_WORDS, _QUANTIZATION_STEPS**-2, np.float32)
        upper_bound = (
            norm_products.astype(np.float32) * np.bitwise_count(shared_bits)
        ) @ scale
        weight = probes.weight[entry].astype(np.float32)
        upper_bound += np.repeat(weight, n_postings) * self.posting_weight[posting]
        selected = np.flatnonzero(upper_bound >= np.repeat(min_score, n_postings))
        row = np.repeat(probes.row[entry], n_postings)[selected].astype(np.int64)
        return row << 32 | self.posting_entry[posting[selected]]

    def _scored(
        self,
        rows: slice,
        candidates: np.ndarray,
        thresholds: np.ndarray,
        rule: NeighbourCriteria,
    ) -> Matches:
        probe, entry = candidates >> 32, candidates & 0xFFFFFFFF
        target = self.row[entry].astype(np.int64)
        ids = self.ids[target]
        mask = (flag_value_changes(probe) | flag_value_changes(target)) & rule.allows(
            self.probes.ids[probe], ids
        )
        probe, entry, target, ids = (
            column[mask] for column in (probe, entry, target, ids)
        )
        cosines, n_shared = self.products(rows, probe, entry, self.end[target] - entry)
        score = rule.settle(cosines)
        selected = np.flatnonzero((score > 0) & (score >= thresholds[probe]))
        matches = [column[selected] for column in (probe, ids, score, n_shared)]
        return _select_top_matches(matches, thresholds, rule) if rule.k else matches

    def products(
        self, rows: slice, probe: np.ndarray, start: np.ndarray, length: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return dot products and shared term counts between probes in `rows` and target suffixes.

        Probe entries are scattered into a dense lookup table, which the targets index by term.
        """
        entries = self.probes.entries_of(rows)
        code = self.probes.code[entries].astype(np.int64)
        row = self.probes.row[entries] - rows.start
        width = len(code) + 1
        positions = np.arange(1, len(code) + 1)
        lookup = np.zeros((rows.stop - rows.start) * width, np.min_scalar_type(width))
        self.column[code] = positions
        lookup[row * width + self.column[code]] = positions
        entry = concat_ranges(start, length)
        row_offset = np.repeat((probe - rows.start) * width, length)
        probe_pos = lookup[row_offset + self.column.take(self.code[entry])]
        self.column[code] = 0

        shared = np.flatnonzero(probe_pos > 0)
        pair = np.repeat(np.arange(len(probe)), length)[shared]
        products = (
            self.probes.weight[entries].take(probe_pos[shared] - 1)
            * self.weight[entry[shared]]
        )
        n_shared = np.bincount(pair, minlength=len(probe)).astype(np.int32)
        return np.bincount(pair, products, len(probe)), n_shared

    @staticmethod
    def _rank(code: np.ndarray, suffix_norm: np.ndarray) -> np.ndarray:
        level = ((1 - np.clip(suffix_norm, 0, 1)) * (_SUFFIX_NORM_LEVELS - 1)).astype(
            np.uint8
        )
        return code * np.int64(_SUFFIX_NORM_LEVELS) + level
