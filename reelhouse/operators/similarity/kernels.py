"""Numeric kernels that each task runs on a bounded subset of the vectors.

Spark decides which vectors are compared; these functions only compute their dot products and keep
the highest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa

from reelhouse.operators.batches import (
    WORKING_SET_SIZE,
    slice_by_budget,
    flag_value_changes,
    factorize,
    concat_ranges,
    register_module_by_value,
    get_sparse_entries,
)
from reelhouse.operators.similarity.rule import SIMILARITY_TOLERANCE, NeighbourCriteria

register_module_by_value(__name__)

CANDIDATE_SCHEMA = "id long, neighbour_id long, similarity double, n_shared int"
_REACH_LEVELS = 1 << 16
_SKETCH_WORDS = 4


def top_k_from_matrix(
    probe_ids: np.ndarray,
    target_ids: np.ndarray,
    cosines: np.ndarray,
    rule: NeighbourCriteria,
    threshold: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Select the top-k neighbours from a probe-by-target similarity matrix ordered by id.

    The columns are split into chunks, which are ranked by their maximum score under the same rule
    as targets. Only the top chunks are searched, however many targets tie. Overwrites `cosines`.
    """
    np.putmask(cosines, ~rule.allows(probe_ids[:, None], target_ids), 0)
    starts = np.arange(0, len(target_ids), isqrt(len(target_ids)) + 1)
    chunk_max = rule.settle(np.maximum.reduceat(cosines, starts, axis=1))
    threshold = (
        np.zeros(len(probe_ids))
        if threshold is None
        else threshold - SIMILARITY_TOLERANCE
    )
    if len(starts) >= rule.k:
        threshold = np.maximum(
            threshold, np.partition(chunk_max, -rule.k, axis=1)[:, -rule.k]
        )
    row, chunk = np.nonzero((chunk_max >= threshold[:, None]) & (chunk_max > 0))
    selected, _ = rule.best(row, chunk, chunk_max[row, chunk])

    widths = np.diff(starts, append=len(target_ids))[chunk[selected]]
    row = np.repeat(row[selected], widths)
    column = concat_ranges(starts[chunk[selected]], widths)
    score = rule.settle(cosines[row, column])
    is_match = (score >= threshold[row]) & (score > 0)
    return _ranked(
        probe_ids[row[is_match]], target_ids[column[is_match]], score[is_match], rule
    )


def top_k_from_blocks(
    probe_ids: np.ndarray,
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
    rule: NeighbourCriteria,
) -> Iterator[pa.RecordBatch]:
    """Yield the top-k neighbours of the sorted probes from blocks of (target ids, cosines).

    The running top k sets each probe's threshold, so it can skip most later blocks.
    """
    threshold = np.zeros(len(probe_ids))
    results = []
    n_unmerged = 0
    for target_ids, cosines in blocks:
        rows = np.flatnonzero(
            cosines.max(axis=1) > np.maximum(threshold - SIMILARITY_TOLERANCE, 0)
        )
        results.append(
            top_k_from_matrix(
                probe_ids[rows], target_ids, cosines[rows], rule, threshold[rows]
            )
        )
        n_unmerged += len(results[-1])
        if n_unmerged > len(probe_ids):
            top_k, n_unmerged = merge_top_k(results, rule), 0
            kth_best = top_k.filter(np.asarray(top_k["place"]) == rule.k)
            threshold[np.searchsorted(probe_ids, kth_best["id"])] = kth_best[
                "similarity"
            ]
            # Results can exceed the task's budget only when ties are kept; flush them early if so.
            results = (
                [top_k]
                if len(top_k) <= rule.k * len(probe_ids) + WORKING_SET_SIZE
                else []
            )
            if not results:
                yield top_k
    if results:
        yield merge_top_k(results, rule)


def merge_top_k(
    batches: list[pa.RecordBatch], rule: NeighbourCriteria
) -> pa.RecordBatch:
    """Merge batches of neighbours, keeping the top k for each probe."""
    ids, neighbour_ids, _, score = map(np.asarray, pa.concat_batches(batches).columns)
    return _ranked(ids, neighbour_ids, score, rule)


def _ranked(
    ids: np.ndarray,
    neighbour_ids: np.ndarray,
    score: np.ndarray,
    rule: NeighbourCriteria,
) -> pa.RecordBatch:
    selected, rank = rule.best(ids, neighbour_ids, score)
    return pa.record_batch(
        [ids[selected], neighbour_ids[selected], rank, score[selected]],
        names=["id", "neighbour_id", "place", "similarity"],
    )


def match_tiles(tiles: pa.Table, rule: NeighbourCriteria) -> Iterator[pa.RecordBatch]:
    """Yield each probe's best targets within its tile that meet its threshold (`floor`).

    Each probe entry scans its term's posting list by descending suffix norm, in increasing steps,
    and stops once the product of the two suffix norms is below the threshold. Thresholds rise as
    matches are found, and the pivot term is scanned first so that they rise early. Dot products
    are computed only for pairs whose upper bound meets the threshold.
    """
    ids = np.asarray(tiles["id"])
    threshold = np.asarray(tiles["floor"]).copy()
    index = _TileIndex(tiles)
    entry = index.probe_entries
    cursor = index.first_posting[index.key[entry]]
    top_k = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0),
        np.empty(0, np.int32),
    )
    step = 0 if rule.k else WORKING_SET_SIZE

    while len(entry):
        n_remaining = (
            index.end_of_reach(
                entry, threshold[index.row[entry]] - SIMILARITY_TOLERANCE
            )
            - cursor
        )
        entry, cursor, n_remaining = (
            a[n_remaining > 0] for a in (entry, cursor, n_remaining)
        )
        stride = min(step, 1 + 4 * WORKING_SET_SIZE // max(len(entry), 1))
        n_to_scan = np.minimum(
            n_remaining, stride + index.at_pivot[entry] * ((rule.k or 0) + 1)
        )
        probe, target = index.hopeful_pairs(
            entry, cursor, n_to_scan, threshold - SIMILARITY_TOLERANCE
        )
        pair_key = np.sort(
            (probe * len(ids) + target)[rule.allows(ids[probe], ids[target])]
        )
        probe, target = np.divmod(pair_key[flag_value_changes(pair_key)], len(ids))

        cosines, n_shared = index.products(probe, target)
        score = rule.settle(cosines)
        is_match = (score > 0) & (score >= threshold[probe])
        matches = [a[is_match] for a in (probe, target, score, n_shared)]
        if rule.k is None:
            yield build_candidate_batch(ids, *matches)
        elif is_match.any():
            top_k = [np.concatenate(arrays) for arrays in zip(top_k, matches)]
            selected, rank = rule.best(top_k[0], ids[top_k[1]], top_k[2])
            top_k = [a[selected] for a in top_k]
            threshold[top_k[0][rank == rule.k]] = top_k[2][rank == rule.k]
        entry, cursor = (
            entry[n_remaining > n_to_scan],
            (cursor + n_to_scan)[n_remaining > n_to_scan],
        )
        step = min(max(4, 4 * step), WORKING_SET_SIZE)
    yield build_candidate_batch(ids, *top_k)


def build_candidate_batch(
    ids: np.ndarray,
    probe: np.ndarray,
    target: np.ndarray,
    score: np.ndarray,
    n_shared: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        [ids[probe], ids[target], score, n_shared],
        names=["id", "neighbour_id", "similarity", "n_shared"],
    )


class _TileIndex:
    """Inverted index over the entries whose term occurs more than once in their tile.

    A *key* is a term within a tile; the keys of one tile are numbered consecutively. An entry's
    *suffix norm* (`reach`) is the L2 norm of its vector from that entry on, with the tile's own
    term, the pivot, ordered last because all rows have it. Two vectors with suffix norms a and b
    at their first common entry have a cosine of at most a * b.
    """

    def __init__(self, tiles: pa.Table):
        pivot, *other_fields = (np.asarray(field) for field in tiles["tile"].flatten())
        tile = np.cumsum(
            np.any(
                [flag_value_changes(field) for field in (pivot, *other_fields)], axis=0
            )
        )
        row, term, weight = get_sparse_entries(tiles)
        term_code, n_terms = factorize(term)
        key, _ = factorize(tile[row] * n_terms + term_code)

        is_shared = np.bincount(key) > 1
        shared_entries = np.flatnonzero(is_shared[key])
        self.row = row[shared_entries]
        self.weight = weight[shared_entries]
        self.key = (np.cumsum(is_shared) - 1)[key[shared_entries]]
        self.length = np.bincount(self.row, minlength=len(tiles))
        self.start = np.cumsum(self.length) - self.length

        tile_by_key = np.empty(is_shared.sum(), np.int64)
        tile_by_key[self.key] = tile[self.row]
        n_keys = np.bincount(tile_by_key, minlength=tile[-1] + 1)
        self.n_keys = n_keys[tile]
        self.end_of_keys = np.cumsum(n_keys)[tile]

        self.at_pivot = term[shared_entries] == pivot[self.row]
        self.reach = self._reaches()
        self.pivot_weight = np.bincount(
            self.row, self.weight * self.at_pivot, len(tiles)
        )
        self._sketch_later_entries()
        self._list_targets(np.flatnonzero(np.asarray(tiles["is_target"])[self.row]))
        can_match = (
            self.reach >= np.asarray(tiles["floor"])[self.row] - SIMILARITY_TOLERANCE
        )
        entries = np.flatnonzero(np.asarray(tiles["is_probe"])[self.row] & can_match)
        self.probe_entries = np.sort(self.key[entries] * len(key) + entries) % len(key)

    def end_of_reach(self, entry: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return, for each entry, the end offset of the postings that could meet `threshold`."""
        min_suffix_norm = threshold / self.reach[entry]
        end = np.searchsorted(
            self.postings, self._rank(self.key[entry], min_suffix_norm), "right"
        )
        return end * (min_suffix_norm <= 1)

    def hopeful_pairs(
        self,
        entry: np.ndarray,
        cursor: np.ndarray,
        n_to_scan: np.ndarray,
        threshold: np.ndarray,
    ) -> np.ndarray:
        """Return (probe, target) rows from each entry's next postings that could meet `threshold`.

        The upper bound is valid at a pair's first common entry, where a qualifying pair is
        guaranteed to be found.
        """
        pairs = [np.empty((2, 0), np.int64)]
        for chunk in slice_by_budget(n_to_scan * _SKETCH_WORDS):
            a = np.repeat(entry[chunk], n_to_scan[chunk])
            b = self.posting_entry[concat_ranges(cursor[chunk], n_to_scan[chunk])]
            probe, target = self.row[a], self.row[b]
            max_overlap = np.minimum(self.n_hidden[a], self.n_hidden[b])
            for popcount in np.bitwise_count(
                self.sketch.take(a, 0) & self.sketch.take(b, 0)
            ).T:
                max_overlap += popcount
            suffix_bound = (
                self.weight[a] * self.weight[b]
                + max_overlap * self.heaviest[a] * self.heaviest[b]
            )
            upper_bound = (
                self.pivot_weight[probe] * self.pivot_weight[target]
                + suffix_bound * ~self.at_pivot[a]
            )
            selected = np.flatnonzero(upper_bound >= threshold[probe])
            pairs.append(np.stack([probe[selected], target[selected]]))
        return np.hstack(pairs)

    def products(
        self, probes: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the dot product and shared term count of row pairs that are sorted by probe.

        Each probe is scattered into a dense buffer over its tile's keys, from which its targets
        gather the matching weights.
        """
        dot_products = np.empty(len(probes))
        n_shared = np.empty(len(probes), np.int32)
        for chunk in slice_by_budget(
            self.length[targets] + flag_value_changes(probes) * self.n_keys[probes]
        ):
            probe = probes[chunk]
            target = targets[chunk]
            is_first = flag_value_changes(probes[chunk])
            ends = np.cumsum(is_first * self.n_keys[probe])
            offset = ends - self.end_of_keys[probe]
            dense_weights = np.zeros(ends[-1])
            position, weight = self._cells(probe[is_first], offset[is_first])
            # Use a tiny positive value to mark a term of weight 0 as present.
            dense_weights[position] = np.maximum(weight, np.finfo(float).tiny)
            position, weight = self._cells(target, offset)
            probe_weight = dense_weights[position]
            starts = np.cumsum(self.length[target]) - self.length[target]
            dot_products[chunk] = np.add.reduceat(probe_weight * weight, starts)
            n_shared[chunk] = np.add.reduceat(probe_weight > 0, starts, dtype=np.int32)
        return dot_products, n_shared

    def _cells(
        self, rows: np.ndarray, offset: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        entry = concat_ranges(self.start[rows], self.length[rows])
        return (
            np.repeat(offset, self.length[rows]) + self.key[entry],
            self.weight[entry],
        )

    def _reaches(self) -> np.ndarray:
        squares, is_pivot = self.weight**2, self.at_pivot
        prefix_sums = np.concatenate(([0], np.cumsum(squares * ~is_pivot)))
        suffix_sums = (
            prefix_sums[(self.start + self.length)[self.row]] - prefix_sums[:-1]
        ) * ~is_pivot
        return np.sqrt(
            suffix_sums + np.bincount(self.row, squares * is_pivot)[self.row] + 1e-9
        )

    def _sketch_later_entries(self) -> None:
        """Build a bitmap sketch of the entries after each entry in its row, excluding the pivot.

        `sketch` has a bit set for each key, `n_hidden` counts collisions (keys whose bit was
        already set), and `heaviest` is the maximum absolute weight in the suffix.
        """
        self.sketch = np.zeros((len(self.row), _SKETCH_WORDS), np.uint64)
        self.n_hidden, self.heaviest = np.zeros(len(self.row), np.int32), np.zeros(
            len(self.row)
        )
        is_first = flag_value_changes(self.row)
        next_entry = (self.start + self.length - 1)[self.length > 0]
        while len(next_entry := next_entry[~is_first[next_entry]]):
            entry = next_entry - 1
            is_non_pivot = ~self.at_pivot[next_entry]
            word, shift = np.divmod(self.key[next_entry] % (64 * _SKETCH_WORDS), 64)
            bit = is_non_pivot.astype(np.uint64) << shift.astype(np.uint64)
            self.n_hidden[entry] = self.n_hidden[next_entry] + (
                self.sketch[next_entry, word] & bit > 0
            )
            self.sketch[entry] = self.sketch.take(next_entry, 0)
            self.sketch[entry, word] |= bit
            weight = np.abs(self.weight[next_entry]) * is_non_pivot
            self.heaviest[entry] = np.maximum(self.heaviest[next_entry], weight)
            next_entry = entry

    def _list_targets(self, entries: np.ndarray) -> None:
        key = self.key[entries]
        sort_key = self._rank(key, self.reach[entries])
        order = np.argsort(sort_key)
        self.postings, self.posting_entry = sort_key[order], entries[order]
        n_postings = np.bincount(key, minlength=self.end_of_keys[-1])
        self.first_posting = np.cumsum(n_postings) - n_postings

    @staticmethod
    def _rank(key: np.ndarray, suffix_norm: np.ndarray) -> np.ndarray:
        level = ((1 - np.clip(suffix_norm, 0, 1)) * (_REACH_LEVELS - 1)).astype(
            np.int64
        )
        return key * _REACH_LEVELS + level
