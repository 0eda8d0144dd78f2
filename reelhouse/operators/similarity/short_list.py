"""Similarity search that broadcasts the small side and scans the other."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.batches import (
    slice_by_budget,
    coalesce_output_batches,
    concat_ranges,
    register_module_by_value,
    get_sparse_entries,
)
from reelhouse.operators.similarity.kernels import top_k_from_blocks, top_k_from_matrix
from reelhouse.operators.similarity.rule import (
    NEIGHBOUR_SCHEMA,
    NeighbourCriteria,
    best_overall,
)
from reelhouse.scratch import stored_bytes
from reelhouse.settings import BROADCAST_ENTRIES, BROADCAST_VECTORS

register_module_by_value(__name__)

SPARSE_VECTOR_COLUMNS = ["id", "terms", "weights"]
_BYTES_PER_ENTRY = 16
# For terms in more than this fraction of vectors, dense multiplication is cheaper than lookups.
_COMMON_TERM_FRACTION = 1 / 16
_MAX_COMMON_TERMS = 128

Batches = Iterable[pa.RecordBatch]


def collect_if_small(materialized: DataFrame, entries_col: str) -> pa.Table | None:
    """Collect rows sorted by id, or return None if row or entry counts exceed broadcast limits."""
    max_vectors = BROADCAST_VECTORS.of(materialized.sparkSession)
    max_entries = BROADCAST_ENTRIES.of(materialized.sparkSession)
    if stored_bytes(materialized) > max_entries * _BYTES_PER_ENTRY:
        return None
    n_vectors, n_entries = materialized.select(
        F.count("*"), F.sum(F.size(entries_col))
    ).first()
    if n_vectors > max_vectors or (n_entries or 0) > max_entries:
        return None
    return materialized.toArrow().sort_by("id")


def broadcast_if_small(materialized: DataFrame) -> Broadcast | None:
    """Broadcast the posting lists of sparse vectors, or return None if they are too large."""
    if (
        vectors := collect_if_small(
            materialized.select(*SPARSE_VECTOR_COLUMNS), "terms"
        )
    ) is None:
        return None
    return materialized.sparkSession.sparkContext.broadcast(PostingLists.of(vectors))


def search_broadcast_targets(
    probes: DataFrame, targets: Broadcast, rule: NeighbourCriteria
) -> DataFrame:
    """Find neighbours for any number of probes among broadcast targets, without a shuffle."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return PostingLists(**targets.value).best_as_targets(batches, rule)

    return probes.select(*SPARSE_VECTOR_COLUMNS).mapInArrow(
        coalesce_output_batches(score_batches), NEIGHBOUR_SCHEMA
    )


def search_with_broadcast_probes(
    probes: Broadcast, targets: DataFrame, rule: NeighbourCriteria
) -> DataFrame:
    """Search any number of targets with broadcast probes, shuffling only each task's top k."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return PostingLists(**probes.value).best_as_probes(batches, rule)

    return best_overall(
        targets.select(*SPARSE_VECTOR_COLUMNS).mapInArrow(
            score_batches, NEIGHBOUR_SCHEMA
        ),
        rule,
    )


@dataclass(frozen=True)
class PostingLists:
    """Inverted index of a small vector set: (`terms`, `rows`, `weights`), sorted by term.

    Weights for `common_terms` are stored in the `dense` matrix instead. Duplicate vectors have
    postings only for their first occurrence; `originals` maps each row to that occurrence.
    """

    ids: np.ndarray
    originals: np.ndarray
    terms: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    common_terms: np.ndarray
    dense: np.ndarray

    @staticmethod
    def of(vectors: pa.Table) -> dict[str, np.ndarray]:
        """Build the fields as plain arrays, so tasks can unpickle them without this package."""
        row, term, weight = get_sparse_entries(vectors)
        bounds = pairwise(np.searchsorted(row, range(len(vectors) + 1)))
        first_row_by_key = {}
        vector_keys = (
            term[start:end].tobytes() + weight[start:end].tobytes()
            for start, end in bounds
        )
        originals = np.fromiter(
            map(first_row_by_key.setdefault, vector_keys, range(len(vectors))), int
        )

        deduped_idx = np.flatnonzero(originals[row] == row)
        unique_terms, counts = np.unique(term[deduped_idx], return_counts=True)
        top_idx = np.argsort(-counts)[:_MAX_COMMON_TERMS]
        common_terms = np.sort(
            unique_terms[
                top_idx[counts[top_idx] > _COMMON_TERM_FRACTION * len(vectors)]
            ]
        )
        rare_idx = deduped_idx[~np.isin(term[deduped_idx], common_terms)]
        rare_idx = rare_idx[np.argsort(term[rare_idx], kind="stable")]
        return {
            "ids": np.asarray(vectors["id"]),
            "originals": originals,
            "terms": term[rare_idx],
            "rows": row[rare_idx].astype(np.int32),
            "weights": weight[rare_idx],
            "common_terms": common_terms,
            "dense": _to_dense_matrix(vectors, common_terms).T.copy(),
        }

    def best_as_targets(
        self, probes: Batches, rule: NeighbourCriteria
    ) -> Iterator[pa.RecordBatch]:
        for ids, cosines in self.cosines(probes):
            yield top_k_from_matrix(ids, self.ids, cosines, rule)

    def best_as_probes(
        self, targets: Batches, rule: NeighbourCriteria
    ) -> Iterator[pa.RecordBatch]:
        blocks = self.cosines(batch.sort_by("id") for batch in targets)
        return top_k_from_blocks(
            self.ids, ((ids, cosines.T) for ids, cosines in blocks), rule
        )

    def cosines(self, batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of input ids with their cosine similarities to all indexed vectors."""
        n_indexed = len(self.ids)
        duplicates = np.flatnonzero(self.originals != np.arange(n_indexed))
        for batch in batches:
            ids, (row, term, weight) = np.asarray(batch["id"]), get_sparse_entries(
                batch
            )
            common_weights = _to_dense_matrix(batch, self.common_terms)
            unique_terms, inverse = np.unique(term, return_inverse=True)
            posting_starts = np.searchsorted(self.terms, unique_terms)[inverse]
            n_matches = (
                np.searchsorted(self.terms, unique_terms, "right")[inverse]
                - posting_starts
            )
            for rows in slice_by_budget(
                np.bincount(row, n_matches, len(ids)) + n_indexed / 2
            ):
                entry_slice = slice(*np.searchsorted(row, [rows.start, rows.stop]))
                posting_idx = concat_ranges(
                    posting_starts[entry_slice], n_matches[entry_slice]
                )
                row_offsets = np.repeat(
                    (row[entry_slice] - rows.start) * n_indexed, n_matches[entry_slice]
                )
                products = (
                    np.repeat(weight[entry_slice], n_matches[entry_slice])
                    * self.weights[posting_idx]
                )
                cosines = common_weights[rows] @ self.dense
                np.add.at(
                    cosines.ravel(), row_offsets + self.rows[posting_idx], products
                )
                cosines[:, duplicates] = cosines[:, self.originals[duplicates]]
                yield ids[rows], cosines


def _to_dense_matrix(
    vectors: pa.RecordBatch | pa.Table, sorted_terms: np.ndarray
) -> np.ndarray:
    """Return a weight matrix with one row per vector and one column per term in `sorted_terms`."""
    row, term, weight = get_sparse_entries(vectors)
    mask = np.isin(term, sorted_terms)
    matrix = np.zeros((len(vectors), len(sorted_terms)))
    matrix[row[mask], np.searchsorted(sorted_terms, term[mask])] = weight[mask]
    return matrix
