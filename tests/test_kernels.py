"""Tests for the per-task similarity kernels against brute force on random inputs with many ties."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from reelhouse.operators.batches import rebatch_by_group
from reelhouse.operators.similarity import kernels
from reelhouse.operators.similarity.rule import NeighbourCriteria

RULES = [
    NeighbourCriteria(1),
    NeighbourCriteria(3),
    NeighbourCriteria(3, keep_ties=True),
    NeighbourCriteria(2, higher_ids_only=True),
]
N_TRIALS = 40


def brute_force_top_k(candidates: list[tuple], rule: NeighbourCriteria) -> list[tuple]:
    """Return the top-k (id, neighbour_id, similarity) rows per id, using each pair's max score."""
    scores = {
        (probe_id, neighbour_id): score
        for probe_id, neighbour_id, score in sorted(candidates)
    }
    eligible = [
        (*pair, score)
        for pair, score in scores.items()
        if score > 0 and rule.allows(*pair)
    ]

    def outranks(other: tuple, row: tuple) -> bool:
        wins_tiebreak = other[2] == row[2] and other[1] < row[1] and not rule.keep_ties
        return other[0] == row[0] and (other[2] > row[2] or wins_tiebreak)

    return [
        row
        for row in eligible
        if sum(outranks(other, row) for other in eligible) < rule.k
    ]


def matrix_to_triples(similarities: np.ndarray) -> list[tuple]:
    return [(*pair, score) for pair, score in np.ndenumerate(similarities.round(6))]


def batches_to_triples(batches) -> list[tuple]:
    rows = [row for batch in batches for row in batch.to_pylist()]
    return sorted((row["id"], row["neighbour_id"], row["similarity"]) for row in rows)


@pytest.mark.parametrize("rule", RULES, ids=str)
def test_top_k_is_independent_of_block_partitioning(rule):
    for rng in map(np.random.default_rng, range(N_TRIALS)):
        similarities = rng.integers(-1, 6, rng.integers(1, 25, 2)) / 5
        probes, targets = map(np.arange, similarities.shape)
        expected = brute_force_top_k(matrix_to_triples(similarities), rule)
        blocks = [
            (targets[n::3], similarities[:, n::3]) for n in range(min(3, len(targets)))
        ]
        assert (
            batches_to_triples(kernels.top_k_from_blocks(probes, blocks, rule))
            == expected
        )
        assert (
            batches_to_triples(
                [kernels.top_k_from_matrix(probes, targets, similarities, rule)]
            )
            == expected
        )


@pytest.mark.parametrize("rule", RULES, ids=str)
def test_matching_vector_suffixes_per_term_finds_all_neighbours(rule):
    for rng in map(np.random.default_rng, range(N_TRIALS)):
        counts = rng.integers(0, 3, (25, 6)) * (
            rng.random((25, 6)) < rng.uniform(0.2, 1)
        )
        matrix = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
        common_fields = {"floor": 0.0, "is_probe": True, "is_target": True}
        suffix_rows = [
            {
                "tile": {"term": term},
                "id": n,
                "terms": suffix,
                "weights": matrix[n, suffix],
                **common_fields,
            }
            for term, n in zip(*np.nonzero(matrix.T))
            for suffix in [term + np.flatnonzero(matrix[n, term:])]
        ]
        groups = rebatch_by_group(
            pa.Table.from_pylist(suffix_rows).to_batches(20), "tile"
        )
        candidates = batches_to_triples(
            batch for tiles in groups for batch in kernels.match_tiles(tiles, rule)
        )
        assert brute_force_top_k(candidates, rule) == brute_force_top_k(
            matrix_to_triples(matrix @ matrix.T), rule
        )


def test_low_overlap_pairs_are_pruned_before_dot_product(monkeypatch):
    rng = np.random.default_rng(0)
    pair_counts = []
    original_products = kernels._TileIndex.products

    def products_spy(index, probes, targets):
        pair_counts.append(len(probes))
        return original_products(index, probes, targets)

    monkeypatch.setattr(kernels._TileIndex, "products", products_spy)
    terms = [
        [0, 1, *np.sort(rng.choice(200, 7, replace=False)) + 2] for _ in range(100)
    ]
    common_fields = {
        "tile": {"term": 0},
        "floor": 0.5,
        "is_probe": True,
        "is_target": True,
    }
    rows = [
        {"id": n, "terms": terms[n // 2], "weights": [1 / 3] * 9, **common_fields}
        for n in range(200)
    ]
    actual = batches_to_triples(
        kernels.match_tiles(pa.Table.from_pylist(rows), NeighbourCriteria(k=None))
    )
    matrix = np.array([np.isin(np.arange(202), row["terms"]) for row in rows]) / 3
    assert actual == [
        (a, b, dot)
        for a, b, dot in matrix_to_triples(matrix @ matrix.T)
        if a != b and dot >= 0.5
    ]
    assert sum(pair_counts) < 2 * len(actual)


def test_saturated_sketch_does_not_drop_neighbours_of_long_vectors():
    matrix = np.random.default_rng(0).random((30, 700))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    common_fields = {
        "tile": {"term": 0},
        "floor": 0.0,
        "is_probe": True,
        "is_target": True,
    }
    rows = [
        {"id": n, "terms": np.arange(700), "weights": matrix[n], **common_fields}
        for n in range(30)
    ]
    actual = batches_to_triples(
        kernels.match_tiles(pa.Table.from_pylist(rows), NeighbourCriteria())
    )
    assert actual == brute_force_top_k(
        matrix_to_triples(matrix @ matrix.T), NeighbourCriteria()
    )
