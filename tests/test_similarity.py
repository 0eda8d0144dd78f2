"""Tests for each similarity search strategy against a brute-force baseline."""

from __future__ import annotations

import numpy as np
import pytest

from reelhouse.operators.similarity import cells, dense
from reelhouse.operators.similarity.approximate import find_approximate_neighbours
from reelhouse.operators.similarity.copies import search_with_deduplication
from reelhouse.operators.similarity.long_vectors import match_long_vectors
from reelhouse.operators.similarity.rule import NeighbourCriteria
from reelhouse.operators.similarity.search import TargetIndex
from reelhouse.scratch import materialize
from reelhouse.settings import (
    LONG_VECTOR_ENTRIES,
    BROADCAST_VECTORS,
    TILE_ENTRIES,
)
from tests.comparing import collect_sorted_rows
from tests.made_up import NAN, make_df

N_VECTORS = 150
IDS = np.arange(N_VECTORS) * 7 - 20
STRATEGY_CONFIGS = {
    "broadcast": {},
    "joined": {BROADCAST_VECTORS: 0},
    "tiled": {BROADCAST_VECTORS: 0, TILE_ENTRIES: 16},
    "some long": {BROADCAST_VECTORS: 0, TILE_ENTRIES: 200, LONG_VECTOR_ENTRIES: 9},
}
RULES = {
    "ties broken": NeighbourCriteria(),
    "ties kept": NeighbourCriteria(keep_ties=True),
    "each pair once": NeighbourCriteria(
        k=2, keep_ties=True, single_precision=True, higher_ids_only=True
    ),
}


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


@pytest.fixture(scope="module")
def sparse_matrix() -> np.ndarray:
    """Build a sparse matrix whose terms have increasing document frequency.

    A third of the rows are duplicates, one is empty, and two have a single term.
    """
    rng = np.random.default_rng(1)
    term_mask = rng.random((N_VECTORS, 40)) < np.geomspace(0.02, 0.8, 40)
    matrix = (
        term_mask * rng.integers(1, 4, term_mask.shape) * np.geomspace(3.1, 0.7, 40)
    )
    matrix[::3], matrix[1], matrix[[4, 5]] = matrix[0], 0, np.eye(40)[-1]
    return normalize_rows(matrix)


@pytest.fixture(scope="module")
def dense_matrix() -> np.ndarray:
    rng = np.random.default_rng(2)
    matrix = rng.choice(rng.normal(size=(5, 8)), N_VECTORS) + rng.normal(
        0, 0.4, (N_VECTORS, 8)
    )
    matrix[::3] = matrix[0]
    return normalize_rows(matrix)


def make_sparse_vectors(spark, matrix, row_slice=slice(None)):
    rows = [
        (int(vector_id), np.flatnonzero(row).tolist(), row[row > 0].tolist())
        for vector_id, row in zip(IDS[row_slice], matrix[row_slice])
    ]
    return make_df(
        spark, "id long, terms array<long>, weights array<double>", rows[::-1]
    )


def make_dense_vectors(spark, matrix):
    return make_df(
        spark, "id long, vector array<double>", list(zip(IDS.tolist(), matrix.tolist()))
    )


def pairwise_cosines(
    matrix: np.ndarray, rule: NeighbourCriteria = NeighbourCriteria()
) -> np.ndarray:
    cosines = matrix @ matrix.T
    return (
        cosines.astype(np.float32).astype(float)
        if rule.single_precision
        else cosines.round(6)
    )


def brute_force_neighbours(
    matrix, rule, probes=slice(None), targets=slice(None)
) -> list[tuple]:
    neighbours = []
    for probe_id, scores in zip(IDS[probes], pairwise_cosines(matrix, rule)[probes]):
        ranked = sorted(
            (-score, target_id)
            for target_id, score in zip(IDS[targets], scores[targets])
            if score > 0
            and (
                target_id > probe_id if rule.higher_ids_only else target_id != probe_id
            )
        )
        for index, (neg_score, target_id) in enumerate(ranked):
            n_ahead = (
                sum(other_neg_score < neg_score for other_neg_score, _ in ranked)
                if rule.keep_ties
                else index
            )
            if n_ahead < rule.k:
                neighbours.append((probe_id, target_id, n_ahead + 1, -neg_score))
    return sorted(neighbours)


def validate_and_compute_recall(neighbours: list[tuple], matrix: np.ndarray) -> float:
    """Assert that all similarities match the exact cosines and return top-k recall."""
    cosines = pairwise_cosines(matrix)
    exact = brute_force_neighbours(matrix, NeighbourCriteria())
    for probe_id, target_id, rank, similarity in neighbours:
        assert probe_id != target_id and rank <= 3
        assert similarity == cosines[IDS == probe_id, IDS == target_id]
    min_similarity = {
        probe_id: min(row[3] for row in exact if row[0] == probe_id)
        for probe_id, *_ in exact
    }
    return sum(
        similarity >= min_similarity[probe_id]
        for probe_id, _, _, similarity in neighbours
    ) / len(exact)


@pytest.mark.parametrize("rule", RULES)
@pytest.mark.parametrize("route", STRATEGY_CONFIGS)
def test_neighbours_within_one_set(spark, set_limits, sparse_matrix, route, rule):
    set_limits(STRATEGY_CONFIGS[route])
    targets = TargetIndex.store(make_sparse_vectors(spark, sparse_matrix))
    assert bool(targets.listed) == (route == "broadcast")
    assert collect_sorted_rows(
        targets.nearest_within(RULES[rule])
    ) == brute_force_neighbours(sparse_matrix, RULES[rule])


@pytest.mark.parametrize(
    "limits",
    [*STRATEGY_CONFIGS.values(), {BROADCAST_VECTORS: 60}],
    ids=[*STRATEGY_CONFIGS, "probes broadcast"],
)
def test_neighbours_between_overlapping_sets(spark, set_limits, sparse_matrix, limits):
    set_limits(limits)
    probes, targets = slice(0, 50), slice(30, None)
    target_index = TargetIndex.store(make_sparse_vectors(spark, sparse_matrix, targets))
    neighbours_df = target_index.nearest_to(
        make_sparse_vectors(spark, sparse_matrix, probes), NeighbourCriteria()
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_neighbours(
        sparse_matrix, NeighbourCriteria(), probes, targets
    )


def test_empty_index_returns_no_neighbours(spark, sparse_matrix):
    vectors_df = make_sparse_vectors(spark, sparse_matrix)
    assert (
        TargetIndex.store(vectors_df.limit(0))
        .nearest_to(vectors_df, NeighbourCriteria())
        .isEmpty()
    )


@pytest.mark.parametrize("recall", [0.6, 1.0])
def test_approximate_search_meets_target_recall(
    spark, set_limits, sparse_matrix, recall
):
    def search() -> list[tuple]:
        return collect_sorted_rows(
            find_approximate_neighbours(
                make_sparse_vectors(spark, sparse_matrix), 3, recall
            )
        )

    neighbours = search()
    assert validate_and_compute_recall(neighbours, sparse_matrix) >= recall
    for strategy in ("joined", "tiled"):
        set_limits(STRATEGY_CONFIGS[strategy])
        assert search() == neighbours


@pytest.mark.parametrize("rule", ["ties broken", "ties kept"])
@pytest.mark.parametrize("route", ["broadcast", "tiled"])
def test_dense_neighbours(spark, set_limits, dense_matrix, route, rule):
    set_limits(STRATEGY_CONFIGS[route])
    neighbours_df = dense.find_exact_dense_neighbours(
        make_dense_vectors(spark, dense_matrix), RULES[rule]
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_neighbours(
        dense_matrix, RULES[rule]
    )


def test_approximate_dense_search_meets_target_recall(spark, set_limits, dense_matrix):
    def search() -> list[tuple]:
        return collect_sorted_rows(
            cells.find_approximate_dense_neighbours(
                make_dense_vectors(spark, dense_matrix), recall=0.9
            )
        )

    neighbours = search()
    assert validate_and_compute_recall(neighbours, dense_matrix) >= 0.9
    set_limits(STRATEGY_CONFIGS["tiled"])
    assert search() == neighbours


def test_only_complete_finite_non_zero_vectors_are_valid(spark):
    vectors = [
        [3.0, 4.0],
        None,
        [1.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, float("inf")],
    ]
    vectors_df = make_df(
        spark, "id long, vector array<float>", list(enumerate(vectors))
    )
    assert collect_sorted_rows(dense.normalize_valid_vectors(vectors_df, 2)) == [
        (0, [0.6, 0.8])
    ]


def test_probe_is_shuffled_once_for_neighbouring_cells(spark, monkeypatch, shuffled):
    def make_unit_circle_vectors(n: int) -> np.ndarray:
        angles = (np.arange(n) + 0.25) * 2 * np.pi / n
        return np.pad(
            np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 62))
        )

    matrix = make_unit_circle_vectors(N_VECTORS)
    monkeypatch.setattr(
        cells, "refined_centres", lambda *_: make_unit_circle_vectors(48)
    )
    neighbours_df = cells.find_approximate_dense_neighbours(
        make_dense_vectors(spark, matrix), recall=1.0
    )
    neighbours_df = materialize(neighbours_df, "found")
    assert collect_sorted_rows(neighbours_df) == brute_force_neighbours(
        matrix, NeighbourCriteria()
    )
    assert max(shuffled) < 1.8 * matrix.nbytes


def test_vector_suffixes_are_not_shuffled_for_terms_absent_from_probes(
    spark, set_limits, shuffled
):
    set_limits(STRATEGY_CONFIGS["joined"])
    matrix = np.random.default_rng(3).random((N_VECTORS, 60))
    probes, targets = slice(0, 10), slice(10, None)
    matrix[probes, :-3] = 0
    matrix = normalize_rows(matrix)
    target_index = TargetIndex.store(make_sparse_vectors(spark, matrix, targets))
    neighbours_df = materialize(
        target_index.nearest_to(
            make_sparse_vectors(spark, matrix, probes), NeighbourCriteria()
        ),
        "found",
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_neighbours(
        matrix, NeighbourCriteria(), probes, targets
    )
    assert max(shuffled) < 4 * matrix.nbytes


def test_deduplication_does_not_shuffle_vectors(spark, dense_matrix, shuffled):
    matrix = np.pad(dense_matrix, ((0, 0), (0, 120)))
    vectors_df = materialize(make_dense_vectors(spark, matrix), "vectors")
    neighbours_df = search_with_deduplication(
        vectors_df,
        NeighbourCriteria(),
        lambda deduplicated_df: dense.find_exact_dense_neighbours(
            deduplicated_df, NeighbourCriteria()
        ),
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_neighbours(
        matrix, NeighbourCriteria()
    )
    # The search itself shuffles the two thirds of the vectors that remain after deduplication.
    assert sum(shuffled) < matrix.nbytes


def test_task_count_scales_with_cell_tile_count(
    spark, set_limits, monkeypatch, dense_matrix
):
    set_limits(STRATEGY_CONFIGS["tiled"])
    monkeypatch.setattr(cells, "best_overall", lambda candidates, rule: candidates)
    distinct_df = make_dense_vectors(spark, np.unique(dense_matrix, axis=0))
    partition_ids_df = (
        cells.find_approximate_dense_neighbours(distinct_df)
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partition_ids_df.count() > 2 * spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(
    "rule",
    [NeighbourCriteria(), NeighbourCriteria(k=None, higher_ids_only=True)],
    ids=["top", "pairs"],
)
def test_matching_few_long_vectors_does_not_shuffle_short_vectors(
    spark, set_limits, shuffled, rule
):
    set_limits({LONG_VECTOR_ENTRIES: 50})
    matrix = np.random.default_rng(5).random((N_VECTORS, 60))
    matrix[np.arange(N_VECTORS) != 70, 50:] = 0
    matrix = normalize_rows(matrix)
    long_slice = slice(70, 71)
    vectors_df = make_sparse_vectors(spark, matrix).selectExpr(
        "*", "0.1D AS floor", "true AS is_target"
    )
    matches_df = materialize(match_long_vectors(vectors_df, rule), "found")
    expected = brute_force_neighbours(
        matrix, NeighbourCriteria(), targets=long_slice
    ) + brute_force_neighbours(matrix, NeighbourCriteria(), long_slice)
    expected = {
        (*((a, b) if rule.k else sorted((a, b))), score) for a, b, _, score in expected
    }
    assert (
        set(collect_sorted_rows(matches_df, "id", "neighbour_id", "similarity"))
        == expected
    )
    assert sum(shuffled) < matrix.nbytes / 10
