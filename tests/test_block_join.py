"""Tests for the block join: correctness across blocks and passes, and bounded shuffle size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from reelhouse.operators.similarity import blocks
from reelhouse.operators.similarity.block_kernel import match_blocks
from reelhouse.operators.similarity.rule import NeighbourCriteria
from reelhouse.operators.similarity.search import TargetIndex
from reelhouse.operators.tfidf import TermModel, materialize_term_counts
from reelhouse.scratch import materialize, stored_bytes
from reelhouse.settings import (
    BROADCAST_BYTES,
    FREQUENT_KEYS,
    LONG_VECTOR_ENTRIES,
    BROADCAST_VECTORS,
    TILE_ENTRIES,
)
from tests.comparing import collect_sorted_rows
from tests.test_kernels import (
    RULES,
    brute_force_top_k,
    matrix_to_triples,
    batches_to_triples,
)
from tests.test_similarity import (
    N_VECTORS,
    brute_force_neighbours,
    make_sparse_vectors,
    normalize_rows,
)

N_TEXTS, N_WORDS = 1000, 40


def make_block(
    matrix: np.ndarray, row_slice: slice = slice(None), floor: float = 0.0
) -> pa.RecordBatch:
    rows = [
        {"id": n, "terms": terms, "weights": matrix[n, terms], "floor": floor}
        for n in range(len(matrix))[row_slice]
        for terms in [np.flatnonzero(matrix[n])]
    ]
    return blocks.unpacked(
        blocks.serialize_vectors(pa.RecordBatch.from_pylist(rows))["block"][0]
    )


def make_matrix_with_ties(seed: int, n_terms: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    mask = rng.random((25, n_terms)) < rng.uniform(0.02, 0.8)
    return normalize_rows(mask * rng.integers(0, 3, mask.shape))


@pytest.mark.parametrize("n_terms", [6, 700])
@pytest.mark.parametrize("rule", RULES, ids=str)
def test_streamed_blocks_match_brute_force_top_k(rule, n_terms):
    for matrix in (make_matrix_with_ties(seed, n_terms) for seed in range(8)):
        streamed_blocks = [make_block(matrix, slice(n, None, 3)) for n in range(3)]
        actual = batches_to_triples(
            match_blocks(make_block(matrix), streamed_blocks, rule)
        )
        assert actual == brute_force_top_k(matrix_to_triples(matrix @ matrix.T), rule)


def test_multi_pass_search_finds_all_neighbours(spark, set_limits, monkeypatch):
    set_limits({BROADCAST_VECTORS: 0, TILE_ENTRIES: 20})
    monkeypatch.setattr(blocks, "_BLOCKS_PER_STRIPE", 1)
    matrix = normalize_rows(np.random.default_rng(6).random((N_VECTORS, 20)) < 0.25)
    assert blocks.count_stripes(spark, np.count_nonzero(matrix)) > 8
    neighbours_df = TargetIndex.store(
        make_sparse_vectors(spark, matrix)
    ).nearest_within(NeighbourCriteria())
    assert collect_sorted_rows(neighbours_df) == brute_force_neighbours(
        matrix, NeighbourCriteria()
    )


@pytest.mark.parametrize("long_from", [128, 30], ids=["short", "long"])
def test_search_shuffles_each_vector_at_most_once(
    spark, set_limits, shuffled, long_from
):
    set_limits(
        {BROADCAST_VECTORS: 0, TILE_ENTRIES: 1000, LONG_VECTOR_ENTRIES: long_from}
    )
    matrix = normalize_rows(np.random.default_rng(7).random((N_VECTORS, 60)))
    probes, targets = slice(0, 20), slice(20, None)
    index = TargetIndex.store(make_sparse_vectors(spark, matrix, targets))
    neighbours_df = materialize(
        index.nearest_to(
            make_sparse_vectors(spark, matrix, probes), NeighbourCriteria()
        ),
        "found",
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_neighbours(
        matrix, NeighbourCriteria(), probes, targets
    )
    # The bound allows for term IDs, which take as many bytes as the weights.
    assert sum(shuffled) < 3 * matrix.nbytes


@pytest.fixture(scope="module")
def fitted(spark):
    """Return a TF-IDF model and the synthetic documents it was fitted on."""
    rng = np.random.default_rng(8)
    texts = [
        [f"w{word}" for word in rng.choice(400, N_WORDS, False)] for _ in range(N_TEXTS)
    ]
    documents = materialize_term_counts(
        spark.createDataFrame(enumerate(texts), "id long, terms array<string>")
    )
    return TermModel.fit(documents), documents


def test_serialization_with_vector_norms_is_lossless():
    rng = np.random.default_rng(9)
    sizes = rng.integers(0, 60, 2000)
    norms = rng.lognormal(0, 3, 2000)
    weights = [rng.lognormal(0, 1, size) / norm for size, norm in zip(sizes, norms)]
    terms = [np.arange(size) for size in sizes]
    vectors = pa.record_batch({"terms": terms, "weights": weights, "length": norms})
    assert (
        blocks.unpacked(blocks.serialize_vectors(vectors)["block"][0]).to_pylist()
        == vectors.to_pylist()
    )


def test_stored_and_shuffled_vectors_are_smaller_than_raw_weights(fitted, shuffled):
    (model, documents), n_entries = fitted, N_TEXTS * N_WORDS
    vectors = TargetIndex.of_stored(model.stored_vectors(documents)).stored
    shuffled.clear()
    materialize(blocks.partition_into_blocks(vectors, n_entries), "held")
    streamed_blocks = blocks.build_streamed_blocks(vectors, n_entries)
    for size in (stored_bytes(vectors), sum(shuffled), stored_bytes(streamed_blocks)):
        assert 0 < size < 5 * n_entries


def test_splitting_frequent_and_rare_terms_preserves_weights(fitted, set_limits):
    model, documents = fitted
    expected = model.vectors(documents).toArrow().sort_by("id")
    set_limits({BROADCAST_BYTES: 0, FREQUENT_KEYS: 100})
    actual = model.stored_vectors(documents).drop("length").toArrow().sort_by("id")
    assert actual.to_pylist() == expected.to_pylist()


def test_probe_thresholds_are_raised_to_prior_scores(spark):
    probes_df = spark.range(20).selectExpr(
        "id", "array(id) terms", "array(1d) weights", "0.3d floor"
    )
    prior_scores_df = spark.range(0, 30, 2).selectExpr("id", "id / 20 AS reached")
    probe_blocks = blocks.partition_into_blocks(
        probes_df, 20, prior_scores_df
    ).toArrow()["block"]
    rows = [row for block in probe_blocks for row in blocks.unpacked(block).to_pylist()]
    expected = [(n, 0.3 if n % 2 else max(0.3, n / 20)) for n in range(20)]
    assert sorted((row["id"], row["floor"]) for row in rows) == expected
