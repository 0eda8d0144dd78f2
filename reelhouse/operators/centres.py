"""Spherical k-means over (id, vector) rows, with results independent of partitioning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.batches import products, register_module_by_value, to_matrix
from reelhouse.operators.matrices import map_vectors, vector_sum
from reelhouse.operators.ranking import top_rows

register_module_by_value(__name__)

# Sums are rounded to this many decimals to hide floating-point differences from summation order.
_DECIMALS = 6


def sample_vector_matrix(vectors: DataFrame, n: int) -> np.ndarray:
    """Return a matrix of at most `n` vectors, sampled deterministically by a hash of their ids."""
    sample = top_rows(vectors, "id", [F.xxhash64("id", F.lit("centres"))], n)
    return to_matrix(sample.toArrow().sort_by("id")["vector"])


def select_representatives(sample: np.ndarray, n: int) -> np.ndarray:
    """Greedily select `n` representatives from a sample of unit vectors.

    Each step maximises the total cosine similarity of the vectors to their nearest representative.
    """
    cosines = sample @ sample.T
    best_cosines = np.zeros(len(sample))
    selected = []
    for _ in range(n):
        selected.append(
            np.maximum(cosines, best_cosines).sum(axis=1).round(_DECIMALS).argmax()
        )
        best_cosines = np.maximum(best_cosines, cosines[selected[-1]])
    return sample[selected]


def refined_centres(
    vectors: DataFrame, centres: np.ndarray, n_steps: int
) -> np.ndarray:
    """Update each centre to the mean direction of its cluster, with one full scan per step."""
    centres = centres.copy()
    for _ in range(n_steps):
        assignments = vectors.select(
            find_nearest_centres(centres, 1)[0].alias("centre"), "vector"
        )
        sums = (
            assignments.groupBy("centre")
            .agg(vector_sum("vector", centres.shape[1]))
            .toArrow()
        )
        centres[np.asarray(sums[0])] = to_matrix(sums[1]).round(_DECIMALS)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def find_nearest_centres(centres: np.ndarray, n: int) -> Column:
    """Return the indices of the `n` centres nearest to the `vector` column, nearest first."""

    def find_nearest(matrix: np.ndarray) -> np.ndarray:
        return np.vstack(
            [_top_n_indices(cosines, n) for _, cosines in products(matrix, centres)]
        )

    return map_vectors(find_nearest, "vector", "bigint")


def _top_n_indices(scores: np.ndarray, n: int) -> np.ndarray:
    top_indices = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    order = np.argsort(-np.take_along_axis(scores, top_indices, axis=1), axis=1)
    return np.take_along_axis(top_indices, order, axis=1)
