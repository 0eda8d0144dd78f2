"""Dimensionality reduction of hashed text features using uncentred truncated SVD.

The Gram matrix is computed in one pass over the catalog, and its size depends only on the feature
width. Its leading eigenvectors are the components that retain the most of the vectors' squared
norm.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.values import squared_norm
from reelhouse.operators.batches import to_list_array, to_matrix
from reelhouse.operators.hashing import DEFAULT_WIDTH, as_arrays
from reelhouse.operators.matrices import compute_gram_matrix, project_vectors
from reelhouse.sources.lake import Lake

COMPONENTS_PATH = "models/latent_directions"
LATENT_VECTORS_PATH = "features/latent_vectors"
N_COMPONENTS = 32
_POWER_ITERATIONS = 12


def compress(
    unit_vectors: DataFrame,
    lake: Lake,
    n_components: int = N_COMPONENTS,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Fit and save SVD components for (id, unit) vectors, and store (id, vector, kept)."""
    gram = compute_gram_matrix(unit_vectors.select(*as_arrays("unit")), width)
    components = _leading_eigenvectors(gram, n_components)
    components_table = pa.table(
        {"number": np.arange(n_components), "direction": to_list_array(components)}
    )
    lake.write(
        COMPONENTS_PATH, lake.spark.createDataFrame(components_table).coalesce(1)
    )
    return lake.store(LATENT_VECTORS_PATH, project(unit_vectors, lake))


def project(unit_vectors: DataFrame, lake: Lake) -> DataFrame:
    """Project onto the saved components; `kept` is the fraction of squared norm retained."""
    components = to_matrix(
        lake.read(COMPONENTS_PATH).toArrow().sort_by("number")["direction"]
    )
    vectors = project_vectors(unit_vectors.select("id", *as_arrays("unit")), components)
    return vectors.withColumn("kept", F.least(squared_norm("vector"), F.lit(1.0)))


def _leading_eigenvectors(gram: np.ndarray, n: int) -> np.ndarray:
    """Return the top `n` eigenvectors as orthonormal rows.

    Uses subspace iteration (Halko, Martinsson and Tropp, 2011).
    """
    basis = np.random.default_rng(0).normal(size=(len(gram), min(3 * n, len(gram))))
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(gram @ basis).Q
    rotation = np.linalg.eigh(basis.T @ gram @ basis).eigenvectors
    return (basis @ rotation[:, ::-1][:, :n]).T
