"""Cluster the catalog into content themes with k-means."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.batches import get_sparse_entries
from reelhouse.operators.hashing import as_arrays
from reelhouse.sources.lake import Lake

MODEL_PATH = "models/themes"
N_THEMES = 20


def cluster_themes(
    unit_vectors: DataFrame, lake: Lake, n_themes: int = N_THEMES
) -> DataFrame:
    """Fit and save k-means on materialized (id, unit) vectors; return (id, cluster, distance).

    `distance` is the squared distance to the mean of the movie's cluster.
    """
    if unit_vectors.isEmpty():
        return unit_vectors.select(
            "id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )
    kmeans = KMeans(
        k=n_themes, featuresCol="unit", predictionCol="cluster", seed=1, maxIter=30
    )
    kmeans.fit(unit_vectors).write().overwrite().save(lake.path(MODEL_PATH))
    assignments = assign_themes(unit_vectors, lake).select(
        "id", "cluster", *as_arrays("unit")
    )
    means = _cluster_means(assignments, n_themes)

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, (row, bucket, weight) = np.asarray(
                batch["cluster"]
            ), get_sparse_entries(batch)
            partial_distance = np.bincount(
                row, weight * (weight - 2 * means[cluster[row], bucket]), len(batch)
            )
            distance = np.maximum(
                partial_distance + np.sum(means**2, axis=1)[cluster], 0
            )
            yield batch.select(["id", "cluster"]).append_column(
                "distance", pa.array(distance)
            )

    return assignments.mapInArrow(
        compute_distances, "id long, cluster int, distance double"
    )


def assign_themes(unit_vectors: DataFrame, lake: Lake) -> DataFrame:
    """Add a `cluster` column identifying the nearest centroid in the saved model."""
    return KMeansModel.load(lake.path(MODEL_PATH)).transform(unit_vectors)


def _cluster_means(assignments: DataFrame, n_themes: int) -> np.ndarray:
    """Return cluster means as a theme-by-bucket matrix, whose size is independent of row count."""
    entries = assignments.select(
        "cluster", F.posexplode(F.arrays_zip("terms", "weights"))
    )
    sums = entries.groupBy("cluster", "col.terms")
    sums = sums.agg(F.sum("col.weights"), F.count_if(F.col("pos") == 0))
    cluster, bucket, weight_sum, n_first_entries = map(
        np.asarray, sums.toArrow().columns
    )
    means = np.zeros((n_themes, bucket.max() + 1))
    means[cluster, bucket] = weight_sum / np.bincount(cluster, n_first_entries)[cluster]
    return means
