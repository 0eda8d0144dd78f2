"""Approximate top-k search over dense unit vectors, using an inverted file (IVF) of k-means cells.

Each vector is a target in the cell of its nearest centroid and a probe in its few nearest cells.
The number of cells to probe is calibrated against the exact neighbours of a sample. The number of
cells, and so the size of the broadcast centroids, grows with the square root of the number of
vectors, while the fraction of pairs compared decreases. The same algorithm is used at every scale.

Neighbouring cells are grouped, and a probe is shuffled once for each cell group that it searches.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.batches import (
    coalesce_output_batches,
    products,
    register_module_by_value,
    iter_groups,
    to_matrix,
)
from reelhouse.operators.centres import (
    find_nearest_centres,
    refined_centres,
    sample_vector_matrix,
)
from reelhouse.operators.joins import (
    explode_roles,
    get_shuffle_parallelism,
    split_into_tiles,
)
from reelhouse.operators.similarity.copies import search_with_deduplication
from reelhouse.operators.similarity.dense import find_sample_neighbours
from reelhouse.operators.similarity.kernels import top_k_from_matrix
from reelhouse.operators.similarity.rule import (
    NEIGHBOUR_SCHEMA,
    SIMILARITY_TOLERANCE,
    NeighbourCriteria,
    best_overall,
)
from reelhouse.scratch import materialize
from reelhouse.session import run_concurrently
from reelhouse.settings import TILE_ENTRIES

register_module_by_value(__name__)
log = logging.getLogger(__name__)

_CELLS_PER_SQRT_N = 2
_KMEANS_ITERATIONS = 2
# Average size of a cell group's targets, in tiles; a group is split at twice this size.
_TILES_PER_CELL_GROUP = 4
# Number of chunks in which a task processes its probes while keeping the targets in memory.
_POWER_ITERATIONS = 8

# Maps each cell to its target ids, in ascending order, and their vectors.
Cells = dict[int, tuple[np.ndarray, np.ndarray]]


def find_approximate_dense_neighbours(
    vectors: DataFrame, k: int = 3, recall: float = 0.9
) -> DataFrame:
    """Return up to `k` neighbours per vector, of which about `recall` are in its exact top k."""
    search = partial(_search_cells, rule=NeighbourCriteria(k), recall=recall)
    return search_with_deduplication(
        materialize(vectors, "vectors"), NeighbourCriteria(k), search
    )


def assign_cells(
    vectors: DataFrame, n_cells: int, rule: NeighbourCriteria, recall: float
) -> tuple[DataFrame, np.ndarray]:
    """Return the vectors with their cells to probe (`visits`, nearest first), and the centroids.

    `vectors` should already be materialized.
    """
    centroids, ground_truth = run_concurrently(
        vectors.sparkSession,
        lambda: refined_centres(
            vectors, sample_vector_matrix(vectors, n_cells), _KMEANS_ITERATIONS
        ),
        lambda: find_sample_neighbours(vectors, rule),
    )
    # `ground_truth` is safe to broadcast: it has k rows for each of a fixed number of probes.
    true_neighbours = vectors.withColumnRenamed("id", "neighbour_id").join(
        F.broadcast(ground_truth), "neighbour_id"
    )
    neighbour_cells = true_neighbours.select(
        "id", find_nearest_centres(centroids, 1)[0].alias("home")
    )
    cell_rank = F.array_position(
        find_nearest_centres(centroids, len(centroids)), F.col("home")
    )
    cell_ranks = np.asarray(
        vectors.join(F.broadcast(neighbour_cells), "id").select(cell_rank).toArrow()[0]
    )
    n_probed_cells = (
        int(np.quantile(cell_ranks, recall, method="higher")) if len(cell_ranks) else 1
    )
    log.info("visiting %d of %d cells per vector", n_probed_cells, len(centroids))
    assignments = vectors.withColumn(
        "visits", find_nearest_centres(centroids, n_probed_cells)
    )
    return materialize(assignments, "routes"), centroids


def group_centroids(centroids: np.ndarray, n_groups: int) -> np.ndarray:
    """Assign each centroid a group id by recursive bisection along the first principal component."""
    group_ids = np.zeros(len(centroids), np.int32)
    if n_groups > 1 and len(centroids) > 1:
        centred = centroids - centroids.mean(axis=0)
        n_lower = n_groups // 2
        order = np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1])
        lower, upper = np.split(order, [len(order) * n_lower // n_groups])
        group_ids[lower] = group_centroids(centroids[lower], n_lower)
        group_ids[upper] = (
            group_centroids(centroids[upper], n_groups - n_lower) + n_lower
        )
    return group_ids


def _search_cells(
    vectors: DataFrame, rule: NeighbourCriteria, recall: float
) -> DataFrame:
    spark = vectors.sparkSession
    n_vectors, n_entries = vectors.agg(F.count("*"), F.sum(F.size("vector"))).first()
    if not n_vectors:
        return spark.createDataFrame([], NEIGHBOUR_SCHEMA)
    entries_per_group = _TILES_PER_CELL_GROUP * TILE_ENTRIES.of(spark)
    n_groups = max(
        n_entries // entries_per_group, spark.sparkContext.defaultParallelism
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_tile, cells = None, {}
        for chunk in iter_groups(batches, "turn"):
            if chunk["is_target"][0].as_py():
                current_tile = chunk["tile"][0]
                cells = _group_by_primary_cell(chunk)
            if chunk["tile"][0] == current_tile:
                yield from _top_k_in_cells(chunk.filter(chunk["is_probe"]), cells, rule)

    assignments, centroids = assign_cells(
        vectors, _CELLS_PER_SQRT_N * isqrt(n_vectors), rule, recall
    )
    with_roles = assignments.withColumns(
        {"home": F.col("visits")[0], "is_probe": F.lit(True), "is_target": F.lit(True)}
    )
    group_by_cell = F.lit(group_centroids(centroids, n_groups))
    with_roles = with_roles.withColumn(
        "bundles", F.transform("visits", lambda cell: group_by_cell[cell])
    )
    members = explode_roles(
        with_roles, "bundle", F.array_distinct("bundles"), F.slice("bundles", 1, 1)
    )
    size = F.size("vector") / F.when(F.col("is_target"), 1).otherwise(
        _POWER_ITERATIONS / 2
    )
    tile_id = F.col("part") * n_groups + F.col("bundle")
    chunk_id = F.when(F.col("is_target"), -1).otherwise(
        F.pmod(F.hash("id"), _POWER_ITERATIONS)
    )
    probed_cells = F.filter(
        "visits", lambda cell: group_by_cell[cell] == F.col("bundle")
    )
    tiled = split_into_tiles(members, ["bundle"], size, 2 * entries_per_group).select(
        tile_id.alias("tile"),
        F.struct(tile_id, chunk_id).alias("turn"),
        *["id", "vector", "home", "is_probe", "is_target"],
        probed_cells.cast("array<int>").alias("visits"),
    )
    # Tile count if every probe searches every cell group, so that each tile can get its own task.
    n_tiles = n_groups * (n_entries // (_POWER_ITERATIONS * entries_per_group) + 1)
    partitioned = tiled.repartitionById(
        max(n_tiles, get_shuffle_parallelism(spark)), F.col("tile").cast("int")
    )
    partitioned = partitioned.sortWithinPartitions("tile", "turn", "id")
    return best_overall(
        partitioned.mapInArrow(
            coalesce_output_batches(match_partition), NEIGHBOUR_SCHEMA
        ),
        rule,
    )


def _group_by_primary_cell(targets: pa.Table) -> Cells:
    ids = np.asarray(targets["id"])
    primary_cells = np.asarray(targets["home"])
    matrix = to_matrix(targets["vector"])
    return {
        cell: (ids[primary_cells == cell], matrix[primary_cells == cell])
        for cell in np.unique(primary_cells)
    }


def _top_k_in_cells(
    probes: pa.Table, cells: Cells, rule: NeighbourCriteria
) -> Iterator[pa.RecordBatch]:
    """Search the cells in turn, using each probe's k-th best score so far as its threshold."""
    ids = np.asarray(probes["id"])
    matrix = to_matrix(probes["vector"])
    probed_cells = probes["visits"].combine_chunks()
    probe_rows = np.asarray(pc.list_parent_indices(probed_cells))
    cell_ids = np.asarray(probed_cells.flatten())
    top_scores = np.zeros((len(ids), rule.k))
    results = []
    for cell, (target_ids, targets) in cells.items():
        cell_probes = probe_rows[cell_ids == cell]
        for rows, cosines in products(matrix[cell_probes], targets):
            has_candidates = (
                cosines.max(axis=1)
                > top_scores[cell_probes[rows], 0] - SIMILARITY_TOLERANCE
            )
            active_rows = cell_probes[rows][has_candidates]
            top_k = top_k_from_matrix(
                ids[active_rows],
                target_ids,
                cosines[has_candidates],
                rule,
                top_scores[active_rows, 0],
            )
            scores = np.zeros((len(active_rows), rule.k))
            row = ids[active_rows].searchsorted(top_k["id"])
            rank = np.asarray(top_k["place"])
            scores[row, rank - 1] = top_k["similarity"]
            top_scores[active_rows] = np.sort(
                np.hstack([top_scores[active_rows], scores])
            )[:, rule.k :]
            results.append(top_k)
    for top_k in results:
        threshold = top_scores[ids.searchsorted(top_k["id"]), 0]
        yield top_k.filter(np.asarray(top_k["similarity"]) >= threshold)
