"""Exact top-k search over dense unit vectors.

In high dimensions bounds prune few pairs, so the search is inherently quadratic and aims to run as
a plain matrix multiplication. Vectors are deduplicated and hash-partitioned into blocks, and each
block pair is multiplied once, covering both directions. Small inputs are broadcast instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.values import l2_normalize
from reelhouse.operators.batches import (
    coalesce_output_batches,
    products,
    register_module_by_value,
    iter_groups,
    to_matrix,
)
from reelhouse.operators.joins import repartition_for_compute
from reelhouse.operators.similarity.copies import search_with_deduplication
from reelhouse.operators.similarity.kernels import top_k_from_blocks, top_k_from_matrix
from reelhouse.operators.similarity.rule import (
    NEIGHBOUR_SCHEMA,
    NeighbourCriteria,
    best_overall,
    sample_probes,
)
from reelhouse.operators.similarity.short_list import collect_if_small
from reelhouse.scratch import materialize
from reelhouse.settings import TILE_ENTRIES

register_module_by_value(__name__)

_PROBES_PER_SCAN = 1024

ArrowRows = pa.RecordBatch | pa.Table


def normalize_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """L2-normalize (id, vector) rows, dropping incomplete, non-finite and all-zero vectors."""
    vector = F.col("vector").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        (F.size(vector) == dimensions) & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return vectors.filter(is_valid).select("id", l2_normalize(vector).alias("vector"))


def find_exact_dense_neighbours(
    vectors: DataFrame, rule: NeighbourCriteria
) -> DataFrame:
    """Return each vector's exact nearest neighbours among all other vectors."""
    materialized = materialize(vectors, "vectors")
    if (collected := collect_if_small(materialized, "vector")) is not None:
        return _search_broadcast_targets(materialized, collected, rule)
    return search_with_deduplication(
        materialized, rule, partial(_search_block_pairs, rule=rule)
    )


def find_sample_neighbours(vectors: DataFrame, rule: NeighbourCriteria) -> DataFrame:
    """Find exact neighbours for a fixed-size sample in one scan of the materialized `vectors`."""
    sample = sample_probes(vectors).toArrow().sort_by("id")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _top_k_in_targets(
            sample, (batch.sort_by("id") for batch in batches), rule
        )

    return materialize(
        best_overall(vectors.mapInArrow(scan_partition, NEIGHBOUR_SCHEMA), rule),
        "sample",
    )


def _search_broadcast_targets(
    probes: DataFrame, targets: pa.Table, rule: NeighbourCriteria
) -> DataFrame:
    broadcast_targets = probes.sparkSession.sparkContext.broadcast(
        targets.combine_chunks()
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PROBES_PER_SCAN):
                probe_chunk = batch.slice(start, _PROBES_PER_SCAN).sort_by("id")
                yield from _top_k_in_targets(
                    probe_chunk, [broadcast_targets.value], rule
                )

    partitioned = probes.repartition(len(targets) // _PROBES_PER_SCAN + 1, "id")
    return partitioned.mapInArrow(
        coalesce_output_batches(score_partition), NEIGHBOUR_SCHEMA
    )


def _search_block_pairs(vectors: DataFrame, rule: NeighbourCriteria) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_groups(batches, "tile"):
            block_ids = set(tile["tile"][0].as_py().values())
            blocks = [
                tile.filter(np.asarray(tile["block"]) == block_id)
                for block_id in block_ids
            ]
            if all(map(len, blocks)):
                yield from _top_k_in_block_pair(blocks, rule)

    n_entries = vectors.agg(F.sum(F.size("vector"))).first()[0] or 0
    n_blocks = n_entries // TILE_ENTRIES.of(vectors.sparkSession) + 1
    with_block = vectors.withColumn("block", F.pmod(F.xxhash64("id"), n_blocks))
    replicated = with_block.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    tile_key = F.struct(F.least("block", "other"), F.greatest("block", "other"))
    partitioned = repartition_for_compute(
        replicated.select(tile_key.alias("tile"), "block", "id", "vector"), "tile"
    )
    candidates = partitioned.sortWithinPartitions("tile", "id").mapInArrow(
        coalesce_output_batches(match_partition), NEIGHBOUR_SCHEMA
    )
    return best_overall(candidates, rule)


def _top_k_in_block_pair(
    blocks: list[pa.Table], rule: NeighbourCriteria
) -> Iterator[pa.RecordBatch]:
    """Yield the top-k neighbours within one block, or in both directions between two blocks."""
    left, right = blocks[0], blocks[-1]
    left_ids = np.asarray(left["id"])
    right_ids = np.asarray(right["id"])
    left_results = []

    def iter_transposed_cosines() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, cosines in products(
            to_matrix(left["vector"]), to_matrix(right["vector"])
        ):
            if left is not right:
                yield left_ids[rows], cosines.T
            left_results.append(
                top_k_from_matrix(left_ids[rows], right_ids, cosines, rule)
            )

    yield from top_k_from_blocks(right_ids, iter_transposed_cosines(), rule)
    yield from left_results


def _top_k_in_targets(
    probes: ArrowRows, target_batches: Iterable[ArrowRows], rule: NeighbourCriteria
) -> Iterator[pa.RecordBatch]:
    """Find the probes' top-k neighbours across the target batches. Inputs must be sorted by id."""
    probe_matrix = to_matrix(probes["vector"])
    blocks = (
        (np.asarray(batch["id"])[rows], cosines.T)
        for batch in target_batches
        for rows, cosines in products(to_matrix(batch["vector"]), probe_matrix)
    )
    return top_k_from_blocks(np.asarray(probes["id"]), blocks, rule)
