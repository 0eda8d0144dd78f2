"""Nearest-neighbour selection criteria, applied both within a task and across tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.batches import (
    flag_value_changes,
    find_run_starts,
    register_module_by_value,
)
from reelhouse.operators.ranking import top_per_group, top_rows

register_module_by_value(__name__)

NEIGHBOUR_SCHEMA = "id long, neighbour_id long, place int, similarity double"
# Bounds are relaxed by more than the maximum rounding error, so pruning never drops a tie.
SIMILARITY_TOLERANCE = 2e-6
# Enough probes to estimate recall with a standard error of about 0.01.
PROBE_SAMPLE_SIZE = 500


@dataclass(frozen=True)
class NeighbourCriteria:
    """Criteria for selecting a probe's top `k` targets with similarity above 0, excluding itself.

    Cosine similarities are rounded to six decimals, or cast to float32 with `single_precision`,
    before comparison. Ties are broken by lower id unless `keep_ties` gives them the same rank.
    With `higher_ids_only`, a probe only matches targets with a higher id. If `k` is None, the
    number of neighbours is unlimited.
    """

    k: int | None = 3
    keep_ties: bool = False
    single_precision: bool = False
    higher_ids_only: bool = False

    def settle(self, cosines: np.ndarray) -> np.ndarray:
        if self.single_precision:
            return cosines.astype(np.float32).astype(np.float64)
        return np.floor(cosines * 1e6 + 0.5) / 1e6

    def allows(self, probe_ids: np.ndarray, target_ids: np.ndarray) -> np.ndarray:
        return (
            probe_ids < target_ids if self.higher_ids_only else probe_ids != target_ids
        )

    def best(
        self, probes: np.ndarray, target_ids: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ranks of each probe's deduplicated top-k candidates."""
        order = np.lexsort((target_ids, -scores, probes))
        order = order[
            flag_value_changes(probes[order]) | flag_value_changes(target_ids[order])
        ]
        is_new_probe = flag_value_changes(probes[order])
        is_new_rank = (
            is_new_probe | flag_value_changes(scores[order]) | (not self.keep_ties)
        )
        rank = find_run_starts(is_new_rank) - find_run_starts(is_new_probe) + 1
        return order[rank <= self.k], rank[rank <= self.k].astype(np.int32)


def best_overall(candidates: DataFrame, rule: NeighbourCriteria) -> DataFrame:
    """Merge per-task candidates into each probe's top k. Duplicate pairs keep the highest score."""
    merged = candidates.repartition("id").groupBy("id", "neighbour_id")
    merged = merged.agg(F.max("similarity").alias("similarity"))
    order = [F.desc("similarity")] + ([] if rule.keep_ties else ["neighbour_id"])
    ranked = top_per_group(merged, ["id"], order, rule.k, rule.keep_ties)
    return ranked.select("id", "neighbour_id", "place", "similarity")


def compute_top_k_thresholds(
    neighbours: DataFrame, rule: NeighbourCriteria
) -> DataFrame:
    """Return (id, reached): the top-k similarity threshold of each probe with `k` neighbours."""
    probe_stats = neighbours.groupBy("id").agg(
        F.min("similarity").alias("reached"), F.count("*").alias("n")
    )
    return probe_stats.filter(F.col("n") >= rule.k).drop("n")


def raise_thresholds(vectors: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Raise each probe's `floor` to at least `reached`. Target-only rows keep a null `floor`."""
    threshold = F.when(F.isnotnull("floor"), F.greatest("floor", "reached"))
    return (
        vectors.join(thresholds, "id", "left")
        .withColumn("floor", threshold)
        .drop("reached")
    )


def sample_probes(vectors: DataFrame) -> DataFrame:
    """Return a deterministic pseudo-random sample of vectors for evaluating approximate search."""
    return top_rows(vectors, "id", [F.xxhash64("id")], PROBE_SAMPLE_SIZE)
