"""Exact nearest-neighbour search over sparse vectors, with the strategy chosen by input size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.similarity import short_list
from reelhouse.operators.similarity.block_join import find_neighbours_by_blocks
from reelhouse.operators.similarity.blocks import get_vector_columns
from reelhouse.operators.similarity.copies import search_with_deduplication
from reelhouse.operators.similarity.rule import NeighbourCriteria, raise_thresholds
from reelhouse.operators.similarity.short_list import SPARSE_VECTOR_COLUMNS
from reelhouse.operators.unions import safe_union_by_name
from reelhouse.scratch import materialize


@dataclass(frozen=True)
class TargetIndex:
    """Materialized vectors for repeated searches, also broadcast as `listed` if small enough."""

    stored: DataFrame
    listed: Broadcast | None

    @classmethod
    def store(cls, vectors: DataFrame) -> TargetIndex:
        return cls.of_stored(
            materialize(vectors.select(*SPARSE_VECTOR_COLUMNS), "vectors")
        )

    @classmethod
    def of_stored(cls, materialized: DataFrame) -> TargetIndex:
        return cls(
            materialized.select(*get_vector_columns(materialized)),
            short_list.broadcast_if_small(materialized),
        )

    def nearest_within(
        self, rule: NeighbourCriteria, thresholds: DataFrame | None = None
    ) -> DataFrame:
        """Find each target's nearest neighbours among the other targets.

        With `thresholds` (id, reached), neighbours below a vector's threshold may be omitted.
        """
        if self.listed:
            return short_list.search_broadcast_targets(self.stored, self.listed, rule)
        vectors = self.stored.withColumns(
            {"floor": F.lit(0.0), "is_target": F.lit(True)}
        )
        if thresholds is not None:
            vectors = materialize(raise_thresholds(vectors, thresholds), "vectors")
        return (
            _search_with_ties(vectors, rule)
            if rule.keep_ties
            else find_neighbours_by_blocks(vectors, rule)
        )

    def nearest_to(self, probes: DataFrame, rule: NeighbourCriteria) -> DataFrame:
        """Find each probe's nearest targets. An id on both sides is treated as the same vector.

        If the probes have a `floor` column, neighbours below that threshold may be omitted.
        """
        probes = probes if self.listed else materialize(probes, "probes")
        return self.nearest_to_stored(probes, rule)

    def nearest_to_stored(
        self, probes: DataFrame, rule: NeighbourCriteria
    ) -> DataFrame:
        """Like `nearest_to`, for probes that are cheap to read several times."""
        if self.listed:
            return short_list.search_broadcast_targets(probes, self.listed, rule)
        if broadcast_probes := short_list.broadcast_if_small(probes):
            return short_list.search_with_broadcast_probes(
                broadcast_probes, self.stored, rule
            )
        if "floor" not in probes.columns:
            probes = probes.withColumn("floor", F.lit(0.0))
        if rule.keep_ties:
            return _search_with_ties(
                materialize(_join_probes_and_targets(probes, self.stored), "vectors"),
                rule,
            )
        return find_neighbours_by_blocks(
            _union_probes_and_targets(probes, self.stored), rule
        )


def _union_probes_and_targets(probes: DataFrame, targets: DataFrame) -> DataFrame:
    targets = targets.select(*SPARSE_VECTOR_COLUMNS)
    return safe_union_by_name(
        probes.select(*SPARSE_VECTOR_COLUMNS, "floor").withColumn(
            "is_target", F.lit(False)
        ),
        targets.withColumns(
            {"floor": F.lit(None).cast("double"), "is_target": F.lit(True)}
        ),
    )


def _join_probes_and_targets(probes: DataFrame, targets: DataFrame) -> DataFrame:
    vector = F.struct("terms", "weights")
    joined = probes.select("id", vector.alias("probe"), "floor").join(
        targets.select("id", vector.alias("target")), "id", "full"
    )
    coalesced_vector = F.coalesce("probe", "target")
    return joined.select(
        "id",
        coalesced_vector["terms"].alias("terms"),
        coalesced_vector["weights"].alias("weights"),
        "floor",
        F.isnotnull("target").alias("is_target"),
    )


def _search_with_ties(vectors: DataFrame, rule: NeighbourCriteria) -> DataFrame:
    """Search distinct vectors, then expand pairs of duplicates (which all tie) across many tasks."""
    return search_with_deduplication(
        vectors, rule, lambda distinct: find_neighbours_by_blocks(distinct, rule)
    )
