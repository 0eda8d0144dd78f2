"""Top-k search within groups of sparse vectors that share a term.

Groups are matched independently. Each emits only the top candidates per probe, so the full set of
pairs is never materialized as rows.

Input rows are (id, terms, weights, floor, is_probe, is_target), plus the grouping keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.batches import rebatch_by_group
from reelhouse.operators.joins import repartition_by_size
from reelhouse.operators.similarity.kernels import CANDIDATE_SCHEMA, match_tiles
from reelhouse.operators.similarity.rule import NeighbourCriteria

# Ratio of a vector's in-memory size, summed over all its groups, to its size on disk.
_MEMBER_EXPANSION_FACTOR = 32


def match_groups(
    members: DataFrame, keys: list[str], rule: NeighbourCriteria
) -> DataFrame:
    """Find candidates within groups of bounded size. The first key is the group's shared term."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, "tile"):
            yield from match_tiles(tiles, rule)

    payload_cols = ["id", "floor", "is_probe", "is_target", "terms", "weights"]
    partitioned = repartition_by_size(
        members.select(*keys, *payload_cols), keys, _MEMBER_EXPANSION_FACTOR
    )
    partitioned = partitioned.sortWithinPartitions(*keys)
    return partitioned.select(F.struct(*keys).alias("tile"), *payload_cols).mapInArrow(
        match_batches, CANDIDATE_SCHEMA
    )
