"""Exact search between two large sets of sparse vectors, using a block nested-loop join.

Candidate pairs are never materialized as rows: a task emits only each probe's top matches. Shuffle
and write volume scale with the size of the vectors, regardless of term frequency, while block reads
scale with the product of both sides. Pairs involving a long vector are handled by `long_vectors`.

The input schema is (id, terms, weights, floor, is_target), where `floor` is the minimum similarity
and is null for target-only rows. A vector may have separate probe and target rows. The input is
read several times.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelhouse.operators.batches import (
    flag_value_changes,
    find_run_starts,
    register_module_by_value,
)
from reelhouse.operators.similarity import blocks
from reelhouse.operators.similarity.block_kernel import match_blocks
from reelhouse.operators.similarity.copies import SIGNATURE_COLUMNS, add_signatures
from reelhouse.operators.similarity.long_vectors import (
    is_long_vector,
    match_long_vectors,
)
from reelhouse.operators.similarity.rule import (
    NeighbourCriteria,
    best_overall,
    compute_top_k_thresholds,
)
from reelhouse.operators.unions import safe_union_by_name
from reelhouse.scratch import materialize

register_module_by_value(__name__)

_PASS_GROWTH = 8


def find_neighbours_by_blocks(vectors: DataFrame, rule: NeighbourCriteria) -> DataFrame:
    """Find the exact neighbours of every probe.

    Each stripe of targets could yield `k` candidates per probe. To limit output, stripes are searched
    in passes of increasing size, each emitting only matches that meet the top-k thresholds so far.
    """
    probes, targets, sizes = _split_probes_and_targets(vectors)
    n_stripes = blocks.count_stripes(vectors.sparkSession, sizes.targets)
    stripe = F.pmod(F.xxhash64("id"), n_stripes)

    def search_stripes(
        start: int, stop: int, thresholds: DataFrame | None = None
    ) -> DataFrame:
        subset_df = targets.filter(stripe.between(start, stop - 1))
        fraction = (min(stop, n_stripes) - start) / n_stripes
        return _join_blocks(
            probes, sizes.probes, subset_df, sizes.targets * fraction, rule, thresholds
        )

    long_matches = [match_long_vectors(vectors, rule)] if sizes.has_long else []
    neighbours, start = (
        best_overall(safe_union_by_name(search_stripes(0, 1), *long_matches), rule),
        1,
    )
    while start < n_stripes:
        neighbours = materialize(neighbours, "neighbours")
        candidates = search_stripes(
            start, start * _PASS_GROWTH, compute_top_k_thresholds(neighbours, rule)
        ).drop("n_shared")
        neighbours = best_overall(
            safe_union_by_name(neighbours.drop("place"), candidates), rule
        )
        start *= _PASS_GROWTH
    return neighbours


def find_threshold_pairs_by_blocks(vectors: DataFrame) -> DataFrame:
    """Find pairs meeting the `floor` shared by all vectors, lower id first. May emit duplicates."""
    rule, (probes, targets, sizes) = NeighbourCriteria(
        k=None, higher_ids_only=True
    ), _split_probes_and_targets(vectors)
    long_matches = [match_long_vectors(vectors, rule)] if sizes.has_long else []
    return safe_union_by_name(
        _join_blocks(probes, sizes.probes, targets, sizes.targets, rule), *long_matches
    )


def _split_probes_and_targets(vectors: DataFrame) -> tuple[DataFrame, DataFrame, Row]:
    """Return the probes, the targets and their entry counts, excluding empty and long vectors."""
    is_short = (F.size("terms") > 0) & ~is_long_vector(vectors)
    is_probe = is_short & F.isnotnull("floor")
    is_target = is_short & F.col("is_target")

    def count_entries(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.size("terms"))), F.lit(0))

    sizes = vectors.select(
        count_entries(is_probe),
        count_entries(is_target),
        F.max(is_long_vector(vectors)),
    )
    return (
        vectors.filter(is_probe).select(*blocks.get_vector_columns(vectors), "floor"),
        vectors.filter(is_target).select(*blocks.get_vector_columns(vectors)),
        sizes.toDF("probes", "targets", "has_long").first(),
    )


def _join_blocks(
    probes: DataFrame,
    probe_entries: float,
    targets: DataFrame,
    target_entries: float,
    rule: NeighbourCriteria,
    thresholds: DataFrame | None = None,
) -> DataFrame:
    if rule.keep_ties or rule.higher_ids_only:
        target_blocks = blocks.build_streamed_blocks(targets, target_entries)
    else:
        limit_duplicates = partial(_limit_duplicate_targets, n_kept=rule.k + 1)
        target_blocks = blocks.build_streamed_blocks(
            add_signatures(targets), target_entries, limit_duplicates
        )
    probe_blocks = blocks.partition_into_blocks(probes, probe_entries, thresholds)
    return blocks.match_block_pairs(
        probe_blocks, target_blocks, partial(match_blocks, rule=rule)
    )


def _limit_duplicate_targets(targets: pa.RecordBatch, n_kept: int) -> pa.RecordBatch:
    """Keep the `n_kept` lowest ids in each set of identical targets.

    When ties are broken by lower id, a duplicate with k + 1 lower ids can never be a neighbour.
    """
    a, b = (np.asarray(targets[name]) for name in SIGNATURE_COLUMNS)
    order = np.lexsort((np.asarray(targets["id"]), a, b))
    rank = np.arange(len(order)) - find_run_starts(
        flag_value_changes(a[order]) | flag_value_changes(b[order])
    )
    return targets.drop_columns(SIGNATURE_COLUMNS).take(np.sort(order[rank < n_kept]))
