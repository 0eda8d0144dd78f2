"""Similarity search for pairs that include a long sparse vector.

A long vector shares terms with nearly every other, so bounds prune few of its pairs and all are
scored. A small set of long vectors is broadcast, which avoids shuffling any vectors. A larger set
is materialized as blocks and streamed against the blocks of all vectors, which are shuffled once.

Input rows are (id, terms, weights, floor, is_target); `floor` is null for target-only rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.batches import (
    coalesce_output_batches,
    register_module_by_value,
)
from reelhouse.operators.similarity import blocks
from reelhouse.operators.similarity.kernels import (
    CANDIDATE_SCHEMA,
    build_candidate_batch,
    merge_top_k,
)
from reelhouse.operators.similarity.rule import NeighbourCriteria
from reelhouse.operators.similarity.short_list import (
    SPARSE_VECTOR_COLUMNS,
    Batches,
    PostingLists,
    collect_if_small,
    search_with_broadcast_probes,
    search_broadcast_targets,
)
from reelhouse.operators.unions import safe_union_by_name
from reelhouse.scratch import materialize
from reelhouse.settings import LONG_VECTOR_ENTRIES

register_module_by_value(__name__)

_ROWS_PER_SCAN = 8192


def is_long_vector(vectors: DataFrame) -> Column:
    return F.size("terms") > LONG_VECTOR_ENTRIES.of(vectors.sparkSession)


def match_long_vectors(vectors: DataFrame, rule: NeighbourCriteria) -> DataFrame:
    """Return candidate pairs that include a long vector. `n_shared` is null if `rule.k` is set."""
    vectors = vectors.select(*blocks.get_vector_columns(vectors), "floor", "is_target")
    long_vectors = materialize(vectors.filter(is_long_vector(vectors)), "long-vectors")
    if (collected := collect_if_small(long_vectors, "terms")) is not None:
        return _match_broadcast(vectors, collected, rule)

    n_terms = F.size("terms")
    n_entries, n_long_entries = vectors.select(
        F.sum(n_terms), F.sum(F.when(is_long_vector(vectors), n_terms))
    ).first()
    build_blocks = blocks.partition_into_blocks(vectors, n_entries or 0)
    streamed_blocks = blocks.build_streamed_blocks(long_vectors, n_long_entries or 0)
    return blocks.match_block_pairs(
        build_blocks, streamed_blocks, partial(_match_blocks, rule=rule)
    )


def _match_broadcast(
    vectors: DataFrame, long_vectors: pa.Table, rule: NeighbourCriteria
) -> DataFrame:
    broadcast = vectors.sparkSession.sparkContext.broadcast
    if not rule.k:
        broadcast_vectors = broadcast(long_vectors)
        match_partition = coalesce_output_batches(
            lambda batches: _find_pairs_above_threshold(
                broadcast_vectors.value, batches, rule
            )
        )
        return vectors.select(*SPARSE_VECTOR_COLUMNS).mapInArrow(
            match_partition, CANDIDATE_SCHEMA
        )
    targets = broadcast(PostingLists.of(long_vectors.filter(long_vectors["is_target"])))
    probes = broadcast(
        PostingLists.of(long_vectors.filter(long_vectors["floor"].is_valid()))
    )
    neighbours = safe_union_by_name(
        search_broadcast_targets(vectors.filter(F.isnotnull("floor")), targets, rule),
        search_with_broadcast_probes(probes, vectors.filter("is_target"), rule),
    )
    return neighbours.drop("place").withColumn("n_shared", F.lit(None).cast("int"))


def _match_blocks(
    held: pa.RecordBatch, passing: blocks.Blocks, rule: NeighbourCriteria
) -> Iterator[pa.RecordBatch]:
    def to_candidates(neighbours: pa.RecordBatch) -> pa.RecordBatch:
        return neighbours.drop_columns("place").append_column(
            "n_shared", pa.nulls(len(neighbours), "int32")
        )

    build_batches = _decode_block(held).to_batches(_ROWS_PER_SCAN)
    top_k = []
    for long_vectors in map(_decode_block, passing):
        if not rule.k:
            yield from _find_pairs_above_threshold(long_vectors, build_batches, rule)
            continue
        if len(to_index := long_vectors.filter(long_vectors["is_target"])):
            probes = filter(
                len,
                (batch.filter(batch["floor"].is_valid()) for batch in build_batches),
            )
            top_k.extend(
                PostingLists(**PostingLists.of(to_index)).best_as_targets(probes, rule)
            )
            top_k = [merge_top_k(top_k, rule)] if top_k else []
        if len(to_index := long_vectors.filter(long_vectors["floor"].is_valid())):
            targets = filter(
                len, (batch.filter(batch["is_target"]) for batch in build_batches)
            )
            neighbours = PostingLists(**PostingLists.of(to_index)).best_as_probes(
                targets, rule
            )
            yield from map(to_candidates, neighbours)
    yield from map(to_candidates, top_k)


def _decode_block(block: pa.RecordBatch) -> pa.Table:
    """Decode a block's dictionary-encoded `terms` and sort its vectors by id."""
    terms = block["terms"].cast(pa.list_(pa.int64()))
    return pa.table(block.drop_columns("terms").append_column("terms", terms)).sort_by(
        "id"
    )


def _find_pairs_above_threshold(
    long_vectors: pa.Table, batches: Batches, rule: NeighbourCriteria
) -> Iterator[pa.RecordBatch]:
    """Yield all pairs that meet the threshold (`floor`) shared by all vectors, lower id first."""
    index = PostingLists(**PostingLists.of(long_vectors))
    threshold = np.asarray(long_vectors["floor"])
    for batch in batches:
        ids, offset = np.concatenate([index.ids, batch["id"]]), 0
        for scanned_ids, cosines in index.cosines([batch]):
            scores = rule.settle(cosines)
            row, column = np.nonzero(
                (scores >= threshold) & (scanned_ids[:, None] != index.ids)
            )
            n_shared = [
                len(
                    np.intersect1d(
                        batch["terms"][a].values, long_vectors["terms"][b].values
                    )
                )
                for a, b in zip(offset + row, column)
            ]
            pairs = np.stack([len(long_vectors) + offset + row, column])
            pairs = np.take_along_axis(pairs, ids[pairs].argsort(axis=0), axis=0)
            yield build_candidate_batch(
                ids, *pairs, scores[row, column], np.array(n_shared, np.int32)
            )
            offset += len(scanned_ids)
