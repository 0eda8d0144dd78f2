"""Blocked cross join of two sets of sparse vectors that moves each vector only once.

A *block* is one row that holds a bounded number of entries. The build side is hash-partitioned by
id, and each task keeps one of its blocks in memory. The streamed side is materialized once, and
the cross join rereads its blocks in each task instead of shuffling a copy for every block pair.

Both sides are serialized. Vectors compress far better if they have a `length` column, the positive
norm that their weights were divided by.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.batches import (
    slice_by_budget,
    flag_value_changes,
    coalesce_output_batches,
    register_module_by_value,
)
from reelhouse.operators.similarity.kernels import CANDIDATE_SCHEMA
from reelhouse.operators.similarity.short_list import SPARSE_VECTOR_COLUMNS
from reelhouse.scratch import materialize
from reelhouse.settings import TILE_ENTRIES

register_module_by_value(__name__)

_TILES_PER_BLOCK = 4
# A *stripe* is the set of blocks streamed through one task.
_BLOCKS_PER_STRIPE = 64
# Partitions are uneven, so allow a slightly oversized block rather than splitting it in two.
_OVERFILL_FACTOR = 1.25
# `monotonically_increasing_id` starts each task's row ids at a multiple of this.
_IDS_PER_TASK = 1 << 33

Blocks = Iterable[pa.RecordBatch]


def count_stripes(spark: SparkSession, n_entries: float) -> int:
    return ceil(_n_blocks(spark, n_entries) / _BLOCKS_PER_STRIPE)


def get_vector_columns(vectors: DataFrame) -> list[str]:
    return (
        [*SPARSE_VECTOR_COLUMNS, "length"]
        if "length" in vectors.columns
        else SPARSE_VECTOR_COLUMNS
    )


def partition_into_blocks(
    vectors: DataFrame, n_entries: float, thresholds: DataFrame | None = None
) -> DataFrame:
    """Repartition vectors into one block per partition, with equally many partitions per core.

    `n_entries` is the approximate total number of entries. If `thresholds` (id, reached) is given,
    the vectors are probes and each one's `floor` is raised to at least its `reached` value.
    """
    spark = vectors.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = n_cores * ceil(_n_blocks(spark, n_entries) / n_cores)
    # Salt the hash, because the input files may already be partitioned by a hash of the id.
    partition_id = F.pmod(F.xxhash64("id", F.lit(1)), n_partitions).cast("int")
    fragments = vectors.withColumn("holder", partition_id).mapInArrow(
        _pack_block_fragments, "holder int, block binary"
    )
    if thresholds is not None:
        fragments = fragments.unionByName(
            thresholds.withColumn("holder", partition_id), allowMissingColumns=True
        )
    return fragments.repartitionById(n_partitions, "holder").mapInArrow(
        _merge_block_batches, "block binary"
    )


def _pack_block_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize a task's vectors into one fragment per destination partition (`holder`)."""
    slices_by_partition = defaultdict(list)
    for batch in filter(len, batches):
        batch = batch.sort_by("holder")
        partition_ids = np.asarray(batch["holder"])
        vectors = batch.drop_columns("holder")
        for start, stop in pairwise(
            [*np.flatnonzero(flag_value_changes(partition_ids)), len(batch)]
        ):
            slices_by_partition[partition_ids[start]].append(vectors[start:stop])
    for partition_id, slices in slices_by_partition.items():
        yield serialize_vectors(pa.concat_batches(slices)).add_column(
            0, "holder", pa.array([partition_id])
        )


def _merge_block_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a partition's fragments into one block, applying any threshold updates to `floor`."""
    fragments, threshold_batches = [], []
    for batch in batches:
        fragments.extend(map(unpacked, batch["block"].drop_null()))
        if "reached" in batch.column_names:
            threshold_batches.append(batch.select(["id", "reached"]))
    if not fragments:
        return
    block = pa.concat_batches(fragments)
    if threshold_batches:
        ids, thresholds = pa.concat_batches(threshold_batches).columns
        aligned_thresholds = thresholds.take(pc.index_in(block["id"], ids))
        block = _replace_column(
            block, "floor", pc.max_element_wise(block["floor"], aligned_thresholds)
        )
    yield serialize_vectors(block)


def build_streamed_blocks(
    vectors: DataFrame,
    n_entries: float,
    preprocess: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda block: block,
) -> DataFrame:
    """Materialize vectors totalling about `n_entries` as blocks, with one partition per stripe."""
    spark = vectors.sparkSession
    capacity = _block_capacity(spark)

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Read all input first, because Spark receives large values slowly while it is still sending.
        if input_batches := list(filter(len, batches)):
            table = pa.Table.from_batches(input_batches)
            lengths = np.asarray(pc.list_value_length(table["terms"]))
            n_blocks = ceil((lengths.sum() + 1) / (_OVERFILL_FACTOR * capacity))
            for rows in slice_by_budget(lengths, lengths.sum() // n_blocks + 1):
                yield serialize_vectors(
                    preprocess(pa.concat_batches(table[rows].to_batches()))
                )

    coalesced = vectors.coalesce(_n_blocks(spark, n_entries))
    materialized = materialize(
        coalesced.mapInArrow(serialize_partition, "block binary"), "blocks"
    )
    return materialized.coalesce(count_stripes(spark, n_entries))


def match_block_pairs(
    build_blocks: DataFrame,
    streamed_blocks: DataFrame,
    match: Callable[[pa.RecordBatch, Blocks], Blocks],
) -> DataFrame:
    """Return the candidates `match` finds for each build block and stripe of streamed blocks."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (
            value for batch in batches for row in zip(*batch.columns) for value in row
        )
        blocks = (unpacked(value) for value in values if value.is_valid)
        if (build_block := next(blocks, None)) is not None:
            yield from match(build_block, blocks)

    # Spark buffers the right side of this join in the task and streams the left side.
    pairs = streamed_blocks.toDF("passing").crossJoin(
        build_blocks.toDF("held").hint("shuffle_replicate_nl")
    )
    first_row_block = F.when(
        F.monotonically_increasing_id() % _IDS_PER_TASK == 0, F.col("held")
    )
    return pairs.select(first_row_block.alias("held"), "passing").mapInArrow(
        coalesce_output_batches(match_partition), CANDIDATE_SCHEMA
    )


def serialize_vectors(vectors: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize vectors into one binary value, so Spark moves them without decoding their entries."""
    block = _replace_list_values(
        vectors, "terms", vectors["terms"].flatten().dictionary_encode()
    )
    if "length" in block.column_names:
        # This is lossless: the rounded product is at least as close to the exact product as the
        # original raw weight was, so dividing by the norm again restores every bit.
        raw_weights = pc.multiply(block["weights"].flatten(), _norm_per_entry(block))
        block = _replace_list_values(block, "weights", raw_weights.dictionary_encode())
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, block.schema, options=options) as stream:
        stream.write_batch(block)
    return pa.record_batch([[sink.getvalue().to_pybytes()]], names=["block"])


def unpacked(block: pa.Scalar) -> pa.RecordBatch:
    """Deserialize a block's vectors, leaving `terms` dictionary-encoded."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    vectors = pa.ipc.open_stream(block.as_buffer(), options=options).read_next_batch()
    if "length" not in vectors.column_names:
        return vectors
    raw_weights = vectors["weights"].flatten().dictionary_decode()
    return _replace_list_values(
        vectors, "weights", pc.divide(raw_weights, _norm_per_entry(vectors))
    )


def _norm_per_entry(vectors: pa.RecordBatch) -> np.ndarray:
    return np.repeat(np.asarray(vectors["length"]), vectors["weights"].value_lengths())


def _replace_list_values(
    vectors: pa.RecordBatch, name: str, values: pa.Array
) -> pa.RecordBatch:
    offsets = np.concatenate(([0], np.cumsum(vectors[name].value_lengths()))).astype(
        np.int32
    )
    return _replace_column(vectors, name, pa.ListArray.from_arrays(offsets, values))


def _replace_column(
    vectors: pa.RecordBatch, name: str, column: pa.Array
) -> pa.RecordBatch:
    return vectors.drop_columns(name).append_column(name, column)


def _block_capacity(spark: SparkSession) -> int:
    return _TILES_PER_BLOCK * TILE_ENTRIES.of(spark)


def _n_blocks(spark: SparkSession, n_entries: float) -> int:
    return max(1, ceil(n_entries / _block_capacity(spark)))
