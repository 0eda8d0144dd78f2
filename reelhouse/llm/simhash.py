"""Near-duplicate detection using SimHash fingerprints compared in bit-sliced blocks.

Fingerprints within Hamming distance r match on at least one of r + 1 disjoint bands of bits, so
they share a bucket when each distinct fingerprint is bucketed by every band. Oversized buckets are
split recursively by banding the remaining bits, which also preserves every matching pair.

Within a task, each block of 64 fingerprints is transposed into 64 machine words, one per bit
position. A few bitwise operations per position then update 64 distances at once, and a block is
pruned as soon as all of its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelhouse.llm.survivors import select_retained_documents
from reelhouse.llm.texts import apply_in_slices, to_utf8_bytes
from reelhouse.operators.batches import (
    slice_by_budget,
    coalesce_output_batches,
    flag_key_changes,
    concat_ranges,
    find_run_starts,
    register_module_by_value,
    rebatch_by_group,
)
from reelhouse.operators.graph import connected_components, build_spanning_stars
from reelhouse.operators.joins import repartition_for_compute, lookup_join
from reelhouse.operators.unions import safe_union_by_name
from reelhouse.scratch import materialize, materialize_with_metrics

register_module_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_SIZE = 2048

_SEED = 42
_HASHES_PER_BATCH = 1 << 15
_ALL_LANES_MASK = np.uint64(2**64 - 1)


def compute_simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Nulls and texts with no words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = [
            _simhash_words(text.lower().split(), shingle_words)
            for text in texts.to_pylist()
        ]
        return pa.array(np.concatenate(packed).view("<i8"))

    return apply_in_slices(compute_fingerprints, "long", to_utf8_bytes(text))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return (doc_id, text_key, fingerprint, component_id, kept) for each row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, so all
    texts with no words share a component. `component_id` is the lowest doc_id in the connected
    component, or null if all its ids are null. That document is marked `kept`. If its id has
    several texts in the component, ties are broken by the lowest `text_key`, a hash of the text.
    Duplicate rows get the same result.
    """
    fingerprints = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        _text_key().alias("text_key"),
        compute_simhash("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
    )
    distinct = materialize(distinct, "distinct-fingerprints")

    edges = find_hamming_edges(
        distinct.select("fingerprint"), max_distance, bucket_size
    )
    members = connected_components(edges).toDF("fingerprint", "component")
    components = members.join(distinct, "fingerprint").groupBy("component")
    representatives = components.agg(
        F.min("first").alias("leader"), F.count("*").alias("n_members")
    )
    assignments = lookup_join(
        members,
        materialize(representatives, "leaders"),
        ["component"],
        frequency="n_members",
    )

    # Singletons are their own representatives, so they can be left out of the lookup table.
    duplicate_groups = distinct.join(assignments, "fingerprint", "left").filter(
        "n_rows > 1 OR leader IS NOT NULL"
    )
    duplicate_groups = duplicate_groups.select(
        "fingerprint", "n_rows", F.coalesce("leader", "first").alias("leader")
    )
    duplicate_groups = materialize(duplicate_groups, "classes")
    joined = lookup_join(
        fingerprints, duplicate_groups, ["fingerprint"], "left", frequency="n_rows"
    )
    representative = F.coalesce("leader", sort_key)
    return joined.select(
        *fingerprints.columns,
        representative["doc_id"].alias("component_id"),
        (sort_key == representative).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per `find_near_duplicates` component, preserving all columns."""
    return select_retained_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance), _text_key()
    )


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (a, b) that connect distinct fingerprints within Hamming distance `radius`.

    The edges produce the same connected components as the full set of matching pairs.
    Pairwise comparison is limited to buckets of max(`bucket_size`, 2 ** radius) fingerprints.
    `bucket_size` affects performance only, not the result.
    """
    finalized, masks = [], [0]
    pending = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while masks:
        bucketed = _refine_buckets(pending, masks, radius)
        oversized = bucketed.groupBy("mask", "bits").count()
        oversized = oversized.filter(F.col("count") > max(bucket_size, 2**radius))
        oversized, metrics = materialize_with_metrics(
            oversized, "crowded", masks=F.collect_set("mask")
        )
        if masks := metrics["masks"]:
            with_counts = lookup_join(
                bucketed, oversized, ["mask", "bits"], "left", frequency="count"
            )
            pending = materialize(
                with_counts.filter(F.isnotnull("count")), "crowded-members"
            )
            bucketed = with_counts.filter(F.isnull("count"))
        finalized.append(
            bucketed.select(F.struct("mask", "bits").alias("bucket"), "fingerprint")
        )
    buckets = repartition_for_compute(
        safe_union_by_name(*finalized), "bucket"
    ).sortWithinPartitions("bucket")
    return buckets.mapInArrow(
        coalesce_output_batches(partial(_link_buckets, radius=radius)), "a long, b long"
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, bucket_starts: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield (2, n) index arrays of the fingerprint pairs within Hamming distance `radius`.

    Each fingerprint is compared only with earlier ones in the same bucket.
    """
    planes = _to_bit_planes(fingerprints)
    rows = np.arange(len(fingerprints))
    first_block = bucket_starts // 64
    n_blocks = np.where(rows > bucket_starts, (rows - 1) // 64 - first_block + 1, 0)
    for row_slice in slice_by_budget(n_blocks, _HASHES_PER_BATCH):
        probe = np.repeat(rows[row_slice], n_blocks[row_slice])
        block = concat_ranges(first_block[row_slice], n_blocks[row_slice])
        lane_masks = _low_lanes_mask(probe - 64 * block) & ~_low_lanes_mask(
            bucket_starts[probe] - 64 * block
        )
        pair, lane = _find_within_radius(
            fingerprints[probe], planes, block, lane_masks, radius
        )
        yield np.stack([probe[pair], 64 * block[pair] + lane])


def _text_key() -> Column:
    return F.xxhash64("text")


def _simhash_words(words: list[bytes], shingle_words: int) -> np.ndarray:
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _HASHES_PER_BATCH), "<u8")):
        bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hash_batch
        )
    return np.packbits(bit_votes > 0, bitorder="little")


def _refine_buckets(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Assign each fingerprint to one sub-bucket per band of the bits outside its `mask`."""

    def extend_mask(mask: int) -> Column:
        free_bits = [
            1 << bit if bit < 63 else -(1 << bit)
            for bit in range(64)
            if not mask >> bit & 1
        ]
        bands = [sum(free_bits[offset :: radius + 1]) for offset in range(radius + 1)]
        return F.lit(np.array([mask | band for band in bands], np.int64))

    extended_masks = F.map_from_arrays(
        F.lit(np.array(masks, np.int64)), F.array(*map(extend_mask, masks))
    )
    bucketed = members.select(
        "fingerprint", F.explode(extended_masks[F.col("mask")]).alias("mask")
    )
    return bucketed.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for buckets in rebatch_by_group(batches, "bucket"):
        fingerprints = np.asarray(buckets["fingerprint"])
        bucket_starts = find_run_starts(flag_key_changes(buckets["bucket"]))
        for pairs in find_hamming_pairs(
            fingerprints.view(np.uint64), bucket_starts, radius
        ):
            if pairs.size:
                yield build_spanning_stars(fingerprints[pairs]).rename_columns(
                    ["a", "b"]
                )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes, where word [p, b] holds bit p of the 64 fingerprints in block b."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _find_within_radius(
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block; return (pair, lane) for active lanes within `radius`."""
    # Bias the counters so that they overflow exactly when the distance exceeds the radius.
    counter_width = max(radius.bit_length(), 1)
    bias = 2**counter_width - 1 - radius
    counter_bits = [
        np.full(len(probes), _ALL_LANES_MASK * (bias >> bit & 1))
        for bit in range(counter_width)
    ]
    pairs = np.arange(len(probes))
    for plane in range(0, 64, 2):
        probe, block = probes[pairs], blocks[pairs]
        diff_a, diff_b = (
            planes[p, block] ^ (probe >> p & 1) * _ALL_LANES_MASK
            for p in (plane, plane + 1)
        )
        parity = diff_a ^ diff_b
        counter_bits[0], carry = (
            counter_bits[0] ^ parity,
            diff_a & diff_b | counter_bits[0] & parity,
        )
        for bit in range(1, counter_width):
            counter_bits[bit], carry = (
                counter_bits[bit] ^ carry,
                counter_bits[bit] & carry,
            )
        lane_masks = lane_masks & ~carry
        if len(active := np.flatnonzero(lane_masks)) < len(pairs):
            pairs, lane_masks, counter_bits = (
                pairs[active],
                lane_masks[active],
                [bits[active] for bits in counter_bits],
            )
    pair, lane = np.nonzero(_unpack_bits(lane_masks))
    return pairs[pair], lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def _low_lanes_mask(count: np.ndarray) -> np.ndarray:
    return np.where(
        count >= 64,
        _ALL_LANES_MASK,
        ~(_ALL_LANES_MASK << count.clip(0, 63).astype(np.uint64)),
    )
