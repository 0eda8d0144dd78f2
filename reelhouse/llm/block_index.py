"""Link each block in the corpus to earlier blocks that share a word window (n-gram) with it.

A block is a fixed number of consecutive windows in one document. Windows are hash-partitioned into
buckets of bounded size, where each is linked to the block with the lowest doc_id that contains it.
Duplicate windows within a task are linked map-side, so even a passage shared by a third of the
corpus is shuffled only once per slice of documents.

There are as many windows as words, so they are shuffled as compressed packets rather than rows. A
packet is split at most `fanout` ways per shuffle, which keeps packets large regardless of the
number of buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reelhouse.llm.texts import get_lengths, lengths_to_offsets, mix64
from reelhouse.operators.batches import (
    slice_by_budget,
    flag_value_changes,
    concat_ranges,
    find_run_starts,
    register_module_by_value,
)
from reelhouse.operators.joins import get_shuffle_parallelism

register_module_by_value(__name__)

WINDOWS_PER_BLOCK = 64
BUCKET_BYTES = 4 << 20
FANOUT = 512

_PACKET_SCHEMA = "bucket int, are_links boolean, packet binary"
_BLOCK_KEY_COLUMNS = ("doc_id", "variant", "block")
_LINK_COLUMNS = (
    *_BLOCK_KEY_COLUMNS,
    *[f"reference_{name}" for name in _BLOCK_KEY_COLUMNS],
)
# An entry holds a window's block key, its hash and its destination bucket.
_DOC_ID, _HASH, _HOME = 0, 3, 4
_ENTRY_SIZE = 5


def find_block_links(
    texts: DataFrame,
    window_words: int,
    bucket_bytes: int = BUCKET_BYTES,
    fanout: int = FANOUT,
) -> DataFrame:
    """Return links from (doc_id, variant, block) to a `reference_`-prefixed key; may repeat links.

    `texts` has non-null columns (doc_id, variant, text as bytes). For every window that also occurs
    under a lower doc_id, its block is linked to a block containing such an occurrence. Windows are
    identified by their bucket and an additional 64-bit hash, so the collision probability per window
    is below 1e-13 at any corpus size. Each bucket receives the windows of `bucket_bytes` of text.
    """
    n_partitions = get_shuffle_parallelism(texts.sparkSession)
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_buckets = n_partitions * max(
        math.ceil(n_bytes / bucket_bytes / n_partitions), 1
    )
    n_shuffles = max(math.ceil(math.log(min_buckets, fanout)), 1)
    radix = math.ceil(min_buckets ** (1 / n_shuffles))

    def group_by_bucket(packets: DataFrame) -> GroupedData:
        return packets.repartitionById(n_partitions, "bucket").groupBy("bucket")

    settings = {
        "window_words": window_words,
        "radix": radix,
        "n_buckets": radix**n_shuffles,
    }
    # Routing depends on slice boundaries, so sort to make them deterministic. A retried task must
    # produce the same slices, since some buckets may have already read the lost attempt's output.
    sorted_texts = texts.sortWithinPartitions("doc_id", "variant", "text")
    packets = sorted_texts.mapInArrow(
        partial(_emit_entry_packets, slice_bytes=bucket_bytes, **settings),
        _PACKET_SCHEMA,
    )
    for digit in range(1, n_shuffles):
        packets = group_by_bucket(packets).applyInArrow(
            _make_forwarder(radix**digit, radix), _PACKET_SCHEMA
        )
    return group_by_bucket(packets).applyInArrow(
        _build_link_table, ", ".join(f"{name} long" for name in _LINK_COLUMNS)
    )


def _emit_entry_packets(
    batches: Iterator[pa.RecordBatch],
    slice_bytes: int,
    window_words: int,
    radix: int,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_budget(get_lengths(batch["text"]), slice_bytes):
            entries = _build_window_entries(batch[row_slice], window_words, n_buckets)
            if entries.size:
                source_bucket = xxh3_64_intdigest(entries[:, 0].tobytes()) % n_buckets
                links, duplicate_indices = _find_duplicate_entries(entries)
                yield _encode_packets(
                    [source_bucket], [np.unique(links, axis=1)], are_links=True
                )
                yield _partition_entries(
                    np.delete(entries, duplicate_indices, axis=1),
                    source_bucket,
                    1,
                    radix,
                )


def _build_window_entries(
    batch: pa.RecordBatch, window_words: int, n_buckets: int
) -> np.ndarray:
    word_hashes = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
        for text in batch["text"].to_pylist()
    ]
    n_words = np.array([len(hashes) for hashes in word_hashes])
    n_windows = np.maximum(n_words - window_words + 1, 0)
    starts = concat_ranges(lengths_to_offsets(n_words)[:-1], n_windows)
    word_hashes = np.concatenate([*word_hashes, np.zeros(window_words, np.uint64)])
    weights = (
        mix64(np.arange(1, 2 * window_words + 1, dtype=np.uint64)).reshape(2, -1) | 1
    )
    hashes, bucket_hashes = (
        mix64(np.correlate(word_hashes, row)[starts]) for row in weights
    )
    return np.stack(
        [
            np.repeat(np.asarray(batch["doc_id"]), n_windows),
            np.repeat(np.asarray(batch["variant"]), n_windows),
            concat_ranges(np.zeros_like(n_windows), n_windows) // WINDOWS_PER_BLOCK,
            hashes.view(np.int64),
            (bucket_hashes % n_buckets).view(np.int64),
        ]
    )


def _find_duplicate_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the links among `entries` and the indices of linked or duplicate entries."""
    order = np.argsort(entries[_HASH])
    is_run_start = flag_value_changes(entries[_HASH, order])
    order = order[~(is_run_start & np.append(is_run_start[1:], True))]
    order = order[np.lexsort(entries[:, order][[2, 1, _DOC_ID, _HASH]])]
    repeated = entries[:, order]
    references = repeated[:, find_run_starts(flag_value_changes(repeated[_HASH]))]
    is_later_doc = repeated[_DOC_ID] > references[_DOC_ID]
    is_duplicate = ~np.any([flag_value_changes(row) for row in repeated], axis=0)
    links = np.vstack([repeated[:_HASH], references[:_HASH]])[
        :, is_later_doc & ~is_duplicate
    ]
    return links, order[is_later_doc | is_duplicate]


def _partition_entries(
    entries: np.ndarray, bucket: int, place_value: int, radix: int
) -> pa.RecordBatch:
    """Route each entry by replacing one base-`radix` digit of `bucket` with its destination's."""
    digits = (entries[_HOME] // place_value % radix).astype(np.uint16)
    order = np.argsort(digits, kind="stable")
    starts = np.flatnonzero(flag_value_changes(digits[order]))
    next_buckets = (
        bucket
        + (digits[order[starts]].astype(np.int64) - bucket // place_value % radix)
        * place_value
    )
    return _encode_packets(
        next_buckets, np.split(entries.take(order, axis=1), starts[1:], axis=1)
    )


def _make_forwarder(place_value: int, radix: int) -> Callable[[pa.Table], pa.Table]:
    def forward(packets: pa.Table) -> pa.Table:
        links = packets.filter(packets["are_links"])
        entries = _decode_packets(packets, are_links=False)
        if not entries.size:
            return links
        routed = pa.table(
            _partition_entries(
                entries, packets["bucket"][0].as_py(), place_value, radix
            )
        )
        return pa.concat_tables([links.cast(routed.schema), routed])

    return forward


def _build_link_table(packets: pa.Table) -> pa.Table:
    new_links = _find_duplicate_entries(_decode_packets(packets, are_links=False))[0]
    return pa.table(
        list(np.hstack([_decode_packets(packets, are_links=True), new_links])),
        names=_LINK_COLUMNS,
    )


def _encode_packets(
    buckets: Sequence[int], matrices: list[np.ndarray], are_links: bool = False
) -> pa.RecordBatch:
    """Delta-encode, byte-shuffle and compress each matrix; the small deltas compress well."""
    compressor = zstandard.ZstdCompressor(level=1)

    def encode_matrix(matrix: np.ndarray) -> bytes:
        deltas = np.ascontiguousarray(np.diff(matrix, prepend=0))
        return compressor.compress(deltas.view(np.uint8).reshape(-1, 8).T.ravel())

    columns = {
        "bucket": pa.array(buckets, pa.int32()),
        "are_links": pa.array([are_links] * len(matrices)),
        "packet": pa.array(map(encode_matrix, matrices), pa.binary()),
    }
    return pa.record_batch(columns)


def _decode_packets(packets: pa.Table, are_links: bool) -> np.ndarray:
    n_rows = len(_LINK_COLUMNS) if are_links else _ENTRY_SIZE
    decompressor = zstandard.ZstdDecompressor()
    matrices = [np.empty((n_rows, 0), np.int64)]
    for packet in packets["packet"].filter(
        np.asarray(packets["are_links"]) == are_links
    ):
        byte_planes = np.frombuffer(
            decompressor.decompress(packet.as_py()), np.uint8
        ).reshape(8, -1)
        deltas = np.stack(byte_planes, axis=1).view(np.int64).reshape(n_rows, -1)
        matrices.append(np.cumsum(deltas, axis=1))
    return np.hstack(matrices)
