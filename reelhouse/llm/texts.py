"""Utilities for processing text as NumPy byte arrays in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.batches import slice_by_budget, register_module_by_value

register_module_by_value(__name__)

SLICE_BYTES = 2 << 20
BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def apply_in_slices(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
    slice_size: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF, passing it one Arrow array per input column.

    The first column must hold texts or lists. Each call receives whole rows totaling about
    `slice_size` bytes or elements of that column, so memory usage scales with the largest row
    rather than the partition size.

    Spark keeps several off-heap copies of the batch being sliced, so this also sets the session's
    Arrow batch byte limit to `BATCH_BYTES` if none is configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in slice_by_budget(get_lengths(arrays[0]) + 1, slice_size):
                yield func(*[array[row_slice] for array in arrays])

    return F.arrow_udf(apply, return_type)(F.struct(*columns))


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each text or the element count of each list, with 0 for nulls."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return np.asarray(length_func(values).fill_null(0), np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths)))


def flatten_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, appending `terminator` to each, and return (bytes, offsets)."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), terminator, b""
    )
    offsets = lengths_to_offsets(get_lengths(terminated))
    return np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of True."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
