"""NumPy helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Number of array elements that a task processes at a time.
WORKING_SET_SIZE = 1 << 18
_ROWS_PER_BATCH = 8192
# A matrix product with fewer rows than this is memory-bound rather than compute-bound.
_MIN_ROWS_PER_PRODUCT = 32

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_module_by_value(__name__)


def flag_value_changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from the previous one."""
    flags = np.ones(len(values), bool)
    flags[1:] = values[1:] != values[:-1]
    return flags


def find_run_starts(flags: np.ndarray) -> np.ndarray:
    """Return the last flagged index at or before each position."""
    return np.maximum.accumulate(np.arange(len(flags)) * flags)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate range(start, start + length) for each (start, length) pair."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def slice_by_budget(
    costs: np.ndarray, budget: int = WORKING_SET_SIZE
) -> Iterator[slice]:
    """Return consecutive slices, each with a total cost of about `budget`."""
    starts = np.flatnonzero(flag_value_changes(np.cumsum(costs) // budget))
    return map(slice, starts, [*starts[1:], len(costs)])


def products(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Compute `left @ right.T` in blocks of `left` rows, yielding (row slice, dot products)."""
    row_cost = min(len(right), WORKING_SET_SIZE // _MIN_ROWS_PER_PRODUCT)
    for row_slice in slice_by_budget(np.full(len(left), row_cost)):
        yield row_slice, left[row_slice] @ right.T


def factorize(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Return zero-based integer codes for the values, and the number of distinct values."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)


def get_sparse_entries(
    vectors: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the `terms` and `weights` columns into (row, term, weight) arrays in COO format."""
    lengths = np.asarray(pc.list_value_length(vectors["terms"]))
    terms, weights = (
        np.asarray(pc.list_flatten(vectors[name])) for name in ("terms", "weights")
    )
    return np.repeat(np.arange(len(lengths)), lengths), terms, weights


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = np.asarray(pc.list_flatten(vectors))
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow list array from a matrix's rows, or from flat values split by `lengths`."""
    lengths = np.full(len(values), values.shape[1]) if lengths is None else lengths
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.ravel())


def coalesce_output_batches(func: BatchFunction) -> BatchFunction:
    """Wrap a batch function to coalesce its small output batches into fewer, larger ones."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, n_rows = [], 0
        for batch in filter(len, func(batches)):
            pending.append(batch)
            n_rows += len(batch)
            if n_rows >= _ROWS_PER_BATCH:
                yield pa.concat_batches(pending)
                pending, n_rows = [], 0
        if pending:
            yield pa.concat_batches(pending)

    return wrapper


def rebatch_by_group(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by the struct column `key` so that no group spans two tables."""
    pending = []
    for batch in filter(len, batches):
        is_group_start = flag_key_changes(batch[key])
        is_group_start[0] = bool(pending) and pending[-1][key][-1] != batch[key][0]
        if is_group_start.any():
            split_index = np.flatnonzero(is_group_start)[-1]
            yield pa.Table.from_batches([*pending, batch.slice(0, split_index)])
            pending, batch = [], batch.slice(split_index)
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def iter_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Like `rebatch_by_group`, but yield exactly one group per table."""
    for table in rebatch_by_group(batches, key):
        starts = np.flatnonzero(flag_key_changes(table[key]))
        yield from (
            table[start:end] for start, end in zip(starts, [*starts[1:], len(table)])
        )


def flag_key_changes(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a mask of the first struct key and every key that differs from the previous one."""
    return np.any(
        [flag_value_changes(np.asarray(field)) for field in keys.flatten()], axis=0
    )
