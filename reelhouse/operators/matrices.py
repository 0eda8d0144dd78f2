"""Linear algebra on a tall-and-skinny matrix whose rows are dense or sparse vectors.

A sparse row is (id, terms, weights), where `terms` holds column indices in ascending order. The
size of each result a task emits depends only on the matrix width.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.batches import (
    slice_by_budget,
    concat_ranges,
    get_sparse_entries,
    to_list_array,
    to_matrix,
)
from reelhouse.operators.joins import coalesce_splits

_GRAM_ROWS_PER_BLOCK = 32
_ELEMENT_TYPES = {"float": np.float32, "bigint": np.int64}


def vector_sum(vector_col: str, width: int, weight: str = "1") -> Column:
    """Return an aggregate that sums dense vectors element-wise, weighted by the `weight` column."""
    sums = ", ".join(f"sum({vector_col}[{axis}] * {weight})" for axis in range(width))
    return F.expr(f"array({sums})")


def map_vectors(
    func: Callable[[np.ndarray], np.ndarray], vector_col: str, dtype: str
) -> Column:
    """Map dense vectors to float or bigint arrays, passing each batch to `func` as a matrix."""

    @F.arrow_udf(f"array<{dtype}>")
    def apply(vectors: pa.Array) -> pa.Array:
        return to_list_array(func(to_matrix(vectors)).astype(_ELEMENT_TYPES[dtype]))

    return apply(vector_col)


def mean_and_covariance(
    df: DataFrame, vector_col: str, weight: Column, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted mean and covariance of dense vectors, or zeros for empty input."""

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for vectors, weights in (batch.columns for batch in batches):
            augmented = np.column_stack([to_matrix(vectors), np.ones(len(vectors))])
            total += augmented.T * np.asarray(weights) @ augmented
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    weighted_df = df.select(vector_col, weight.alias("weight"))
    partial_sums = weighted_df.mapInArrow(accumulate, "cell long, value double")
    cells, values = map(
        np.asarray, partial_sums.groupBy("cell").sum("value").toArrow().columns
    )
    moments = np.bincount(cells, values, (width + 1) ** 2).reshape(width + 1, -1)
    moments = moments / (moments[-1, -1] or 1)
    mean = moments[-1, :-1]
    return mean, moments[:-1, :-1] - np.outer(mean, mean)


def compute_gram_matrix(vectors: DataFrame, width: int) -> np.ndarray:
    """Sum the vectors' outer products in one pass, merging per-task partial sums by block."""

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = np.zeros(width * width)
        for batch in batches:
            row, column, weight = get_sparse_entries(batch)
            entry = np.arange(len(row))
            n_pairs = np.searchsorted(row, row, "right") - entry
            for chunk in slice_by_budget(n_pairs):
                a = np.repeat(entry[chunk], n_pairs[chunk])
                b = concat_ranges(entry[chunk], n_pairs[chunk])
                np.add.at(upper, column[a] * width + column[b], weight[a] * weight[b])
        blocks = np.split(upper, range(0, len(upper), _GRAM_ROWS_PER_BLOCK * width)[1:])
        serialized = [block.tobytes() for block in blocks]
        yield pa.record_batch(
            [np.arange(len(blocks)), pa.array(serialized)], ["block", "values"]
        )

    def merge_sums(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(blob.as_py()) for batch in batches for blob in batch["values"]
        )
        yield pa.record_batch(
            [[key[0].as_py()], [total.tobytes()]], ["block", "values"]
        )

    schema = "block long, values binary"
    partial_sums = coalesce_splits(vectors.select("terms", "weights")).mapInArrow(
        accumulate, schema
    )
    blocks = (
        partial_sums.groupBy("block")
        .applyInArrow(merge_sums, schema)
        .toArrow()
        .sort_by("block")
    )
    values = np.frombuffer(b"".join(blocks["values"].to_pylist()))
    upper = values.reshape(width, width) if len(values) else np.zeros((width, width))
    return upper + np.triu(upper, 1).T


def project_vectors(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    """Project each sparse vector onto the rows of `directions`, returning (id, vector)."""

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, column, weight = get_sparse_entries(batch)
            products = [
                np.bincount(row, weight * axis[column], len(batch))
                for axis in directions
            ]
            vector = to_list_array(np.column_stack(products).astype(float))
            yield pa.record_batch({"id": batch["id"], "vector": vector})

    sparse_df = vectors.select("id", "terms", "weights")
    return sparse_df.mapInArrow(project_batches, "id long, vector array<double>")
