"""Tests for the byte limits on Arrow batches and slices processed by Python workers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reelhouse.llm.texts import BATCH_BYTES, apply_in_slices, get_lengths
from reelhouse.session import overridden

ROW_BYTES = 1 << 16


def measure_max_batch_size(spark, slice_size: int) -> int:
    def count_bytes(texts: pa.Array) -> pa.Array:
        return pa.array(np.full(len(texts), get_lengths(texts).sum()))

    text_col = F.rpad(F.col("id").cast("string"), ROW_BYTES, "x")
    size_col = apply_in_slices(
        count_bytes, "long", text_col, slice_size=slice_size
    ).alias("size")
    df = spark.range(3 * BATCH_BYTES // ROW_BYTES, numPartitions=1)
    return df.select(size_col).agg(F.max("size")).first()[0]


def test_slices_and_batches_respect_byte_limits(spark):
    assert measure_max_batch_size(spark, slice_size=1 << 20) <= (1 << 20) + ROW_BYTES
    assert measure_max_batch_size(spark, slice_size=1 << 30) <= BATCH_BYTES + ROW_BYTES


def test_session_batch_limit_overrides_default(spark):
    with overridden(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * BATCH_BYTES)}
    ):
        assert measure_max_batch_size(spark, slice_size=1 << 30) == 3 * BATCH_BYTES
