"""Find frequent terms in a single pass, without storing or shuffling the full vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_frequent_terms(
    documents: DataFrame, min_share: float, error: float
) -> DataFrame:
    """Return (term, df_estimate) for all terms that occur in at least `min_share` of the documents.

    Uses lossy counting (Manku and Motwani, 2002): each task decrements its counters by `error` per
    document and evicts those that reach zero. Adding the total decrement back gives an estimate
    that never undercounts, and overcounts by at most `error` times the number of documents.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = None
        for batch in batches:
            terms, counts = pc.value_counts(pc.list_flatten(batch["terms"])).flatten()
            batch_counts = pa.table(
                {"term": terms, "credit": counts.cast(pa.float64())}
            )
            merged = (
                batch_counts
                if counters is None
                else pa.concat_tables([counters, batch_counts])
            )
            totals = merged.group_by("term", use_threads=False).aggregate(
                [("credit", "sum")]
            )
            decremented = pc.subtract(totals["credit_sum"], error * len(batch))
            counters = pa.table({"term": totals["term"], "credit": decremented})
            counters = counters.filter(pc.greater(decremented, 0))
        yield from [] if counters is None else counters.to_batches()

    n_documents = documents.count()
    distinct_terms = documents.select(F.array_distinct("terms").alias("terms"))
    partial_counts = distinct_terms.mapInArrow(
        count_terms, "term string, credit double"
    )
    estimate = F.floor(F.round(F.sum("credit") + error * n_documents, 3)).alias(
        "df_estimate"
    )
    estimates = partial_counts.groupBy("term").agg(estimate)
    return estimates.filter(F.col("df_estimate") >= round(min_share * n_documents, 6))
