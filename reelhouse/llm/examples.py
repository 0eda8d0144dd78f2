"""Sample labelled texts for classifier training."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.ranking import first_per_key
from reelhouse.operators.unions import safe_union_by_name
from reelhouse.scratch import materialize, materialize_with_metrics

_SAMPLE_HASH_RANGE = 1 << 52
# A single text may use at most 1 / _MIN_TEXTS of the sample's byte budget.
_MIN_TEXTS = 32


class SampleSize(NamedTuple):
    """Row and text byte limits for the training sample, split evenly between the two classes."""

    max_rows: int
    max_bytes: int


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return (doc_id, label), dropping nulls, non-binary labels and ids with conflicting labels."""
    valid = labels.select("doc_id", F.col("label").cast("int"))
    valid = valid.filter(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
    label_ranges = valid.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    return label_ranges.filter("label = top").drop("top")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, text: Column, size: SampleSize
) -> tuple[pa.Array, np.ndarray]:
    """Collect a stratified sample of full, non-empty texts and their labels, selected by id hash.

    The sample is deterministic regardless of partitioning and has at most one text per id.
    """
    labelled = get_consistent_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    labelled = labelled.withColumn(
        "draw", F.pmod(F.xxhash64("doc_id"), _SAMPLE_HASH_RANGE) / _SAMPLE_HASH_RANGE
    )
    class_counts = {
        f"n_{label}": F.count_if(F.col("label") == label) for label in (0, 1)
    }
    labelled, metrics = materialize_with_metrics(labelled, "labelled", **class_counts)

    def sample_class(label: int) -> DataFrame:
        is_candidate = F.col("draw") * metrics[f"n_{label}"] <= size.max_rows
        candidates = labelled.filter((F.col("label") == label) & is_candidate)
        return candidates.orderBy("draw", "doc_id").limit(size.max_rows // 2)

    n_bytes = F.octet_length("text")
    examples = docs.select("doc_id", "text").join(
        F.broadcast(safe_union_by_name(sample_class(0), sample_class(1))), "doc_id"
    )
    examples = examples.filter(n_bytes.between(1, size.max_bytes // _MIN_TEXTS))
    examples = first_per_key(examples, ["doc_id"], [F.xxhash64("text")])
    examples = materialize(examples.withColumn("n_bytes", n_bytes), "examples")
    within_budget = examples.filter(
        F.col("draw")
        <= _compute_sampling_cutoffs(examples, size.max_bytes // 2)[examples.label]
    )
    sample = (
        within_budget.select("doc_id", "label", text.alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    return sample["text"].combine_chunks(), np.asarray(sample["label"])


def _compute_sampling_cutoffs(examples: DataFrame, budget: int) -> Column:
    """Return, for each label, the largest `draw` that keeps its texts within `budget` bytes."""
    sizes = examples.select("label", "draw", "n_bytes").toArrow().sort_by("draw")
    labels, draws, n_bytes = map(np.asarray, sizes.columns)
    within_budget = [
        draws[mask][np.cumsum(n_bytes[mask]) <= budget]
        for mask in (labels == 0, labels == 1)
    ]
    return F.lit([float(class_draws.max(initial=-1)) for class_draws in within_budget])
