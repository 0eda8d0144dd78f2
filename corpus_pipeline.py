"""Convert raw documents to training token ids: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. Every stage
except the last returns a subset of its input rows with the schema unchanged. All stages accept null
ids, duplicate rows and empty tables; see each stage for how they are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm import queries
from reelhouse.llm.decontamination import drop_contaminated
from reelhouse.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from reelhouse.llm.piece_sampling import PieceModel
from reelhouse.llm.quality import drop_low_quality
from reelhouse.llm.simhash import drop_near_duplicates
from reelhouse.scratch import materialize, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality texts using a classifier fitted on the labelled corpus."""
    return drop_low_quality(docs, queries.fit_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id (nulls last)."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, new_scratch_path(spark, "digest-index"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Rows with null text are kept."""
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, piece_ids, n_pieces, lossless) per row. Null text gives null piece_ids."""
    return queries.segment_documents(
        docs, PieceModel(queries.resolve_tokenizer_path(queries.PIECE_MODEL_FILE))
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
