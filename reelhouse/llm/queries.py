"""Named queries that run the corpus operators on a directory of input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.convnet import ConvNet
from reelhouse.llm.decontamination import find_contamination
from reelhouse.llm.exact_dedup import DigestIndex, deduplicate
from reelhouse.llm.piece_sampling import PieceModel, sample_and_verify_pieces
from reelhouse.llm.quality import quality_score, train_quality_model
from reelhouse.llm.simhash import find_near_duplicates
from reelhouse.llm.substring_dedup import remove_duplicate_substrings
from reelhouse.llm.toxicity import flag_toxic, train_toxicity_model
from reelhouse.operators.joins import repartition_if_small
from reelhouse.scratch import new_scratch_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOKEN_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Folds held out from training, as (number of folds, fold index).
_QUALITY_FOLD = (3, 1)
_TOXICITY_FOLD = (5, 0)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the documents table, repartitioning it across all cores if it is small."""
    return repartition_if_small(table(spark, sf_dir, "documents"), "doc_id")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def sampled_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample SentencePiece ids for each document and check that they decode back to its text."""
    return segment_documents(
        documents(spark, sf_dir), PieceModel(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )


def segment_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return (doc_id, piece_ids, n_pieces, lossless), with sampling seeded by doc_id."""
    sample = sample_and_verify_pieces(F.col("text"), F.col("doc_id"), model).alias(
        "sample"
    )
    n_pieces = F.coalesce(F.array_size("sample.piece_ids"), F.lit(0)).cast("long")
    return docs.select("doc_id", sample).select(
        "doc_id", "sample.piece_ids", n_pieces.alias("n_pieces"), "sample.lossless"
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the corpus with a new digest index and report each document's retained copy.

    The upper half of the ids is ingested first, so the lower half runs against a populated index.
    """
    index = DigestIndex(spark, new_scratch_path(spark, "digest-index"))
    median_id = (
        table(spark, sf_dir, "documents")
        .agg(F.percentile_approx("doc_id", 0.5))
        .first()[0]
    )
    batch_id = F.when(F.col("doc_id") > F.lit(median_id), 1).otherwise(2)
    return deduplicate(documents(spark, sf_dir), index, batch_id).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without the held-out labels."""
    score = quality_score("text", fit_quality_model(spark, sf_dir)).alias("score")
    return (
        documents(spark, sf_dir)
        .select("doc_id", score)
        .select(*_prediction_columns(_QUALITY_FOLD))
    )


def fit_quality_model(spark: SparkSession, sf_dir: str) -> ConvNet:
    labels = _load_training_labels(spark, sf_dir, "quality", _QUALITY_FOLD)
    return train_quality_model(table(spark, sf_dir, "documents"), labels)


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the lowest doc_id in its near-duplicate component."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return find_near_duplicates(documents(spark, sf_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and flag it using its language's threshold."""
    labels = _load_training_labels(spark, sf_dir, "toxic", _TOXICITY_FOLD)
    model = train_toxicity_model(table(spark, sf_dir, "documents"), labels)
    predictions = flag_toxic(documents(spark, sf_dir), model, labels)
    return predictions.select(
        *_prediction_columns(_TOXICITY_FOLD), "lang", "threshold", "flagged"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones and hash the remaining text."""
    return remove_duplicate_substrings(documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("kept_text", 256).alias("kept_sha256"),
        _count_spans(),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap by matched words and matched items."""
    texts = documents(spark, sf_dir).select("doc_id", "text")
    return find_contamination(texts, table(spark, sf_dir, "benchmark")).select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        _count_spans(),
    )


def _count_spans() -> Column:
    return F.size("spans").cast("long").alias("n_spans")


def _is_held_out(fold: tuple[int, int]) -> Column:
    n_folds, fold_index = fold
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold_index)


def _load_training_labels(
    spark: SparkSession, sf_dir: str, label_column: str, fold: tuple[int, int]
) -> DataFrame:
    labels = table(spark, sf_dir, "labels").filter(~_is_held_out(fold))
    return labels.select("doc_id", F.col(label_column).alias("label"))


def _prediction_columns(fold: tuple[int, int]) -> list[Column | str]:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return ["doc_id", _is_held_out(fold).alias("held_out"), "score", predicted]
