"""Feature jobs: fit a TF-IDF model, save it to the lake, and store every movie's weights."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.values import squared_norm
from reelhouse.operators.hashing import DEFAULT_WIDTH, buckets_of, fit_hashed, values_of
from reelhouse.operators.tfidf import TermModel, materialize_term_counts
from reelhouse.sources.lake import Lake

TERM_MODEL_PATH = "models/terms"
HASHED_MODEL_PATH = "models/hashed_terms"
TERM_WEIGHTS_PATH = "features/term_weights"
HASHED_VECTORS_PATH = "features/hashed_vectors"


def fit_term_model(documents: DataFrame, lake: Lake) -> TermModel:
    return TermModel.fit(documents, lake.path(TERM_MODEL_PATH))


def load_term_model(lake: Lake) -> TermModel:
    return TermModel.load(lake.spark, lake.path(TERM_MODEL_PATH))


def store_term_weights(documents: DataFrame, lake: Lake) -> DataFrame:
    """Store and return the TF-IDF weights as (id, term, tf, weight, unit_weight)."""
    documents = materialize_term_counts(documents)
    return lake.store(
        TERM_WEIGHTS_PATH, fit_term_model(documents, lake).weights(documents)
    )


def store_hashed_vectors(
    documents: DataFrame, lake: Lake, num_features: int = DEFAULT_WIDTH
) -> DataFrame:
    """Store and return ML vectors as (id, counts, features), computed with the reloaded model."""
    fit_hashed(documents, num_features).write().overwrite().save(
        lake.path(HASHED_MODEL_PATH)
    )
    vectors = PipelineModel.load(lake.path(HASHED_MODEL_PATH)).transform(documents)
    return lake.store(HASHED_VECTORS_PATH, vectors.select("id", "counts", "features"))


def explode_hashed_vectors(vectors: DataFrame) -> DataFrame:
    """Explode hashed vectors into (id, bucket, tf, weight, norm) rows."""
    vector_arrays = vectors.select(
        "id",
        buckets_of("features").alias("bucket"),
        values_of("counts").cast("array<int>").alias("tf"),
        values_of("features").alias("weight"),
    ).withColumn("norm", F.sqrt(squared_norm("weight")))
    return vector_arrays.select(
        "id", F.inline(F.arrays_zip("bucket", "tf", "weight")), "norm"
    )
