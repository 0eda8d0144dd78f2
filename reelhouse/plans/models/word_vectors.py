"""Movie embeddings built from word vectors, which can relate movies with no terms in common.

Each word vector is randomly initialized, then iteratively replaced by the mean vector of its
co-occurring words. Whitening between passes decorrelates the dimensions, so they converge towards
the leading eigenvectors of the co-occurrence matrix. The vectors are stored as a table and each
pass is two joins and two aggregations, so the vocabulary size is not capped. Vectors of frequent
words are summed within their documents' partitions, and each pass cleans up its shuffle files
before the next begins.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import partial_broadcast_join
from reelhouse.operators.matrices import mean_and_covariance, map_vectors, vector_sum
from reelhouse.operators.similarity.dense import normalize_valid_vectors
from reelhouse.scratch import materialize, read_in_session
from reelhouse.session import SHUFFLE_CLEANUP_SETTINGS, create_isolated_session
from reelhouse.sources.lake import Lake

MODEL = "models/word_vectors"
DIMENSIONS = 32
N_PASSES = 4
# Pseudocount of empty documents in each mean, to down-weight chance co-occurrences of rare words.
PRIOR_TEXTS = 25
# Add this fraction of the initial vector so that words with no co-occurrences stay non-zero.
_TRACE = 1e-3


def fit_word_vectors(
    documents: DataFrame, lake: Lake, n_passes: int = N_PASSES
) -> DataFrame:
    """Fit and save (term, df, vector) for all terms; return (id, vector) per non-empty document."""
    stored_term_sets = materialize(_distinct_terms_with_share(documents), "term-sets")
    term_sets = read_in_session(
        stored_term_sets,
        create_isolated_session(documents.sparkSession, SHUFFLE_CLEANUP_SETTINGS),
    )
    term_stats = _explode_terms(term_sets).groupBy("term")
    term_stats = term_stats.agg(
        F.count("*").alias("df"), F.sum("share").alias("own_share")
    )
    word_vectors = materialize(
        term_stats.withColumn("vector", _random_initial_vector()), "word-vectors"
    )
    for _ in range(n_passes - 1):
        word_vectors = materialize(
            _update_vectors_from_context(word_vectors, term_sets), "word-vectors"
        )
    model = lake.store(
        MODEL, _update_vectors_from_context(word_vectors, term_sets).drop("own_share")
    )
    return _compute_document_unit_vectors(_explode_terms(stored_term_sets), model)


def embed(documents: DataFrame, lake: Lake) -> DataFrame:
    """Return unit vectors (id, vector) for documents with at least one term in the saved model."""
    return _compute_document_unit_vectors(
        compute_term_shares(documents), lake.read(MODEL)
    )


def compute_term_shares(documents: DataFrame) -> DataFrame:
    """Return (id, term, share) for each distinct term of a document; its shares sum to 1."""
    return _explode_terms(_distinct_terms_with_share(documents)).select(
        "id", "term", "share"
    )


def sum_vectors_by_document(
    document_terms: DataFrame, model: DataFrame, width: int
) -> DataFrame:
    """Sum each document's term vectors from a stored (term, df, vector) table into (id, vector)."""
    matched_terms = partial_broadcast_join(
        document_terms, model.select("term", "df", "vector"), ["term"], "df"
    )
    return matched_terms.groupBy("id").agg(vector_sum("vector", width).alias("vector"))


def _distinct_terms_with_share(documents: DataFrame) -> DataFrame:
    term_sets = documents.select("id", F.array_distinct("terms").alias("terms"))
    return term_sets.withColumn("share", F.try_divide(F.lit(1), F.size("terms")))


def _explode_terms(term_sets: DataFrame) -> DataFrame:
    return term_sets.withColumn("term", F.explode("terms")).drop("terms")


def _compute_document_unit_vectors(
    document_terms: DataFrame, model: DataFrame
) -> DataFrame:
    document_vectors = materialize(
        sum_vectors_by_document(document_terms, model, DIMENSIONS), "meanings"
    )
    return normalize_valid_vectors(document_vectors, DIMENSIONS)


def _random_initial_vector() -> Column:
    dims = F.sequence(F.lit(1), F.lit(DIMENSIONS))
    return F.transform(
        dims, lambda dim: (F.xxhash64("term", dim) / 2.0**63).cast("float")
    )


def _update_vectors_from_context(
    word_vectors: DataFrame, term_sets: DataFrame
) -> DataFrame:
    context_weight = F.col("df") - F.col("own_share")
    mean, covariance = mean_and_covariance(
        word_vectors, "vector", context_weight + _TRACE, DIMENSIONS
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    whitening_matrix = (
        eigenvectors
        / np.sqrt(eigenvalues.clip(1e-6 * eigenvalues.max() + 1e-12))
        @ eigenvectors.T
    )
    whitened = map_vectors(
        lambda matrix: (matrix - mean) @ whitening_matrix, "vector", "float"
    )
    word_vectors = word_vectors.withColumn("vector", whitened)

    document_vectors = sum_vectors_by_document(
        _explode_terms(term_sets), word_vectors, DIMENSIONS
    )
    contexts = _explode_terms(term_sets.join(document_vectors, "id")).groupBy("term")
    contexts = contexts.agg(
        vector_sum("vector", DIMENSIONS, weight="share").alias("context")
    )
    context_without_self = F.zip_with(
        "context", "vector", lambda total, x: total - F.col("own_share") * x
    )
    perturbed = F.zip_with(
        context_without_self,
        _random_initial_vector(),
        lambda x, initial: x + _TRACE * initial,
    )
    smoothed_mean = F.transform(
        perturbed, lambda x: (x / (context_weight + PRIOR_TEXTS)).cast("float")
    )
    return word_vectors.join(contexts, "term").select(
        "term", "df", "own_share", smoothed_mean.alias("vector")
    )
