"""Topic model that represents each movie as a mixture of topics.

A single overview is too short to infer topics from, so they are learned from term co-occurrence
across the whole catalog. Word vectors capture that co-occurrence, and each topic is the centroid
of a cluster of movie embeddings. Each term then gets a weight per topic (`strengths`). The weights
are stored as a table, so the model covers the full vocabulary of the overviews.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.centres import (
    select_representatives,
    refined_centres,
    sample_vector_matrix,
)
from reelhouse.operators.matrices import map_vectors
from reelhouse.operators.ranking import top_per_group
from reelhouse.plans.models import word_vectors
from reelhouse.scratch import materialize
from reelhouse.sources.lake import Lake

MODEL_PATH = "models/topics"
N_TOPICS = 20
_TERMS_PER_LABEL = 5
# Centroids are initialized from representatives of a sample this size, then refined on all movies.
_INIT_SAMPLE_SIZE = 2000
_REFINEMENT_ITERATIONS = 3
# Softmax inverse temperature: higher values concentrate a term's weight on its nearest topics.
_CONCENTRATION = 8


def fit_topic_model(
    documents: DataFrame, lake: Lake, n_topics: int = N_TOPICS
) -> DataFrame:
    """Fit and save the model (term, df, strengths), then infer topics for the same documents."""
    documents = materialize(documents.select("id", "terms"), "documents")
    temp_lake = Lake.temporary(lake.spark)
    embeddings = word_vectors.fit_word_vectors(documents, temp_lake)
    centroids = np.zeros((n_topics, word_vectors.DIMENSIONS))
    if len(sample := sample_vector_matrix(embeddings, _INIT_SAMPLE_SIZE)):
        centroids = refined_centres(
            embeddings, select_representatives(sample, n_topics), _REFINEMENT_ITERATIONS
        )

    def compute_topic_weights(vectors: np.ndarray) -> np.ndarray:
        cosines = vectors @ centroids.T / np.linalg.norm(vectors, axis=1, keepdims=True)
        weights = np.exp(_CONCENTRATION * cosines)
        return weights / weights.sum(axis=1, keepdims=True)

    topic_weights = map_vectors(compute_topic_weights, "vector", "float").alias(
        "strengths"
    )
    lake.write(
        MODEL_PATH,
        temp_lake.read(word_vectors.MODEL).select("term", "df", topic_weights),
    )
    return infer_topics(documents, lake, n_topics)


def infer_topics(
    documents: DataFrame, lake: Lake, n_topics: int = N_TOPICS
) -> DataFrame:
    """Return (id, topic, share, top_terms, mix): the dominant topic and the topic distribution.

    Sums the topic weights of a movie's terms, down-weighting rare terms. A movie with no
    in-vocabulary terms gets a uniform distribution and a null dominant topic.
    """
    model = lake.read(MODEL_PATH)
    term_weight = F.col("df") / (F.col("df") + word_vectors.PRIOR_TEXTS)
    weighted_terms = model.withColumn(
        "vector", F.transform("strengths", lambda strength: term_weight * strength)
    )
    topic_scores = word_vectors.sum_vectors_by_document(
        word_vectors.compute_term_shares(documents), weighted_terms, n_topics
    )
    topic_scores = topic_scores.withColumn(
        "total", F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x)
    )

    topic = _argmax("vector")
    distribution = F.transform("vector", lambda x: x / F.col("total"))
    return documents.join(topic_scores, "id", "left").select(
        "id",
        topic.alias("topic"),
        (F.array_max("vector") / F.col("total")).alias("share"),
        F.coalesce(F.get(_topic_labels(model, n_topics), topic), F.array()).alias(
            "top_terms"
        ),
        F.coalesce(distribution, F.array_repeat(F.lit(1 / n_topics), n_topics)).alias(
            "mix"
        ),
    )


def _argmax(weights_col: str) -> Column:
    return (F.array_position(weights_col, F.array_max(weights_col)) - 1).cast("int")


def _topic_labels(model: DataFrame, n_topics: int) -> Column:
    """Return the top terms for each topic, ranked by frequency and specificity to the topic."""
    relevance = F.pow(F.array_max("strengths"), 2) * F.col("df")
    terms = model.select(
        "term", _argmax("strengths").alias("topic"), relevance.alias("telling")
    )
    top_terms = top_per_group(
        terms, ["topic"], [F.desc("telling"), "term"], _TERMS_PER_LABEL
    )
    rows = top_terms.toArrow().sort_by("place").to_pylist()
    labels = [
        [row["term"] for row in rows if row["topic"] == topic]
        for topic in range(n_topics)
    ]
    return F.lit(labels).cast("array<array<string>>")
