"""Naive Bayes classifier that predicts a movie's genre from its terms.

The model is stored as a table, so it scales to any vocabulary size. Each genre's term frequencies
are smoothed towards the catalog-wide frequencies, so weights (`evidence`) are only needed for
observed (term, genre) pairs.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import parse_genres
from reelhouse.operators.joins import lookup_join, partial_broadcast_join
from reelhouse.scratch import materialize, materialize_with_metrics
from reelhouse.sources.lake import Lake

log = logging.getLogger(__name__)

MODEL_PATH = "models/genre_evidence"
HOLDOUT_MODULUS = 5
# Pseudocount per term, distributed across genres in proportion to their priors.
_SMOOTHING = 10
# Sentinel term added to every movie to carry the genre log priors. Tokenization never produces it.
_PRIOR_TERM = ""
# Store weights as fixed-point integers so that results don't depend on summation order.
_FIXED_POINT_SCALE = 1_000_000


def train(labelled_movies: DataFrame, lake: Lake) -> None:
    """Fit on movies with `terms` and `genres`, and save the model as (term, df, evidence)."""
    genre_terms = labelled_movies.select("terms", F.explode("genres").alias("genre"))
    priors = genre_terms.groupBy("genre").agg(
        (F.count("*") / labelled_movies.count()).alias("prior")
    )
    counts = (
        genre_terms.select("genre", _explode_terms_with_prior())
        .groupBy("term", "genre")
        .count()
    )
    counts = lookup_join(
        counts, materialize(priors, "priors"), ["genre"], frequency="prior"
    )
    log_ratio = F.when(F.col("term") == _PRIOR_TERM, F.log("prior")).otherwise(
        F.log1p(F.col("count") / (_SMOOTHING * F.col("prior")))
    )
    evidence = F.struct(
        "genre", F.round(log_ratio * _FIXED_POINT_SCALE).cast("long").alias("units")
    )
    model = counts.groupBy("term").agg(
        F.sum("count").alias("df"), F.collect_list(evidence).alias("evidence")
    )
    lake.write(MODEL_PATH, model)


def predict(documents: DataFrame, lake: Lake) -> DataFrame:
    """Return (id, predicted_genre, confidence) using the saved model.

    Documents without terms fall back to the genre priors.
    """
    matched = partial_broadcast_join(
        documents.select("id", _explode_terms_with_prior()),
        lake.read(MODEL_PATH),
        ["term"],
        "df",
    )
    scores = matched.select("id", F.inline("evidence")).groupBy("id", "genre")
    scores = scores.agg((-F.sum("units")).alias("cost"))
    genres_by_cost = F.sort_array(F.collect_list(F.struct("cost", "genre")))
    ranked = scores.groupBy("id").agg(genres_by_cost.alias("genres"))
    top_genre = F.col("genres")[0]
    softmax_denominator = F.aggregate(
        "genres.cost",
        F.lit(0.0),
        lambda acc, cost: acc + F.exp((top_genre["cost"] - cost) / _FIXED_POINT_SCALE),
    )
    return ranked.select("id", top_genre["genre"], 1 / softmax_denominator).toDF(
        "id", "predicted_genre", "confidence"
    )


def propose_genres(documents: DataFrame, lake: Lake) -> tuple[DataFrame, dict]:
    """Train the model, then predict genres for unlabelled movies and a 20% holdout of the rest.

    Also returns the holdout `hit_rate` and the `baseline_hit_rate` of the most frequent genre.
    """
    subset = (
        F.when(F.size("genres") == 0, "unlabelled")
        .when(F.col("id") % HOLDOUT_MODULUS == 0, "holdout")
        .otherwise("training")
    )
    movies = documents.select("id", "terms", parse_genres().alias("genres"))
    movies = materialize(movies.withColumn("subset", subset), "documents")
    train(movies.filter("subset = 'training'"), lake)

    priors = (
        lake.read(MODEL_PATH)
        .filter(F.col("term") == _PRIOR_TERM)
        .select(F.inline("evidence"))
    )
    most_frequent_genre = priors.select(
        F.min_by("genre", F.struct(-F.col("units"), "genre"))
    ).first()[0]
    movies_to_score = movies.filter("subset != 'training'")

    def compute_hit_rate(genre: Column) -> Column:
        hit = F.array_contains("genres", genre).cast("int")
        return F.avg(F.when(F.col("subset") == "holdout", hit))

    predictions, metrics = materialize_with_metrics(
        movies_to_score.drop("terms").join(predict(movies_to_score, lake), "id"),
        "proposed-genres",
        hit_rate=compute_hit_rate(F.col("predicted_genre")),
        baseline_hit_rate=compute_hit_rate(F.lit(most_frequent_genre).cast("string")),
    )
    log.info("held-out hit rate %(hit_rate)s, baseline %(baseline_hit_rate)s", metrics)
    return predictions.drop("genres"), metrics


def _explode_terms_with_prior() -> Column:
    return F.explode(F.array_union("terms", F.array(F.lit(_PRIOR_TERM)))).alias("term")
