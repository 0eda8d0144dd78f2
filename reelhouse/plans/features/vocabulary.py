"""Vocabulary reports: hash collisions, genre keywords and vocabulary drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import parse_genres
from reelhouse.operators.hashing import DEFAULT_WIDTH, bucket_counter, buckets_of
from reelhouse.operators.ranking import top_per_group
from reelhouse.operators.tfidf import TermModel, materialize_term_counts


def compute_bucket_usage(
    documents: DataFrame, num_features: int = DEFAULT_WIDTH
) -> DataFrame:
    """Return the term count, movie count and most frequent term for each hash bucket."""
    hashing_tf = bucket_counter(num_features)

    def with_buckets(df: DataFrame) -> DataFrame:
        return hashing_tf.transform(df).withColumn(
            "bucket", F.explode(buckets_of("counts"))
        )

    terms = with_buckets(
        TermModel.fit(documents).vocabulary.withColumn("terms", F.array("term"))
    )
    bucket_stats = terms.groupBy("bucket").agg(
        F.count("*").alias("n_terms"),
        F.sum("n_occurrences").alias("n_occurrences"),
        F.min_by("term", F.struct(-F.col("n_occurrences"), "term")).alias("top_term"),
        (F.max("n_occurrences") / F.sum("n_occurrences")).alias("top_share"),
    )
    movie_counts = (
        with_buckets(documents).groupBy("bucket").agg(F.count("*").alias("n_movies"))
    )
    return bucket_stats.join(movie_counts, "bucket").select(
        "bucket", "n_terms", "n_occurrences", "n_movies", "top_term", "top_share"
    )


def extract_genre_keywords(documents: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each genre's top terms, ranked by normalized TF-IDF weight summed over its movies."""
    documents = materialize_term_counts(documents, "genre_names")
    weights = TermModel.fit(documents).weights(documents)
    genre_weights = weights.join(
        documents.select("id", F.explode(parse_genres()).alias("genre")), "id"
    )
    scores = genre_weights.groupBy("genre", "term").agg(
        F.round(F.sum("unit_weight"), 6).alias("score"), F.count("*").alias("n_movies")
    )
    top_terms = top_per_group(
        scores.filter("score > 0"), ["genre"], [F.desc("score"), "term"], top_n
    )
    return top_terms.select("genre", "term", "place", "score", "n_movies")


def compute_vocabulary_drift(listings: DataFrame, model: TermModel) -> DataFrame:
    """Return the count and share of out-of-vocabulary `terms` in each snapshot's listings."""
    # Append a null term to each listing so that listings are counted in the same pass.
    occurrences = listings.select(
        "extract_date", F.explode(F.array_append("terms", None)).alias("term")
    )
    term_counts = occurrences.groupBy("extract_date", "term").count()
    flagged_terms = term_counts.join(
        model.vocabulary.select("term", "df"), "term", "left"
    ).withColumns(
        {
            "unknown": F.isnotnull("term") & F.isnull("df"),
            "debut": F.min("extract_date").over(Window.partitionBy("term")),
        }
    )

    def sum_counts_if(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("count")).otherwise(0))

    return flagged_terms.groupBy("extract_date").agg(
        sum_counts_if("term IS NULL").alias("n_movies"),
        sum_counts_if("term IS NOT NULL").alias("n_terms"),
        sum_counts_if("unknown").alias("n_unknown"),
        F.try_divide(sum_counts_if("unknown"), sum_counts_if("term IS NOT NULL")).alias(
            "unknown_share"
        ),
        F.count_if(F.expr("unknown AND debut = extract_date")).alias("n_first_seen"),
    )
