"""The text features and vocabulary reports over a folder of input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.frequent import find_frequent_terms
from reelhouse.operators.tfidf import TermModel
from reelhouse.plans.features import feature_tables, vocabulary
from reelhouse.plans.features.documents import (
    PLOT_FIELDS,
    PLOT_AND_GENRE_FIELDS,
    tokenize_ascii,
    tokenize_on_spaces,
    tokenize_unicode,
)
from reelhouse.plans.history.listings import deduplicate_listings
from reelhouse.sources.lake import Lake
from reelhouse.sources.tables import InputTables


def catalog_terms(
    tables: InputTables, fields: Sequence[str] = PLOT_AND_GENRE_FIELDS
) -> DataFrame:
    return tokenize_ascii(tables.spread_catalog, tables.stop_words, fields)


def movie_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each movie's normalized text and its terms with stop words removed."""
    documents = catalog_terms(InputTables(spark, sf_dir))
    return documents.select(
        "id", "content", F.size("tokens").alias("n_tokens"), "terms"
    )


def multilingual_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each movie's terms, preserving accents and non-Latin scripts."""
    tables = InputTables(spark, sf_dir)
    non_ascii = F.filter("terms", lambda term: F.octet_length(term) > F.length(term))
    documents = tokenize_unicode(tables.spread_catalog, tables.stop_words)
    return documents.select(
        "id", "lang", "terms", F.size(non_ascii).alias("n_non_ascii")
    )


def term_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the catalog's stored vocabulary with each term's inverse document frequency."""
    documents = catalog_terms(InputTables(spark, sf_dir))
    model = feature_tables.fit_term_model(documents, Lake.temporary(spark))
    return model.vocabulary.select("term", "n_occurrences", "df", "idf")


def movie_term_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the collision-free TF-IDF feature table for the whole catalog."""
    documents = catalog_terms(InputTables(spark, sf_dir))
    return feature_tables.store_term_weights(documents, Lake.temporary(spark))


def hashed_feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the entries of each movie's stored 2048-dimensional TF-IDF vector."""
    tables = InputTables(spark, sf_dir)
    documents = tokenize_on_spaces(tables.spread_catalog, tables.stop_words)
    vectors = feature_tables.store_hashed_vectors(documents, Lake.temporary(spark))
    return feature_tables.explode_hashed_vectors(vectors)


def hash_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the distinct terms that share each of the 2048 hash buckets."""
    return vocabulary.compute_bucket_usage(catalog_terms(InputTables(spark, sf_dir)))


def genre_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten highest-weighted terms in each genre's titles and overviews."""
    return vocabulary.extract_genre_keywords(
        catalog_terms(InputTables(spark, sf_dir), PLOT_FIELDS)
    )


def vocabulary_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each snapshot's out-of-vocabulary rate, to decide when to refit the catalog model."""
    tables = InputTables(spark, sf_dir)
    listings = tokenize_ascii(
        deduplicate_listings(tables.movie_records), tables.stop_words, PLOT_FIELDS
    )
    return vocabulary.compute_vocabulary_drift(
        listings, TermModel.fit(catalog_terms(tables))
    )


def frequent_terms_approximate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find terms that occur in at least 1% of movies, as stop word candidates."""
    return find_frequent_terms(
        catalog_terms(InputTables(spark, sf_dir), PLOT_FIELDS),
        min_share=0.01,
        error=0.001,
    )
