"""ML queries over a directory of input tables. Each saves its model to a temporary lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from reelhouse.operators.similarity.cells import find_approximate_dense_neighbours
from reelhouse.plans.features.documents import PLOT_FIELDS, tokenize_on_spaces
from reelhouse.plans.features.queries import catalog_terms
from reelhouse.plans.history.listings import SnapshotCalendar, deduplicate_listings
from reelhouse.plans.models import latent, still_trending, themes, topics, word_vectors
from reelhouse.plans.models.genre_classifier import propose_genres
from reelhouse.sources.lake import Lake
from reelhouse.sources.tables import InputTables


def predict_missing_genres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a genre for each unlabelled movie, and for a holdout set to evaluate the model."""
    return propose_genres(
        catalog_terms(InputTables(spark, sf_dir), PLOT_FIELDS), Lake.temporary(spark)
    )[0]


def predict_still_trending(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For the latest five snapshots, predict each movie's probability of being in the next one."""
    records = InputTables(spark, sf_dir).movie_records
    lake = Lake.temporary(spark)
    return still_trending.forecast(
        deduplicate_listings(records), SnapshotCalendar.of(records), lake
    )[0]


def movie_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each movie's distribution over twenty topics learned from all overviews."""
    documents = catalog_terms(InputTables(spark, sf_dir), ["overview"])
    return topics.fit_topic_model(documents, Lake.temporary(spark))
