"""The history tables and trend reports over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.etl.current_state import build_genre_dictionary
from reelhouse.plans.history import charts, genres, sketches, timelines
from reelhouse.plans.history.history_table import add_to_history, read_history
from reelhouse.plans.history.listings import SnapshotCalendar, build_typed_listings
from reelhouse.sources.lake import Lake
from reelhouse.sources.tables import InputTables
from reelhouse.sources.warehouse import Warehouse

VERSIONS_TABLE = "dim_movie_versions"


def snapshot_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the history table: one typed listing per snapshot date and movie."""
    lake = Lake.temporary(spark)
    add_to_history(InputTables(spark, sf_dir).movie_records, lake.root)
    return read_history(lake)


def movie_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 table of movie descriptions with their validity dates."""
    listings = build_typed_listings(InputTables(spark, sf_dir).movie_records)
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(VERSIONS_TABLE, timelines.build_version_history(listings))
    return warehouse.read(VERSIONS_TABLE)


def snapshot_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the change feed between consecutive snapshots."""
    records = InputTables(spark, sf_dir).movie_records
    # Overviews are only compared, so shuffle their hashes instead of the full text.
    hashed_records = records.withColumn("overview", F.unhex(F.sha1("overview")))
    return timelines.detect_snapshot_changes(
        build_typed_listings(hashed_records), SnapshotCalendar.of(records)
    )


def trending_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each movie's streaks of consecutive snapshots on the trending list."""
    return timelines.find_trending_streaks(*_load_history(InputTables(spark, sf_dir)))


def top_popular_per_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weekly top 100, with each movie's rank in the previous week."""
    return charts.rank_movies_per_snapshot(*_load_history(InputTables(spark, sf_dir)))


def top_movies_per_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three most popular movies per genre and release year, including ties."""
    return charts.rank_movies_per_genre(InputTables(spark, sf_dir).catalog)


def weighted_movie_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the whole catalog by Bayesian average rating, which accounts for vote count."""
    return charts.rank_by_weighted_rating(InputTables(spark, sf_dir).catalog)


def genre_names_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's historical and current genre names, to show the effect of renames."""
    tables = InputTables(spark, sf_dir)
    return genres.resolve_historical_and_current_names(
        *_load_history(tables), tables.genre_records
    )


def genre_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each genre's movie count, share and popularity per snapshot."""
    tables = InputTables(spark, sf_dir)
    return genres.compute_genre_trends(
        *_load_history(tables), build_genre_dictionary(tables.genre_records)
    )


def genre_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute genre co-occurrence across the catalog."""
    return genres.compute_genre_co_occurrence(InputTables(spark, sf_dir).catalog)


def distinct_movies_approximate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct trending movies per month and genre from stored sketches."""
    movie_sketches = sketches.MovieSketches(Lake.temporary(spark))
    movie_sketches.add(InputTables(spark, sf_dir).movie_records)
    return movie_sketches.distinct_movies()


def popularity_quantiles_approximate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate popularity quantiles per snapshot, for choosing the recommender's threshold."""
    return sketches.compute_popularity_quantiles(
        InputTables(spark, sf_dir).movie_records
    )


def _load_history(tables: InputTables) -> tuple[DataFrame, SnapshotCalendar]:
    return build_typed_listings(tables.movie_records), SnapshotCalendar.of(
        tables.movie_records
    )
