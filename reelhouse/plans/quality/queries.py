"""Data quality reports over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.etl import current_state, landing
from reelhouse.plans.quality.reconciliation import reconcile
from reelhouse.plans.quality.responses import (
    find_movies_lost_to_refetch,
    profile_field_types,
    find_missing_page_ranges,
)
from reelhouse.plans.quality.snapshots import (
    build_file_inventory,
    build_quality_profile,
    find_duplicate_movies,
)
from reelhouse.schemas import GENRES, MOVIES
from reelhouse.session import run_concurrently
from reelhouse.sources.lake import Lake
from reelhouse.sources.tables import InputTables


def reject_bad_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quarantined responses of both feeds, flagging those recovered by a retry."""
    tables = InputTables(spark, sf_dir)
    lake = Lake.temporary(spark)
    run_concurrently(
        spark,
        lambda: landing.quarantine_responses(tables.movie_responses, lake.root, MOVIES),
        lambda: landing.quarantine_responses(tables.genre_responses, lake.root, GENRES),
    )
    quarantined = _union_feeds(
        landing.read_quarantined_responses(lake, MOVIES),
        landing.read_quarantined_responses(lake, GENRES),
    )
    return quarantined.select(
        "feed", "response_id", "run_date", "page", "http_status", "reason", "recovered"
    )


def missing_page_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the page ranges that each run must refetch to complete its snapshot."""
    return find_missing_page_ranges(InputTables(spark, sf_dir).movie_responses)


def movies_lost_to_refetch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return movies that a run fetched but that are missing from its snapshot."""
    return find_movies_lost_to_refetch(InputTables(spark, sf_dir).movie_responses)


def response_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in each run's movie records."""
    return profile_field_types(InputTables(spark, sf_dir).movie_responses)


def snapshot_file_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List all raw snapshot files to help identify undated, late and duplicate deliveries."""
    tables = InputTables(spark, sf_dir)
    inventories = run_concurrently(
        spark,
        lambda: build_file_inventory(tables.movie_records),
        lambda: build_file_inventory(tables.genre_records),
    )
    return _union_feeds(*inventories)


def snapshot_quality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records per snapshot that lack fields required by the transform and the recommender."""
    return build_quality_profile(InputTables(spark, sf_dir).movie_records)


def unknown_genre_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return current movies' genre ids with no matching name; a strict transform fails on these."""
    tables = InputTables(spark, sf_dir)
    return current_state.find_unresolved_genres(
        current_state.get_latest_movie_records(tables.movie_records),
        current_state.build_genre_dictionary(tables.genre_records),
    )


def conflicting_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return movies duplicated within a snapshot; the transform keeps one record of each."""
    return find_duplicate_movies(InputTables(spark, sf_dir).movie_records)


def warehouse_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the warehouse movie table against the raw archive by movie id."""
    tables = InputTables(spark, sf_dir)
    archive_movies = current_state.build_current_catalog(
        tables.movie_records, tables.genre_records
    )
    return reconcile(tables.catalog, archive_movies)


def _union_feeds(movies: DataFrame, genres: DataFrame) -> DataFrame:
    return movies.select(F.lit(MOVIES.name).alias("feed"), "*").unionByName(
        genres.select(F.lit(GENRES.name).alias("feed"), "*")
    )
