"""Queries that replay a directory of input tables through a streaming job into a temporary lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans.etl.current_state import build_genre_dictionary
from reelhouse.plans.features.queries import catalog_terms
from reelhouse.schemas import MOVIES
from reelhouse.sources.lake import Lake
from reelhouse.sources.tables import InputTables
from reelhouse.sources.warehouse import Warehouse
from reelhouse.streaming.activity import GenreCounts, MovieActivity
from reelhouse.streaming.catalog import RecommendNewMovies, UpsertCatalog
from reelhouse.streaming.replay import replay
from reelhouse.streaming.responses import FetchHealth, LandResponses


def stream_land_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the landed records from the latest valid fetch of each page."""
    job = LandResponses(Lake.temporary(spark))
    replay(job, InputTables(spark, sf_dir).movie_responses, "fetched_at")
    return job.read().select(
        "run_date",
        "page",
        "slot",
        "response_id",
        "id",
        "title",
        "popularity",
        "genre_ids",
    )


def stream_fetch_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count responses, failures, throttled requests and records per 10-minute window."""
    job = FetchHealth(Lake.temporary(spark))
    replay(job, InputTables(spark, sf_dir).movie_responses, "fetched_at")
    return job.read()


def stream_movie_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each movie's activity on the trending list."""
    job = MovieActivity(Lake.temporary(spark))
    replay(job, InputTables(spark, sf_dir).movie_records, "landed_at")
    return job.read()


def stream_genre_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count trending listings per genre over sliding four-week windows."""
    tables = InputTables(spark, sf_dir)
    job = GenreCounts(
        Lake.temporary(spark), build_genre_dictionary(tables.genre_records)
    )
    replay(job, tables.movie_records, "landed_at")
    return job.read()


def stream_upsert_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all snapshot records into the catalog and return the warehouse movie table."""
    tables = InputTables(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    job = UpsertCatalog(
        Lake.temporary(spark), warehouse, build_genre_dictionary(tables.genre_records)
    )
    job.catalog.start_from(tables.catalog)
    job.catalog.publish(warehouse)
    replay(job, tables.movie_records, "landed_at")
    return warehouse.read(MOVIES.table)
