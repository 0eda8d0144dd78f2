"""Backfill job: reproduce the transform's output for every historical snapshot date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.etl.current_state import clean_movies
from reelhouse.plans.history.listings import (
    SnapshotCalendar,
    deduplicate_genre_listings,
    deduplicate_listings,
    forward_fill_listings,
)
from reelhouse.schemas import GENRES, MOVIES, UNPUBLISHED_FIELDS
from reelhouse.scratch import materialize, temporary_tables
from reelhouse.session import run_concurrently
from reelhouse.sources.lake import Lake, transformed_folder
from reelhouse.sources.snapshots import read_snapshots

DATES_PER_PASS = 16


def backfill(
    spark: SparkSession, *, root: str, redo: Collection[dt.date] = ()
) -> list[dt.date]:
    """Write the transformed folders for all snapshot dates and return the dates written.

    Dates with a complete movie folder are skipped unless listed in `redo`, so an interrupted
    backfill can resume. The archive is read once regardless of the number of dates: each listing
    is forward-filled to the dates on which it was the movie's latest.
    """
    lake = Lake(spark, root)
    with temporary_tables(spark):
        records = read_snapshots(lake, MOVIES).drop(*UNPUBLISHED_FIELDS)
        movies, genres = run_concurrently(
            spark,
            lambda: materialize(
                deduplicate_listings(records, keep_nameless=True), "listings"
            ),
            lambda: materialize(
                deduplicate_genre_listings(read_snapshots(lake, GENRES)),
                "genre-listings",
            ),
        )
        pending_dates = [
            date
            for date in SnapshotCalendar.of_all(movies).dates
            if date in redo or not lake.is_complete(transformed_folder(MOVIES, date))
        ]
        for start in range(0, len(pending_dates), DATES_PER_PASS):
            _write_dated_states(
                lake,
                movies,
                genres,
                SnapshotCalendar(pending_dates[start : start + DATES_PER_PASS]),
            )
    return pending_dates


def _write_dated_states(
    lake: Lake, movies: DataFrame, genres: DataFrame, run_dates: SnapshotCalendar
) -> None:
    genres_by_date = forward_fill_listings(
        genres.select("id", "name", "extract_date"), run_dates, "run_date"
    )
    movies_by_date = forward_fill_listings(
        movies.filter(F.isnotnull("id")), run_dates, "run_date"
    )
    for feed, df in (
        (GENRES, genres_by_date),
        (MOVIES, clean_movies(movies_by_date, genres_by_date, "run_date")),
    ):
        folder = transformed_folder(feed, F.col("run_date"))
        lake.write_folders(df.withColumn("folder", folder).drop("run_date"), "parquet")
        for date in run_dates.dates:
            if not lake.is_complete(transformed_folder(feed, date)):
                lake.write(transformed_folder(feed, date), df.drop("run_date").limit(0))
