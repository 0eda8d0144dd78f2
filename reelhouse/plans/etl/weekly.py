"""The weekly run: land, transform and load under one run date."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelhouse.functions.dates import validate_run_date
from reelhouse.plans.etl.landing import LandingReport, land_responses
from reelhouse.plans.etl.load import load
from reelhouse.plans.etl.transform import TransformReport, transform
from reelhouse.schemas import GENRES, MOVIES
from reelhouse.session import run_concurrently
from reelhouse.sources.warehouse import ConnectorOptions, open_warehouse


@dataclass(frozen=True)
class WeeklyReport:
    movies: LandingReport
    genres: LandingReport
    transformed: TransformReport


def run_weekly(
    movie_responses: DataFrame,
    genre_responses: DataFrame,
    *,
    root: str,
    namespace: str,
    run_date: dt.date | str,
    strict: bool = False,
    extra: StructType | None = None,
    all_members: bool = False,
    newest_first: bool = False,
    outside: ConnectorOptions | None = None,
) -> WeeklyReport:
    """Refresh both warehouse tables from the responses and the whole raw archive.

    The run is idempotent: every step overwrites its output, and the tables are updated last. After
    an interruption, readers still see the old tables, and a retry with the same arguments gives
    the same result as an uninterrupted run. See `transform` and `load` for the options.
    """
    spark = movie_responses.sparkSession
    run_date = validate_run_date(run_date)
    namespace = open_warehouse(spark, namespace, outside).namespace
    movie_report, genre_report = land_both_feeds(movie_responses, genre_responses, root)
    output_options = {
        "extra": extra,
        "all_members": all_members,
        "newest_first": newest_first,
    }
    transform_report = transform(
        spark, root=root, run_date=run_date, strict=strict, **output_options
    )
    load(spark, root=root, namespace=namespace, run_date=run_date, outside=outside)
    return WeeklyReport(movie_report, genre_report, transform_report)


def land_both_feeds(
    movie_responses: DataFrame, genre_responses: DataFrame, root: str
) -> list[LandingReport]:
    return run_concurrently(
        movie_responses.sparkSession,
        lambda: land_responses(movie_responses, root, MOVIES),
        lambda: land_responses(genre_responses, root, GENRES),
    )
