"""Run the jobs from a shell or a scheduler. Every job can be rerun with the same arguments."""

from __future__ import annotations

import datetime as dt
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelhouse import schemas
from reelhouse.functions.stop_words import StopWords
from reelhouse.plans.etl.backfill import backfill
from reelhouse.plans.etl.evolve import merge_snapshot
from reelhouse.plans.etl.landing import land_responses
from reelhouse.plans.etl.load import load
from reelhouse.plans.etl.retention import RETENTION_DAYS, prune_archive
from reelhouse.plans.etl.transform import transform
from reelhouse.plans.etl.upsert import run_upsert
from reelhouse.plans.etl.weekly import run_weekly
from reelhouse.plans.history.history_table import add_to_history
from reelhouse.plans.recommend import job
from reelhouse.plans.recommend.popular import DEFAULT_K
from reelhouse.queries import QUERIES
from reelhouse.session import build_session
from reelhouse.sources.lake import Lake
from reelhouse.sources.snapshots import read_snapshots

log = logging.getLogger(__name__)

FEEDS = {feed.name: feed for feed in (schemas.MOVIES, schemas.GENRES)}
_DATE = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--root": {"required": True, "help": "storage root of the data lake"},
    "--namespace": {"required": True, "help": "warehouse namespace"},
    "--run-date": {
        "required": True,
        "help": "the date that names the run's folders",
        **_DATE,
    },
    "--feed": {"required": True, "choices": FEEDS},
    "--responses": {
        "required": True,
        "help": "Parquet path of the feed's API responses",
    },
    "--movie-responses": {"help": "Parquet path of the responses with movies"},
    "--genre-responses": {"help": "Parquet path of the responses with genres"},
    "--strict": {"action": "store_true", "help": "fail on genre ids that have no name"},
    "--extra": {
        "metavar": "DDL",
        "help": "further members to keep, such as 'runtime bigint'",
    },
    "--all-members": {
        "action": "store_true",
        "help": "keep every member that the records have",
    },
    "--newest-first": {
        "action": "store_true",
        "help": "store the latest snapshot's rows first",
    },
    "--outside": {
        "nargs": "+",
        "default": (),
        "help": "KEY=VALUE options of an outside warehouse, as in format=orc path=/store/{table}",
    },
    "--keep-days": {
        "type": int,
        "default": RETENTION_DAYS,
        "help": "age up to which all records stay",
    },
    "--redo": {
        "nargs": "+",
        "default": (),
        "help": "finished dates to write again",
        **_DATE,
    },
    "--dates": {
        "nargs": "+",
        "help": "snapshot dates to read; all by default",
        **_DATE,
    },
    "--table": {
        "default": schemas.MOVIES.table,
        "help": "the table that holds the movies",
    },
    "--connector": {
        "nargs": "+",
        "default": (),
        "help": "KEY=VALUE reader options for the table",
    },
    "--method": {"choices": job.RECOMMENDERS, "default": job.each_pair_once.__name__},
    "--picks": {"type": int, "default": DEFAULT_K, "help": "recommendations per movie"},
    "--stop-words": {
        "help": "Parquet path of (lang, word) rows; Spark's English list by default"
    },
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
    "--tables": {"required": True, "help": "folder of input tables"},
    "--output": {
        "help": "new folder for the result as Parquet; otherwise some rows are shown"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"reelhouse {args.command}"
    )
    args.run(spark, args)


def _land(spark: SparkSession, given: Namespace) -> None:
    """Flatten one feed's responses into dated raw snapshots."""
    feed = FEEDS[given.feed]
    land_responses(_responses(spark, given.responses, feed), given.root, feed)


def _transform(spark: SparkSession, given: Namespace) -> None:
    """Write the current state of movies and genres from all raw snapshots."""
    transform(
        spark, root=given.root, run_date=given.run_date, **_get_transform_kwargs(given)
    )


def _load(spark: SparkSession, given: Namespace) -> None:
    """Overwrite both warehouse tables with one run's transformed output."""
    load(spark, outside=_parse_key_value_pairs(given.outside), **_get_run_kwargs(given))


def _weekly(spark: SparkSession, given: Namespace) -> None:
    """Land, transform and load for one run date."""
    movies = _responses(spark, given.movie_responses, schemas.MOVIES)
    genres = _responses(spark, given.genre_responses, schemas.GENRES)
    run_weekly(
        movies,
        genres,
        outside=_parse_key_value_pairs(given.outside),
        **_get_transform_kwargs(given),
        **_get_run_kwargs(given),
    )


def _recommend(spark: SparkSession, given: Namespace) -> None:
    """Publish recommendations. Given responses, first build the movie table if it is missing."""
    if given.movie_responses:
        if given.outside:
            raise ValueError(
                "an outside warehouse can't be asked for missing tables; run weekly"
            )
        build = partial(_weekly, spark, given)
        job.ensure_movie_table(spark, namespace=given.namespace, build=build)
    stop_words = given.stop_words and StopWords.from_table(
        spark.read.parquet(given.stop_words)
    )
    job.run_recommendations(
        spark,
        table=given.table,
        recommender=partial(job.RECOMMENDERS[given.method], k=given.picks),
        stop_words=stop_words,
        connector=_parse_key_value_pairs(given.connector),
        outside=_parse_key_value_pairs(given.outside),
        **_get_run_kwargs(given),
    )


def _upsert(spark: SparkSession, given: Namespace) -> None:
    """Upsert raw snapshots into the movie table instead of rebuilding it."""
    run_upsert(spark, root=given.root, namespace=given.namespace, dates=given.dates)


def _evolve(spark: SparkSession, given: Namespace) -> None:
    """Merge one raw snapshot with schema evolution, adding a column for each new field."""
    log.info("added columns: %s", merge_snapshot(spark, **_get_run_kwargs(given)))


def _backfill(spark: SparkSession, given: Namespace) -> None:
    """Backfill transformed output for all snapshot dates that are missing it."""
    log.info("wrote %d dates", len(backfill(spark, root=given.root, redo=given.redo)))


def _prune(spark: SparkSession, given: Namespace) -> None:
    """Remove superseded records from old raw snapshots."""
    prune_archive(spark, root=given.root, keep_days=given.keep_days).show(
        truncate=False
    )


def _history(spark: SparkSession, given: Namespace) -> None:
    """Merge raw snapshots into the history table."""
    records = read_snapshots(Lake(spark, given.root), schemas.MOVIES, dates=given.dates)
    add_to_history(records, given.root)


def _query(spark: SparkSession, given: Namespace) -> None:
    """Run a named query over a directory of input tables."""
    result = QUERIES[given.name](spark, given.tables)
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show()


_RUN_OPTIONS = ["--root", "--namespace", "--run-date"]
_TRANSFORM_OPTIONS = ["--strict", "--extra", "--all-members", "--newest-first"]
_INGEST_OPTIONS = [
    "--movie-responses",
    "--genre-responses",
    *_TRANSFORM_OPTIONS,
    "--outside",
]
_RECOMMENDER_OPTIONS = ["--table", "--connector", "--method", "--picks", "--stop-words"]
_COMMANDS = {
    "land": (_land, ["--root", "--feed", "--responses"]),
    "transform": (_transform, ["--root", "--run-date", *_TRANSFORM_OPTIONS]),
    "load": (_load, [*_RUN_OPTIONS, "--outside"]),
    "weekly": (_weekly, [*_RUN_OPTIONS, *_INGEST_OPTIONS]),
    "recommend": (_recommend, [*_RUN_OPTIONS, *_RECOMMENDER_OPTIONS, *_INGEST_OPTIONS]),
    "upsert": (_upsert, ["--root", "--namespace", "--dates"]),
    "evolve": (_evolve, _RUN_OPTIONS),
    "backfill": (_backfill, ["--root", "--redo"]),
    "prune": (_prune, ["--root", "--keep-days"]),
    "history": (_history, ["--root", "--dates"]),
    "query": (_query, ["name", "--tables", "--output"]),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="reelhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _get_run_kwargs(given: Namespace) -> dict:
    return {
        "root": given.root,
        "namespace": given.namespace,
        "run_date": given.run_date,
    }


def _get_transform_kwargs(given: Namespace) -> dict:
    flags = {
        name: getattr(given, name) for name in ("strict", "all_members", "newest_first")
    }
    return {**flags, "extra": given.extra and StructType.fromDDL(given.extra)}


def _parse_key_value_pairs(options: Sequence[str]) -> dict[str, str]:
    return dict(option.split("=", 1) for option in options)


def _responses(spark: SparkSession, path: str | None, feed: schemas.Feed) -> DataFrame:
    if not path:
        raise ValueError(f"the responses with {feed.name} are required")
    schema = (
        schemas.MOVIE_RESPONSE_SCHEMA if feed.paged else schemas.GENRE_RESPONSE_SCHEMA
    )
    return spark.read.schema(schema).parquet(path)
