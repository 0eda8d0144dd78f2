"""The ETL jobs, each run from a folder of input tables into a temporary lake and warehouse."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.operators.ranking import get_row_positions
from reelhouse.plans.etl import evolve
from reelhouse.plans.etl.backfill import backfill
from reelhouse.plans.etl.current_state import (
    build_current_catalog,
    build_genre_dictionary,
)
from reelhouse.plans.etl.landing import land_responses
from reelhouse.plans.etl.load import load
from reelhouse.plans.etl.retention import get_retention_cutoff, prune_archive
from reelhouse.plans.etl.transform import transform, transform_genres_only
from reelhouse.plans.etl.weekly import run_weekly
from reelhouse.schemas import GENRES, MOVIE_CATALOG_SCHEMA, MOVIES, Feed
from reelhouse.scratch import materialize
from reelhouse.session import run_concurrently
from reelhouse.sources.arrivals import split_into_arrival_batches, get_latest_date
from reelhouse.sources.lake import Lake, transformed_folder
from reelhouse.sources.members import cast_column_or_null
from reelhouse.sources.snapshots import (
    read_snapshots,
    restore_snapshots,
    list_snapshot_dates,
)
from reelhouse.sources.tables import InputTables
from reelhouse.sources.warehouse import ConnectorOptions, Warehouse

RUN_INTERVAL = dt.timedelta(weeks=1)


def land_movie_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten each run's pages into one raw snapshot and read the records back."""
    return _land_and_read_records(InputTables(spark, sf_dir).movie_responses, MOVIES)


def land_genre_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store each run's genre list as a raw snapshot and read the records back."""
    return _land_and_read_records(InputTables(spark, sf_dir).genre_responses, GENRES)


def transform_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current state of the raw archive: one cleaned row per movie, with genre names."""
    tables = InputTables(spark, sf_dir)
    lake, run_date = run_concurrently(
        spark,
        lambda: tables.restore_archive(Lake.temporary(spark)),
        lambda: get_latest_date(tables.movie_records, "extract_date"),
    )
    transform(spark, root=lake.root, run_date=run_date)
    return lake.read(transformed_folder(MOVIES, run_date), MOVIE_CATALOG_SCHEMA)


def transform_genres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the cumulative genre dictionary from the raw archive."""
    records = InputTables(spark, sf_dir).genre_records
    lake = Lake.temporary(spark)
    restore_snapshots(lake, GENRES, records)
    run_date = get_latest_date(records, "extract_date")
    transform_genres_only(spark, root=lake.root, run_date=run_date)
    return lake.read(transformed_folder(GENRES, run_date))


def load_warehouse_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the old catalog, then the archive's current state, and return both tables' rows."""
    warehouse = Warehouse.temporary(spark)
    refresh_twice(
        InputTables(spark, sf_dir), Lake.temporary(spark), warehouse.namespace
    )

    def read_labeled_rows(feed: Feed, label_column: str) -> DataFrame:
        return warehouse.read(feed.table).select(
            F.lit(feed.table).alias("table_name"),
            "id",
            F.col(label_column).alias("label"),
            "extract_date",
        )

    return read_labeled_rows(MOVIES, "title").unionByName(
        read_labeled_rows(GENRES, "name")
    )


def weekly_etl_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land all responses in the existing archive and return the refreshed movie table."""
    tables = InputTables(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    run_weekly(
        tables.movie_responses,
        tables.genre_responses,
        root=tables.restore_archive(Lake.temporary(spark)).root,
        namespace=warehouse.namespace,
        run_date=get_latest_date(tables.movie_responses, "run_date"),
    )
    return warehouse.read(MOVIES.table)


def weekly_etl_all_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the weekly ETL keeping all fields; return the movie table with stored row positions."""
    tables = InputTables(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    lake = tables.restore_archive(Lake.temporary(spark))
    run_date = get_latest_date(tables.movie_responses, "run_date")
    run_weekly(
        tables.movie_responses,
        tables.genre_responses,
        root=lake.root,
        namespace=warehouse.namespace,
        run_date=run_date,
        all_members=True,
        newest_first=True,
    )
    table = warehouse.read(MOVIES.table)
    extra_fields = StructType.fromDDL("runtime bigint, origin_country array<string>")
    projected = table.select(
        *[
            cast_column_or_null(table, f.name, f.dataType)
            for f in [*MOVIE_CATALOG_SCHEMA, *extra_fields]
        ]
    )
    return projected.join(
        get_row_positions(lake.read(transformed_folder(MOVIES, run_date)), "id"), "id"
    )


def prune_raw_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prune the raw archive's expired snapshots and return the remaining records."""
    lake = Lake.temporary(spark)
    restore_snapshots(lake, MOVIES, InputTables(spark, sf_dir).movie_records)
    prune_archive(spark, root=lake.root)
    is_expired = (F.col("extract_date") < F.lit(get_retention_cutoff(lake))).eqNullSafe(
        True
    )
    output_columns = [
        "source_file",
        "entry_no",
        "extract_date",
        "id",
        "title",
        "popularity",
    ]
    return (
        read_snapshots(lake, MOVIES)
        .select(*output_columns, is_expired.alias("expired"))
        .distinct()
    )


def evolve_movie_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each snapshot with schema evolution and return selected columns of the movie table."""
    lake = Lake.temporary(spark)
    warehouse = Warehouse.temporary(spark)
    land_responses(InputTables(spark, sf_dir).movie_responses, lake.root, MOVIES)
    table = spark.range(0)
    for date in list_snapshot_dates(lake, MOVIES):
        evolve.merge_snapshot(
            spark, root=lake.root, namespace=warehouse.namespace, run_date=date
        )
        table = warehouse.read(evolve.EVOLVING_TABLE)
    output_schema = StructType.fromDDL(
        "id bigint, title string, popularity double, video boolean, runtime bigint, "
        "origin_country array<string>, extract_date date"
    )
    return table.select(
        *[
            cast_column_or_null(table, field.name, field.dataType)
            for field in output_schema
        ]
    )


def backfill_dated_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the catalog as of every snapshot date, read from the backfilled folders."""
    lake = InputTables(spark, sf_dir).restore_archive(Lake.temporary(spark))
    folders = [
        transformed_folder(MOVIES, date) for date in backfill(spark, root=lake.root)
    ]
    states = spark.read.schema(MOVIE_CATALOG_SCHEMA).parquet(*map(lake.path, folders))
    date_suffix = F.regexp_extract(
        "_metadata.file_path", r"_(\d{8})\.parquet/[^/]*$", 1
    )
    return states.withColumn("run_date", F.to_date(date_suffix, "yyyyMMdd")).select(
        "run_date",
        "id",
        "title",
        "popularity",
        "release_date",
        "genre_names",
        "extract_date",
    )


def refresh_twice(
    tables: InputTables,
    lake: Lake,
    namespace: str,
    outside: ConnectorOptions | None = None,
) -> dt.date:
    """Load the old catalog and then the archive's current state; return the later run date."""
    latest_date = get_latest_date(tables.movie_records, "extract_date")
    previous_date = latest_date - RUN_INTERVAL
    current_catalog = build_current_catalog(tables.movie_records, tables.genre_records)
    outputs = {
        transformed_folder(MOVIES, previous_date): tables.catalog,
        transformed_folder(MOVIES, latest_date): current_catalog,
        transformed_folder(GENRES, latest_date): build_genre_dictionary(
            tables.genre_records
        ),
    }
    run_concurrently(
        lake.spark, *[partial(lake.write, *output) for output in outputs.items()]
    )
    refresh = partial(
        load, lake.spark, root=lake.root, namespace=namespace, outside=outside
    )
    refresh(run_date=previous_date, feeds=[MOVIES])
    refresh(run_date=latest_date)
    return latest_date


def _land_and_read_records(responses: DataFrame, feed: Feed) -> DataFrame:
    lake = Lake.temporary(responses.sparkSession)
    land_responses(responses, lake.root, feed)
    records = read_snapshots(lake, feed)
    return records.select(
        F.col("extract_date").alias("run_date"), "entry_no", *feed.record.names
    )
