"""Data quality checks for files and records in the raw archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.dates import parse_iso_date, to_utc_date
from reelhouse.functions.text import is_blank
from reelhouse.functions.values import nan_to_null
from reelhouse.plans.etl.current_state import RECORD_KEY
from reelhouse.plans.history.listings import DESCRIPTION_COLUMNS
from reelhouse.scratch import materialize
from reelhouse.sources.snapshots import add_extract_date


def build_file_inventory(archive: DataFrame) -> DataFrame:
    """List a feed's files with row counts, delay, and whether a later snapshot landed first."""
    records = archive.groupBy(*RECORD_KEY, "id")
    records = records.agg(
        F.count("*").alias("n_rows"), F.max("landed_at").alias("landed_at")
    )
    files = records.groupBy("source_file").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_records"),
        F.count_distinct("id").alias("n_ids"),
        F.max("landed_at").alias("landed_at"),
    )
    files = materialize(add_extract_date(files), "files")

    daily_landings = files.groupBy("extract_date").agg(
        F.min("landed_at").alias("first_landing")
    )
    date_desc_window = Window.partitionBy(F.isnull("extract_date")).orderBy(
        F.desc("extract_date")
    )
    later_dates_window = date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    first_newer_landing = F.min("first_landing").over(later_dates_window)
    # Safe to broadcast: there is only one row per day.
    daily_landings = F.broadcast(
        daily_landings.select("extract_date", first_newer_landing.alias("overtaken_at"))
    )
    return files.join(daily_landings, "extract_date", "left").select(
        "source_file",
        "extract_date",
        "n_rows",
        "n_records",
        "n_ids",
        F.datediff(to_utc_date("landed_at"), "extract_date").alias("days_late"),
        F.coalesce(F.col("overtaken_at") < F.col("landed_at"), F.lit(False)).alias(
            "out_of_order"
        ),
    )


def build_quality_profile(records: DataFrame) -> DataFrame:
    """Count the records per snapshot that fail each quality check, and those that pass them all."""
    no_release_date = F.coalesce("release_date", F.lit("")) == ""
    violations = {
        "no_id": F.isnull("id"),
        "no_title": is_blank("title"),
        "no_overview": is_blank("overview"),
        "no_popularity": nan_to_null("popularity").isNull(),
        "no_genres": F.array_max("genre_ids").isNull(),
        "no_release_date": no_release_date,
        "bad_release_date": ~no_release_date & parse_iso_date("release_date").isNull(),
    }
    flags = records.select(
        *RECORD_KEY, *[condition.alias(name) for name, condition in violations.items()]
    )
    snapshot = F.coalesce(F.col("extract_date").cast("string"), F.lit("undated")).alias(
        "snapshot"
    )
    snapshots = add_extract_date(flags.distinct()).groupBy(snapshot)
    return snapshots.agg(
        F.count("*").alias("n_records"),
        *[F.count_if(name).alias(f"n_{name}") for name in violations],
        F.count_if(~F.greatest(*violations)).alias("n_complete"),
    )


def find_duplicate_movies(records: DataFrame) -> DataFrame:
    """Return movies duplicated within a snapshot, with their variant count and popularity range."""
    description_hash = F.sha2(F.to_json(F.struct(*DESCRIPTION_COLUMNS)), 256).alias(
        "variant"
    )
    hashed_records = records.dropna(subset=["extract_date", "id"]).select(
        *RECORD_KEY,
        "extract_date",
        "id",
        description_hash,
        nan_to_null("popularity").alias("popularity"),
    )
    movies = hashed_records.distinct().groupBy("extract_date", "id")
    return movies.agg(
        F.count("*").alias("n_records"),
        F.count_distinct("variant").alias("n_variants"),
        F.min("popularity").alias("min_popularity"),
        F.max("popularity").alias("max_popularity"),
    ).filter("n_records > 1")
