"""Transformations that derive the current state of movies and genres from snapshot records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.dates import recency_sort_key, parse_iso_date
from reelhouse.functions.text import GENRE_SEPARATOR
from reelhouse.functions.values import popularity_sort_keys
from reelhouse.operators.dictionary import resolve_ids
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.ranking import first_per_key
from reelhouse.schemas import MOVIE_CATALOG_SCHEMA, UNPUBLISHED_FIELDS
from reelhouse.scratch import materialize

RECORD_KEY = ["source_file", "entry_no"]


def movie_record_ordering() -> list[Column]:
    """Return ascending sort keys: latest snapshot, then highest popularity, then source order."""
    return [
        recency_sort_key("extract_date"),
        *popularity_sort_keys(),
        *map(F.col, RECORD_KEY),
    ]


def get_latest_movie_records(records: DataFrame) -> DataFrame:
    """Return each movie's latest record in full, regardless of when it was last listed."""
    return first_per_key(
        records.filter(F.isnotnull("id")), ["id"], movie_record_ordering()
    )


def build_genre_dictionary(records: DataFrame) -> DataFrame:
    """Return (id, name, extract_date) from each genre's latest record, including retired genres."""
    order = [recency_sort_key("extract_date"), *RECORD_KEY]
    latest = first_per_key(records.filter(F.isnotnull("id")), ["id"], order)
    return latest.select("id", "name", "extract_date")


def clean_movies(
    records: DataFrame, genres: DataFrame, version_col: str | None = None
) -> DataFrame:
    """Convert records to catalog rows, parsing release dates and resolving genre ids to names.

    Extra columns are passed through after the catalog columns. `version_col` names a column in
    both inputs that selects which version of the genre dictionary applies.
    """
    cleaned = resolve_ids(
        records, "genre_ids", genres, "genre_names", version_col
    ).withColumns(
        {
            "genre_names": F.array_join("genre_names", GENRE_SEPARATOR),
            "release_date": parse_iso_date("release_date"),
        }
    )
    known_cols = {
        *MOVIE_CATALOG_SCHEMA.names,
        *UNPUBLISHED_FIELDS,
        *RECORD_KEY,
        "landed_at",
        "genre_ids",
    }
    extra_cols = [name for name in cleaned.columns if name not in known_cols]
    return cleaned.select(*MOVIE_CATALOG_SCHEMA.names, *extra_cols)


def build_current_catalog(
    movie_records: DataFrame, genre_records: DataFrame
) -> DataFrame:
    """Return one catalog row for each movie that appears in any snapshot."""
    return clean_movies(
        get_latest_movie_records(movie_records), build_genre_dictionary(genre_records)
    )


def find_unresolved_genres(latest_records: DataFrame, genres: DataFrame) -> DataFrame:
    """Return `genre_ids` elements with no name, with their position (`place`) and a `reason`."""
    exploded = latest_records.select(
        "id", "extract_date", F.posexplode("genre_ids").alias("index", "genre_id")
    )
    genre_lookup = genres.select(
        F.col("id").alias("genre_id"), F.isnotnull("name").alias("named")
    )
    reason = (
        F.when(F.isnull("genre_id"), "null_id")
        .when(F.isnull("named"), "unknown")
        .when(~F.col("named"), "null_name")
    )
    joined = lookup_join(
        exploded, materialize(genre_lookup, "genres"), ["genre_id"], "left"
    )
    joined = joined.withColumns({"place": F.col("index") + 1, "reason": reason})
    return joined.select("id", "place", "genre_id", "reason", "extract_date").filter(
        F.isnotnull("reason")
    )
