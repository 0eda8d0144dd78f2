"""Transform job: read all raw snapshots and write the current state under the run date."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.functions.dates import validate_run_date
from reelhouse.operators.ranking import first_per_key
from reelhouse.plans.etl.current_state import (
    RECORD_KEY,
    movie_record_ordering,
    clean_movies,
    build_genre_dictionary,
    find_unresolved_genres,
)
from reelhouse.schemas import GENRES, MOVIES, UNPUBLISHED_FIELDS, schema
from reelhouse.scratch import materialize, temporary_tables
from reelhouse.session import run_concurrently
from reelhouse.sources.lake import Lake, quarantine_folder, transformed_folder
from reelhouse.sources.members import to_column_name, infer_movie_field_types
from reelhouse.sources.raw_files import CORRUPT_RECORD_COLUMN
from reelhouse.sources.snapshots import (
    read_field_maps,
    read_snapshots,
    scan_snapshots,
    cast_variant_fields,
)

log = logging.getLogger(__name__)

RECORDS_WITHOUT_ID = "movies_without_id"
UNREADABLE_TEXT = "unreadable_movie_text"


class UnresolvedGenresError(ValueError):
    """Raised in strict mode when a genre id has no name in the genre dictionary."""


@dataclass(frozen=True)
class TransformReport:
    n_movies: int
    n_genres: int
    n_records_without_id: int
    n_unreadable_texts: int = 0


def transform(
    spark: SparkSession,
    *,
    root: str,
    run_date: dt.date | str,
    strict: bool = False,
    extra: StructType | None = None,
    all_members: bool = False,
    newest_first: bool = False,
) -> TransformReport:
    """Overwrite the run date's movie and genre folders.

    Records without an id and malformed JSON are quarantined separately. `strict` fails, before
    anything is written, on unresolved genre ids that would otherwise be skipped. `extra` declares
    additional record fields to pass through, and `all_members` keeps every field, at the cost of
    one more pass. `newest_first` sorts the output by descending snapshot date, at the cost of one
    more shuffle.
    """
    lake, run_date = Lake(spark, root), validate_run_date(run_date)

    def write_output(folder: str, df: DataFrame) -> int:
        return lake.write(
            folder, df.orderBy(F.desc("extract_date")) if newest_first else df
        )

    with temporary_tables(spark):
        deduplicated, genres = run_concurrently(
            spark,
            lambda: _read_deduplicated_records(
                lake, extra or StructType(), all_members
            ),
            lambda: materialize(
                build_genre_dictionary(read_snapshots(lake, GENRES)), "genres"
            ),
        )
        latest_records = deduplicated.filter(F.isnotnull("id")).drop(
            CORRUPT_RECORD_COLUMN
        )
        records_without_id = deduplicated.filter(
            F.isnull("id") & F.isnull(CORRUPT_RECORD_COLUMN)
        ).drop(CORRUPT_RECORD_COLUMN)
        corrupt_records = deduplicated.filter(
            F.isnull("id") & F.isnotnull(CORRUPT_RECORD_COLUMN)
        )
        corrupt_records = corrupt_records.select(
            *RECORD_KEY, F.col(CORRUPT_RECORD_COLUMN).alias("text")
        )
        if strict and (
            examples := find_unresolved_genres(latest_records, genres).take(3)
        ):
            raise UnresolvedGenresError(f"genre ids without a name, such as {examples}")
        counts = run_concurrently(
            spark,
            lambda: write_output(
                transformed_folder(MOVIES, run_date),
                clean_movies(latest_records, genres),
            ),
            lambda: write_output(transformed_folder(GENRES, run_date), genres),
            lambda: lake.write(
                quarantine_folder(RECORDS_WITHOUT_ID, run_date), records_without_id
            ),
            lambda: lake.write(
                quarantine_folder(UNREADABLE_TEXT, run_date), corrupt_records
            ),
        )
    log.info(
        "wrote %d movies and %d genres; %d records lack an id, %d are unreadable",
        *counts,
    )
    return TransformReport(*counts)


def transform_genres_only(
    spark: SparkSession, *, root: str, run_date: dt.date | str
) -> int:
    """Overwrite only the run date's genre folder and return the number of genres."""
    lake = Lake(spark, root)
    folder = transformed_folder(GENRES, validate_run_date(run_date))
    return lake.write(folder, build_genre_dictionary(read_snapshots(lake, GENRES)))


def _read_deduplicated_records(
    lake: Lake, extra: StructType, all_members: bool
) -> DataFrame:
    """Return the latest record for each movie, plus every distinct record without an id."""
    if all_members:
        records = read_field_maps(lake, MOVIES)
        field_types = infer_movie_field_types(records) | {
            field.name: field.dataType for field in extra
        }
        record_schema = schema(
            **{
                to_column_name(field_name): data_type
                for field_name, data_type in field_types.items()
            }
        )
        field_columns = [
            records.members[field_name].alias(to_column_name(field_name))
            for field_name in field_types
        ]
        records = records.select(*records.drop("members").columns, *field_columns)
    else:
        record_schema = schema(MOVIES.record, extra)
        published_fields = [
            name for name in record_schema.names if name not in UNPUBLISHED_FIELDS
        ]
        records = scan_snapshots(lake, MOVIES, published_fields)
    records = cast_variant_fields(
        records, [record_schema["id"], record_schema["popularity"]]
    )
    keyed_records = records.withColumn(
        "_record", F.when(F.isnull("id"), F.struct(*RECORD_KEY))
    )
    deduplicated = first_per_key(
        keyed_records, ["id", "_record"], movie_record_ordering()
    )
    return materialize(
        cast_variant_fields(deduplicated.drop("_record"), record_schema),
        "latest-records",
    )
