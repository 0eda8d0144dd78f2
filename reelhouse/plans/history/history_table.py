"""History job: compact the raw archive into a typed table of listings, partitioned by date."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from reelhouse.plans.etl.current_state import RECORD_KEY
from reelhouse.plans.history.listings import (
    SnapshotCalendar,
    deduplicate_listings,
    build_typed_listings,
)
from reelhouse.schemas import MOVIE_ARCHIVE_SCHEMA, schema
from reelhouse.scratch import materialize, temporary_tables
from reelhouse.session import run_concurrently
from reelhouse.sources.keyed_table import set_aside
from reelhouse.sources.lake import Lake

log = logging.getLogger(__name__)

HISTORY_FOLDER = "history/listings"
INVALID_RECORDS = "unlistable_movies"
_PASSTHROUGH_COLUMNS = [
    "id",
    "title",
    "overview",
    "popularity",
    "vote_average",
    "vote_count",
    "genre_ids",
]
_HISTORY_SCHEMA = schema(
    schema(extract_date=DateType()),
    StructType(
        [MOVIE_ARCHIVE_SCHEMA[name] for name in _PASSTHROUGH_COLUMNS + RECORD_KEY]
    ),
    release_date=DateType(),
)


@dataclass(frozen=True)
class HistoryReport:
    n_listings_written: int
    n_records_set_aside: int


def add_to_history(records: DataFrame, root: str) -> HistoryReport:
    """Upsert records into the history table, rewriting only the affected date partitions.

    Records without a date or an id are quarantined. The operation is idempotent.
    """
    lake = Lake(records.sparkSession, root)
    invalid_records = records.filter(F.isnull("extract_date") | F.isnull("id"))
    counts = run_concurrently(
        lake.spark,
        lambda: _upsert_history(lake, records),
        lambda: set_aside(lake, INVALID_RECORDS, invalid_records, RECORD_KEY),
    )
    log.info("wrote %d listings, set %d records aside", *counts)
    return HistoryReport(*counts)


def read_history(lake: Lake) -> DataFrame:
    return lake.read_partitions(HISTORY_FOLDER, _HISTORY_SCHEMA).drop(*RECORD_KEY)


def _upsert_history(lake: Lake, records: DataFrame) -> int:
    listings = build_typed_listings(records).select(*_HISTORY_SCHEMA.names)
    with temporary_tables(lake.spark):
        if lake.files.exists(lake.path(HISTORY_FOLDER)):
            partition_filter = F.col("extract_date").isin(
                *SnapshotCalendar.of(records).dates
            )
            existing = lake.read_partitions(HISTORY_FOLDER, _HISTORY_SCHEMA).filter(
                partition_filter
            )
            listings = materialize(
                deduplicate_listings(existing.unionByName(listings)), "listings"
            )
        return lake.write_partitions(HISTORY_FOLDER, listings, by="extract_date")
