"""Listings, one per snapshot date and movie, and the calendar of snapshot dates.

After deduplication each movie has at most one row per date, so windows partitioned by movie are
safe from skew even if one movie accounts for a third of the raw records.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelhouse.functions.dates import parse_iso_date
from reelhouse.functions.values import popularity_sort_keys
from reelhouse.operators.ranking import first_per_key
from reelhouse.plans.etl.current_state import RECORD_KEY

LISTING_KEY = ["extract_date", "id"]
# A change in any of these columns counts as an update to the movie.
DESCRIPTION_COLUMNS = ["title", "overview", "genre_ids", "release_date"]


def deduplicate_listings(records: DataFrame, keep_nameless: bool = False) -> DataFrame:
    """Return the most popular record for each movie in each dated snapshot.

    `keep_nameless` also keeps one record with a null id per date, so that no date is dropped.
    """
    valid_records = records.dropna(
        subset=["extract_date"] if keep_nameless else LISTING_KEY
    )
    return first_per_key(
        valid_records, LISTING_KEY, [*popularity_sort_keys(), *RECORD_KEY]
    )


def build_typed_listings(records: DataFrame) -> DataFrame:
    """Deduplicate records into listings and parse their release dates."""
    return deduplicate_listings(records).withColumn(
        "release_date", parse_iso_date("release_date")
    )


def deduplicate_genre_listings(records: DataFrame) -> DataFrame:
    """Return the first record for each genre in each dated snapshot."""
    return first_per_key(records.dropna(subset=LISTING_KEY), LISTING_KEY, RECORD_KEY)


def history_window() -> WindowSpec:
    """Return a window partitioned by id and ordered by snapshot date."""
    return Window.partitionBy("id").orderBy("extract_date")


def forward_fill_listings(
    listings: DataFrame, calendar: SnapshotCalendar, date_column: str
) -> DataFrame:
    """Repeat each listing for every calendar date on which it was the latest for its id."""
    intervals = listings.withColumn(
        "_until", F.lead("extract_date").over(history_window())
    )

    def is_valid_on(date: Column) -> Column:
        return (date >= F.col("extract_date")) & F.coalesce(
            date < F.col("_until"), F.lit(True)
        )

    return intervals.withColumn(
        date_column, F.explode(F.filter(calendar.array(), is_valid_on))
    ).drop("_until")


@dataclass(frozen=True)
class SnapshotCalendar:
    """Sorted snapshot dates. With at most one per day, they can be inlined in a query plan."""

    dates: Sequence[dt.date]

    @classmethod
    def of(cls, records: DataFrame) -> SnapshotCalendar:
        """Build a calendar from the dates that have at least one listing."""
        return cls.of_all(records.filter(F.isnotnull("id")))

    @classmethod
    def of_all(cls, records: DataFrame) -> SnapshotCalendar:
        return cls(
            records.select(F.sort_array(F.collect_set("extract_date"))).first()[0]
        )

    def array(self) -> Column:
        date_strings = F.split(
            F.lit(",".join(date.isoformat() for date in self.dates)), ","
        )
        return F.slice(date_strings, 1, len(self.dates)).cast("array<date>")

    def number(self, date_column: str = "extract_date") -> Column:
        """Return the 1-based position of a snapshot date."""
        return F.array_position(self.array(), F.col(date_column)).cast("int")

    def date(self, position: Column) -> Column:
        """Return the date at a 1-based position, or null if it is out of range."""
        return F.get(self.array(), position - 1)
