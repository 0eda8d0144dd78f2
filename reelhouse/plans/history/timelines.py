"""Per-movie history across snapshots. All functions operate on typed listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.values import find_differing_fields, nan_to_null
from reelhouse.plans.history.listings import (
    DESCRIPTION_COLUMNS,
    SnapshotCalendar,
    history_window,
)


def build_version_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of movie descriptions, valid over [valid_from, valid_to)."""
    description = F.struct(*DESCRIPTION_COLUMNS)
    numbered = listings.select(
        "id",
        "extract_date",
        *DESCRIPTION_COLUMNS,
        F.row_number().over(history_window()).alias("listing_no"),
        F.count("*").over(Window.partitionBy("id")).alias("n_all"),
        description.eqNullSafe(F.lag(description).over(history_window())).alias(
            "unchanged"
        ),
    )
    next_version_start = F.coalesce(
        F.lead("listing_no").over(history_window()), F.col("n_all") + 1
    )
    return numbered.filter(~F.col("unchanged")).select(
        "id",
        F.row_number().over(history_window()).alias("version"),
        F.col("extract_date").alias("valid_from"),
        F.lead("extract_date").over(history_window()).alias("valid_to"),
        *DESCRIPTION_COLUMNS,
        (next_version_start - F.col("listing_no")).alias("n_listings"),
    )


def detect_snapshot_changes(
    listings: DataFrame, calendar: SnapshotCalendar
) -> DataFrame:
    """Return change events (new, returned, left, edited) between consecutive snapshots."""
    snapshot_no = F.col("number")
    description = F.struct(*DESCRIPTION_COLUMNS)
    compared = listings.withColumn("number", calendar.number()).select(
        "id",
        "number",
        (snapshot_no - F.lag("number").over(history_window())).alias("since_last"),
        (F.lead("number").over(history_window()) - snapshot_no).alias("until_next"),
        description.alias("now"),
        F.lag(description).over(history_window()).alias("then"),
    )
    changed_fields = find_differing_fields(
        F.col("then"), F.col("now"), DESCRIPTION_COLUMNS
    )

    def build_event(
        change_type: str,
        event_snapshot_no: Column,
        fields: Column = F.array().cast("array<string>"),
    ) -> Column:
        return F.struct(
            calendar.date(event_snapshot_no).alias("extract_date"),
            F.lit(change_type).alias("change"),
            fields.alias("changed_fields"),
        )

    listing_event = (
        F.when(
            F.isnull("since_last") & (snapshot_no > 1), build_event("new", snapshot_no)
        )
        .when(F.col("since_last") > 1, build_event("returned", snapshot_no))
        .when(
            F.isnotnull("since_last") & (F.size(changed_fields) > 0),
            build_event("edited", snapshot_no, changed_fields),
        )
    )
    is_absent_next = ~F.col("until_next").eqNullSafe(1) & (
        snapshot_no < len(calendar.dates)
    )
    events = F.array_compact(
        F.array(
            listing_event, F.when(is_absent_next, build_event("left", snapshot_no + 1))
        )
    )
    return compared.select("id", F.inline(events)).select(
        "extract_date", "id", "change", "changed_fields"
    )


def find_trending_streaks(listings: DataFrame, calendar: SnapshotCalendar) -> DataFrame:
    """Return each movie's streaks of consecutive snapshots, with their peak popularity."""
    streaks = listings.withColumn("spell", spell(calendar)).groupBy("id", "spell")
    return streaks.agg(
        F.min("extract_date").alias("first_date"),
        F.max("extract_date").alias("last_date"),
        F.count("*").cast("int").alias("n_snapshots"),
        *peak_popularity_aggregates(),
        (F.max(calendar.number()) == len(calendar.dates)).alias("ongoing"),
    ).drop("spell")


def spell(calendar: SnapshotCalendar) -> Column:
    """Return a gaps-and-islands key shared by a movie's listings in consecutive snapshots."""
    return calendar.number() - F.row_number().over(history_window())


def peak_popularity_aggregates() -> list[Column]:
    """Return aggregates for the highest known popularity and the earliest date it occurred."""
    popularity = nan_to_null("popularity")
    candidate = F.struct(
        popularity.alias("value"), (-F.unix_date("extract_date")).alias("age")
    )
    peak = F.max(F.when(popularity.isNotNull(), candidate))
    return [
        peak["value"].alias("peak_popularity"),
        F.date_from_unix_date(-peak["age"]).alias("peak_date"),
    ]
