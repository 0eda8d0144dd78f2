"""Check warehouse freshness and completeness against the raw archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.dates import recency_sort_key
from reelhouse.functions.values import find_differing_fields

COMPARED_FIELDS = ["title", "overview", "popularity", "release_date", "genre_names"]


def reconcile(warehouse_movies: DataFrame, archive_movies: DataFrame) -> DataFrame:
    """Return one row per movie in either source, with its `status` and the fields that differ."""

    def nest_fields(movies: DataFrame, alias: str) -> DataFrame:
        return movies.select(
            "id", F.struct("extract_date", *COMPARED_FIELDS).alias(alias)
        )

    joined = nest_fields(warehouse_movies, "stored").join(
        nest_fields(archive_movies, "archived"), "id", "full"
    )
    warehouse_row = F.col("stored")
    archive_row = F.col("archived")
    warehouse_age = recency_sort_key("stored.extract_date")
    archive_age = recency_sort_key("archived.extract_date")
    status = (
        F.when(warehouse_row.isNull(), "missing")
        .when(archive_row.isNull(), "orphan")
        .when(warehouse_age > archive_age, "stale")
        .when(warehouse_age < archive_age, "ahead")
        .otherwise("current")
    )
    differing_fields = F.when(
        warehouse_row.isNull() | archive_row.isNull(), F.array()
    ).otherwise(find_differing_fields(warehouse_row, archive_row, COMPARED_FIELDS))
    return joined.select(
        "id",
        status.alias("status"),
        warehouse_row["extract_date"].alias("warehouse_date"),
        archive_row["extract_date"].alias("archive_date"),
        differing_fields.alias("differing"),
    )
