"""Approximate distinct counts and quantiles using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StringType

from reelhouse.functions.values import nan_to_null
from reelhouse.plans.history.listings import LISTING_KEY
from reelhouse.schemas import schema
from reelhouse.sources.keyed_table import KeyedTable
from reelhouse.sources.lake import Lake

ALL = "all"
# 2^14 registers give a standard error below 1%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


class MovieSketches:
    """A table with one HyperLogLog sketch of movie ids per snapshot date and genre."""

    def __init__(self, lake: Lake):
        table_schema = schema(
            extract_date=DateType(), genre=StringType(), sketch=BinaryType()
        )
        self.table = KeyedTable(
            lake, "history/movie_sketches", table_schema, ["extract_date", "genre"]
        )

    def add(self, records: DataFrame) -> None:
        """Merge records into the sketches for their dates. Safe for duplicate and late records."""
        keys = self.table.keys
        genres = F.coalesce(
            F.array_compact("genre_ids").cast("array<string>"), F.array()
        )
        genre_records = records.dropna(subset=LISTING_KEY)
        genre_records = genre_records.withColumn(
            "genre", F.explode(F.array_append(genres, ALL))
        )
        new_sketches = genre_records.groupBy(*keys).agg(
            F.hll_sketch_agg("id", _HLL_PRECISION).alias("fresh")
        )
        joined = new_sketches.join(self.table.read(), keys, "left")
        merged_sketch = F.coalesce(F.hll_union("sketch", "fresh"), "fresh")
        self.table.upsert(joined.withColumn("sketch", merged_sketch))

    def distinct_movies(self) -> DataFrame:
        """Estimate distinct movie counts per month and genre, with `ALL` rollups for both."""
        months = F.array(F.date_format("extract_date", "yyyy-MM"), F.lit(ALL))
        estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
        sketches = self.table.read().withColumn("month", F.explode(months))
        return sketches.groupBy("month", "genre").agg(estimate.alias("n_movies"))


def compute_popularity_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of movie popularity per snapshot."""
    valid_records = records.select(
        *LISTING_KEY, nan_to_null("popularity").alias("popularity")
    ).dropna()
    listings = valid_records.groupBy(*LISTING_KEY).agg(
        F.max("popularity").alias("popularity")
    )
    quantiles = F.percentile_approx(
        "popularity", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return listings.groupBy("extract_date").agg(
        F.count("*").alias("n_movies"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )
