"""Genre reports: point-in-time names, trends and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import parse_genres
from reelhouse.functions.values import distinct_non_null, nan_to_null
from reelhouse.operators.dictionary import resolve_ids
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.ranking import exact_median
from reelhouse.plans.etl.current_state import build_genre_dictionary
from reelhouse.plans.history.listings import (
    LISTING_KEY,
    SnapshotCalendar,
    deduplicate_genre_listings,
    forward_fill_listings,
)
from reelhouse.scratch import materialize


def resolve_historical_and_current_names(
    listings: DataFrame, calendar: SnapshotCalendar, genre_records: DataFrame
) -> DataFrame:
    """Resolve each listing's genre names as of its snapshot date and from the latest dictionary."""
    genres_by_date = forward_fill_listings(
        deduplicate_genre_listings(genre_records), calendar, "on"
    )
    genres_by_date = genres_by_date.select(
        "id", "name", F.col("on").alias("extract_date")
    )
    resolved = resolve_ids(
        listings, "genre_ids", genres_by_date, "names_then", edition="extract_date"
    )
    resolved = resolve_ids(
        resolved, "genre_ids", build_genre_dictionary(genre_records), "names_now"
    )
    n_unresolved = F.coalesce(F.array_size("genre_ids"), F.lit(0)) - F.size(
        "names_then"
    )
    return resolved.select(
        *LISTING_KEY, "names_then", "names_now", n_unresolved.alias("n_unresolved")
    )


def compute_genre_trends(
    listings: DataFrame, calendar: SnapshotCalendar, genres: DataFrame
) -> DataFrame:
    """Compute each genre's movie count, share, popularity and change in count per snapshot."""
    keys = ["extract_date", "genre_id"]
    popularity = nan_to_null("popularity").alias("popularity")
    listings = materialize(
        listings.select("extract_date", "genre_ids", popularity), "listings"
    )
    exploded = listings.withColumn(
        "genre_id", F.explode(distinct_non_null("genre_ids"))
    )
    genre_stats = exploded.groupBy(*keys).agg(
        F.count("*").alias("n_movies"), F.avg("popularity").alias("mean_popularity")
    )
    # Safe to broadcast: there is only one row per snapshot date.
    snapshot_totals = F.broadcast(
        listings.groupBy("extract_date").agg(F.count("*").alias("n_listed"))
    )
    enriched_stats = (
        genre_stats.join(exact_median(exploded, keys, "popularity"), keys, "left")
        .join(snapshot_totals, "extract_date")
        .join(genres.select(F.col("id").alias("genre_id"), "name"), "genre_id", "left")
        .withColumn("number", calendar.number())
    )
    previous_snapshot_window = (
        Window.partitionBy("genre_id").orderBy("number").rangeBetween(-1, -1)
    )
    previous_count = F.coalesce(
        F.sum("n_movies").over(previous_snapshot_window), F.lit(0)
    )
    return enriched_stats.select(
        *keys,
        "name",
        "n_movies",
        (F.col("n_movies") / F.col("n_listed")).alias("share"),
        "mean_popularity",
        F.col("median").alias("median_popularity"),
        F.when(F.col("number") > 1, F.col("n_movies") - previous_count).alias(
            "n_change"
        ),
    )


def compute_genre_co_occurrence(catalog: DataFrame) -> DataFrame:
    """Return co-occurring genre pairs with the cosine similarity of their movie sets.

    Movies are pre-aggregated by genre combination, so each combination is exploded into pairs once.
    """
    combinations = materialize(
        catalog.groupBy(parse_genres().alias("genres")).count(), "combinations"
    )
    exploded = combinations.select(
        "*", F.posexplode("genres").alias("index", "genre_a")
    )
    genre_totals = materialize(
        exploded.groupBy("genre_a").agg(F.sum("count").alias("n_a")), "genres"
    )
    other_genre = F.explode(F.slice("genres", F.col("index") + 2, F.size("genres")))
    pairs = exploded.withColumn("genre_b", other_genre).groupBy("genre_a", "genre_b")
    pairs = lookup_join(
        pairs.agg(F.sum("count").alias("n_both")),
        genre_totals,
        ["genre_a"],
        frequency="n_a",
    )
    pairs = lookup_join(
        pairs, genre_totals.toDF("genre_b", "n_b"), ["genre_b"], frequency="n_b"
    )
    similarity = F.col("n_both") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))
    pair_counts = pairs.select("genre_a", "genre_b", "n_both", "n_a", "n_b")
    return pair_counts.withColumn("similarity", similarity)
