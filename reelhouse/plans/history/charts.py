"""Rankings by popularity and by rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import parse_genres
from reelhouse.functions.values import nan_to_null, popularity_sort_keys
from reelhouse.operators.joins import broadcast_if_small, lookup_join
from reelhouse.operators.ranking import (
    exact_median,
    top_per_group_with_ties,
    add_exclusive_running_aggregate,
    top_per_group,
)
from reelhouse.plans.history.listings import LISTING_KEY, SnapshotCalendar
from reelhouse.scratch import materialize

# A rating's level is (10 - rating) in millionths; this sentinel sorts after every such level.
_UNRATED_SENTINEL = 10**8


def rank_movies_per_snapshot(
    listings: DataFrame, calendar: SnapshotCalendar, top_n: int = 100
) -> DataFrame:
    """Return the most popular movies in each snapshot, with their rank in the previous snapshot.

    Avoids a full sort of any snapshot. A previous rank, however low, is the count of listings
    that ranked at least as high, and is needed for at most `top_n` movies per date.
    """
    sort_key = F.struct(*popularity_sort_keys(), "id").alias("standing")
    listings = materialize(
        listings.select(*LISTING_KEY, "title", "popularity", sort_key), "listings"
    )
    top_movies = top_per_group(listings, ["extract_date"], ["standing"], top_n)
    previous_date = calendar.date(calendar.number() - 1)
    top_movies = materialize(
        top_movies.withColumn("date_before", previous_date), "chart"
    )

    previous_listings = listings.select(
        F.col("extract_date").alias("date_before"), "id", "standing"
    )
    listings_to_rank = previous_listings.join(
        broadcast_if_small(top_movies), ["date_before", "id"], "left_semi"
    )
    listings_to_rank = materialize(
        listings_to_rank.withColumnRenamed("standing", "own_standing"),
        "previous-standings",
    )
    listing_pairs = previous_listings.drop("id").join(
        broadcast_if_small(listings_to_rank), "date_before"
    )
    previous_ranks = (
        listing_pairs.filter("standing <= own_standing")
        .groupBy("date_before", "id")
        .count()
    )
    return top_movies.join(previous_ranks, ["date_before", "id"], "left").select(
        *LISTING_KEY,
        F.col("place").cast("long"),
        "title",
        "popularity",
        F.col("count").alias("previous_place"),
    )


def rank_movies_per_genre(catalog: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most popular movies per genre and release year; tied movies share a rank."""
    candidates = catalog.filter(
        F.isnotnull("release_date") & nan_to_null("popularity").isNotNull()
    ).select(
        F.explode(parse_genres()).alias("genre"),
        F.year("release_date").alias("release_year"),
        "id",
        "title",
        "popularity",
    )
    ranked = top_per_group_with_ties(
        candidates, ["genre", "release_year"], "popularity", top_n
    )
    return ranked.select("genre", "release_year", "id", "place", "title", "popularity")


def rank_by_weighted_rating(movies: DataFrame) -> DataFrame:
    """Return all movies with a `weighted_rating` and its rank, `place`; both are null if unrated.

    The rating is a Bayesian average: each movie gets the median vote count as extra votes at the
    mean rating, so a few high votes don't outrank thousands. Ranks come from running counts over
    distinct ratings, avoiding a global sort.
    """
    is_rated = (F.col("vote_count") > 0) & F.col("vote_average").between(0, 10)
    votes = F.col("vote_count").cast("double")
    constant_key = F.lit(0).alias("chart")
    rated_movies = movies.filter(is_rated).select(
        constant_key, "vote_average", votes.alias("votes")
    )
    mean_rating = rated_movies.select(F.avg("vote_average")).scalar()
    median_votes = (
        exact_median(rated_movies, ["chart"], "votes").select("median").scalar()
    )
    weighted_rating = F.round(
        (votes * F.col("vote_average") + median_votes * mean_rating)
        / (votes + median_votes),
        6,
    )
    output_columns = ["id", "title", "vote_average", "vote_count", "weighted_rating"]
    ratings = movies.withColumn(
        "weighted_rating", F.when(is_rated, weighted_rating)
    ).select(output_columns)
    ratings = materialize(ratings, "ratings").withColumn(
        "level", F.round((10 - F.col("weighted_rating")) * 1e6).cast("long")
    )

    level_counts = ratings.groupBy(
        constant_key, F.coalesce("level", F.lit(_UNRATED_SENTINEL)).alias("level")
    ).count()
    level_counts = materialize(
        add_exclusive_running_aggregate(
            level_counts, ["chart"], "level", "count", "sum"
        ),
        "levels",
    )
    ranked = lookup_join(
        ratings.fillna(_UNRATED_SENTINEL, "level"),
        level_counts,
        ["level"],
        frequency="count",
    )
    rank = F.when(F.isnotnull("weighted_rating"), F.col("before") + 1)
    return ranked.select(*output_columns, rank.alias("place"))
