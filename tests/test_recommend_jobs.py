"""Tests for publishing and refreshing recommendations, using synthetic movie data."""

from __future__ import annotations

import pytest
from reelhouse.plans.recommend.popular import select_most_popular
from reelhouse.schemas import MOVIES
from tests.comparing import collect_sorted_rows
from tests.made_up import NAN, catalog, documents

PAIR_COLUMNS = ["id", "recommended_movie_id"]


def test_most_popular_ranks_null_and_nan_last_and_breaks_ties_by_lower_id(spark):
    scores = [None, NAN, -1.0, 5.0, -1.0, None]
    movies_df = catalog(
        spark, *[{"id": n, "popularity": score} for n, score in enumerate(scores)]
    )
    assert collect_sorted_rows(select_most_popular(movies_df, 2), "id") == [(2,), (3,)]
    assert collect_sorted_rows(select_most_popular(movies_df, 4), "id") == [
        (0,),
        (2,),
        (3,),
        (4,),
    ]
