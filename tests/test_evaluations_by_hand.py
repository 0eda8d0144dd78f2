"""Tests for the hash collision, churn and genre pair reports against hand-computed results."""

from __future__ import annotations

from math import hypot, log, sqrt

import pyarrow as pa
import pytest
from pytest import approx

from tests.made_up import WEEK_1, WEEK_2, record, write_tables

# All three synthetic words hash to the same bucket as "movie" with 512 buckets, only the first
# does with 2048, and none do with 8192. No other words here collide.
OVERVIEWS = [
    "red fox",
    "red fox den",
    "movie",
    "w4964",
    "w1642",
    "w2720",
    "movie night",
]
# IDF weight of a term or bucket that occurs in one, two or three of the seven movies.
ONCE, TWICE, THRICE = (log(8 / (doc_freq + 1)) for doc_freq in (1, 2, 3))
FOX_PAIR_SIMILARITY = sqrt(2) * TWICE / hypot(TWICE, TWICE, ONCE)


@pytest.fixture(scope="module")
def colliding_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write tables with hash collisions and a snapshot that updates movie 4 and adds movie 8."""
    return write_tables(
        tmp_path_factory.mktemp("colliding-tables"),
        movie_catalog=[
            {"id": movie_id, "overview": overview, "extract_date": WEEK_1}
            for movie_id, overview in enumerate(OVERVIEWS, 1)
        ],
        movie_snapshots=[
            record(WEEK_2, 1, id=4, overview="den"),
            record(WEEK_2, 2, id=8, overview="night"),
        ],
        genre_snapshots=[],
        stop_words=[{"lang": "en", "word": "the"}],
    )


def rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*table.to_pydict().values()))


def symmetrize_pairs(*pairs: tuple) -> list[tuple]:
    return sorted([*pairs, *[(right, left, *rest) for left, right, *rest in pairs]])


def test_genre_pairs_are_counted_once_per_movie_regardless_of_order(result, tmp_path):
    genre_strings = [
        "War, Noir",
        "Noir, War, Noir",
        "noir, , Noir",
        "War",
        "War",
        "",
        None,
    ]
    catalog = [
        {"id": movie_id, "genre_names": names}
        for movie_id, names in enumerate(genre_strings)
    ]
    assert rows(
        result("genre_pairs", write_tables(tmp_path, movie_catalog=catalog))
    ) == [
        ("Noir", "War", 2, 3, 4, approx(2 / sqrt(12))),
        ("Noir", "noir", 1, 3, 1, approx(1 / sqrt(3))),
    ]
