"""Tests for queries with no fixed result, using error bounds, brute force or holdout data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tests.comparing import assert_same_table, run_sql_spec

PAIR_COLUMNS = ["id", "recommended_movie_id"]


@pytest.fixture(params=["sample_tables", "odd_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def compute_exact_result(query_name: str, folder: str) -> pd.DataFrame:
    return run_sql_spec(query_name, folder).to_pandas()


def load_movies(folder: str) -> pd.DataFrame:
    movies = (
        pq.read_table(f"{folder}/movie_catalog.parquet").to_pandas().set_index("id")
    )
    genres = movies.genre_names.fillna("").map(
        lambda names: set(names.split(", ")) - {""}
    )
    return movies.assign(genres=genres)


def load_unit_vectors(folder: str) -> pd.DataFrame:
    entries = (
        compute_exact_result("hashed_feature_vectors", folder)
        .query("norm > 0")
        .eval("unit = weight / norm")
    )
    return entries.pivot(index="id", columns="bucket", values="unit").fillna(0)


def recall(approximate: pd.DataFrame, exact: pd.DataFrame, key: str) -> float:
    assert approximate.groupby(key).size().max() <= 3
    min_similarity = approximate[key].map(exact.groupby(key).similarity.min())
    return (approximate.similarity >= min_similarity).sum() / exact.groupby(
        key
    ).size().clip(upper=3).sum()


def test_weekly_etl_with_all_fields_writes_movies_newest_first(result, folder):
    actual = result("weekly_etl_all_fields", folder).sort_by("position")
    assert_same_table(
        actual.drop_columns("position"), run_sql_spec("movies_with_all_fields", folder)
    )
    assert actual["position"].to_pylist() == list(range(1, len(actual) + 1))
    assert (
        actual["extract_date"]
        == actual.sort_by([("extract_date", "descending")])["extract_date"]
    )


def test_approximate_embedding_neighbours_meet_recall_threshold(result, folder):
    actual = result("embedding_top3_approximate", folder).to_pandas()
    assert (
        recall(actual, compute_exact_result("embedding_top3", folder), "vec_id") >= 0.8
    )


def test_approximate_distinct_movie_counts_are_within_error_bounds(result, folder):
    actual = result("distinct_movies_approximate", folder).to_pandas()
    merged = actual.merge(
        compute_exact_result("distinct_movies", folder),
        on=["month", "genre"],
        how="outer",
    )
    assert (
        abs(merged.n_movies_x - merged.n_movies_y)
        <= np.maximum(2, 0.05 * merged.n_movies_y)
    ).all()


def test_approximate_popularity_quantiles_are_within_error_bounds(result, folder):
    listings_by_date = (
        compute_exact_result("snapshot_history", folder)
        .dropna(subset="popularity")
        .groupby("extract_date")
    )
    actual = result("popularity_quantiles_approximate", folder).to_pylist()
    assert {
        row["extract_date"]: row["n_movies"] for row in actual
    } == listings_by_date.size().to_dict()
    for row in actual:
        values = np.sort(listings_by_date.get_group(row["extract_date"]).popularity)
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            ranks = np.flatnonzero(values == row[column]) + 1
            assert abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1


def test_approximate_frequent_terms_are_within_error_bounds(result, folder):
    terms = compute_exact_result("plot_terms", folder).terms
    doc_freq = terms.map(set).explode().value_counts()
    estimates = (
        result("frequent_terms_approximate", folder)
        .to_pandas()
        .set_index("term")
        .df_estimate
    )
    assert set(doc_freq[doc_freq >= 0.01 * len(terms)].index) <= set(estimates.index)
    assert doc_freq[estimates.index].min() >= 0.008 * len(terms)
    assert abs(estimates - doc_freq[estimates.index]).max() <= 0.002 * len(terms)


def test_genre_is_predicted_for_all_unlabelled_and_holdout_movies(result, folder):
    movies = load_movies(folder)
    predictions = result("predict_missing_genres", folder).to_pandas()
    query_movies = movies[(movies.genres == set()) | (movies.index % 5 == 0)]
    assert (
        sorted(predictions.id) == sorted(query_movies.index)
        and predictions.confidence.between(0, 1).all()
    )
    assert set(predictions.predicted_genre) <= set().union(
        *movies.drop(query_movies.index).genres
    )


def test_genre_predictions_outperform_majority_class_baseline(result, sample_tables):
    predictions = (
        result("predict_missing_genres", sample_tables)
        .to_pandas()
        .query("subset == 'holdout'")
    )
    genres = load_movies(sample_tables).genres
    most_frequent_genre = genres.drop(predictions.id).explode().mode()[0]
    hits = [
        predicted in labels
        for predicted, labels in zip(
            predictions.predicted_genre, genres[predictions.id]
        )
    ]
    assert (
        np.mean(hits)
        >= np.mean([most_frequent_genre in labels for labels in genres[predictions.id]])
        + 0.2
    )


def load_labelled_listings(folder: str) -> pd.DataFrame:
    listings = compute_exact_result("snapshot_history", folder)[["extract_date", "id"]]
    recency_rank = listings.extract_date.rank(method="dense", ascending=False)
    listing_keys = set(zip(recency_rank, listings.id))
    stayed = [
        (n - 1, movie_id) in listing_keys if n > 1 else None
        for n, movie_id in zip(recency_rank, listings.id)
    ]
    return listings.assign(stayed=stayed, held_out=recency_rank <= 5)


def test_forecast_covers_latest_five_snapshots(result, folder):
    actual = result("predict_still_trending", folder).to_pandas()
    keys = ["extract_date", "id"]
    expected = load_labelled_listings(folder).query("held_out")
    assert (
        actual.set_index(keys).stayed.to_dict()
        == expected.set_index(keys).stayed.to_dict()
    )
    assert len(actual) == len(expected) and actual.probability.between(0, 1).all()


def test_forecast_outperforms_training_base_rate(result, sample_tables):
    predictions = (
        result("predict_still_trending", sample_tables).drop_null().to_pandas()
    )
    base_rate = (
        load_labelled_listings(sample_tables).query("not held_out").stayed.mean()
    )
    brier_score, baseline_score = (
        ((p - predictions.stayed) ** 2).mean()
        for p in (predictions.probability, base_rate)
    )
    assert brier_score <= 0.92 * baseline_score


def test_every_movie_has_normalized_topic_distribution(result, folder):
    actual = result("movie_topics", folder).to_pandas()
    assert sorted(actual.id) == sorted(load_movies(folder).index)
    assert np.allclose(np.stack(actual.mix.values).sum(axis=1), 1)


def genre_lift(left_ids: pd.Series, right_ids: pd.Series, folder: str) -> float:
    """Return the pairs' genre overlap rate relative to a random pairing of the same movies."""
    genres = load_movies(folder).genres

    def compute_overlap_rate(paired_ids: pd.Series) -> float:
        return np.mean(
            [bool(a & b) for a, b in zip(genres[left_ids], genres[paired_ids])]
        )

    return compute_overlap_rate(right_ids) / compute_overlap_rate(
        right_ids.sample(frac=1, random_state=0)
    )


def test_topics_correlate_with_genres_not_used_in_training(result, sample_tables):
    movie_topics = result("movie_topics", sample_tables).drop_null().to_pandas()
    ids = (
        movie_topics.sample(frac=1, random_state=0)
        .sort_values("topic", kind="stable")
        .id
    )
    assert genre_lift(ids[:-1], ids[1:], sample_tables) > 1.15
