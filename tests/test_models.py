"""Tests for properties of the trained models, using synthetic text."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelhouse.operators.tfidf import TermModel
from reelhouse.plans.models import topics
from reelhouse.plans.models.genre_classifier import predict, propose_genres, train
from reelhouse.plans.models.topics import fit_topic_model
from reelhouse.plans.models.word_vectors import (
    fit_word_vectors,
    sum_vectors_by_document,
)
from reelhouse.scratch import materialize
from reelhouse.session import overridden
from reelhouse.settings import BROADCAST_BYTES
from tests.comparing import collect_sorted_rows
from tests.made_up import documents, make_df


@pytest.fixture
def texts() -> dict[int, str]:
    """Generate texts from three topics of eight words each; a text's topic is its ID modulo 3."""
    rng = random.Random(6)
    topic_names = ["sea", "sky", "war"]
    return {
        doc_id: " ".join(
            f"{topic_names[doc_id % 3]}{rng.randrange(8)}" for _ in range(10)
        )
        for doc_id in range(600)
    }


@pytest.fixture
def large_model(spark, set_limits):
    """Prevent both the library and Spark from broadcasting an entire model."""
    set_limits({BROADCAST_BYTES: 0})
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_topic_model_recovers_synthetic_topics(spark, lake, texts):
    topics_df = fit_topic_model(documents(spark, texts | {-1: ""}), lake, n_topics=3)
    empty_doc, *movies = collect_sorted_rows(
        topics_df, "id", "topic", "top_terms", "mix"
    )
    assert empty_doc == (-1, None, [], [1 / 3] * 3)
    for doc_id, topic, top_terms, distribution in movies:
        assert {term[:3] for term in top_terms} == {texts[doc_id][:3]} and distribution[
            topic
        ] > 0.9


def test_word_vectors_capture_similarity_without_shared_words(spark, lake, texts):
    query_texts = {
        1001: "sea1 sea2",
        1002: "sea3 sea4",
        1003: "sky3 sky4",
        1004: "",
        1005: "lonely",
    }
    vectors = dict(
        fit_word_vectors(documents(spark, texts | query_texts), lake).collect()
    )
    assert (
        np.dot(vectors[1001], vectors[1002])
        > 0.7
        > 0.2
        > np.dot(vectors[1001], vectors[1003])
    )
    assert set(texts | query_texts) - set(vectors) == {1004}


def test_topic_model_keeps_full_vocabulary_and_finds_rare_term_topic(spark, lake):
    rng = random.Random(7)
    topic_names = ["sea", "sky", "war"]
    common_texts = {
        doc_id: " ".join(
            f"{topic_names[doc_id % 3]}{rng.randrange(800)}" for _ in range(42)
        )
        for doc_id in range(6000)
    }
    rare_texts = {
        -n: " ".join(f"odd{rng.randrange(300)}" for _ in range(12))
        for n in range(1, 301)
    }
    texts = common_texts | rare_texts | {9000: "lonely"}
    topics_df = fit_topic_model(documents(spark, texts), lake, n_topics=4)
    topic_by_id = dict(collect_sorted_rows(topics_df, "id", "topic"))
    assert (
        lake.read(topics.MODEL_PATH).count()
        == len(set(" ".join(texts.values()).split()))
        > 2048
    )
    assert None not in topic_by_id.values()
    assert len({topic_by_id[doc_id] for doc_id in rare_texts}) == 1
    assert topic_by_id[-1] not in {topic_by_id[doc_id] for doc_id in common_texts}


def test_holdout_labels_do_not_leak_into_classifier(spark, lake):
    examples = 20 * [(["gun", "horse"], "Western")] + 10 * [(["kiss"], "Love")]
    train_rows = [(5 * n + 101, *example) for n, example in enumerate(examples)]
    query_rows = [(5, ["kiss"], "Myth"), (6, ["kiss"], ""), (7, [], None)]
    movies_df = make_df(
        spark,
        "id long, terms array<string>, genre_names string",
        train_rows + query_rows,
    )
    predictions_df, metrics = propose_genres(movies_df, lake)
    assert collect_sorted_rows(predictions_df, "id", "subset", "predicted_genre") == [
        (5, "holdout", "Love"),
        (6, "unlabelled", "Love"),
        (7, "unlabelled", "Western"),
    ]
    assert metrics == {"hit_rate": 0.0, "baseline_hit_rate": 0.0}


def test_frequent_word_vectors_are_summed_before_shuffle(spark, large_model, shuffled):
    doc_terms_df = spark.range(21_000).selectExpr("id DIV 21 AS id", "id % 21 AS term")
    model_df = spark.range(22).selectExpr(
        "id AS term", "30 - id AS df", "array_repeat(1F, 32) vector"
    )
    sums_df = materialize(
        sum_vectors_by_document(doc_terms_df, materialize(model_df, "model"), 32),
        "sums",
    )
    assert collect_sorted_rows(sums_df) == [
        (doc_id, [21.0] * 32) for doc_id in range(1000)
    ]
    assert 0 < sum(shuffled) < 2 * 1000 * 32 * 8


def test_vectorization_shuffles_frequent_terms_once(
    spark, texts, large_model, shuffled
):
    movies_df = documents(spark, texts | {-1: "lonely"})
    vectors_df = materialize(TermModel.fit(movies_df).vectors(movies_df), "vectors")
    assert vectors_df.count() == len(texts) + 1
    assert sum(shuffled) < 1.1 * max(shuffled)


def test_genre_scores_are_summed_before_shuffle(spark, lake, large_model, shuffled):
    terms = [f"w{n}" for n in range(20)]
    genres = [f"g{n}" for n in range(10)]
    examples = [(terms, genres), (terms, ["g3"]), (["lonely"], ["g3"])]
    train(make_df(spark, "terms array<string>, genres array<string>", examples), lake)
    query_df = documents(spark, dict.fromkeys(range(500), " ".join(terms)))
    assert materialize(predict(query_df, lake), "predicted").count() == 500
    assert sum(shuffled) < 500 * len(genres) * 130
