"""Test the quality and toxicity classifiers on held-out data, and components on synthetic data."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import queries
from reelhouse.llm.convnet import ConvNet
from reelhouse.llm.examples import SampleSize, sample_labelled_texts
from reelhouse.llm.quality import byte_chunks, drop_low_quality, fit_quality
from reelhouse.llm.toxicity import (
    fit_toxicity,
    compute_language_thresholds,
    word_chunks,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    write_tables,
)

CLASSIFIERS = {
    "quality": (queries.quality_scores, 3, 1),
    "toxic": (queries.toxicity_scores, 5, 0),
}
LABELS_SCHEMA = "doc_id long, label int"


def is_held_out(doc_id: int | None, label: str) -> bool:
    _, n_folds, fold = CLASSIFIERS[label]
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == fold


@pytest.mark.parametrize("label, least", [("quality", 0.97), ("toxic", 0.9)])
def test_held_out_recall_meets_minimum_for_both_classes(
    spark, sample_tables, label, least
):
    data_dir = sample_tables.replace("sf0.01", "sf0.1")
    scores = CLASSIFIERS[label][0](spark, data_dir).toArrow()
    assert len(scores) == len(read_rows(data_dir))
    rows = scores.join(
        pq.read_table(f"{data_dir}/labels.parquet"), "doc_id"
    ).to_pylist()
    assert all(row["held_out"] == is_held_out(row["doc_id"], label) for row in rows)
    for true_class in (0, 1):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and row[label] == true_class
        ]
        assert predictions.count(true_class) >= least * len(predictions) > 0


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_edge_case_rows_are_scored_by_text_only_without_label_leakage(
    spark, odd_corpus, tmp_path, label
):
    query = CLASSIFIERS[label][0]
    flipped_dir = write_tables(tmp_path, make_edge_case_rows())
    labels = pq.read_table(f"{flipped_dir}/labels.parquet")
    rows = labels.to_pylist()
    for row in rows:
        if is_held_out(row["doc_id"], label):
            row[label] = 1 - (row[label] or 0)
    pq.write_table(
        pa.Table.from_pylist(rows, labels.schema), f"{flipped_dir}/labels.parquet"
    )

    scores = collect_sorted_rows(
        query(spark, odd_corpus), "doc_id", "score", "predicted"
    )
    assert scores == collect_sorted_rows(
        query(spark, flipped_dir), "doc_id", "score", "predicted"
    )
    assert len(scores) == len(make_edge_case_rows())
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scores
    )
    score_by_id = {doc_id: score for doc_id, score, _ in scores}
    assert score_by_id[0] == score_by_id[1] == 0
    assert (
        len(
            {
                score_by_id[doc_id]
                for doc_id, text in make_edge_case_rows()
                if text == generate_text(3, 400)
            }
        )
        == 1
    )


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, label):
    assert CLASSIFIERS[label][0](spark, empty_corpus).count() == 0


@pytest.mark.parametrize(
    "chunked, kind, n_symbols, combine",
    [
        (byte_chunks, pa.binary(), 512, "mean"),
        (word_chunks, pa.string(), 1 << 19, "max"),
    ],
)
def test_gradients_match_finite_differences(chunked, kind, n_symbols, combine):
    rng = np.random.default_rng(0)
    labels = np.array([0, 1, 1])
    texts = pa.array([generate_text(n, 30 + 50 * n) for n in range(3)], kind)
    net = ConvNet(
        chunked, rng.normal(size=(n_symbols, 3)) / 3, [1, 2, 4], combine, 0.5, rng
    )
    net.readout[:] = [0.5, -0.4, 0.3]

    def compute_loss() -> float:
        probabilities = np.asarray(net.probabilities(texts))
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    gradients, symbols, symbol_gradients = net.gradients(chunked(texts), labels)
    embedding_gradient = np.zeros_like(net.embedding)
    np.add.at(embedding_gradient, symbols, symbol_gradients)
    weights = [net.filters, net.bias, net.readout, net.offset, net.embedding]
    for weight, gradient in zip(weights, [*gradients, embedding_gradient]):
        base_loss = compute_loss()
        grad_norm = np.linalg.norm(gradient)
        weight += 1e-4 * gradient / grad_norm
        assert (compute_loss() - base_loss) / 1e-4 == pytest.approx(grad_norm, rel=0.05)
        weight -= 1e-4 * gradient / grad_norm


def test_quality_score_weights_start_and_end_of_text_equally(spark):
    good = [generate_text(n, 60) for n in range(40)]
    bad = [text.replace(" ", " $$ ") for text in good[:20]]
    model = fit_quality(
        pa.array(good + bad, pa.binary()), np.repeat([1, 0], [40, 20]), n_steps=120
    )
    noisy = generate_text(98, 50_000).replace(" ", " $$ ")
    clean = generate_text(99, 50_000)
    mixed = [(1, clean[:9000] + noisy), (2, noisy[:9000] + clean)]
    docs = make_documents_df(spark, [*mixed, (3, ""), (None, clean)])
    filtered = drop_low_quality(docs, model)
    assert filtered.dtypes == docs.dtypes and collect_sorted_rows(
        filtered, "doc_id"
    ) == [(None,), (2,)]


def test_detects_single_toxic_word_anywhere_in_long_text():
    # "zorblat" is an insult made up for the test.
    texts = [
        f"{generate_text(n, 30)} {'zorblat ' * (n % 2)}{generate_text(-n - 1, 30)}"
        for n in range(200, 320)
    ]
    model = fit_toxicity(pa.array(texts), np.arange(120) % 2, 100)
    long_text = generate_text(7, 100_000)
    test_texts = [
        long_text,
        f"{long_text} “Zorblat!”",
        *[f"{generate_text(8, n)} zorblat" for n in (63, 64)],
    ]
    assert (np.asarray(model.probabilities(pa.array(test_texts))) > 0.5).tolist() == [
        0,
        1,
        1,
        1,
    ]


def test_prediction_is_constant_when_training_data_lacks_a_class():
    def fit_and_predict(fit, dtype) -> list[bool]:
        texts = pa.array(["some text", "other words"], dtype)
        models = [
            fit(texts[: len(labels)], np.array(labels, int))
            for labels in ([], [0, 0], [1, 1])
        ]
        return [model.probabilities(texts)[0].as_py() >= 0.5 for model in models]

    assert fit_and_predict(fit_quality, pa.binary()) == [True, False, True]
    assert fit_and_predict(fit_toxicity, pa.string()) == [False, False, True]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_documents_df(
        spark, [(n, f"text {n:05}") for n in range(1000)] + [(0, "text again")]
    )
    label_rows = [(n, int(n % 50 == 0)) for n in range(2000)] + [
        (50, 0),
        (None, 1),
        (1, None),
        (2, 7),
    ]
    labels = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    text = F.col("text")
    texts, sampled_labels = sample_labelled_texts(
        docs, labels, text, SampleSize(100, 10_000)
    )
    assert np.bincount(sampled_labels).tolist() == [50, 19]
    assert (
        texts
        == sample_labelled_texts(
            docs.repartition(5), labels, text, SampleSize(100, 10_000)
        )[0]
    )
    assert (
        np.bincount(
            sample_labelled_texts(docs, labels, text, SampleSize(100, 320))[1]
        ).max()
        == 16
    )


def test_per_language_thresholds_separate_classes(spark):
    class_scores = {
        "shy": (0.1, 0.2),
        "bold": (0.8, 0.9),
        "plain": (0.1, 0.9),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, scores[label], label)
        for lang, scores in class_scores.items()
        for label in [0, 1] * 5
    ]
    rows += [("rare", 0.1, 0), ("rare", 0.2, 1)]
    schema = "doc_id long, lang string, score double, label int"
    scored = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], schema)
    thresholds = compute_language_thresholds(scored, scored.select("doc_id", "label"))
    assert collect_sorted_rows(thresholds) == [
        ("bold", 0.801, 10),
        ("plain", 0.5, 10),
        ("shy", 0.2, 10),
    ]
