"""Tests for subword sampling: distribution, reproducibility and round-trip decoding."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelhouse.llm.piece_sampling import PieceModel, decode_pieces, sample_pieces
from reelhouse.llm.queries import (
    PIECE_MODEL_FILE,
    sampled_segmentations,
    resolve_tokenizer_path,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_rows,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(resolve_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL_FILE))


def sampled(model: PieceModel, texts: list, smoothing: float = 0.5) -> pa.Array:
    seeds = np.random.default_rng(0).integers(2**63, size=len(texts))
    return model.sample(pa.array(texts, pa.binary()), seeds, smoothing)


def test_sentencepiece_decodes_every_document(spark, any_corpus, library):
    rows = sampled_segmentations(spark, any_corpus).toArrow().to_pylist()
    assert all(
        row["lossless"] and row["n_pieces"] == len(row["piece_ids"] or [])
        for row in rows
    )
    pieces = [(row["doc_id"], row["piece_ids"]) for row in rows]
    decoded = [
        (doc_id, None if ids is None else library.decode(ids)) for doc_id, ids in pieces
    ]
    assert sort_rows(decoded) == sort_rows(read_rows(any_corpus))


def test_piece_ids_decode_to_original_text(spark, model):
    docs = make_documents_df(spark, make_edge_case_rows())
    decoded = decode_pieces(sample_pieces(docs.text, docs.doc_id, model), model)
    assert collect_sorted_rows(docs.select("doc_id", decoded)) == sort_rows(
        make_edge_case_rows()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.binary() | st.text().map(str.encode), min_size=1, max_size=5
    )
)
def test_arbitrary_bytes_round_trip(model, texts):
    assert model.spell(sampled(model, texts)).to_pylist() == texts


def test_long_texts_without_word_boundaries_round_trip(model, library):
    texts = ["a" * 2_500_000, " " * 5000, "é" * 3001, "😀" * 2000, "x" + "的" * 2000]
    assert library.decode(sampled(model, texts).to_pylist()) == texts


def test_sampled_segmentations_match_model_distribution(model, library):
    def list_segmentations(text: str) -> list[tuple[int, ...]]:
        prefixes = [(n, library.piece_to_id(text[:n])) for n in range(1, len(text) + 1)]
        in_vocab = [(n, piece) for n, piece in prefixes if piece != library.unk_id()]
        return [
            (piece, *tail)
            for n, piece in in_vocab
            for tail in list_segmentations(text[n:])
        ] or [()]

    segmentations = list_segmentations("▁there▁▁is")
    n_samples = 60_000
    weights = np.exp(
        [0.1 * model.log_probabilities[list(ids)].sum() for ids in segmentations]
    )
    counts = Counter(
        map(tuple, sampled(model, ["there  is"] * n_samples, 0.1).to_pylist())
    )
    assert set(counts) <= set(segmentations)
    expected = n_samples * weights / weights.sum()
    observed = np.array([counts[ids] for ids in segmentations])
    assert ((observed - expected) ** 2 / expected).mean() < 1.5
    assert (
        tuple(sampled(model, ["there  is"], 50)[0].as_py())
        == segmentations[weights.argmax()]
    )


def test_sampling_depends_on_key_and_seed_but_not_other_rows(spark, model):
    def collect_samples(docs, seed=0):
        return collect_sorted_rows(
            docs.select("doc_id", sample_pieces(docs.text, docs.doc_id, model, seed))
        )

    docs = make_documents_df(spark, [(n, generate_text(n % 4, 200)) for n in range(12)])
    baseline = collect_samples(docs.coalesce(1))
    assert (
        collect_samples(docs.filter(F.col("doc_id") > 2).repartition(3)) == baseline[3:]
    )
    assert (
        len({tuple(ids) for _, ids in baseline + collect_samples(docs, seed=1)}) == 24
    )


def test_control_and_unknown_ids_are_decoded_safely(model, library):
    ids = [library.bos_id(), *library.encode("ok"), -5, 10**6, None, library.eos_id()]
    assert model.spell(pa.array([ids]))[0].as_py().decode() == "ok" + "�" * 3
