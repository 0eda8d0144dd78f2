"""A byte-level quality classifier that is language-agnostic and needs no tokenizer.

Convolutional filters run over overlapping chunks that cover the whole document. Activations are
max-pooled within each chunk and averaged across chunks, so the score reflects how much of a
document is low quality and doesn't drift with its length.

A narrow filter can't detect repeated words, so each byte has two embeddings: one for positions
where the 4-gram starting there also occurred shortly before, and one for all other positions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from reelhouse.llm.convnet import Chunks, ConvNet, compute_chunk_layout
from reelhouse.llm.examples import SampleSize, sample_labelled_texts
from reelhouse.llm.texts import (
    flatten_bytes,
    apply_in_slices,
    get_lengths,
    to_utf8_bytes,
)
from reelhouse.operators.batches import register_module_by_value

register_module_by_value(__name__)

SAMPLE_SIZE = SampleSize(max_rows=4000, max_bytes=16 << 20)
N_STEPS = 400

_STRIDE = 128
_KERNEL_WIDTH = 6
_N_FILTERS = 16
_EMBEDDING_DIM = 8
_REPEAT_NGRAM_BYTES = 4
_REPEAT_LOOKBACK = 24
# This byte never occurs in valid UTF-8.
_PADDING = 0xFF


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: SampleSize = SAMPLE_SIZE,
    n_steps: int = N_STEPS,
    seed: int = 0,
) -> ConvNet:
    """Train the classifier on a sample of the labelled documents, bounded by `sample_size`.

    `labels` has (doc_id, label), where 1 means high quality. Null and conflicting labels are
    ignored. With only one class, the model predicts that class; with no labels, it accepts every
    non-empty text.
    """
    return fit_quality(
        *sample_labelled_texts(docs, labels, to_utf8_bytes("text"), sample_size),
        n_steps,
        seed,
    )


def fit_quality(
    texts: pa.Array, labels: np.ndarray, n_steps: int = N_STEPS, seed: int = 0
) -> ConvNet:
    rng = np.random.default_rng(seed)
    base_embedding = rng.normal(size=(256, _EMBEDDING_DIM)) / 2
    repeat_offset = rng.normal(size=_EMBEDDING_DIM)
    embedding = np.vstack([base_embedding, base_embedding + repeat_offset])
    model = ConvNet(
        byte_chunks, embedding, [_KERNEL_WIDTH] * _N_FILTERS, "mean", 0.5, rng
    )
    model.fit(texts, labels, n_steps, embedding_rate=1.0)
    return model


def quality_score(text: Column | str, model: ConvNet) -> Column:
    """Return the probability that a text is high quality, or 0 if it is empty or null.

    The score depends only on the text's bytes, not on its id or other columns. Long texts are not
    truncated.
    """
    return apply_in_slices(
        model.probabilities, "double", to_utf8_bytes(text), slice_size=1 << 18
    )


def drop_low_quality(
    docs: DataFrame, model: ConvNet, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving all columns."""
    return docs.filter(quality_score("text", model) >= threshold)


def byte_chunks(texts: pa.Array) -> Chunks:
    """Chunk texts with an overlap of kernel width - 1, so each byte starts exactly one window."""
    data, offsets = flatten_bytes(texts, bytes([_PADDING]) * (_STRIDE + _KERNEL_WIDTH))
    ngrams = np.ascontiguousarray(
        np.ndarray(len(data) - _REPEAT_NGRAM_BYTES + 1, "<u4", data, strides=1)
    )
    is_repeat = np.zeros(len(data), bool)
    for lag in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[lag : len(ngrams)] |= ngrams[lag:] == ngrams[:-lag]
    symbols = data + (is_repeat & (data != _PADDING)) * np.uint16(256)
    counts, weights, starts = compute_chunk_layout(get_lengths(texts), _STRIDE)
    chunks = sliding_window_view(symbols, _STRIDE + _KERNEL_WIDTH - 1)
    return Chunks(
        chunks[np.repeat(offsets[:-1], counts) + starts, :, None], counts, weights
    )
