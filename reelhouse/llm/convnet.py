"""A small convolutional network shared by both classifiers.

Symbols are embedded, then filters of the given widths are convolved over overlapping chunks of a
text, followed by max pooling and ReLU per chunk. Chunk activations are mean- or max-pooled per
text, and a logistic output layer converts the result to a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from reelhouse.llm.texts import lengths_to_offsets
from reelhouse.operators.batches import concat_ranges, register_module_by_value

register_module_by_value(__name__)

_POSITIONS_PER_BATCH = 4096
_TEXTS_PER_CLASS = 8
_LEARNING_RATE = 0.01
# Standard Adam decay rates for the first and second moment estimates.
_ADAM_BETAS = (0.9, 0.999)
# Label smoothing stops the weights from growing once the classes are separated.
_LABEL_SMOOTHING = 0.002


class Chunks(NamedTuple):
    """Overlapping chunks for a batch of texts, in order.

    `symbols` has shape (chunk, position, feature); feature embeddings are summed per position.
    `counts` holds the number of chunks per text, and `shares` each chunk's fraction of its text.
    """

    symbols: np.ndarray
    counts: np.ndarray
    shares: np.ndarray


def compute_chunk_layout(
    lengths: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `counts`, `shares` and each chunk's offset in its text, given the text lengths."""
    counts = -(-lengths // stride)
    starts = stride * concat_ranges(np.zeros_like(counts), counts)
    text_lengths = np.repeat(lengths, counts)
    return counts, np.minimum(text_lengths - starts, stride) / text_lengths, starts


class ConvNet:
    """Binary classifier for texts split by `chunk_fn`. Predicts `prior` until fitted."""

    def __init__(
        self,
        chunk_fn: Callable[[pa.Array], Chunks],
        embedding: np.ndarray,
        widths: Sequence[int],
        pooling: Literal["mean", "max"],
        prior: float,
        rng: np.random.Generator,
    ):
        self._chunked = chunk_fn
        self._combine = pooling
        self._random = rng
        self.embedding = embedding.astype(np.float32)
        fan_in = np.array(widths)[:, None] * embedding.shape[1]
        self._in_reach = np.arange(fan_in.max()) < fan_in
        filters = (
            rng.normal(size=self._in_reach.shape) * self._in_reach / np.sqrt(fan_in)
        )
        self.filters = filters.astype(np.float32)
        self.bias = np.zeros(len(widths))
        self.readout = np.zeros(len(widths))
        self.offset = np.array([np.log(prior / (1 - prior))])

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text, or 0 for texts with no symbols."""
        chunks = self._chunked(texts)
        probs = np.zeros(len(texts))
        if len(chunks.symbols):
            max_responses = [
                responses.max(axis=2) for responses in self._responses(chunks.symbols)
            ]
            features = self._combined(
                self._rectified(np.concatenate(max_responses)), chunks
            )
            probs[chunks.counts > 0] = self._chance(features)
        return pa.array(probs)

    def fit(
        self, texts: pa.Array, labels: np.ndarray, n_steps: int, embedding_rate: float
    ) -> None:
        """Minimize cross-entropy loss on class-balanced mini-batches.

        Embeddings use plain SGD so that rare symbols barely change. With only one class there is
        nothing to learn and the model predicts that class; with no labels it is left unchanged.
        """
        class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        if len(class_indices) == 1:
            self.offset[0] = np.log1p(len(labels)) * (2 * labels[0] - 1)
        if len(class_indices) < 2:
            return
        weights = (self.filters, self.bias, self.readout, self.offset)
        moments = [np.zeros((2, *weight.shape)) for weight in weights]
        for step in range(1, n_steps + 1):
            batch = np.concatenate(
                [
                    self._random.choice(indices, _TEXTS_PER_CLASS)
                    for indices in class_indices
                ]
            )
            chunks = self._chunked(texts.take(batch))
            if not len(chunks.symbols):
                continue
            gradients, symbols, embedding_grads = self.gradients(chunks, labels[batch])
            lr_scale = min(1, 2 * (1 - step / n_steps))
            np.subtract.at(
                self.embedding, symbols, lr_scale * embedding_rate * embedding_grads
            )
            for weight, gradient, moment in zip(weights, gradients, moments):
                weight -= (
                    lr_scale
                    * _LEARNING_RATE
                    * _compute_adam_update(moment, gradient, step)
                )

    def gradients(
        self, chunks: Chunks, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute mean-loss gradients for filters, bias, readout, offset and active embeddings."""
        counts = chunks.counts[chunks.counts > 0]
        labels = labels[chunks.counts > 0]
        max_positions = np.concatenate(
            [responses.argmax(axis=2) for responses in self._responses(chunks.symbols)]
        )
        width = self.filters.shape[1] // self.embedding.shape[1]
        chunk_indices = np.arange(len(max_positions))[:, None, None]
        symbols = chunks.symbols[
            chunk_indices, max_positions[:, :, None] + np.arange(width)
        ]
        windows = self._embedded(symbols).reshape(*max_positions.shape, -1)
        activations = self._rectified((windows * self.filters).sum(axis=2))
        features = self._combined(activations, chunks)

        targets = np.where(labels == 1, 1 - _LABEL_SMOOTHING, _LABEL_SMOOTHING)
        errors = (self._chance(features) - targets) / len(labels)
        if self._combine == "mean":
            pool_weights = chunks.shares[:, None]
        else:
            is_max = activations == np.repeat(features, counts, axis=0)
            n_tied = np.add.reduceat(is_max, lengths_to_offsets(counts)[:-1])
            pool_weights = is_max / np.repeat(n_tied, counts, axis=0)
        response_grads = (
            np.repeat(errors, counts)[:, None]
            * self.readout
            * pool_weights
            * (activations > 0)
        )
        filter_grads = np.einsum("cf,cfx->fx", response_grads, windows) * self._in_reach
        gradients = [
            filter_grads,
            response_grads.sum(axis=0),
            errors @ features,
            errors.sum(keepdims=True),
        ]

        active = np.nonzero(response_grads)
        embedding_grads = (
            response_grads[active][:, None] * self.filters[active[1]]
        ).astype(np.float32)
        return (
            gradients,
            symbols[active],
            embedding_grads.reshape(-1, width, 1, self.embedding.shape[1]),
        )

    def _embedded(self, symbols: np.ndarray) -> np.ndarray:
        return sum(
            self.embedding.take(feature, axis=0)
            for feature in np.moveaxis(symbols, -1, 0)
        )

    def _responses(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution outputs of shape (chunk, filter, position) for each batch of chunks."""
        n_chunks = _POSITIONS_PER_BATCH // symbols.shape[1]
        embedding_dim = self.embedding.shape[1]
        for start in range(0, len(symbols), n_chunks):
            embedded = self._embedded(symbols[start : start + n_chunks])
            flattened = embedded.reshape(len(embedded), -1)
            windows = sliding_window_view(flattened, self.filters.shape[1], axis=1)[
                :, ::embedding_dim
            ]
            yield self.filters @ np.ascontiguousarray(windows).mT

    def _rectified(self, max_responses: np.ndarray) -> np.ndarray:
        return np.maximum(max_responses + self.bias, 0)

    def _combined(self, activations: np.ndarray, chunks: Chunks) -> np.ndarray:
        text_offsets = lengths_to_offsets(chunks.counts[chunks.counts > 0])[:-1]
        if self._combine == "mean":
            return np.add.reduceat(activations * chunks.shares[:, None], text_offsets)
        return np.maximum.reduceat(activations, text_offsets)

    def _chance(self, features: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            ((features * self.readout).sum(axis=1) + self.offset) / 2
        )


def _compute_adam_update(
    moments: np.ndarray, gradient: np.ndarray, step: int
) -> np.ndarray:
    for moment, beta, value in zip(moments, _ADAM_BETAS, (gradient, gradient**2)):
        moment += (1 - beta) * (value - moment)
    m_hat, v_hat = (
        moment / (1 - beta**step) for moment, beta in zip(moments, _ADAM_BETAS)
    )
    return m_hat / (np.sqrt(v_hat) + 1e-8)
