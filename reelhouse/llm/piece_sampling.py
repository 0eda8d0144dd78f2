"""Reproducible, lossless sampling of SentencePiece segmentations.

Uses forward filtering and backward sampling over the lattice of all segmentations of a text. The
forward pass sums the weights of all paths to each position. The backward pass then draws each piece
by its share of that sum, which samples a full path in proportion to its weight. Each draw depends
only on the row key, seed and position, so results are unaffected by partitioning or task retries.

The lattice splits into independent segments wherever a pair of adjacent bytes occurs in no piece,
such as between words. The forward pass runs once per distinct segment.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelhouse.llm.texts import (
    to_binary_array,
    is_continuation_byte,
    flatten_bytes,
    apply_in_slices,
    get_lengths,
    lengths_to_offsets,
    mix64,
)
from reelhouse.operators.batches import (
    flag_value_changes,
    concat_ranges,
    find_run_starts,
    register_module_by_value,
)

register_module_by_value(__name__)

SMOOTHING = 0.5
# Force a piece boundary in long segments after about this many bytes.
MAX_SEGMENT_LENGTH = 1024

_SPACE_MARK = "▁"
_REPLACEMENT_BYTES = "�".encode()
_LATTICE_BYTES = 1 << 20
_PROBABILITY_SCALE = 1 << 32
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class _Lattice(NamedTuple):
    """Lattice edges grouped by end node. `first_edge` is -1 for start nodes."""

    first_edge: np.ndarray
    length: np.ndarray
    piece: np.ndarray
    cumulative_chance: np.ndarray


class PieceModel:
    """The vocabulary of a SentencePiece model file, which must have byte fallback enabled.

    Unigram models provide piece probabilities. BPE models only rank their pieces, so probabilities
    are assigned by Zipf's law. Texts are never normalised, since that would lose information.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, self._byte_ids.tolist())):
            raise ValueError(
                f"{path} has no byte fallback, so it can't spell every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_pieces = {
            i: model.id_to_piece(i).replace(_SPACE_MARK, " ").encode()
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        byte_pieces = {
            i: bytes([byte]) for byte, i in enumerate(self._byte_ids.tolist())
        }
        surfaces = {**regular_pieces, **byte_pieces, model.unk_id(): _REPLACEMENT_BYTES}
        scores = np.array([model.get_score(i) for i in ids])
        zipf = 1 / np.arange(1, len(ids) + 1)

        self.surfaces = pa.array([surfaces.get(i, b"") for i in ids], pa.binary())
        self.log_probabilities = (
            np.log(zipf / zipf.sum()) if (scores % 1 == 0).all() else scores
        )
        self.prefix = (
            b" " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else b""
        )
        self._unknown_id = model.unk_id()
        self._is_character = np.array(
            [len(regular_pieces.get(i, b"").decode()) == 1 for i in ids]
        )
        self._index_pieces(regular_pieces)

    def sample(self, texts: pa.Array, seeds: np.ndarray, smoothing: float) -> pa.Array:
        """Sample one list of piece ids per text, weighted by `probability ** smoothing`."""
        prefixed = pc.binary_join_element_wise(self.prefix, texts, b"")
        data, offsets = flatten_bytes(
            pc.if_else(get_lengths(texts) > 0, prefixed, texts)
        )
        boundaries = self._cuts(data, offsets)
        rng_states = (
            seeds.view(np.uint64) - offsets[:-1].view(np.uint64) * _SPLITMIX_GAMMA
        )
        rng_states = np.repeat(rng_states, np.diff(boundaries.searchsorted(offsets)))
        segments = to_binary_array(data, boundaries)
        sampled_ids = np.full(len(data), -1, np.int32)
        batch_starts = np.flatnonzero(
            flag_value_changes(boundaries[:-1] // (2 * _LATTICE_BYTES))
        )
        for batch in map(slice, batch_starts, [*batch_starts[1:], len(segments)]):
            encoded = segments[batch].dictionary_encode()
            lattice, last_nodes = self._filter_forward(encoded.dictionary, smoothing)
            nodes = last_nodes[np.asarray(encoded.indices)]
            _sample_backward(
                lattice, nodes, boundaries[1:][batch], rng_states[batch], sampled_ids
            )
        starts = np.flatnonzero(sampled_ids >= 0)
        list_offsets = pa.array(starts.searchsorted(offsets), pa.int32())
        return pa.ListArray.from_arrays(
            list_offsets, sampled_ids[starts], mask=texts.is_null()
        )

    def spell(self, pieces: pa.Array) -> pa.Array:
        """Decode each list of piece ids to bytes."""
        ids = np.asarray(pieces.flatten().fill_null(-1))
        in_vocab = (ids >= 0) & (ids < len(self.surfaces))
        surfaces = self.surfaces.take(np.where(in_vocab, ids, self._unknown_id))
        list_offsets = pa.array(lengths_to_offsets(get_lengths(pieces)), pa.int32())
        surface_lists = pa.ListArray.from_arrays(
            list_offsets, surfaces, mask=pieces.is_null()
        )
        texts = pc.binary_join(surface_lists, b"").to_pylist()
        return pa.array(
            [text and text.removeprefix(self.prefix) for text in texts], pa.binary()
        )

    def _index_pieces(self, regular_pieces: dict[int, bytes]) -> None:
        """Build a trie in which transition n - 1, keyed by 256 * parent + byte, leads to node n."""
        transitions, piece_by_node = {}, {}
        self._joinable = np.zeros((256, 256), bool)
        for piece, surface in regular_pieces.items():
            node = 0
            for byte in surface:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            piece_by_node[node] = piece
            self._joinable[list(surface[:-1]), list(surface[1:])] = True
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.array(
            [piece_by_node.get(n, -1) for n in range(len(transitions) + 1)], np.int32
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        for i in np.flatnonzero(np.diff(boundaries) > MAX_SEGMENT_LENGTH):
            forced_splits = np.arange(
                boundaries[i], boundaries[i + 1], MAX_SEGMENT_LENGTH
            )[1:]
            for _ in range(3):
                forced_splits -= is_continuation_byte(data[forced_splits])
            is_boundary[forced_splits] = True
        return np.flatnonzero(is_boundary)

    def _edges(self, data: np.ndarray, is_text: np.ndarray) -> list[np.ndarray]:
        """Return (end, length, id) per matching piece, with byte fallback for unknown characters."""
        starts = np.flatnonzero(is_text & ~is_continuation_byte(data))
        nodes = np.zeros(len(starts), np.int64)
        edges = []
        needs_fallback = is_text.copy()
        while len(starts):
            length = len(edges) + 1
            nodes = self._steps.get_indexer(256 * nodes + data[starts + length - 1]) + 1
            matched = np.flatnonzero(self._piece_at[nodes] >= 0)
            positions = starts[matched]
            pieces = self._piece_at[nodes[matched]]
            edges.append(
                (positions + length, np.full(len(positions), length, np.int16), pieces)
            )
            needs_fallback[
                positions[self._is_character[pieces], None] + np.arange(length)
            ] = False
            active = np.flatnonzero((nodes > 0) & is_text[starts + length])
            starts, nodes = starts[active], nodes[active]
        fallback_idx = np.flatnonzero(needs_fallback)
        edges.append(
            (
                fallback_idx + 1,
                np.ones(len(fallback_idx), np.int16),
                self._byte_ids[data[fallback_idx]],
            )
        )
        return [np.concatenate(column) for column in zip(*edges)]

    def _filter_forward(
        self, segments: pa.Array, smoothing: float
    ) -> tuple[_Lattice, np.ndarray]:
        """Run the forward pass and return the lattice and the last node of each segment."""
        data, offsets = flatten_bytes(segments, b" ")
        last_nodes = offsets[1:] - 1
        is_text = np.ones(len(data), bool)
        is_text[last_nodes] = False
        depth = concat_ranges(
            np.zeros(len(segments), np.int64), np.diff(offsets)
        ).astype(np.uint16)

        end, length, piece = self._edges(data, is_text)
        order = np.argsort(end, kind="stable")
        order = order[np.argsort(depth[end[order]], kind="stable")]
        end = end[order]
        length = length[order]
        piece = piece[order]

        is_first_edge = flag_value_changes(end)
        log_weight = smoothing * self.log_probabilities[piece]
        log_total = np.zeros(len(data))
        layer_starts = np.flatnonzero(flag_value_changes(depth[end]))
        for layer in map(slice, layer_starts, [*layer_starts[1:], len(end)]):
            log_weight[layer] += log_total[end[layer] - length[layer]]
            run_starts = np.flatnonzero(is_first_edge[layer])
            log_total[end[layer][run_starts]] = np.logaddexp.reduceat(
                log_weight[layer], run_starts
            )

        # Fixed-point sums are exact, so a node's probabilities don't depend on other segments.
        scaled_probs = (
            np.exp(log_weight - log_total[end]) * _PROBABILITY_SCALE
        ).astype(np.int64)
        cumulative = np.cumsum(scaled_probs)
        cumulative -= (cumulative - scaled_probs)[find_run_starts(is_first_edge)]
        cumulative[np.append(is_first_edge[1:], True)] = _PROBABILITY_SCALE
        first_edge = np.full(len(data), -1)
        first_edge[end[is_first_edge]] = np.flatnonzero(is_first_edge)
        return _Lattice(first_edge, length, piece, cumulative), last_nodes


def sample_pieces(
    text: Column,
    key: Column,
    model: PieceModel,
    seed: int = 0,
    smoothing: float = SMOOTHING,
) -> Column:
    """Return the piece ids of a sampled segmentation. Use a different `seed` per training epoch.

    A segmentation is sampled in proportion to the product of its piece probabilities raised to
    `smoothing`: 0 samples uniformly, and a large value gives the most likely one. Null text returns
    null and empty text returns an empty array. Rows with the same key and text get the same pieces,
    and null is a valid key. Out-of-vocabulary characters are encoded with byte fallback, as is the
    character that SentencePiece uses to mark spaces.
    """

    def sample(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        return model.sample(texts, np.asarray(seeds), smoothing)

    return _apply_seeded_sampler(sample, "array<int>", text, key, seed)


def sample_and_verify_pieces(
    text: Column,
    key: Column,
    model: PieceModel,
    seed: int = 0,
    smoothing: float = SMOOTHING,
) -> Column:
    """Return (piece_ids, lossless): `sample_pieces` plus a round-trip check in the same task."""

    def sample(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        pieces = model.sample(texts, np.asarray(seeds), smoothing)
        lossless = pc.equal(model.spell(pieces), texts).fill_null(texts.is_null())
        return pa.StructArray.from_arrays([pieces, lossless], ["piece_ids", "lossless"])

    return _apply_seeded_sampler(
        sample, "struct<piece_ids: array<int>, lossless: boolean>", text, key, seed
    )


def decode_pieces(pieces: Column, model: PieceModel) -> Column:
    """Decode piece ids to text, keeping nulls. Drop control ids and map unknown ids to U+FFFD."""
    return apply_in_slices(model.spell, "binary", pieces).cast("string")


def _apply_seeded_sampler(
    sampler: Callable, return_type: str, text: Column, key: Column, seed: int
) -> Column:
    seeds = F.xxhash64(key, F.lit(seed).cast("long"))
    return apply_in_slices(
        sampler, return_type, text.cast("binary"), seeds, slice_size=_LATTICE_BYTES
    )


def _sample_backward(
    lattice: _Lattice,
    nodes: np.ndarray,
    positions: np.ndarray,
    rng_states: np.ndarray,
    sampled_ids: np.ndarray,
) -> None:
    """Sample paths backward from `nodes`, whose byte offsets are given by `positions`.

    Each piece id is written to `sampled_ids` in place, at the piece's start offset.
    """
    edges = lattice.first_edge[nodes]
    while len(edges):
        draws = (
            mix64(rng_states + positions.view(np.uint64) * _SPLITMIX_GAMMA) >> 32
        ).view(np.int64)
        pending = np.flatnonzero(draws >= lattice.cumulative_chance[edges])
        while len(pending):
            edges[pending] += 1
            pending = pending[
                draws[pending] >= lattice.cumulative_chance[edges[pending]]
            ]
        lengths = lattice.length[edges]
        nodes = nodes - lengths
        positions = positions - lengths
        sampled_ids[positions] = lattice.piece[edges]
        edges = lattice.first_edge[nodes]
        active = np.flatnonzero(edges >= 0)
        edges = edges[active]
        nodes = nodes[active]
        positions = positions[active]
        rng_states = rng_states[active]
