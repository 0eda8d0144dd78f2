"""A convolutional toxicity classifier over hashed words, with per-language thresholds.

A word's embedding is the sum of four rows of one embedding table: two for the word and two for its
stem, which its inflections share, so a single hash collision cannot alias either. Filters of
several widths are convolved over the words and max-pooled over the whole document, so a short
insult isn't diluted by a long text.

Max pooling propagates gradients to only a few words per text. To help it find the right ones, one
embedding dimension is initialised to each row's association with toxic texts in the sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.convnet import Chunks, ConvNet, compute_chunk_layout
from reelhouse.llm.examples import (
    SampleSize,
    get_consistent_labels,
    sample_labelled_texts,
)
from reelhouse.llm.texts import (
    SLICE_BYTES,
    flatten_bytes,
    apply_in_slices,
    get_lengths,
    mix64,
    find_true_runs,
)
from reelhouse.operators.batches import (
    slice_by_budget,
    flag_value_changes,
    register_module_by_value,
)
from reelhouse.operators.joins import lookup_join
from reelhouse.scratch import materialize

register_module_by_value(__name__)

SAMPLE_SIZE = SampleSize(max_rows=12_000, max_bytes=40 << 20)
N_STEPS = 400
DEFAULT_THRESHOLD = 0.5

_N_EMBEDDINGS = 1 << 19
_EMBEDDING_DIM = 8
_KERNEL_WIDTHS = [1, 2, 3, 4] * 4
_STRIDE = 64
_STEM_BYTES = 5
_SCORE_BINS = 1000
# Prior log-odds that an embedding row is unrelated to toxicity.
_EVIDENCE_SHRINKAGE = 8
# Total evidence at which a word is initially scored as toxic; no single row can reach it.
_EVIDENCE_SATURATION = 1.2
_WORD_BYTE_TABLE = np.array(
    [byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)]
)
_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: SampleSize = SAMPLE_SIZE,
    n_steps: int = N_STEPS,
    seed: int = 0,
) -> ConvNet:
    """Train the classifier on a sample of the labelled documents, capped at `sample_size`.

    `labels` has columns (doc_id, label), where 1 is toxic. Null and conflicting labels are ignored.
    With only one class, the model predicts that class; with no labels, it predicts non-toxic.
    """
    return fit_toxicity(
        *sample_labelled_texts(docs, labels, _to_valid_utf8("text"), sample_size),
        n_steps,
        seed,
    )


def fit_toxicity(
    texts: pa.Array, labels: np.ndarray, n_steps: int = N_STEPS, seed: int = 0
) -> ConvNet:
    unique_indices = _deduplicate_examples(texts, labels)
    texts = texts.take(unique_indices)
    labels = labels[unique_indices]
    embedding = np.zeros((_N_EMBEDDINGS, _EMBEDDING_DIM), np.float32)
    embedding[:, 0] = _compute_toxicity_evidence(texts, labels)
    model = ConvNet(
        word_chunks, embedding, _KERNEL_WIDTHS, "max", 0.01, np.random.default_rng(seed)
    )
    if len(np.unique(labels)) == 2:
        model.filters[:, ::_EMBEDDING_DIM] = np.eye(1, max(_KERNEL_WIDTHS))
        model.readout[:] = -model.offset / (_EVIDENCE_SATURATION * len(_KERNEL_WIDTHS))
    model.fit(texts, labels, n_steps, embedding_rate=0.002)
    return model


def toxicity_score(text: Column | str, model: ConvNet) -> Column:
    """Return the probability that a text is toxic, based only on its words; 0 if it has none."""
    return apply_in_slices(
        model.probabilities, "double", _to_valid_utf8(text), slice_size=1 << 19
    )


def compute_language_thresholds(
    scored: DataFrame, labels: DataFrame, min_per_class: int = 5
) -> DataFrame:
    """Compute (lang, threshold, n_labelled) from all labelled (doc_id, lang, score) rows.

    Each language's threshold, in steps of 0.001, minimises the sum of the false negative and false
    positive rates. Ties go to the threshold closest to the default. Null languages and languages
    with fewer than `min_per_class` labels in either class are excluded.
    """
    labelled = scored.select("doc_id", "lang", "score").join(
        get_consistent_labels(labels), "doc_id"
    )
    score_bin = F.floor(F.col("score") * _SCORE_BINS).alias("step")
    bins = labelled.filter(F.isnotnull("lang")).groupBy("lang", score_bin)
    bins = bins.agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )

    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("step"))
    n_toxic, n_clean = (F.sum(name).over(lang_window) for name in ("toxic", "clean"))
    true_pos, false_pos = (F.sum(name).over(desc_window) for name in ("toxic", "clean"))
    # Every threshold from just above the next lower score up to this one flags the same texts.
    lower_bound = F.lead("step", default=-1).over(desc_window) + 1
    default_bin = F.lit(DEFAULT_THRESHOLD * _SCORE_BINS)
    candidates = bins.select(
        "lang",
        (F.try_divide(false_pos, n_clean) - F.try_divide(true_pos, n_toxic)).alias(
            "loss"
        ),
        (F.least("step", F.greatest(lower_bound, default_bin)) / _SCORE_BINS).alias(
            "threshold"
        ),
        (n_toxic + n_clean).alias("n_labelled"),
        F.least(n_toxic, n_clean).alias("n_rarer"),
    )
    sort_key = F.struct(
        "loss", F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    eligible_by_lang = candidates.filter(
        F.col("n_rarer") >= max(min_per_class, 1)
    ).groupBy("lang")
    return eligible_by_lang.agg(
        F.min_by("threshold", sort_key).alias("threshold"),
        F.max("n_labelled").alias("n_labelled"),
    )


def flag_toxic(docs: DataFrame, model: ConvNet, labels: DataFrame) -> DataFrame:
    """Return (doc_id, lang, score, threshold, flagged) per row, with thresholds tuned on `labels`.

    The `lang` column selects the threshold and does not affect the score. A language that is null
    or has too few labels uses the default threshold.
    """
    score = toxicity_score("text", model).alias("score")
    scored = materialize(docs.select("doc_id", "lang", score), "toxicity")
    thresholds = materialize(compute_language_thresholds(scored, labels), "thresholds")
    joined = lookup_join(scored, thresholds, ["lang"], "left")
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    flagged = (F.col("score") >= threshold).alias("flagged")
    return joined.select(*scored.columns, threshold.alias("threshold"), flagged)


def word_chunks(texts: pa.Array) -> Chunks:
    """Split texts into hashed-word chunks overlapping by max kernel width - 1. Row 0 is padding."""
    embedding_rows, text_offsets = _words(texts)
    counts, shares, starts = compute_chunk_layout(np.diff(text_offsets), _STRIDE)
    starts += np.repeat(text_offsets[:-1], counts)
    word_idx = starts[:, None] + np.arange(_STRIDE + max(_KERNEL_WIDTHS) - 1)
    word_idx[word_idx >= np.repeat(text_offsets[1:], counts)[:, None]] = len(
        embedding_rows
    )
    return Chunks(
        np.pad(embedding_rows, [(0, 1), (0, 0)]).take(word_idx, axis=0), counts, shares
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding row indices of all words, and each text's offset into them."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts), b" " * 8)
    starts, ends = find_true_runs(_is_word_byte(data))
    return _hash_to_embedding_rows(data, starts, ends), starts.searchsorted(offsets)


def _to_valid_utf8(text: Column | str) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes. ASCII, Latin-1 and U+2000-U+203F punctuation separates words."""
    in_word = _WORD_BYTE_TABLE.take(data)
    latin1_idx = np.flatnonzero(data == 0xC2)
    general_idx = np.flatnonzero(data == 0xE2)
    in_word[latin1_idx[:, None] + np.arange(2)] = False
    in_word[general_idx[data[general_idx + 1] == 0x80, None] + np.arange(3)] = False
    return in_word


def _hash_to_embedding_rows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each word (by length and first and last eight bytes) and its stem to two rows each."""
    byte_windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    lengths = ends - starts
    mask = _PREFIX_MASKS[np.minimum(lengths, 8)]
    head = byte_windows[starts] & mask
    tail = byte_windows[np.maximum(ends - 8, starts)] & mask
    word_hash = mix64(mix64(head) + tail + lengths.view(np.uint64))
    stem_hash = mix64(head & _PREFIX_MASKS[_STEM_BYTES])
    hashes = [word_hash >> 32, word_hash, stem_hash >> 32, stem_hash]
    return np.stack(
        [(h & _N_EMBEDDINGS - 1).astype(np.int32) for h in hashes], axis=1
    ).clip(1)


def _deduplicate_examples(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return the indices of the examples that remain after dropping near-duplicates.

    A near-duplicate shares its label and its min or max word trigram hash with an earlier example.
    Duplicates of a toxic text would make all its rare words look toxic.
    """
    seen, unique_indices = set(), []
    for text_slice in slice_by_budget(get_lengths(texts), SLICE_BYTES):
        embedding_rows, offsets = _words(texts[text_slice])
        for i, words in enumerate(
            np.split(embedding_rows[:, 0], offsets[1:-1]), text_slice.start
        ):
            words = np.pad(words.astype(np.uint64), (0, 3))
            trigram_hashes = mix64(
                words[:-2] << 40 | words[1:-1] << 20 | words[2:] | 1 << 63
            )
            fingerprints = {
                (labels[i], trigram_hashes.min()),
                (labels[i], trigram_hashes.max()),
            }
            if seen.isdisjoint(fingerprints):
                unique_indices.append(i)
            seen |= fingerprints
    return np.array(unique_indices, np.int64)


def _compute_toxicity_evidence(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Score each embedding row's association with toxicity from 0 to 1, weighted by confidence."""
    doc_freq = np.zeros((2, _N_EMBEDDINGS))
    for text_slice in slice_by_budget(get_lengths(texts), SLICE_BYTES):
        chunks = word_chunks(texts[text_slice])
        text_idx = np.repeat(np.arange(len(labels))[text_slice], chunks.counts)
        pair_keys = np.sort(
            text_idx[:, None, None] * _N_EMBEDDINGS + chunks.symbols, axis=None
        )
        text_idx, row_idx = np.divmod(
            pair_keys[flag_value_changes(pair_keys)], _N_EMBEDDINGS
        )
        np.add.at(doc_freq, (labels[text_idx], row_idx), row_idx > 0)
    n_clean, n_toxic = doc_freq
    if not (n_clean.any() and n_toxic.any()):
        return np.zeros(_N_EMBEDDINGS)
    base_rate = n_toxic.sum() / doc_freq.sum()
    rate = (n_toxic + 0.1 * base_rate) / (n_toxic + n_clean + 0.1)
    llr = n_toxic * np.log(rate / base_rate) + n_clean * np.log(
        (1 - rate) / (1 - base_rate)
    )
    posterior = 0.5 + 0.5 * np.tanh((llr - _EVIDENCE_SHRINKAGE) / 2)
    return posterior * np.maximum(rate - base_rate, 0) / (1 - base_rate)
