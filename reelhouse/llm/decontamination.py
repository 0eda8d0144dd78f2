"""Detect benchmark contamination in training documents.

Each task splits its documents into shards and builds a word-level FM-index per shard. Every
benchmark window (word n-gram) is looked up by backward search, and overlapping matches are merged
into removal spans. Matching is exact, and documents are never shuffled.

A word is a run of digits, letters and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.fm_index import FmIndex
from reelhouse.llm.texts import (
    to_binary_array,
    is_continuation_byte,
    flatten_bytes,
    apply_in_slices,
    lengths_to_offsets,
    find_true_runs,
    to_utf8_bytes,
)
from reelhouse.operators.batches import (
    slice_by_budget,
    concat_ranges,
    register_module_by_value,
)
from reelhouse.scratch import materialize, materialize_with_metrics

register_module_by_value(__name__)

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 16 << 20

_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_CONTAMINATION_SCHEMA = (
    f"struct<n_words: long, spans: {_SPANS_SCHEMA}, item_ids: array<string>>"
)
# Maps word bytes to lowercase and delimiter bytes to 0.
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        bytes([b]).lower()[0] if b > 0x7F or bytes([b]).isalnum() else 0
        for b in range(256)
    ],
    np.uint8,
)


class _TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts; `firsts` holds each text's word offset."""

    vocabulary: pa.Array
    codes: np.ndarray
    firsts: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (document, n_words, n_hit, spans, item_ids) per row; `document` is the input row.

    A window is `window_words` consecutive words of a benchmark item (item_id, text), or the whole
    item if it is shorter. `spans` are the maximal runs of words covered by matching windows, given
    as both word and code point offsets with exclusive ends. `item_ids` are the distinct ids of the
    matched items, sorted as strings.

    Null texts have no words. Items with a null id are matched but not listed, duplicate items count
    once, and an empty benchmark matches nothing. The benchmark is sent to the executors in blocks
    of about `block_bytes` of text, with one pass over the documents per block.
    Rows with null or duplicate ids are all searched, long texts are not truncated, and empty input
    produces empty output.
    """
    results = docs.select(F.struct("*").alias("document"))
    for block_idx, (item_ids, items) in enumerate(
        _iter_benchmark_blocks(benchmark, block_bytes)
    ):
        search = partial(
            _search_shard, item_ids=item_ids, items=items, window_words=window_words
        )
        contamination = apply_in_slices(
            search,
            _CONTAMINATION_SCHEMA,
            to_utf8_bytes("document.text"),
            slice_size=shard_bytes,
        )
        if block_idx:
            results = materialize(results, "leaks").withColumn("more", contamination)
            contamination = _combined(F.col("leaks"), F.col("more"))
        results = results.select("document", contamination.alias("leaks"))
    n_hit = F.aggregate(
        "leaks.spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end_word"] - span["first_word"],
    )
    return results.select(
        "document",
        "leaks.n_words",
        n_hit.alias("n_hit"),
        "leaks.spans",
        "leaks.item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows that match no benchmark window, preserving all columns."""
    return (
        find_contamination(docs, benchmark, window_words)
        .filter("n_hit = 0")
        .select("document.*")
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the contaminated spans from a text so the rest of the document can be kept."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(text)))
    parts = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.when(F.isnotnull(text), F.array_join(parts, ""))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[tuple[pa.Array, _TokenizedTexts]]:
    """Yield the tokenized benchmark in one or more blocks of about `block_bytes`."""
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    item_bytes = F.octet_length("text") + F.octet_length(to_utf8_bytes("item_id"))
    items, metrics = materialize_with_metrics(
        items, "benchmark", n_bytes=F.sum(item_bytes)
    )
    n_blocks = max(math.ceil((metrics["n_bytes"] or 0) / block_bytes), 1)
    for block_idx in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_idx
        )
        item_ids, texts = (
            column.combine_chunks() for column in block.toArrow().columns
        )
        yield item_ids, _tokenize(*flatten_bytes(texts, b" "))[0]


def _tokenize(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[_TokenizedTexts, np.ndarray, np.ndarray]:
    """Split `data` into words and return them with their start and end byte offsets."""
    normalized = _BYTE_NORMALIZATION_TABLE.take(data)
    in_word = normalized != 0
    starts, ends = find_true_runs(in_word)
    encoded = to_binary_array(
        normalized[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    words = _TokenizedTexts(
        encoded.dictionary, np.asarray(encoded.indices), starts.searchsorted(offsets)
    )
    return words, starts, ends


def _search_shard(
    texts: pa.Array, item_ids: pa.Array, items: _TokenizedTexts, window_words: int
) -> pa.Array:
    data, offsets = flatten_bytes(texts, b" ")
    words, starts, ends = _tokenize(data, offsets)
    n_texts = len(texts)
    n_items = max(len(item_ids), 1)

    # Index positions include one separator after each text.
    text_starts = words.firsts + np.arange(n_texts + 1)
    match_ends = np.zeros(text_starts[-1], np.int64)
    text_item_pairs = np.empty(0, np.int64)
    for positions, lengths, item_idx in _find_window_matches(
        words, items, window_words
    ):
        np.maximum.at(match_ends, positions, positions + lengths)
        text_idx = text_starts.searchsorted(positions, "right") - 1
        text_item_pairs = np.union1d(text_item_pairs, text_idx * n_items + item_idx)

    span_starts, span_ends = find_true_runs(
        np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    )
    text_idx = text_starts.searchsorted(span_starts, "right") - 1
    continuation_idx = np.flatnonzero(is_continuation_byte(data))

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        n_skipped = continuation_idx.searchsorted(
            byte_offsets
        ) - continuation_idx.searchsorted(offsets[text_idx])
        return byte_offsets - offsets[text_idx] - n_skipped

    spans = {
        "first_word": span_starts - text_starts[text_idx],
        "end_word": span_ends - text_starts[text_idx],
        "start": to_char_offsets(starts[span_starts - text_idx]),
        "end": to_char_offsets(ends[span_ends - text_idx - 1]),
    }
    contamination = {
        "n_words": np.diff(words.firsts),
        "spans": _group_by_text(
            pa.record_batch(spans).to_struct_array(), text_idx, n_texts
        ),
        "item_ids": _collect_item_ids(
            item_ids, *np.divmod(text_item_pairs, n_items), n_texts
        ),
    }
    return pa.record_batch(contamination).to_struct_array()


def _find_window_matches(
    words: _TokenizedTexts, items: _TokenizedTexts, window_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the position, length and item index of every window match, in bounded batches."""
    separator, unknown = 1, len(words.vocabulary) + 2
    index = FmIndex(
        np.insert(words.codes + 2, words.firsts[1:], separator), unknown + 1
    )
    shard_codes = pc.index_in(items.vocabulary, words.vocabulary).fill_null(unknown - 2)
    symbols = np.asarray(shard_codes)[items.codes] + 2

    n_words = np.diff(items.firsts)
    lengths = np.minimum(n_words, window_words)
    n_windows = np.where(n_words > 0, n_words - lengths + 1, 0)
    for item_batch in slice_by_budget(n_windows):
        item_idx = np.repeat(np.arange(len(n_words))[item_batch], n_windows[item_batch])
        ends = concat_ranges(
            items.firsts[item_batch] + lengths[item_batch], n_windows[item_batch]
        )
        low, high = index.search(symbols, ends, lengths[item_idx])
        for window_batch in slice_by_budget(high - low):
            counts = high[window_batch] - low[window_batch]
            rows, inverse = np.unique(
                concat_ranges(low[window_batch], counts), return_inverse=True
            )
            matched_items = np.repeat(item_idx[window_batch], counts)
            yield index.locate(rows)[inverse], lengths[matched_items], matched_items


def _collect_item_ids(
    item_ids: pa.Array, text_idx: np.ndarray, item_idx: np.ndarray, n_texts: int
) -> pa.Array:
    """Return the sorted, distinct ids of the items matched in each text."""
    matches = pa.table({"text": text_idx, "id": item_ids.take(item_idx)}).drop_null()
    matches = matches.group_by(["text", "id"]).aggregate([])
    matches = matches.sort_by([("text", "ascending"), ("id", "ascending")])
    return _group_by_text(
        matches["id"].combine_chunks(), np.asarray(matches["text"]), n_texts
    )


def _group_by_text(values: pa.Array, text_idx: np.ndarray, n_texts: int) -> pa.Array:
    offsets = text_idx.searchsorted(np.arange(n_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _combined(left: Column, right: Column) -> Column:
    """Merge a document's contamination results from two benchmark blocks."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged = last.withField(
            "end_word", F.greatest(last["end_word"], span["end_word"])
        )
        merged = merged.withField("end", F.greatest(last["end"], span["end"]))
        extended = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged)
        can_merge = span["first_word"] <= last["end_word"]
        return F.when(can_merge, extended).otherwise(F.array_append(acc, span))

    spans = F.sort_array(F.concat(left["spans"], right["spans"]))
    return F.struct(
        left["n_words"].alias("n_words"),
        F.aggregate(spans, F.array().cast(_SPANS_SCHEMA), merge_span).alias("spans"),
        F.sort_array(F.array_union(left["item_ids"], right["item_ids"])).alias(
            "item_ids"
        ),
    )
