"""Substring deduplication against earlier documents using relative Lempel-Ziv parsing.

A document's reference consists of all blocks of all documents with a lower doc_id. Only blocks that
share a full window with the document can produce a long factor, and `block_index` finds one such
block per shared window. Those blocks are joined to the document, which is then greedily factorized
against their words. Long factors are duplicate spans. A greedy parse can split a duplicate across
factors, so windows that cross a factor boundary are checked as well.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.block_index import (
    WINDOWS_PER_BLOCK,
    BUCKET_BYTES,
    FANOUT,
    find_block_links,
)
from reelhouse.llm.texts import apply_in_slices, find_true_runs, to_utf8_bytes
from reelhouse.operators.batches import register_module_by_value
from reelhouse.operators.joins import broadcast_if_small, lookup_join
from reelhouse.scratch import materialize
from reelhouse.session import shuffle_cleanup

register_module_by_value(__name__)

WINDOW_WORDS = 13

# Long documents are parsed in sections of this many blocks, each against its own references.
_BLOCKS_PER_SECTION = 64
_N_VARIANTS = 1 << 16
_TEXT_KEY_COLUMNS = ["doc_id", "variant"]
_REFERENCE_COLUMNS = ["reference_doc_id", "reference_variant", "reference_block"]
_RESULT_SCHEMA = (
    "struct<n_words: long, n_removed: long,"
    " spans: array<struct<first_word: long, end_word: long>>, kept: binary>"
)
_SPANS_TYPE = pa.list_(
    pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())])
)


def remove_duplicate_substrings(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
    fanout: int = FANOUT,
) -> DataFrame:
    """Return (doc_id, n_words, n_removed, spans, kept_text) for each row.

    Words are split on ASCII whitespace and compared without normalization; null text has no words.
    A word is removed if it falls in a window of `window_words` consecutive words that also occurs
    in the original text of a document with a lower doc_id. `spans` holds the removed ranges as word
    offsets (end exclusive), and `kept_text` is the remaining words joined by spaces.

    Rows with the same id don't affect each other. Rows with a null id have no position in the
    ordering, so no words are removed from them. `bucket_bytes` and `fanout` size the index and do
    not affect the result. Other columns are ignored, long texts are read in full, and empty input
    produces empty output.
    """
    # Salt the key with a text hash to avoid skew when many different texts share an id.
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.pmod(F.xxhash64("text"), _N_VARIANTS).alias("variant"),
        to_utf8_bytes("text").alias("text"),
    )
    section = F.expr(f"block DIV {_BLOCKS_PER_SECTION}").alias("section")
    with shuffle_cleanup(docs.sparkSession):
        links = find_block_links(
            texts.filter(F.isnotnull("doc_id")), window_words, bucket_bytes, fanout
        )
        links = materialize(
            links.select(*_TEXT_KEY_COLUMNS, section, *_REFERENCE_COLUMNS).distinct(),
            "block-links",
        )
        blocks = materialize(
            _extract_referenced_blocks(texts, links, window_words), "reference-blocks"
        )

    references = lookup_join(links, blocks, _REFERENCE_COLUMNS).groupBy(
        *_TEXT_KEY_COLUMNS
    )
    references = references.agg(
        F.collect_list(F.struct("section", "passage")).alias("references")
    )
    parsed = apply_in_slices(
        partial(_deduplicate_texts, window_words=window_words),
        _RESULT_SCHEMA,
        "text",
        "references",
    )
    result = texts.join(references, _TEXT_KEY_COLUMNS, "left").select(
        "doc_id", parsed.alias("parsed")
    )
    result = result.select("doc_id", "parsed.*")
    return result.withColumn("kept_text", F.col("kept").cast("string")).drop("kept")


class SuffixAutomaton:
    """A suffix automaton that matches exactly the contiguous word sequences in the given blocks."""

    def __init__(self, blocks: Iterable[list[bytes]]):
        transitions = [{}]
        suffix_links = [-1]
        lengths = [0]
        last = 0
        for block in blocks:
            # None is a sentinel that equals no word, so matches cannot cross block boundaries.
            for word in (*block, None):
                state, last = last, len(transitions)
                transitions.append({})
                suffix_links.append(0)
                lengths.append(lengths[state] + 1)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = suffix_links[state]
                if state < 0:
                    continue
                if lengths[target] == lengths[state] + 1:
                    suffix_links[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                suffix_links.append(suffix_links[target])
                lengths.append(lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word], state = clone, suffix_links[state]
        self._moves = transitions

    def match_end(self, words: list[bytes], start: int, limit: int) -> int:
        """Return the exclusive end of the longest match from `start`, capped at `limit`."""
        transitions, state = self._moves, 0
        while start < limit and (state := transitions[state].get(words[start])):
            start += 1
        return start


def find_duplicate_spans(
    words: list[bytes], reference: SuffixAutomaton, window_words: int
) -> Iterator[tuple[int, int]]:
    """Yield possibly overlapping spans that cover exactly the windows found in `reference`."""
    start, n_words = 0, len(words)
    end = reference.match_end(words, start, n_words)
    while start + window_words <= n_words:
        next_start = max(end, start + 1)
        next_end = reference.match_end(words, next_start, n_words)
        if is_long_factor := end - start >= window_words:
            yield start, end
        # A matching window that starts inside this factor cannot extend past the next factor.
        may_cross_boundary = next_end - start > window_words
        if may_cross_boundary and not (
            is_long_factor and next_end - next_start >= window_words
        ):
            min_start = max(start, end - window_words) + 1
            for window_start in range(min_start, min(end, next_end - window_words + 1)):
                window_end = window_start + window_words
                if reference.match_end(words, window_start, window_end) == window_end:
                    yield window_start, window_end
        start, end = next_start, next_end


def _extract_referenced_blocks(
    texts: DataFrame, links: DataFrame, window_words: int
) -> DataFrame:
    """Extract the `passage` of each referenced block once, however many links point to it."""

    def extract_passages(source_texts: pa.Array, block_ids: pa.Array) -> pa.Array:
        block_size = WINDOWS_PER_BLOCK + window_words - 1
        passages = []
        for text, blocks in zip(source_texts.to_pylist(), block_ids.to_pylist()):
            words, starts = text.split(), [
                block * WINDOWS_PER_BLOCK for block in blocks
            ]
            passages.append(
                [b" ".join(words[start : start + block_size]) for start in starts]
            )
        return pa.array(passages, pa.list_(pa.binary()))

    referenced = (
        links.select(*_REFERENCE_COLUMNS)
        .toDF(*_TEXT_KEY_COLUMNS, "block")
        .groupBy(*_TEXT_KEY_COLUMNS)
    )
    referenced = materialize(
        referenced.agg(F.collect_set("block").alias("blocks")), "wanted-blocks"
    )
    sources = texts.join(broadcast_if_small(referenced), _TEXT_KEY_COLUMNS)
    sources = sources.withColumn(
        "passages", apply_in_slices(extract_passages, "array<binary>", "text", "blocks")
    )
    blocks = sources.select(
        *_TEXT_KEY_COLUMNS, F.inline_outer(F.arrays_zip("blocks", "passages"))
    )
    return blocks.toDF(*_REFERENCE_COLUMNS, "passage").distinct()


def _deduplicate_texts(
    texts: pa.Array, references: pa.Array, window_words: int
) -> pa.Array:
    n_words = []
    n_removed = []
    spans = []
    kept_texts = []
    for text, text_references in zip(texts.to_pylist(), references.to_pylist()):
        words = text.split()
        removed_spans = (
            _find_spans_to_remove(words, text_references, window_words)
            if text_references
            else []
        )
        bounds = [0, *[bound for span in removed_spans for bound in span], len(words)]
        kept_runs = [
            words[start:end]
            for start, end in zip(bounds[::2], bounds[1::2])
            if start < end
        ]
        n_words.append(len(words))
        n_removed.append(len(words) - sum(map(len, kept_runs)))
        spans.append(removed_spans)
        kept_texts.append(b" ".join(map(b" ".join, kept_runs)))
    columns = [n_words, n_removed, pa.array(spans, _SPANS_TYPE), kept_texts]
    return pa.StructArray.from_arrays(
        columns, ["n_words", "n_removed", "spans", "kept"]
    )


def _find_spans_to_remove(
    words: list[bytes], references: list[dict], window_words: int
) -> list[tuple[int, int]]:
    passages_by_offset = defaultdict(set)
    section_size = _BLOCKS_PER_SECTION * WINDOWS_PER_BLOCK
    for reference in references:
        passages_by_offset[reference["section"] * section_size].add(
            reference["passage"]
        )
    is_removed = np.zeros(len(words), bool)
    for offset, blocks in passages_by_offset.items():
        section = words[offset : offset + section_size + window_words - 1]
        reference = SuffixAutomaton(map(bytes.split, blocks))
        for start, end in find_duplicate_spans(section, reference, window_words):
            is_removed[offset + start : offset + end] = True
    return list(zip(*[bounds.tolist() for bounds in find_true_runs(is_removed)]))
