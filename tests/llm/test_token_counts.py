"""Tests for incremental token counts against fully re-encoding the edited text."""

from __future__ import annotations

import base64
import json
from functools import cache
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.llm.queries import TOKEN_RANKS_FILE, table, resolve_tokenizer_path
from reelhouse.llm.token_counts import (
    EDITS_SCHEMA,
    PRE_TOKEN_PATTERN,
    SegmentTree,
    TokenCounter,
    apply_edit_log,
    apply_edits,
    count_tokens,
)
from reelhouse.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_documents_df, sort_rows, generate_text, read_rows

PARTS = ["the", "re", "'", "s", "ll", " ", "  ", "\n", " ", "12", ".", "é", "千", "😀"]
TEXT = st.lists(st.sampled_from(PARTS), max_size=40).map("".join)
EDIT_LOG_SCHEMA = "doc_id long, edit_no int, start int, n_deleted int, inserted string"


@cache
def _encoding() -> tiktoken.Encoding:
    lines = Path(resolve_tokenizer_path(TOKEN_RANKS_FILE)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_count(text: str | None) -> int:
    return len(_encoding().encode_ordinary(text or ""))


@pytest.fixture(scope="module")
def warm_counter() -> TokenCounter:
    return TokenCounter.load(resolve_tokenizer_path(TOKEN_RANKS_FILE))


def test_token_counts_match_tiktoken(spark, any_corpus, warm_counter):
    warm_counter.count("a counter that was used can still be sent to the tasks")
    counts_df = count_tokens(table(spark, any_corpus, "documents"), warm_counter)
    expected = sort_rows(
        (doc_id, reference_token_count(text)) for doc_id, text in read_rows(any_corpus)
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    TEXT,
    st.lists(st.tuples(st.integers(0, 80), st.integers(0, 30), TEXT)),
    st.integers(1, 6),
)
def test_segment_tree_invariants_hold_after_arbitrary_edits(
    warm_counter, text, edits, leaf_chars
):
    tree = SegmentTree.of(text, warm_counter, leaf_chars)
    for start, n_deleted, inserted in edits:
        start, end = min(start, len(text)), min(start + n_deleted, len(text))
        text = text[:start] + inserted + text[end:]
        tree.edit(text, start, end, warm_counter, leaf_chars)
        assert (tree.chars[1], tree.tokens[1]) == (
            len(text),
            reference_token_count(text),
        )
    for sums in (tree.chars, tree.tokens):
        assert all(
            sums[n] == sums[2 * n] + sums[2 * n + 1] for n in range(1, len(sums) // 2)
        )


def test_edit_log_updates_materialized_trees_incrementally(spark, warm_counter):
    long_text = generate_text(1, 20_000)
    docs = make_documents_df(
        spark, [(1, long_text), (2, None), (3, "as it was"), (None, "no id")]
    )
    entries = [
        (1, 2, 0, 0, "Title\n"),
        (1, 1, 50_000, 10, "it's"),
        (2, 1, 99, 5, "new"),
    ]
    noop_entries = [entries[0], (7, 1, 0, 1, ""), (None, 1, 0, 2, "")]
    edit_log_df = spark.createDataFrame(entries + noop_entries, EDIT_LOG_SCHEMA)
    counts_df = materialize(count_tokens(docs, warm_counter), "trees")
    edited_df = apply_edit_log(counts_df, edit_log_df, warm_counter)
    expected_texts = [
        "no id",
        f"Title\n{long_text[:50_000]}it's{long_text[50_010:]}",
        "new",
        "as it was",
    ]
    rows = collect_sorted_rows(
        edited_df, "doc_id", "text", "n_tokens", "n_chars_encoded"
    )
    assert [row[1:3] for row in rows] == [
        (text, reference_token_count(text)) for text in expected_texts
    ]
    assert rows[1][3] < len(long_text) / 100 and rows[3][3] == 0


def test_batched_edits_match_single_pass_result(spark, warm_counter):
    docs = make_documents_df(
        spark, [(1, ""), (1, "twin"), (2, "calm"), (3, "idle"), (None, "no id")]
    )
    entries = [(1, n, 0, 0, f"{n} ") for n in range(9)] + [(2, None, 0, 1, "p")]
    counts_df = materialize(count_tokens(docs, warm_counter), "trees")
    edit_log_df = spark.createDataFrame(entries * 2, EDIT_LOG_SCHEMA)
    batched_rows = collect_sorted_rows(
        apply_edit_log(counts_df, edit_log_df, warm_counter, edits_per_turn=4)
    )
    prefix = "8 7 6 5 4 3 2 1 0 "
    assert [row[1] for row in batched_rows] == [
        "no id",
        prefix,
        f"{prefix}twin",
        "palm",
        "idle",
    ]
    assert batched_rows == collect_sorted_rows(
        apply_edit_log(counts_df, edit_log_df, warm_counter)
    )


def test_empty_edit_log_is_noop(spark, warm_counter):
    counts_df = count_tokens(make_documents_df(spark, [(1, "as it was")]), warm_counter)
    edited_df = apply_edit_log(
        counts_df, spark.createDataFrame([], EDIT_LOG_SCHEMA), warm_counter
    )
    assert collect_sorted_rows(edited_df, "text", "n_tokens", "n_chars_encoded") == [
        ("as it was", 3, 0)
    ]


def test_invalid_edits_are_clamped_or_skipped(spark, warm_counter):
    edits = [
        None,
        {"inserted": "x"},
        {"start": -4, "n_deleted": 2},
        {"start": 99, "inserted": "!"},
    ]
    counts_df = count_tokens(
        make_documents_df(spark, [(1, "a word"), (2, " " * 300_000)]), warm_counter
    )
    edited_df = apply_edits(
        counts_df, F.from_json(F.lit(json.dumps(edits)), EDITS_SCHEMA), warm_counter
    )
    assert collect_sorted_rows(edited_df, "doc_id", "n_tokens") == [
        (1, reference_token_count("word!")),
        (2, 299_998),
    ]
