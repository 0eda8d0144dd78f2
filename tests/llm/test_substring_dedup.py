"""Tests for relative Lempel-Ziv parsing against a brute-force sliding-window lookup."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.llm.block_index import find_block_links
from reelhouse.llm.queries import repeated_passages
from reelhouse.llm.substring_dedup import (
    SuffixAutomaton,
    find_duplicate_spans,
    remove_duplicate_substrings,
)
from reelhouse.settings import BROADCAST_BYTES
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql_spec
from tests.llm.corpus import make_documents_df, generate_text

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40)


def sliding_windows(words: list, window_size: int) -> list[tuple]:
    return [
        tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)
    ]


def find_covered_positions(
    words: list, seen_windows: set, window_size: int
) -> set[int]:
    starts = [
        i
        for i, window in enumerate(sliding_windows(words, window_size))
        if window in seen_windows
    ]
    return {start + i for start in starts for i in range(window_size)}


def test_query_matches_sql_spec(spark, any_corpus):
    expected = run_sql_spec("repeated_passages", any_corpus)
    assert not len(expected) or any(expected["n_removed"].to_pylist())
    assert_same_table(repeated_passages(spark, any_corpus).toArrow(), expected)


@settings(deadline=None, database=None, max_examples=500)
@given(WORDS, st.lists(WORDS, max_size=3), st.integers(1, 6))
def test_duplicate_spans_cover_exactly_the_shared_windows(words, blocks, window_size):
    seen_windows = {
        window for block in blocks for window in sliding_windows(block, window_size)
    }
    spans = find_duplicate_spans(words, SuffixAutomaton(blocks), window_size)
    assert {i for span in spans for i in range(*span)} == find_covered_positions(
        words, seen_windows, window_size
    )


def test_finds_duplicate_spanning_a_greedy_parse_boundary():
    reference = SuffixAutomaton([b"x a b".split(), b"a b c d".split()])
    assert list(find_duplicate_spans(b"x a b c d y".split(), reference, 4)) == [(1, 5)]


@pytest.mark.parametrize("sizes", [{}, {"bucket_bytes": 2000, "fanout": 3}])
def test_removes_frequent_and_overlapping_duplicates_at_any_index_size(
    spark, set_limits, sizes
):
    set_limits({BROADCAST_BYTES: 0})
    rng = random.Random(0)
    seen_windows = set()
    expected = []
    texts = [" ".join(rng.choices("ab", k=rng.randint(5, 200))) for _ in range(120)]
    texts[::3] = [f"{text} {generate_text(1, 70)}" for text in texts[::3]]
    for doc_id, words in enumerate(map(str.split, texts)):
        removed_positions = find_covered_positions(words, seen_windows, 13)
        seen_windows.update(sliding_windows(words, 13))
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected.append((doc_id, len(removed_positions), kept_text))
    docs = make_documents_df(spark, enumerate(texts)).repartition(3, "text")
    assert (
        collect_sorted_rows(
            remove_duplicate_substrings(docs, **sizes),
            "doc_id",
            "n_removed",
            "kept_text",
        )
        == expected
    )


def test_block_links_are_independent_of_input_row_order(spark):
    """Task retries must agree: after executor loss, buckets may read from different attempts."""
    rows = [
        (n // 2, 0, f"{generate_text(n, 20)} {generate_text(99, 30)}".encode())
        for n in range(40)
    ]

    def collect_links(input_rows: list[tuple]) -> list[tuple]:
        texts_df = spark.createDataFrame(
            input_rows, "doc_id long, variant long, text binary"
        )
        return collect_sorted_rows(
            find_block_links(texts_df.coalesce(1), window_words=13, bucket_bytes=2000)
        )

    assert collect_links(rows) == collect_links(rows[::-1]) != []
