"""Test the FM-index against brute-force search, and decontamination against its SQL spec."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from reelhouse.llm.fm_index import FmIndex, build_suffix_array
from reelhouse.llm.queries import benchmark_leaks
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql_spec
from tests.llm.corpus import make_documents_df, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def test_benchmark_contamination_matches_sql_spec(spark, any_corpus):
    expected = run_sql_spec("benchmark_leaks", any_corpus)
    assert not len(expected) or any(expected["contaminated"].to_pylist())
    assert_same_table(benchmark_leaks(spark, any_corpus).toArrow(), expected)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=200), st.lists(st.integers(1, 4), min_size=1)
)
def test_fm_index_locates_every_occurrence(text, phrase):
    terminated = [*text, 0]
    expected_suffix_array = sorted(range(len(terminated)), key=lambda i: terminated[i:])
    assert build_suffix_array(np.array(terminated)).tolist() == expected_suffix_array
    index = FmIndex(np.array(text, int), 5)
    lengths = np.arange(1, len(phrase) + 1)
    for length, row_range in zip(
        lengths, index.search(np.array(phrase), lengths, lengths).T
    ):
        expected = [
            i for i in range(len(text)) if text[i : i + length] == phrase[:length]
        ]
        assert sorted(index.locate(np.arange(*row_range))) == expected


def test_contaminated_spans_are_merged_and_can_be_removed(spark):
    rows = [
        (1, "Ça: RED, green; blue-pink! ✓ end red"),
        (2, "green blue"),
        (3, "pink"),
        (4, None),
    ]
    items = spark.createDataFrame(
        [(9, "red green blue"), (10, "blue pink"), (2, "END")], ITEMS_SCHEMA
    )
    contamination = find_contamination(
        make_documents_df(spark, rows), items, window_words=3
    )
    cleaned_text = remove_spans(F.col("document.text"), F.col("spans"))
    assert collect_sorted_rows(
        contamination.select(
            "document.doc_id", "n_hit", "item_ids", "spans", cleaned_text
        )
    ) == [
        (1, 5, ["10", "2", "9"], [(1, 5, 4, 25), (6, 7, 29, 32)], "Ça: ! ✓  red"),
        (2, 0, [], [], "green blue"),
        (3, 0, [], [], "pink"),
        (4, 0, [], [], None),
    ]
    filtered = drop_contaminated(make_documents_df(spark, rows), items, window_words=3)
    assert (
        filtered.dtypes == make_documents_df(spark, rows).dtypes
        and collect_sorted_rows(filtered, "doc_id", "text") == rows[1:]
    )
    assert drop_contaminated(
        make_documents_df(spark, rows), items.limit(0)
    ).count() == len(rows)


def test_results_are_independent_of_shard_and_benchmark_block_size(spark):
    words = generate_text(1, 120).split()
    docs = make_documents_df(
        spark, [(n, " ".join(words[7 * n : 7 * n + 50])) for n in range(12)]
    )
    items = [(n % 4, " ".join(words[9 * n : 9 * n + 14])) for n in (0, 1, 2, 5, 8, 9)]
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    columns = ["n_hit", "spans", "item_ids"]
    expected = collect_sorted_rows(
        find_contamination(docs, benchmark), "document.doc_id", *columns
    )
    sharded = find_contamination(docs, benchmark, shard_bytes=500, block_bytes=200)
    assert any(len(spans) > 1 for _, _, spans, _ in expected)
    assert collect_sorted_rows(sharded, "document.doc_id", *columns) == expected
