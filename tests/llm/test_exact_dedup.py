"""Tests for the digest index: single-batch parity with SQL and incremental deduplication."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reelhouse.llm.exact_dedup import (
    DigestIndex,
    deduplicate,
    drop_exact_duplicates,
    text_digest,
)
from reelhouse.llm.queries import exact_duplicates
from reelhouse.settings import BROADCAST_BYTES
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql_spec
from tests.llm.corpus import make_documents_df, sort_rows, make_edge_case_rows


def test_query_matches_sql_spec(spark, any_corpus):
    expected = run_sql_spec("exact_duplicates", any_corpus)
    assert_same_table(exact_duplicates(spark, any_corpus).toArrow(), expected)


def test_incremental_batches_use_persisted_index_and_are_idempotent(spark, tmp_path):
    def process_batch(rows, index):
        return collect_sorted_rows(
            deduplicate(make_documents_df(spark, rows), index),
            "doc_id",
            "keep_id",
            "kept",
        )

    index_dir = str(tmp_path / "the editor's index")
    process_batch(
        [(1, "Old"), (2, "old"), (3, "other")],
        DigestIndex(spark, index_dir, n_buckets=3),
    )
    second_batch = [(4, "OLD"), (5, "new"), (6, "New")]
    expected = [(4, 2, False), (5, 6, False), (6, 6, True)]
    reopened = DigestIndex(spark, index_dir, n_buckets=50)
    assert reopened.n_buckets == 3
    assert (
        process_batch(second_batch, reopened)
        == process_batch(second_batch, reopened)
        == expected
    )
    assert collect_sorted_rows(reopened.entries(), "keep_id") == [(2,), (3,), (6,)]
    assert (
        process_batch(second_batch, reopened.compacted(str(tmp_path / "wider"), 5))
        == expected
    )
    assert not [table for table in spark.catalog.listTables() if "digest" in table.name]


def test_index_is_bucketed_sorted_and_not_shuffled_on_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), n_buckets=3)
    docs = spark.range(200).select(
        F.col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    deduplicate(docs, index)
    buckets = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert len(buckets) == 3 and all(digests == sorted(digests) for digests in buckets)

    unmatched_df = index.merge_join(
        docs.select(text_digest("text").alias("digest")), "left_anti"
    )
    plan = unmatched_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark, tmp_path, set_limits):
    set_limits({BROADCAST_BYTES: 0})
    rows = make_edge_case_rows() + [(1000 + n, "hot") for n in range(40)]
    keep_id_by_text = {}
    for doc_id, text in sort_rows(rows):
        keep_id_by_text[(text or "").encode().lower()] = doc_id
    docs = make_documents_df(spark, rows)
    deduped_df = drop_exact_duplicates(docs, DigestIndex(spark, str(tmp_path)))
    assert deduped_df.dtypes == docs.dtypes
    actual = [
        ((text or "").encode().lower(), i)
        for i, text in collect_sorted_rows(deduped_df, "doc_id", "text")
    ]
    assert sort_rows(actual) == sort_rows(keep_id_by_text.items())
