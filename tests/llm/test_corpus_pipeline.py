"""Test each corpus pipeline stage on injected documents, edge cases and empty tables."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelhouse.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_documents_table,
)


def test_each_stage_removes_expected_injected_documents(spark, sample_tables):
    corpus, labels, benchmark = (
        pq.read_table(f"{sample_tables}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    )
    high_quality = corpus.join(labels, "doc_id").filter(pc.field("quality") == 1)
    longest_text = high_quality.sort_by([("n_chars", "descending")])["text"][0].as_py()
    # Reverse the words to get a clean, unique text that shares no passage with existing data.
    words = longest_text.split()[::-1]
    first_half = " ".join(words[: len(words) // 2])
    second_half = " ".join(words[len(words) // 2 :])
    injected = {
        -9: "!! ".join(words[:200]).upper(),
        -8: first_half.replace("a", "A", 1),
        -7: first_half,
        -6: f"{first_half} {words[0]}",
        -5: f"{second_half} {benchmark['text'][0].as_py()}",
    }
    injected_table = make_documents_table(injected.items()).select(corpus.column_names)
    docs, ids_by_stage = (
        spark.createDataFrame(pa.concat_tables([corpus, injected_table])),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_tables), name)
        ids_by_stage.append(
            {doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")}
        )
    assert [sorted(ids & set(injected)) for ids in ids_by_stage] == [
        [-8, -7, -6, -5],
        [-7, -6, -5],
        [-7, -5],
        [-7],
        [-7],
    ]
    assert ids_by_stage[-1] == ids_by_stage[-2] and len(ids_by_stage[-1]) > 0.7 * len(
        corpus
    )
    assert collect_sorted_rows(docs.select("lossless").distinct()) == [(True,)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filters_do_not_modify_retained_edge_case_rows(spark, odd_corpus, name, stage):
    docs = make_documents_df(spark, make_edge_case_rows())
    filtered = materialize(stage(spark, docs, odd_corpus), name)
    assert filtered.dtypes == docs.dtypes
    assert 0 < filtered.count() < docs.count() and filtered.exceptAll(docs).isEmpty()


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    result = corpus_pipeline.run(spark, empty_corpus)
    assert (
        result.columns == ["doc_id", "piece_ids", "n_pieces", "lossless"]
        and result.isEmpty()
    )
