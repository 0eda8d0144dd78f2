"""Filter documents using the results of a deduplication step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import broadcast_if_small
from reelhouse.operators.ranking import first_per_key
from reelhouse.operators.unions import safe_union_by_name
from reelhouse.scratch import materialize_with_metrics


def select_retained_documents(
    docs: DataFrame, dedup_results: DataFrame, text_key: Column
) -> DataFrame:
    """Return the rows of `docs` marked `kept`, one per (doc_id, text_key), with all columns.

    `dedup_results` has (doc_id, text_key, kept) for each row. The `text_key` expression
    distinguishes rows with the same id. Only keys with rows to remove are joined to the documents,
    which avoids shuffling the texts as long as those keys are few enough to broadcast.
    """
    results_by_key = dedup_results.groupBy(
        F.struct("doc_id", "text_key").alias("key")
    ).agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
    removals, metrics = materialize_with_metrics(
        results_by_key.filter("NOT kept OR n_rows > 1"),
        "removals",
        n_repeated=F.count_if("kept"),
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_key.alias("text_key")
    )
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    retained = keyed_docs.join(broadcast_if_small(removals), "key", "left_anti")
    if metrics["n_repeated"]:
        duplicates = keyed_docs.join(
            broadcast_if_small(removals.filter("kept")), "key", "left_semi"
        )
        retained = safe_union_by_name(
            retained, first_per_key(duplicates, ["key"], [F.xxhash64(F.to_json("row"))])
        )
    return retained.select("row.*")
