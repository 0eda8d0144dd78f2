"""Exact deduplication against a persistent digest index.

Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty. The
index holds one row per distinct text, bucketed and sorted by its SHA-256. Each incoming batch is
reduced to its distinct digests and checked against the index with a sort-merge anti-join that
shuffles only the batch. New digests are then appended.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.survivors import select_retained_documents
from reelhouse.operators.joins import lookup_join, get_shuffle_parallelism
from reelhouse.scratch import materialize, materialize_with_metrics
from reelhouse.sources.files import FileSystem

_LAYOUT_PREFIX = "buckets-"


class DigestIndex:
    """A single-writer index of (digest, keep_id) for every text seen so far, stored at `path`.

    `n_buckets` applies only to a new index and defaults to the session's shuffle parallelism. An
    existing index keeps its bucket count, so any later session can open it from its path alone.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        fs = FileSystem(spark, path)
        layout_dirs = [
            name for name in fs.names_in(path) if name.startswith(_LAYOUT_PREFIX)
        ]
        self.spark = spark
        self.n_buckets = (
            int(layout_dirs[0][len(_LAYOUT_PREFIX) :])
            if layout_dirs
            else n_buckets or get_shuffle_parallelism(spark)
        )
        self._location = fs.absolute(f"{path}/{_LAYOUT_PREFIX}{self.n_buckets}")
        if not layout_dirs:
            fs.mark_complete(self._location)

    def entries(self) -> DataFrame:
        """Return the current contents of the index."""
        with self._table() as table:
            return self.spark.table(table)

    def merge_join(self, df: DataFrame, how: str) -> DataFrame:
        """Join rows with distinct digests to the index using a bucketed sort-merge join."""
        bucketed = df.repartition(self.n_buckets, "digest")
        return bucketed.join(self.entries().hint("merge"), "digest", how)

    def admit(self, candidates: DataFrame) -> None:
        """Append the (digest, keep_id) candidates, assumed distinct, whose digest is not indexed.

        Idempotent: a retry adds no duplicates, even if the first attempt was interrupted.
        """
        new_entries = self.merge_join(
            candidates.select("digest", "keep_id"), "left_anti"
        )
        with self._table() as table:
            new_entries.write.insertInto(table)

    def compacted(self, path: str, n_buckets: int | None = None) -> DigestIndex:
        """Write a copy with one sorted file per bucket; raise `n_buckets` as the index grows."""
        target = DigestIndex(self.spark, path, n_buckets or self.n_buckets)
        target.admit(self.entries())
        return target

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Temporarily register the files as a table, since bucketing requires Spark's catalog."""
        name = f"digest_index_{uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS "
            "LOCATION {location}",
            location=self._location,
        )
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text after lowercasing A-Z."""
    text = F.coalesce(text, F.lit(""))
    ascii_lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # `lower` is much faster than `translate` and is equivalent for ASCII text.
    is_ascii = F.length(text) == F.octet_length(text)
    return F.unhex(
        F.sha2(F.when(is_ascii, F.lower(text)).otherwise(ascii_lowered), 256)
    )


def deduplicate(
    docs: DataFrame, index: DigestIndex, batch_id: Column | None = None
) -> DataFrame:
    """Index the documents and return (doc_id, digest, keep_id, group_size, kept) for each row.

    An already indexed text retains its original `keep_id`. For a new text, the largest doc_id is
    kept, and a null id only if there is no other. `group_size` counts rows in `docs`, including
    repeated rows; every repeat of the retained row is marked `kept`. Reprocessing the same
    documents gives the same result. Null and empty texts are treated as equal.
    Other columns are ignored, long texts are not truncated, and empty input produces empty output.

    If `docs` contains several batches, `batch_id` identifies each with a short integer (null is
    treated as 0). Batches are indexed one at a time in ascending order.
    """
    batch_id = (
        F.lit(0) if batch_id is None else F.coalesce(batch_id.cast("short"), F.lit(0))
    )
    digests = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_digest("text").alias("digest"),
        batch_id.alias("delivery"),
    )
    digests, metrics = materialize_with_metrics(
        digests, "digests", numbers=F.collect_set("delivery")
    )
    # Materialize to avoid skew: Spark might join first and send all copies of a text to one task.
    groups = digests.groupBy("delivery", "digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("n_rows")
    )
    groups = materialize(groups, "groups")
    for batch_number in sorted(metrics["numbers"]):
        index.admit(groups.filter(F.col("delivery") == batch_number))

    # Most texts are new and unique, so only the duplicates need to be joined back.
    digest_stats = groups.groupBy("digest").agg(
        F.sum("n_rows").alias("n_rows"), F.max("keep_id").alias("own_id")
    )
    duplicates = index.merge_join(digest_stats, "inner").filter(
        "n_rows > 1 OR NOT keep_id <=> own_id"
    )
    joined = lookup_join(
        digests,
        materialize(duplicates, "copied"),
        ["digest"],
        "left",
        frequency="n_rows",
    )
    keep_id = F.when(F.isnull("n_rows"), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        "digest",
        keep_id.alias("keep_id"),
        F.coalesce("n_rows", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the rows that `deduplicate` keeps, at most one per text, preserving all columns."""
    dedup_results = deduplicate(docs, index).withColumnRenamed("digest", "text_key")
    return select_retained_documents(docs, dedup_results, text_digest("text"))
