"""TF-IDF over exact terms. The vocabulary is stored as a table, so its size is not limited.

A *document* is a row with a unique `id` and a `terms` array, or a row returned by
`materialize_term_counts`. A term's weight is tf * ln((m + 1) / (df + 1)), where tf is its count in
the document, m is the number of fitted documents and df is its document frequency.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import count_terms
from reelhouse.functions.values import squared_norm
from reelhouse.operators.joins import (
    repartition_by_size,
    lookup_join,
    join_split_lookup,
    partial_broadcast_join,
    split_by_frequency,
)
from reelhouse.scratch import materialize, new_scratch_path
from reelhouse.sources.files import overwrite_writer

# Ratio of a weighted term row's in-memory size to the on-disk size of its term count.
_ENTRY_EXPANSION_FACTOR = 12


def idf(n_documents: Column, doc_freq: Column) -> Column:
    return F.log((n_documents + 1) / (doc_freq + 1))


def materialize_term_counts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize per-document term counts, so that fitting and weighting tokenize only once."""
    counts = count_terms("terms").alias("term_counts")
    return materialize(documents.select("id", *extra_cols, counts), "term-counts")


@dataclass(frozen=True)
class TermModel:
    """A TF-IDF model backed by a vocabulary table: (term, term_id, n_occurrences, df, idf).

    With a `corpus` column, each corpus has its own vocabulary and document count, and `term_id`
    is unique across corpora. Such a model can only be applied to the documents it was fitted on.
    """

    vocabulary: DataFrame
    n_documents: int
    corpus: str | None = None

    @classmethod
    def fit(
        cls, documents: DataFrame, path: str | None = None, corpus: str | None = None
    ) -> TermModel:
        """Fit the vocabulary and IDF values. If `path` is given, save the model there for `load`."""
        spark = documents.sparkSession
        n_documents = documents.count()
        counts = _build_postings(documents, corpus).groupBy(*_term_key_columns(corpus))
        counts = counts.agg(
            F.sum("tf").alias("n_occurrences"), F.count("*").alias("df")
        )
        if corpus:
            corpus_sizes = materialize(
                documents.groupBy(corpus).count(), "corpus-sizes"
            )
            counts = lookup_join(counts, corpus_sizes, [corpus], frequency="count")
        else:
            counts = counts.withColumn("count", F.lit(n_documents))
        vocabulary = counts.withColumns(
            {
                "term_id": F.monotonically_increasing_id(),
                "idf": idf(F.col("count"), F.col("df")),
            }
        ).drop("count")

        vocabulary_path = (
            f"{path}/vocabulary" if path else new_scratch_path(spark, "vocabulary")
        )
        overwrite_writer(vocabulary).parquet(vocabulary_path)
        if path:
            metadata = spark.range(0, 1, 1, 1).select(
                F.lit(n_documents).cast("long").alias("n_documents"),
                F.lit(corpus).cast("string").alias("corpus"),
            )
            overwrite_writer(metadata).parquet(f"{path}/fit")
        return cls(
            spark.read.schema(vocabulary.schema).parquet(vocabulary_path),
            n_documents,
            corpus,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TermModel:
        metadata = (
            spark.read.schema("n_documents long, corpus string")
            .parquet(f"{path}/fit")
            .first()
        )
        return cls(
            spark.read.parquet(f"{path}/vocabulary"),
            metadata.n_documents,
            metadata.corpus,
        )

    def extended_to(self, documents: DataFrame) -> TermModel:
        """Return a model with ids for out-of-vocabulary terms, so documents can match on them.

        Weights are unchanged. The new ids are negative hashes, so vectors from different extended
        models can be compared.
        """
        terms = _build_postings(documents, None).select("term").distinct()
        unseen_terms = terms.join(self.vocabulary, "term", "left_anti").withColumns(
            {
                "term_id": F.xxhash64("term").bitwiseOR(-(2**63)),
                "n_occurrences": F.lit(0),
                "df": F.lit(0),
                "idf": self._unseen_idf(),
            }
        )
        vocabulary = materialize(
            self.vocabulary.unionByName(unseen_terms), "vocabulary"
        )
        return TermModel(vocabulary, self.n_documents)

    def weights(self, documents: DataFrame) -> DataFrame:
        """Return one row per document and term: (id, term, tf, weight, unit_weight)."""
        norm = F.sqrt(
            F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("id"))
        )
        unit_weight = F.coalesce(F.try_divide("weight", norm), F.lit(0.0))
        weighted = self._weigh(documents)
        return weighted.select(
            "id", "term", "tf", "weight", unit_weight.alias("unit_weight")
        )

    def vectors(self, documents: DataFrame, min_df: int = 0) -> DataFrame:
        """Return L2-normalized sparse vectors (id, terms, weights, n_terms), rarest term first.

        Terms that are out of vocabulary or have a document frequency below `min_df` are omitted,
        but still count towards the norm and `n_terms`. For the fitted documents `min_df=2` is
        lossless, because a term found in only one document contributes to no dot product.
        """
        return _normalize_vectors(self._unscaled_vectors(documents, min_df)).drop(
            "length"
        )

    def stored_vectors(self, documents: DataFrame, min_df: int = 0) -> DataFrame:
        """Like `vectors`, but materialized and with the original L2 norm in `length`.

        Vectors are normalized on read, because unnormalized weights have few distinct values and
        compress much better.
        """
        return _normalize_vectors(
            materialize(self._unscaled_vectors(documents, min_df), "vectors")
        )

    def _unscaled_vectors(self, documents: DataFrame, min_df: int) -> DataFrame:
        entries = F.sort_array(F.collect_list(F.struct("df", "term_id", "weight")))
        grouped = (
            self._entries_by_id(documents).groupBy("id").agg(entries.alias("entries"))
        )
        filtered_entries = F.filter("entries", lambda entry: entry["df"] >= min_df)
        return grouped.withColumn("listed", filtered_entries).select(
            "id",
            F.col("listed.term_id").alias("terms"),
            F.col("listed.weight").alias("weights"),
            F.size("entries").alias("n_terms"),
            F.sqrt(squared_norm("entries.weight")).alias("length"),
        )

    def _entries_by_id(self, documents: DataFrame) -> DataFrame:
        """Return (id, df, term_id, weight), partitioned by id.

        Frequent terms are shuffled without their statistics, which a broadcast join adds afterwards.
        """
        join_keys = _term_key_columns(self.corpus)
        stats_struct = F.struct("df", "idf")
        frequent, rare = split_by_frequency(self.vocabulary, "df")
        frequent_lookup = frequent.withColumn("sent", F.lit(None))
        if rare is not None:
            rare = rare.withColumn("sent", stats_struct)
        joined = join_split_lookup(
            _build_postings(documents, self.corpus),
            frequent_lookup,
            rare,
            join_keys,
            "left",
        )
        partitioned = repartition_by_size(
            joined.select("id", "term_id", "tf", "sent"),
            ["id"],
            _ENTRY_EXPANSION_FACTOR,
        )
        broadcast_stats = F.broadcast(
            frequent.select("term_id", stats_struct.alias("local"))
        )
        term_stats = F.coalesce("local", "sent")
        weight = F.col("tf") * F.coalesce(term_stats["idf"], self._unseen_idf())
        return partitioned.join(broadcast_stats, "term_id", "left").select(
            "id", term_stats["df"].alias("df"), "term_id", weight.alias("weight")
        )

    def _weigh(self, documents: DataFrame) -> DataFrame:
        postings = _build_postings(documents, self.corpus)
        joined = partial_broadcast_join(
            postings, self.vocabulary, _term_key_columns(self.corpus), "df", "left"
        )
        return joined.withColumn(
            "weight", F.col("tf") * F.coalesce("idf", self._unseen_idf())
        )

    def _unseen_idf(self) -> Column:
        return idf(F.lit(self.n_documents), F.lit(0))


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    norm = F.when(F.col("length") > 0, F.col("length")).otherwise(1.0)
    weights = F.transform("weights", lambda weight: weight / norm)
    return vectors.withColumns({"weights": weights, "length": norm})


def _term_key_columns(corpus: str | None) -> list[str]:
    return [corpus, "term"] if corpus else ["term"]


def _build_postings(documents: DataFrame, corpus: str | None) -> DataFrame:
    counts = (
        "term_counts" if "term_counts" in documents.columns else count_terms("terms")
    )
    return documents.select("*", F.inline(counts)).select(
        "id", *_term_key_columns(corpus), "tf"
    )
