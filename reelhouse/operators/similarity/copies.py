"""Deduplication of large groups of identical vectors before a similarity search."""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.values import hash_columns
from reelhouse.operators.joins import repartition_for_compute, lookup_join
from reelhouse.operators.ranking import top_per_group
from reelhouse.operators.similarity.rule import NeighbourCriteria
from reelhouse.scratch import materialize, materialize_with_metrics
from reelhouse.settings import TILE_ENTRIES

SIGNATURE_COLUMNS = ["signature_a", "signature_b"]


def add_signatures(vectors: DataFrame) -> DataFrame:
    """Add `SIGNATURE_COLUMNS`, a hash of all columns except `id` and `length`."""
    hashes = hash_columns(*vectors.drop("id", "length").columns)
    return vectors.withColumns(dict(zip(SIGNATURE_COLUMNS, (hashes["a"], hashes["b"]))))


def find_duplicates(hashed_vectors: DataFrame) -> DataFrame:
    """Return (id, original, n_copies) for duplicated vectors; `original` is the group's lowest id."""
    groups = hashed_vectors.groupBy(*SIGNATURE_COLUMNS)
    groups = groups.agg(F.min("id").alias("original"), F.count("*").alias("n_copies"))
    duplicate_groups = materialize(groups.filter("n_copies > 1"), "repeated-vectors")
    members = hashed_vectors.select("id", *SIGNATURE_COLUMNS)
    members = lookup_join(
        members, duplicate_groups, SIGNATURE_COLUMNS, frequency="n_copies"
    )
    return materialize(members.drop(*SIGNATURE_COLUMNS), "copies")


def expand_duplicate_pairs(pairs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Expand materialized pairs of originals (id_a, id_b) to all pairs (a, b) of their duplicates.

    Duplicate ids are collected into small buckets, and the pairs are repartitioned by bucket pair
    before exploding, so a very large duplicate group is spread across tasks.
    """
    bucket_size = isqrt(TILE_ENTRIES.of(duplicates.sparkSession))
    bucket_id = F.pmod(F.xxhash64("id"), F.ceil(F.col("n_copies") / bucket_size))
    buckets = duplicates.groupBy("original", bucket_id.alias("list")).agg(
        F.collect_list("id").alias("ids")
    )
    buckets = materialize(buckets, "lists-of-copies")
    for side in "ab":
        columns = [f"id_{side}", f"list_{side}", f"ids_{side}"]
        pairs = lookup_join(pairs, buckets.toDF(*columns), columns[:1], "left")
    pairs = repartition_for_compute(pairs, "id_a", "list_a", "id_b", "list_b")
    for side in "ab":
        pairs = pairs.withColumn(
            side, F.explode(F.coalesce(f"ids_{side}", F.array(f"id_{side}")))
        )
    return pairs


def search_with_deduplication(
    vectors: DataFrame,
    rule: NeighbourCriteria,
    search: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the same result as `search(vectors)`, searching at most k + 1 copies of each vector.

    `vectors` should already be materialized.

    If ties are broken by lowest id, a duplicate preceded by k + 1 others is never a neighbour, and
    its own neighbours are those of the (k + 1)th. If ties are kept, two duplicates represent the
    whole group. With `higher_ids_only`, each duplicate has different candidates, so all are
    searched. Duplicates are detected by shuffling signatures rather than vectors.
    """
    if rule.higher_ids_only:
        return search(vectors)
    max_copies = 2 if rule.keep_ties else rule.k + 1
    signatures = add_signatures(vectors).select("id", *SIGNATURE_COLUMNS)
    last_retained = top_per_group(
        signatures, SIGNATURE_COLUMNS, ["id"], max_copies
    ).filter(F.col("place") == max_copies)
    representatives, metrics = materialize_with_metrics(
        last_retained.select(F.col("id").alias("stand_in"), *SIGNATURE_COLUMNS),
        "stand-ins",
        n=F.count("*"),
    )
    if not metrics["n"]:
        return search(vectors)

    deduplicated = lookup_join(
        add_signatures(vectors), representatives, SIGNATURE_COLUMNS, "left"
    )
    deduplicated = deduplicated.filter("stand_in IS NULL OR id <= stand_in").select(
        vectors.columns
    )
    neighbours = materialize(
        search(materialize(deduplicated, "distinct-vectors")), "neighbours"
    )
    if rule.keep_ties:
        return _propagate_neighbours_to_duplicates(
            neighbours, find_duplicates(add_signatures(vectors)), rule.k
        )
    representative_neighbours = neighbours.withColumnRenamed("id", "stand_in").join(
        representatives, "stand_in"
    )
    propagated = lookup_join(
        signatures, materialize(representative_neighbours, "copied"), SIGNATURE_COLUMNS
    )
    return neighbours.unionByName(
        propagated.filter("id > stand_in").select(neighbours.columns)
    )


def _propagate_neighbours_to_duplicates(
    neighbours: DataFrame, duplicates: DataFrame, k: int
) -> DataFrame:
    """Copy each original's neighbours to its duplicates, with ranks that account for duplicates."""
    pairs = neighbours
    for id_column, side in (("id", "a"), ("neighbour_id", "b")):
        pairs = lookup_join(
            pairs,
            duplicates.toDF(id_column, f"id_{side}", f"n_{side}"),
            [id_column],
            "left",
        )
        pairs = pairs.withColumn(f"id_{side}", F.coalesce(f"id_{side}", id_column))
    n_neighbours = F.coalesce("n_b", F.lit(1)) - F.expr("int(id_a = id_b)")
    pairs = pairs.groupBy("id_a", "id_b", n_neighbours.alias("n"))
    pairs = pairs.agg(F.max("similarity").alias("similarity"))

    rank_window = Window.partitionBy("id_a").orderBy(F.desc("similarity"))
    n_more_similar = F.sum("n").over(rank_window) - F.sum("n").over(
        Window.partitionBy("id_a", "similarity")
    )
    ranked = pairs.withColumn("place", (n_more_similar + 1).cast("int")).filter(
        F.col("place") <= k
    )
    expanded = expand_duplicate_pairs(materialize(ranked, "places"), duplicates).filter(
        "a != b"
    )
    return expanded.select("a", "b", "place", "similarity").toDF(*neighbours.columns)
