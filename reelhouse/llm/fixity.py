"""Audit the replicas of a WARC archive using Merkle trees.

Each replica's records are hashed into one tree: records roll up into offset ranges, ranges into
segments, and segments into files. Files are bucketed by filename hash into two more levels (`shelf`
and `rack`) under a single root. This keeps the fan-out small regardless of file or archive size.
Every level is materialized as a table.

The audit compares the roots and then descends level by level, only into nodes that differ. Its cost
scales with the amount of corruption, and it stops after one comparison if there is none. Each node
also tracks whether all bytes below it form valid records, which exposes corruption that was copied
to every replica.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.warc import scan_records
from reelhouse.operators.joins import broadcast_if_small
from reelhouse.operators.unions import safe_union_by_name
from reelhouse.scratch import materialize, materialize_with_metrics

RANGE_BYTES = 1 << 16

_FANOUT = 256
# A node at depth d is keyed by the first d of these columns.
_TREE_LEVELS = ["rack", "shelf", "file", "segment", "range", "offset"]


@dataclass(frozen=True)
class MerkleTrees:
    """One tree per replica; `levels[d]` holds (replica, key, hash, length, is_sound) at depth d."""

    replicas: tuple[str, ...]
    levels: tuple[DataFrame, ...]

    @property
    def roots(self) -> DataFrame:
        return self.levels[0]

    @property
    def files(self) -> DataFrame:
        return self.levels[_TREE_LEVELS.index("file") + 1]


def build_trees(
    spark: SparkSession, replicas: Mapping[str, str], range_bytes: int = RANGE_BYTES
) -> MerkleTrees:
    """Build each replica's tree in one scan. A missing or empty directory produces no nodes."""
    file_bucket = F.pmod(F.xxhash64("file"), _FANOUT**2)
    level_keys = {
        "rack": file_bucket % _FANOUT,
        "shelf": file_bucket,
        "segment": F.expr(f"offset DIV {range_bytes * _FANOUT}"),
        "range": F.expr(f"offset DIV {range_bytes}"),
    }
    levels = [
        materialize(
            scan_records(spark, replicas).withColumns(level_keys), "merkle-leaves"
        )
    ]
    for depth in reversed(range(len(_TREE_LEVELS))):
        children = F.sort_array(F.collect_list(F.struct(_TREE_LEVELS[depth], "hash")))
        digest = F.unhex(F.sha2(F.to_json(children), 256))
        parents = levels[0].groupBy("replica", *_TREE_LEVELS[:depth])
        parents = parents.agg(
            digest.alias("hash"),
            F.sum("length").alias("length"),
            F.bool_and("is_sound").alias("is_sound"),
        )
        levels.insert(0, materialize(parents, "merkle-level"))
    return MerkleTrees(tuple(replicas), tuple(levels))


def iter_nodes_to_compare(trees: MerkleTrees) -> Iterator[DataFrame]:
    """Yield the roots, then each level's nodes whose parents differ or contain invalid records."""
    differs = (F.count("*") < len(trees.replicas)) | (F.min("hash") != F.max("hash"))
    is_suspect = (differs | ~F.bool_and("is_sound")).alias("is_suspect")
    nodes = trees.roots
    for depth, children in enumerate(trees.levels[1:]):
        yield nodes
        compared = (
            nodes.groupBy(*_TREE_LEVELS[:depth]).agg(is_suspect).filter("is_suspect")
        )
        suspect_nodes, metrics = materialize_with_metrics(
            compared, "suspects", n_nodes=F.count("*")
        )
        if not metrics["n_nodes"]:
            return
        if depth:
            children = children.join(
                broadcast_if_small(suspect_nodes), _TREE_LEVELS[:depth], "left_semi"
            )
        nodes = children
    yield nodes


def locate_corruption(trees: MerkleTrees) -> DataFrame:
    """Return (replica, file, status, offset, length, record_id, url, repair_from) per mismatch.

    The expected record at each offset is the valid record held by the most replicas, with ties
    broken in favour of the replica listed first. A replica's status is

    - `corrupt` if its bytes do not form a valid record,
    - `altered` if it has a valid record that differs from the expected one,
    - `missing` if nothing starts at the expected record's offset,
    - `unexpected` if it has a record where most replicas have none,
    - `moved` instead, if it has the expected record at another offset in the file.

    `repair_from` names a replica that has the expected record. It is null if there is none, for
    example when every replica (or the only one) is corrupt at the same offset.
    """
    visited = list(iter_nodes_to_compare(trees))
    leaves = (
        visited[-1] if len(visited) == len(trees.levels) else trees.levels[-1].limit(0)
    )
    mismatches = materialize(_find_mismatched_leaves(leaves, trees.replicas), "flaws")

    # A moved record mismatches at both its expected and actual offsets. Report it only once.
    def select_hashes(side: str, alias: str) -> DataFrame:
        return mismatches.select(
            "replica", "file", F.col(f"{side}.hash").alias(alias)
        ).distinct()

    actual_hashes = select_hashes("own", "wanted").withColumn("is_moved", F.lit(True))
    findings = mismatches.withColumns(
        {
            "wanted": F.col("right.hash"),
            "stray": F.when(F.isnull("right"), F.col("own.hash")),
        }
    )
    findings = findings.join(
        select_hashes("right", "stray"), ["replica", "file", "stray"], "left_anti"
    )
    status = (
        F.when(~F.col("own.is_sound"), "corrupt")
        .when(F.col("is_moved"), "moved")
        .when(F.isnull("own"), "missing")
        .when(F.isnull("right"), "unexpected")
        .otherwise("altered")
    )
    return findings.join(actual_hashes, ["replica", "file", "wanted"], "left").select(
        "replica",
        "file",
        status.alias("status"),
        "offset",
        *[
            F.coalesce(f"right.{c}", f"own.{c}").alias(c)
            for c in ("length", "record_id", "url")
        ],
        F.col("right.replica").alias("repair_from"),
    )


def audit_replicas(trees: MerkleTrees) -> DataFrame:
    """Return the `locate_corruption` rows plus an `intact` row per unaffected (replica, file)."""
    findings = materialize(locate_corruption(trees), "damage")
    affected_files = findings.select("replica", "file").distinct()
    intact = trees.files.join(affected_files, ["replica", "file"], "left_anti")
    null_cols = {
        name: F.lit(None).cast("string") for name in ("record_id", "url", "repair_from")
    }
    intact = intact.withColumns(
        {"status": F.lit("intact"), "offset": F.lit(0), **null_cols}
    )
    return safe_union_by_name(findings, intact.select(*findings.columns))


def _find_mismatched_leaves(leaves: DataFrame, replicas: tuple[str, ...]) -> DataFrame:
    """Return (file, offset, replica, own, right) where the actual and expected leaves differ."""
    replica_names = F.lit(list(replicas))
    copies = F.col("copies")
    record = F.struct("replica", "hash", "is_sound", "length", "record_id", "url")
    by_offset = leaves.groupBy("file", "offset").agg(
        F.collect_list(record).alias("copies")
    )
    candidates = F.transform(
        F.filter(copies, lambda leaf: leaf["is_sound"]),
        lambda leaf: F.struct(
            F.size(F.filter(copies, lambda other: other["hash"] == leaf["hash"])).alias(
                "votes"
            ),
            (-F.array_position(replica_names, leaf["replica"])).alias("seniority"),
            leaf.alias("copy"),
        ),
    )
    expected = F.when(
        2 * F.size(copies) >= len(replicas), F.array_max(candidates)["copy"]
    )
    actual = F.get(
        F.filter(copies, lambda leaf: leaf["replica"] == F.col("replica")), 0
    )
    per_replica = by_offset.withColumn("right", expected).withColumn(
        "replica", F.explode(replica_names)
    )
    per_replica = per_replica.select(
        "file", "offset", "replica", actual.alias("own"), "right"
    )
    return per_replica.filter(~F.col("own.hash").eqNullSafe(F.col("right.hash")))
