"""Iterative graph algorithms. Each pass materializes its result to truncate the lineage."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators import link_blocks
from reelhouse.operators.batches import register_module_by_value
from reelhouse.operators.joins import join_batch, lookup_join
from reelhouse.scratch import (
    materialize,
    materialize_with_metrics,
    read_in_session,
    stored_bytes,
)
from reelhouse.session import create_isolated_session

register_module_by_value(__name__)

_EDGES_PER_FOREST = 1 << 21
_LINK_BYTES_PER_TASK = 32 << 20
_HOPS_PER_PASS = 8
_STEPS_PER_PASS = 12
# If a step changes no score by more than a fraction e, the relative error is at most e times the
# mean length of the walks ending at a node. This many e-foldings of walk weight bound that length.
_WALK_LENGTH_BOUND = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, component) for each node in the edges (a, b); `component` is any member's id.

    In each pass, tasks merge the nodes connected by their local edges, then the graph is contracted
    to the edges between merged nodes. This shrinks it by a constant factor regardless of diameter.
    """
    mappings = []
    while True:
        stars = materialize(
            edges.mapInArrow(_emit_star_edges, "id long, root long"), "stars"
        )
        component = F.min_by("root", F.xxhash64("root", F.lit(len(mappings)))).alias(
            "component"
        )
        has_conflict = (F.min("root") != F.max("root")).alias("torn")
        assignments, metrics = materialize_with_metrics(
            stars.groupBy("id").agg(component, has_conflict),
            "contraction",
            n_torn=F.count_if("torn"),
        )
        mappings.append(assignments.drop("torn"))
        if not metrics["n_torn"]:
            return reduce(_compose_component_maps, reversed(mappings))
        contracted = (
            lookup_join(stars, mappings[-1].toDF("id", "a"), ["id"])
            .select("a", "root")
            .distinct()
        )
        contracted = lookup_join(contracted, mappings[-1].toDF("root", "b"), ["root"])
        edges = contracted.filter("a != b").select("a", "b").distinct()


def _compose_component_maps(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = lookup_join(
        earlier, later.toDF("component", "onward"), ["component"], "left"
    )
    composed = joined.select("id", F.coalesce("onward", "component").alias("component"))
    return materialize(composed, "components")


def _emit_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node to the smallest id in its component, within each bounded chunk of edges."""
    pending = []
    for batch in batches:
        pending.append(np.stack([np.asarray(batch["a"]), np.asarray(batch["b"])]))
        if sum(edges.shape[1] for edges in pending) >= _EDGES_PER_FOREST:
            yield build_spanning_stars(np.hstack(pending))
            pending = []
    if pending:
        yield build_spanning_stars(np.hstack(pending))


def build_spanning_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Return one (id, root) edge per node, preserving the connectivity of a 2 x N edge array."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    edges = node_indices.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    return pa.record_batch([nodes, nodes[root]], names=["id", "root"])


def shortest_hops(sources: DataFrame, links: DataFrame) -> DataFrame:
    """Return (id, hops, start_id) for every node reachable from a source `id` via links (src, dst).

    `start_id` is the smallest id among the nearest sources. The breadth-first search runs until it
    finds no new nodes. The links are shuffled only once regardless of depth, and a pass that
    reaches few nodes doesn't shuffle the much larger visited set.
    """
    links = _prepare_for_iteration(links.select(F.col("src").alias("id"), "dst"))
    start_nodes = sources.select(
        "id", F.lit(0).alias("hops"), F.col("id").alias("start_id")
    )
    frontier = read_in_session(materialize(start_nodes, "sources"), links.sparkSession)
    links = links.repartition("id").sortWithinPartitions("id").persist()
    try:
        return read_in_session(_run_bfs(frontier, links), sources.sparkSession)
    finally:
        links.unpersist()


def _run_bfs(frontier: DataFrame, links: DataFrame) -> DataFrame:
    visited, depth = [], 0
    while True:
        reached = frontier
        for depth in range(depth + 1, depth + _HOPS_PER_PASS + 1):
            reached = _expand_frontier(reached, links, depth)
        if visited:
            reached = join_batch(
                reached, reduce(DataFrame.union, visited), ["id"], "left_anti"
            )
        reached, metrics = materialize_with_metrics(
            reached, "reached", deepest=F.max("hops")
        )
        visited.append(reached)
        if metrics["deepest"] != depth:
            return reduce(DataFrame.union, visited)
        frontier = reached.filter(F.col("hops") == depth)


def _expand_frontier(reached: DataFrame, links: DataFrame, depth: int) -> DataFrame:
    current = F.struct("id", "hops", "start_id")
    neighbour = F.struct(
        F.col("dst").alias("id"), (F.col("hops") + 1).alias("hops"), "start_id"
    )
    can_expand = F.isnotnull("dst") & (F.col("hops") == depth - 1)
    candidates = F.when(can_expand, F.array(current, neighbour)).otherwise(
        F.array(current)
    )
    expanded = reached.join(links, "id", "left").select(F.inline(candidates))
    shortest = expanded.groupBy("id").agg(
        F.min(F.struct("hops", "start_id")).alias("first")
    )
    return shortest.select("id", "first.*")


def pagerank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return (id, score) per node, with mean 1 and each within `tolerance` of its stationary value.

    Links (src, dst, weight) are followed in proportion to their weight, and out-degrees are assumed
    to be small. A dangling node distributes its score uniformly, which only rescales the solution
    of visits = 1 + damping * inflow(visits), so that equation is iterated and normalised once at
    the end. Each step operates on blocks of links, which exchange plain arrays of flows.
    """
    transition_prob = (
        damping * F.col("weight") / F.sum("weight").over(Window.partitionBy("src"))
    )
    links = _prepare_for_iteration(
        links.select("src", "dst", transition_prob.alias("chance")).dropna()
    )
    blocks = link_blocks.store(links)
    threshold = tolerance * (1 - damping) / _WALK_LENGTH_BOUND

    flows = link_blocks.first_flows(blocks)
    while True:
        for step in range(1, _STEPS_PER_PASS + 1):
            flows = link_blocks.passed_on(
                blocks, flows, remember=step == _STEPS_PER_PASS
            )
        flows = materialize(flows, "flows")
        state = link_blocks.visits_after(blocks, flows)
        if (
            state.select(F.max(F.col("gain") / F.col("visits"))).first()[0] or 0
        ) <= threshold:
            break

    state = read_in_session(
        materialize(state.drop("gain"), "visits"), nodes.sparkSession
    )
    scored = nodes.select("id").join(state, "id", "left").fillna(1.0, "visits")
    mean_visits = scored.select(F.avg("visits")).scalar()
    return scored.select("id", (F.col("visits") / mean_visits).alias("score"))


def _prepare_for_iteration(links: DataFrame) -> DataFrame:
    """Materialize the links and read them in an isolated session that plans a whole pass at once.

    All steps in a pass have the same shape and are sized by the links, so adaptive query execution
    has no benefit, and the steps can reuse the same generated code.
    """
    spark = links.sparkSession
    stored_links = materialize(links, "links")
    n_tasks = stored_bytes(stored_links) // _LINK_BYTES_PER_TASK
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.constraintPropagation.enabled": "false",
        "spark.sql.shuffle.partitions": str(
            max(n_tasks, spark.sparkContext.defaultParallelism)
        ),
    }
    return read_in_session(stored_links, create_isolated_session(spark, settings))
