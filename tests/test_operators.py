"""Tests for relational and graph operators against reference implementations on skewed data."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.operators import graph, joins, ranking
from reelhouse.operators.dictionary import resolve_ids
from reelhouse.operators.frequent import find_frequent_terms
from reelhouse.operators.tfidf import TermModel
from reelhouse.operators.unions import safe_union_by_name
from reelhouse.scratch import materialize, stored_bytes
from reelhouse.session import create_isolated_session
from reelhouse.settings import (
    BROADCAST_BYTES,
    FREQUENT_KEYS,
    HOT_KEYS,
    INLINE_ENTRIES,
    TASK_BYTES,
)
from tests import brute_force
from tests.comparing import collect_sorted_rows
from tests.made_up import documents, make_df

LINKS_SCHEMA = "src long, dst long, weight double"
LARGE_INPUT_LIMITS = {BROADCAST_BYTES: 0, HOT_KEYS: 5, INLINE_ENTRIES: 0}
parametrize_size_limits = pytest.mark.parametrize(
    "limits", [{}, LARGE_INPUT_LIMITS], ids=["small", "large"]
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have key 0 and another third a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 17 END")
    value = F.expr("CAST(nullif(pmod(hash(id), 23), 0) AS double)")
    return spark.range(300).withColumns({"key": key, "value": value})


@parametrize_size_limits
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(spark, set_limits, skewed, limits, how):
    set_limits(limits)
    lookup_df = materialize(
        spark.range(10).selectExpr("id AS key", "id * 2 AS twice"), "table"
    )
    expected = collect_sorted_rows(skewed.join(lookup_df, "key", how))
    assert (
        collect_sorted_rows(joins.lookup_join(skewed, lookup_df, ["key"], how))
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_partial_broadcast_join_matches_plain_join(spark, set_limits, skewed, how):
    set_limits({BROADCAST_BYTES: 0, FREQUENT_KEYS: 4})
    lookup_df = spark.range(10).selectExpr(
        "id AS key", "nullif(5 - id DIV 2, 2) AS uses"
    )
    lookup_df = materialize(lookup_df, "table")
    expected = collect_sorted_rows(skewed.join(lookup_df, "key", how))
    assert (
        collect_sorted_rows(
            joins.partial_broadcast_join(skewed, lookup_df, ["key"], "uses", how)
        )
        == expected
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_join_batch_to_large_table_matches_plain_join(spark, set_limits, how):
    set_limits(LARGE_INPUT_LIMITS)
    batch_df = spark.range(95, 105)
    table_df = materialize(
        spark.range(100).withColumn("twice", F.col("id") * 2), "table"
    )
    expected = collect_sorted_rows(batch_df.join(table_df, "id", how))
    assert (
        collect_sorted_rows(joins.join_batch(batch_df, table_df, ["id"], how))
        == expected
    )


def test_safe_union_does_not_inherit_input_partitioning(spark):
    spark.conf.unset("spark.sql.unionOutputPartitioning")
    input_dfs = [
        spark.range(start, start + 50).repartition(3, "id") for start in (0, 50)
    ]
    union_df = safe_union_by_name(*input_dfs)
    assert union_df.rdd.getNumPartitions() == 6 and union_df.count() == 100


def test_tiles_are_bounded_and_cover_each_probe_target_pair_once(skewed):
    role_columns = {"is_probe": F.expr("id % 4 > 0"), "is_target": F.expr("id % 5 > 0")}
    input_df = skewed.dropna(subset="key").withColumns(role_columns)
    tiled_df = joins.split_into_tiles(input_df, ["key"], F.lit(1), capacity=10)

    def collect_pairs(df, join_keys):
        targets_df = df.filter("is_target").select(
            *join_keys, F.col("id").alias("target")
        )
        return collect_sorted_rows(
            df.filter("is_probe").join(targets_df, join_keys), "id", "target"
        )

    assert collect_pairs(tiled_df, ["key", "part"]) == collect_pairs(input_df, ["key"])
    assert max(Counter(collect_sorted_rows(tiled_df, "key", "part")).values()) < 40


def test_first_per_key_applies_group_limit_before_shuffle(skewed, capsys):
    ranking.first_per_key(skewed, ["key"], ["value", "id"]).explain()
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_top_per_group_with_ties_matches_window_rank(skewed):
    df = skewed.dropna()
    rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    expected = collect_sorted_rows(
        df.withColumn("place", rank).filter("place <= 3"), "id", "place"
    )
    assert (
        collect_sorted_rows(
            ranking.top_per_group_with_ties(df, ["key"], "value", 3), "id", "place"
        )
        == expected
    )


@pytest.mark.parametrize("how", [sum, max])
def test_running_aggregate_carries_across_blocks(skewed, how):
    df = skewed.dropna().withColumn("position", F.col("id") * 1000 - 50_000)
    rows = collect_sorted_rows(df, "position", "key", "value")
    expected = [
        (position, how([0, *(v for p, k, v in rows if k == key and p < position)]))
        for position, key, _ in rows
    ]
    running_df = ranking.add_exclusive_running_aggregate(
        df, ["key"], "position", "value", how.__name__
    )
    assert collect_sorted_rows(running_df, "position", "before") == expected


def test_median_is_exact_for_small_and_large_groups(spark):
    df = spark.range(60_007).selectExpr(
        "least(id DIV 3, 2) AS key", "double(hash(id)) AS value"
    )
    df = df.filter("id > 0")
    rows = df.collect()
    expected = [
        (key, statistics.median(v for k, v in rows if k == key)) for key in range(3)
    ]
    assert collect_sorted_rows(ranking.exact_median(df, ["key"], "value")) == expected


@parametrize_size_limits
def test_resolve_ids_preserves_order_and_duplicates(spark, set_limits, limits):
    set_limits(limits)
    id_lists = [[2, 1, 2], [9, None, 3], [], None]
    df = make_df(spark, "n int, ids array<long>", list(enumerate(id_lists)))
    lookup_df = make_df(
        spark, "id long, name string", [(1, 'Red "1"'), (2, "Blé"), (3, None)]
    )
    names = collect_sorted_rows(
        resolve_ids(df, "ids", lookup_df, "names"), "n", "names"
    )
    assert names == [(0, ["Blé", 'Red "1"', "Blé"]), (1, []), (2, []), (3, [])]


@parametrize_size_limits
def test_saved_tfidf_model_weights_seen_and_unseen_terms(
    spark, set_limits, lake, limits
):
    set_limits(limits)
    TermModel.fit(documents(spark, {1: "x y", 2: "x", 3: "z z"}), lake.path("model"))
    weights_df = TermModel.load(spark, lake.path("model")).weights(
        documents(spark, {9: "z x new z"})
    )
    expected = {"x": math.log(4 / 3), "z": 2 * math.log(2), "new": math.log(4)}
    assert dict(collect_sorted_rows(weights_df, "term", "weight")) == pytest.approx(
        expected
    )


def test_term_in_every_document_has_zero_weight(spark):
    docs_df = documents(spark, {1: "x", 2: "x y"})
    weights = collect_sorted_rows(
        TermModel.fit(docs_df).weights(docs_df), "id", "term", "unit_weight"
    )
    assert weights == [(1, "x", 0.0), (2, "x", 0.0), (2, "y", 1.0)]


def test_frequent_terms_are_never_underestimated(spark):
    rng = random.Random(3)
    texts = {
        n: " ".join(str(int(rng.paretovariate(0.5))) for _ in range(9))
        for n in range(2000)
    }
    doc_freq = Counter(term for text in texts.values() for term in set(text.split()))
    estimates = dict(
        find_frequent_terms(
            documents(spark, texts), min_share=0.05, error=0.01
        ).collect()
    )
    assert {term for term, count in doc_freq.items() if count >= 100} <= set(estimates)
    assert all(
        0 <= estimate - doc_freq[term] <= 20 for term, estimate in estimates.items()
    )


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain = random.Random(4).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((n, 350) for n in range(300, 400)), (500, 500)]
    components_df = graph.connected_components(
        make_df(spark, "a long, b long", edges).repartition(7)
    )
    stats_df = components_df.groupBy("component").agg(
        F.min("id"), F.max("id"), F.count("*")
    )
    assert collect_sorted_rows(stats_df.drop("component")) == [
        (0, 199, 200),
        (300, 399, 100),
        (500, 500, 1),
    ]


@pytest.fixture
def links() -> list[tuple[int, int, float]]:
    """Return edges for a long path into a cycle, a hub a third of the nodes link to, and sinks."""
    rng = random.Random(5)
    path_edges = [(n, n + 1, 0.5) for n in range(20)] + [(20, 18, 0.1)]
    hub_edges = [(n, 60, rng.random()) for n in range(30, 60)]
    return (
        path_edges
        + hub_edges
        + [(n, rng.randrange(61, 90), rng.random()) for n in range(40, 80)]
    )


def test_shortest_hops_has_no_depth_limit(spark, links):
    sources_df = make_df(spark, "id long", [(0,), (41,), (45,), (99,)])
    hops_df = graph.shortest_hops(sources_df, make_df(spark, LINKS_SCHEMA, links))
    assert collect_sorted_rows(hops_df) == brute_force.shortest_hops(
        [0, 41, 45, 99], links
    )


def test_shortest_hops_does_not_reshuffle_edges_or_visited_nodes(spark, shuffled):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_BYTES.key: "20000",
    }
    session = create_isolated_session(spark, settings)
    n_leaves = 20_000
    star_df = session.range(100, 100 + n_leaves).selectExpr("0L AS src", "id AS dst")

    def measure_shuffle_bytes(depth: int) -> int:
        shuffled.clear()
        path_df = session.range(depth).selectExpr("id AS src", "id + 1 AS dst")
        hops_df = graph.shortest_hops(session.range(1), star_df.union(path_df))
        assert hops_df.select(F.count("*"), F.max("hops")).first() == (
            1 + depth + n_leaves,
            depth,
        )
        return sum(shuffled)

    assert measure_shuffle_bytes(9) - measure_shuffle_bytes(7) < n_leaves


def test_pagerank_is_within_tolerance_and_preserves_session_config(spark, links):
    ranks_df = graph.pagerank(spark.range(90), make_df(spark, LINKS_SCHEMA, links))
    assert dict(ranks_df.collect()) == pytest.approx(
        brute_force.pagerank(range(90), links), rel=1e-3
    )
    assert (
        ranks_df.sparkSession is spark
        and spark.conf.get("spark.sql.adaptive.enabled") == "true"
    )


def test_partition_count_scales_with_estimated_shuffle_size(spark, set_limits):
    df = materialize(spark.range(1000), "rows")
    set_limits({TASK_BYTES: stored_bytes(df)})
    assert [
        joins.repartition_by_size(df, ["id"], n).rdd.getNumPartitions()
        for n in (10, 30)
    ] == [10, 30]


def test_pagerank_iterations_shuffle_only_rank_contributions(spark, shuffled):
    rng, n_nodes = random.Random(0), 1500
    edges = [
        (src, rng.randrange(src // 2), rng.random()) for src in [*range(2, n_nodes)] * 3
    ]
    ranks_df = graph.pagerank(spark.range(n_nodes), make_df(spark, LINKS_SCHEMA, edges))
    assert dict(ranks_df.collect()) == pytest.approx(
        brute_force.pagerank(range(n_nodes), edges), rel=1e-3
    )
    # Most shuffles come from iterations, which each write less than one double per edge.
    assert sorted(shuffled)[len(shuffled) // 2] < 8 * len(edges)


def test_pagerank_without_edges_is_uniform(spark):
    ranks_df = graph.pagerank(
        spark.range(3), make_df(spark, LINKS_SCHEMA, [(0, 1, 1.0)]).limit(0)
    )
    assert collect_sorted_rows(ranks_df) == [(0, 1.0), (1, 1.0), (2, 1.0)]
