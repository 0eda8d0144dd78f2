"""Tests for SimHash against a bitwise reference implementation and brute-force pair comparison."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from reelhouse.llm.queries import simhash_components
from reelhouse.llm.simhash import (
    find_hamming_edges,
    find_hamming_pairs,
    drop_near_duplicates,
)
from reelhouse.settings import BROADCAST_BYTES
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    read_rows,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return set(components.values())


def find_pairs_within_radius(fingerprints, radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_rows(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    component_ids = {}
    for component in find_connected_components(
        distinct, find_pairs_within_radius(distinct, 2)
    ):
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in component and doc_id is not None
        ]
        component_ids.update(dict.fromkeys(component, min(ids, default=None)))
    return sort_rows(
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in fingerprints
    )


def clustered_fingerprints(n: int) -> np.ndarray:
    """Generate distinct fingerprints in three dense clusters, each varying in only a few bits."""
    rng = np.random.default_rng(0)
    fingerprints = rng.choice(rng.integers(0, 2**64, 3, np.uint64), n)
    for bit in [63, *rng.choice(63, 17, replace=False).tolist()]:
        fingerprints ^= (rng.random(n) < 0.2).astype(np.uint64) << np.uint64(bit)
    return np.unique(fingerprints)


def test_query_matches_brute_force(spark, any_corpus):
    assert collect_sorted_rows(simhash_components(spark, any_corpus)) == expected_rows(
        read_rows(any_corpus)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_hamming_pairs_match_brute_force_within_each_bucket(radius):
    fingerprints = np.repeat(clustered_fingerprints(200), 2)
    bucket_starts = np.where(np.arange(len(fingerprints)) < 131, 0, 131)
    actual = np.hstack(list(find_hamming_pairs(fingerprints, bucket_starts, radius)))
    distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    expected_mask = np.tril(distances <= radius, -1) & (
        bucket_starts[:, None] == bucket_starts
    )
    assert sorted(zip(*actual)) == sorted(zip(*np.nonzero(expected_mask)))


@pytest.mark.parametrize("bucket_size", [20, 10_000])
def test_splitting_oversized_buckets_preserves_components(spark, bucket_size):
    fingerprints = clustered_fingerprints(600).view(np.int64).tolist()
    edges_df = find_hamming_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 2, bucket_size
    )
    expected = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )
    assert 3 < len(expected) < len(fingerprints)
    assert (
        find_connected_components(fingerprints, collect_sorted_rows(edges_df))
        == expected
    )


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark, set_limits):
    set_limits({BROADCAST_BYTES: 0})
    docs = make_documents_df(spark, make_edge_case_rows())
    expected = expected_rows(make_edge_case_rows())
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    fingerprints = {int(hex_value, 16) for _, hex_value, _ in expected}
    component_ids = {
        int(hex_value, 16): component_id for _, hex_value, component_id in expected
    }
    actual = [
        (doc_id, reference_simhash(text))
        for doc_id, text in collect_sorted_rows(deduped_df, "doc_id", "text")
    ]
    for component in find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    ):
        assert [doc_id for doc_id, value in actual if value in component] == [
            component_ids[min(component)]
        ]
