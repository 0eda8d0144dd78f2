"""Cosine similarity search over unit vectors.

Sparse vectors have the schema (id, terms, weights) and dense vectors (id, vector). A *probe* is a
query vector and a *target* is a candidate neighbour. Searches return rows of
(id, neighbour_id, place, similarity), where `place` is the neighbour's rank.

    rule         neighbour selection criteria
    search       strategy selection for two sets of sparse vectors
    short_list   one side is small: broadcast it and scan the other
    block_join   both sides are large: block nested-loop join, pruned by exact bounds
    blocks       building and pairing blocks of vectors
    long_vectors brute-force search for vectors with too many terms for those bounds
    term_join    candidate generation by grouping vectors on a subset of their terms
    approximate  term join on each vector's highest-weighted terms, with measured recall
    pairs        all pairs above a similarity threshold
    copies       deduplication of identical vectors to limit redundant searches
    dense        exact dense vector search over pairs of blocks
    cells        approximate dense vector search by cell, with measured recall
    kernels      per-task numerical kernels
    block_kernel per-task numerical kernel for the block join
"""
