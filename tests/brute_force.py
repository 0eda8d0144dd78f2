"""Reference implementations of the graph algorithms over (source, destination, weight) edges."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

Links = Sequence[tuple[int, int, float]]


def shortest_hops(sources: Iterable[int], edges: Links) -> list[tuple[int, int, int]]:
    """Return (node, hops, nearest source) using Bellman-Ford; ties go to the lowest source id."""
    best = {source: (0, source) for source in sources}
    previous = None
    while best != previous:
        previous = dict(best)
        for source, destination, _ in edges:
            if source in best:
                candidate = best[source][0] + 1, best[source][1]
                best[destination] = min(best.get(destination, candidate), candidate)
    return sorted((node, *route) for node, route in best.items())


def pagerank(nodes: Iterable[int], edges: Links) -> dict[int, float]:
    """Compute stationary PageRank scores with mean 1 by solving the linear system directly."""
    index = {node: position for position, node in enumerate(nodes)}
    transitions = np.zeros((len(index), len(index)))
    for source, destination, weight in edges:
        transitions[index[source], index[destination]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transitions.T, np.full(len(index), 0.15)
    )
    return dict(zip(index, scores))
