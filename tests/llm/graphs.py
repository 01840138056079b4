"""Brute-force reference implementation of connected components."""

from collections.abc import Iterable


def components_of(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node from 0 to `n_nodes` - 1 with the smallest node id in its connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
