"""Brute-force reference implementation of connected components."""

import numpy as np


def min_reachable_ids(ids: list[int | None], adjacency: np.ndarray) -> list[int | None]:
    """Return the smallest ID in each node's connected component, given a symmetric adjacency matrix."""
    reachable = (adjacency | np.eye(len(ids), dtype=bool)).astype(np.float32)
    while not np.array_equal(
        next_reachable := np.sign(reachable @ reachable), reachable
    ):
        reachable = next_reachable
    return [
        min({ids[node] for node in np.flatnonzero(row)} - {None}, default=None)
        for row in reachable
    ]
