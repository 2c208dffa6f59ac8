"""Small single-machine versions of the distributed algorithms, used only as
test oracles on inputs of a few thousand rows."""

from __future__ import annotations

import numpy as np


def sequential_dbscan(ids, distances: np.ndarray, eps: float, min_samples: int) -> dict:
    """Textbook DBSCAN that visits points in ascending id order."""
    n = len(ids)
    neighbours = [np.flatnonzero(distances[i] <= eps) for i in range(n)]
    core = [len(nb) >= min_samples for nb in neighbours]
    labels = [-1] * n
    cluster = 0
    for i in sorted(range(n), key=lambda j: ids[j]):
        if labels[i] != -1 or not core[i]:
            continue
        labels[i] = cluster
        stack = [i]
        while stack:
            j = stack.pop()
            for k in neighbours[j]:
                if labels[k] == -1:
                    labels[k] = cluster
                    if core[k]:
                        stack.append(k)
        cluster += 1
    return {ids[i]: labels[i] for i in range(n)}


def set_distances(sets: list[set]) -> np.ndarray:
    n = len(sets)
    out = np.zeros((n, n))
    for i in range(n):
        for j in range(n):
            out[i, j] = np.sqrt(len(sets[i] ^ sets[j]))
    return out


def point_distances(xy: np.ndarray) -> np.ndarray:
    diff = xy[:, None, :] - xy[None, :, :]
    return np.sqrt((diff ** 2).sum(axis=2))


def components(vertices, edges) -> dict:
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    return {v: find(v) for v in vertices}
