"""Links between items that a task has compared."""

from __future__ import annotations

import numpy as np


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A shorter list of links with the same connected groups as the links between ``a`` and ``b``: each
    item is linked to the smallest item of its group."""
    if not len(a):
        return a, b
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j, low = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while True:
        new = low.copy()
        smaller = np.minimum(low[i], low[j])
        np.minimum.at(new, i, smaller)
        np.minimum.at(new, j, smaller)
        np.minimum.at(new, low[i], smaller)
        np.minimum.at(new, low[j], smaller)
        new = new[new]
        if (new == low).all():
            break
        low = new
    linked = low != np.arange(len(nodes))
    return nodes[linked], nodes[low[linked]]
