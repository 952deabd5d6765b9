"""Best-fit decreasing bin packing, with lookup time independent of the number of open windows.

See Ding et al., "Fewer truncations improve language modeling", 2024.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np


class CapacityTree:
    """Segment tree of open windows indexed by free space. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._windows: dict[int, list[int]] = defaultdict(list)

    def put(self, window: int, free_space: int) -> None:
        self._windows[free_space].append(window)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``size``; return it and its free space, or None if none fits."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < size)
        free_space = node - self._leaves
        if len(self._windows[free_space]) == 1:
            self._set_leaf(free_space, 0)
        return self._windows[free_space].pop(), free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._most[node] != value:
            self._most[node] = value
            node, value = node // 2, max(value, self._most[node ^ 1])


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a window and offset to each item of size 1 to ``capacity``; ties keep input order."""
    windows, offsets = np.empty((2, len(sizes)), np.int64)
    order = np.argsort(-sizes, kind="stable")
    tree = CapacityTree(capacity)
    n_windows = 0
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        window, free_space = tree.take_tightest(size) or (n_windows, capacity)
        n_windows += free_space == capacity
        windows[item], offsets[item] = window, capacity - free_space
        if free_space > size:
            tree.put(window, free_space - size)
    return windows, offsets
