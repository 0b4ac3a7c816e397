"""An R-tree over count vectors that finds the sets whose overlap may be large enough.

The elements of a set are hashed into groups, and the set becomes a point: its number of elements in
each group. Two sets share at most the sum of the smaller of their counts in each group. A node of
the tree keeps the largest count of each group below it, which bounds the overlap with all its sets
at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 16


def n_groups(size: int) -> int:
    """Groups for a set of ``size`` elements: a power of two, half to all as many as elements."""
    return max(16, 1 << max(0, size.bit_length() - 1))


def count_vector(elements: np.ndarray) -> np.ndarray:
    """Counts of hashed ``elements`` by group; a group is given by the highest bits of a hash.

    A group holds two elements on average at most, so a byte is enough for its count.
    """
    groups = n_groups(len(elements))
    shift = np.uint64(65 - groups.bit_length())
    return np.minimum(np.bincount((elements >> shift).astype(np.int64), minlength=groups), 255).astype(np.uint8)


def folded(vector: np.ndarray, groups: int) -> np.ndarray:
    """The same elements counted in fewer groups."""
    return vector.reshape(groups, -1).sum(1, dtype=np.int32)


class CountTree:
    """Points of one number of groups, with their set sizes, packed by size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, share: int):
        self.share = share
        self.order = np.argsort(sizes, kind="stable")
        self.levels = [(points[self.order], sizes[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > FANOUT:
            counts, low, high = self.levels[-1]
            cuts = np.arange(0, len(counts), FANOUT)
            self.levels.append((np.maximum.reduceat(counts, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)))

    def at_least(self, point: np.ndarray, size: int) -> np.ndarray:
        """Points of sets no smaller than ``size`` that may share enough with ``point``, best bound first."""
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            counts, low, high = self.levels[depth]
            nodes = nodes[(self.share * low[nodes] <= 100 * size) & (high[nodes] >= size)]
            bound = np.minimum(counts[nodes], point).sum(1)
            # 100 * overlap >= share * union, where the union is both sizes less the overlap
            enough = (100 + self.share) * bound >= self.share * (size + np.maximum(low[nodes], size))
            nodes, bound = nodes[enough], bound[enough]
            if depth:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return self.order[nodes[np.argsort(-bound, kind="stable")]]


def candidate_partners(vectors: list[np.ndarray], sizes: np.ndarray, share: int) -> Iterator[tuple[int, list[int]]]:
    """Each set's partners of no smaller size that the bounds admit for a similarity of ``share``/100.

    Similar sets differ in size by less than a factor of two, so a set is compared in its own number
    of groups with sets of that number and of the next. ``share`` must be over 50.
    """
    groups = np.array(list(map(len, vectors)))
    for own in np.unique(groups):
        near = np.flatnonzero((groups == own) | (groups == 2 * own))
        points = np.stack([folded(vectors[i], own) for i in near])
        tree = CountTree(points, sizes[near], share)
        for k in np.flatnonzero(groups[near] == own):
            yield int(near[k]), near[tree.at_least(points[k], sizes[near[k]])].tolist()


class Roots:
    """Disjoint groups of 0..n-1; a group's root is its smallest member."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def of(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.of(i), self.of(j)
        self.up[max(i, j)] = min(i, j)
