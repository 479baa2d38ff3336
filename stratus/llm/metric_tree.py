"""Metric trees over integer vectors, built middle-out by the anchors hierarchy.

About sqrt(n) anchors are chosen, each the point farthest from those before it, and
every point goes to its nearest anchor.  The anchors are then merged in pairs, always
those that fit the smallest ball, up to a single root, and split further by the same
steps down to small leaves.  Each ball keeps the sum and the count of its points.

``nearest_entries`` finds the nearest of a few entries for all points at once.  Balls
inherit the list of entries that can still be nearest; a ball whose list shrinks to
one entry belongs to it as a whole and adds its cached sum.
"""

from __future__ import annotations

import io
from dataclasses import dataclass, fields

import numpy as np

LEAF_POINTS = 24
LARGEST = 1 << 28  # squared distances of components below this fit 64 bits


@dataclass
class MetricTree:
    """Balls in parallel arrays; ball 0 is the root and holds ``points[start:end]`` as any other does."""

    points: np.ndarray
    order: np.ndarray  # position of each point before the build
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray  # -1: a leaf
    right: np.ndarray
    sums: np.ndarray
    centre: np.ndarray
    radius: np.ndarray

    def packed(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{f.name: getattr(self, f.name) for f in fields(self)})
        return out.getvalue()

    @classmethod
    def unpacked(cls, data: bytes) -> MetricTree:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**{f.name: arrays[f.name] for f in fields(cls)})


def _anchors(points: np.ndarray) -> np.ndarray:
    """The anchor (0, 1, ...) that owns each point."""
    owner = np.zeros(len(points), dtype=np.int64)
    distance = ((points - points[0]) ** 2).sum(axis=1)
    for anchor in range(1, int(np.ceil(np.sqrt(len(points)))) + 1):
        farthest = int(distance.argmax())
        if not distance[farthest]:
            break
        new = ((points - points[farthest]) ** 2).sum(axis=1)
        closer = new < distance
        owner[closer], distance[closer] = anchor, new[closer]
    return owner


def _merged(points: np.ndarray, groups: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of nodes to merge, in order; nodes from len(groups) on are the results of earlier pairs."""
    n = len(groups)
    centre = np.array([points[g].mean(axis=0) for g in groups])
    radius = np.array([np.sqrt(((points[g] - c) ** 2).sum(axis=1).max()) for g, c in zip(groups, centre)])
    weight, name, pairs = np.array([len(g) for g in groups], dtype=float), list(range(n)), []

    def ball(i: int) -> np.ndarray:
        apart = np.sqrt(((centre - centre[i]) ** 2).sum(axis=1))
        return np.maximum(np.maximum(radius, radius[i]), (apart + radius + radius[i]) / 2)

    size = np.array([ball(i) for i in range(n)])
    np.fill_diagonal(size, np.inf)
    for step in range(n - 1):
        i, j = divmod(int(size.argmin()), n)
        pairs.append((name[i], name[j]))
        radius[i] = size[i, j]
        centre[i] = (centre[i] * weight[i] + centre[j] * weight[j]) / (weight[i] + weight[j])
        radius[i] += np.sqrt(((centre[i] - centre[j]) ** 2).sum())  # loose, but only the order of merging depends on it
        weight[i], name[i] = weight[i] + weight[j], n + step
        gone = np.isinf(size[i])
        size[i] = size[:, i] = np.where(gone, np.inf, ball(i))
        size[j] = size[:, j] = np.inf
        size[i, i] = np.inf
    return pairs


def build(points: np.ndarray) -> MetricTree:
    """The metric tree of at least one point (rows of integers below 2**28 in size)."""
    if np.abs(points).max(initial=0) >= LARGEST:
        raise ValueError("vector components are too large for exact distances")
    children: list[tuple[int, int]] = []
    members: list[np.ndarray] = []

    def node(own: np.ndarray, pair: tuple[int, int] = (-1, -1)) -> int:
        members.append(own)
        children.append(pair)
        return len(members) - 1

    def grow(own: np.ndarray) -> int:
        owner = _anchors(points[own]) if len(own) > LEAF_POINTS else np.zeros(len(own), dtype=np.int64)
        if not owner.any():
            return node(own)
        groups = [own[owner == a] for a in np.unique(owner)]
        found = [grow(g) for g in groups]
        for a, b in _merged(points, groups):
            a, b = found[a], found[b]
            found.append(node(np.concatenate([members[a], members[b]]), (a, b)))
        return found[-1]

    root = grow(np.arange(len(points)))
    order = members[root]
    place = np.empty(len(points), dtype=np.int64)
    place[order] = np.arange(len(points))
    points = points[order]
    names = np.arange(len(members))[::-1]  # a ball is made after its parts, so the root comes first
    start = np.array([place[members[i][0]] for i in names])
    end = start + np.array([len(members[i]) for i in names])
    pairs = np.array([children[i] for i in names])
    pairs = np.where(pairs < 0, -1, len(members) - 1 - pairs)
    totals = np.vstack([np.zeros((1, points.shape[1]), dtype=np.int64), np.cumsum(points, axis=0, dtype=np.int64)])
    sums = totals[end] - totals[start]
    centre = sums / (end - start)[:, None]
    radius = np.array([np.sqrt(((points[a:b] - c) ** 2).sum(axis=1).max()) for a, b, c in zip(start, end, centre)])
    return MetricTree(points, order, start, end, pairs[:, 0], pairs[:, 1], sums, centre, radius)


def nearest_entries(tree: MetricTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each point (in tree order) its nearest entry, the lowest among equals; with the sum and count per entry."""
    n = len(entries)
    nearest = np.empty(len(tree.points), dtype=np.int64)
    sums, counts = np.zeros((n, tree.points.shape[1]), dtype=np.int64), np.zeros(n, dtype=np.int64)
    gaps = np.sqrt(((entries[:, None] - entries[None]).astype(float) ** 2).sum(axis=2))
    balls, able = np.zeros(1, dtype=np.int64), np.ones((1, n), dtype=bool)
    while len(balls):
        away = ((tree.centre[balls][:, None] - entries[None]) ** 2).sum(axis=2)
        best = np.where(able, away, np.inf).argmin(axis=1)
        least = away[np.arange(len(balls)), best][:, None]
        # An entry drops out if the best one is nearer everywhere in the ball, beyond any rounding.
        able &= away - least <= 2 * tree.radius[balls][:, None] * gaps[best] + 1e-9 * (away + least + 1)
        owned = able.sum(axis=1) == 1
        for ball, entry in zip(balls[owned], best[owned]):
            nearest[tree.start[ball]:tree.end[ball]] = entry
            sums[entry] += tree.sums[ball]
            counts[entry] += tree.end[ball] - tree.start[ball]
        leaf = ~owned & (tree.left[balls] < 0)
        if leaf.any():
            sizes = tree.end[balls[leaf]] - tree.start[balls[leaf]]
            firsts = np.repeat(tree.start[balls[leaf]] - np.cumsum(sizes) + sizes, sizes)
            rows = firsts + np.arange(sizes.sum())
            points = tree.points[rows]
            exact = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
            found = np.where(np.repeat(able[leaf], sizes, axis=0), exact, np.iinfo(np.int64).max).argmin(axis=1)
            nearest[rows] = found
            np.add.at(sums, found, points)
            counts += np.bincount(found, minlength=n)
        inner = ~owned & ~leaf
        balls = np.concatenate([tree.left[balls[inner]], tree.right[balls[inner]]])
        able = np.concatenate([able[inner], able[inner]])
    return nearest, sums, counts
