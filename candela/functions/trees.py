"""A small histogram learner for decision-tree ensembles, in NumPy.

A split's gain is the rise of ``sum(target ** 2) / (weight + ridge)``. With
class indicators as targets this is the Gini gain, with gradients and
curvatures the gain of Newton boosting. Forests grow level by level over many
trees at once, boosted trees leaf by leaf.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

SEED = 42
BINS = 128
SCORE_BLOCK = 1024
#: Histogram cells of a forest's nodes that are weighed up together; they should fit the processor's cache.
CELLS = 1 << 17
#: Cells per feature for a forest's nodes of up to as many rows, and for all larger ones.
WIDTHS = (8, 32, BINS)
TINY = 1e-12


@dataclass(frozen=True)
class Growth:
    """When a boosted tree stops growing, and how leaves are shrunk."""

    max_depth: int = 1_000
    max_leaves: int = 1 << 30
    min_rows: int = 1
    min_weight: float = 0.0
    ridge: float = 0.0


@dataclass
class Ensemble:
    """Flat trees: node i asks ``x[feature[i]] <= threshold[i]`` and goes on to ``left[i]`` or ``right[i]``.

    A leaf points to itself. ``value`` has one row per node and a column per
    class of ``classes``; a sample's scores are the sums over all trees.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    classes: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The class with the highest score; ties go to the lower class."""
        found = []
        feature, branches = self.feature.astype(np.int64), np.stack([self.right, self.left], axis=1).astype(np.int64).ravel()
        inner = self.left != np.arange(len(self.left))
        for at in range(0, len(x), SCORE_BLOCK):
            part = np.ascontiguousarray(x[at : at + SCORE_BLOCK])
            leaf = np.tile(self.roots.astype(np.int64), len(part))
            # Places in ``leaf`` that are still on their way down, the node each is at, and where its row starts.
            way = np.flatnonzero(inner.take(leaf))
            node, start = leaf.take(way), way // len(self.roots) * part.shape[1]
            while len(way):
                below = part.take(start + feature.take(node)) <= self.threshold.take(node)
                node = branches.take(2 * node + below)
                leaf[way] = node
                on = np.flatnonzero(inner.take(node))
                way, node, start = way.take(on), node.take(on), start.take(on)
            scores = self.value.take(leaf, axis=0).reshape(len(part), len(self.roots), -1).sum(axis=1)
            found.append(self.classes[np.round(scores, 9).argmax(axis=1)])
        return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


def _binned(x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each feature's bins, at up to ``BINS - 1`` cuts half-way between neighbouring values, and these cuts."""
    binned, found = np.empty(x.shape, dtype=np.int64), []
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        cuts = (values[:-1] + values[1:]) / 2
        if len(cuts) >= BINS:
            cuts = np.unique(np.quantile(x[:, f], np.arange(1, BINS) / BINS, method="midpoint"))
        found.append(cuts)
        binned[:, f] = np.searchsorted(cuts, x[:, f])
    return binned, found


def fit_forest(x: np.ndarray, y: np.ndarray, weight: np.ndarray, trees: int = 200, max_depth: int = Growth.max_depth) -> Ensemble:
    """Random forest: bootstrapped rows, the root of the feature count tried per split, Gini impurity.

    All nodes of a level are split together, over as many trees as have about
    a million drawn rows.
    """
    rng = np.random.default_rng(SEED)
    classes, own = np.unique(y, return_inverse=True)
    binned, cuts = _binned(x)
    binned = binned.astype(np.uint8)
    together = max(1, min(trees, 1_000_000 // len(x)))
    parts, roots, nodes = [], [], 0
    for first in range(0, trees, together):
        drawn = np.stack([np.bincount(rng.integers(0, len(x), len(x)), minlength=len(x)) for _ in range(first, min(first + together, trees))])
        roots.append(nodes + np.arange(len(drawn)))
        for level in _forest_levels(binned, own, drawn * weight, len(classes), max_depth, rng, nodes):
            parts.append(level)
            nodes += len(level[0])
    feature, cut, left, right, value = (np.concatenate(c) for c in zip(*parts))
    bounds = np.zeros((x.shape[1], BINS))
    for f, c in enumerate(cuts):
        bounds[f, : len(c)] = c
    inner = left != np.arange(nodes)
    return Ensemble(np.concatenate(roots), feature, np.where(inner, bounds[feature, cut], 0.0), left, right, value / trees, classes)


def _forest_levels(binned, own, weight, k, max_depth, rng, at):
    """Grow one tree per row of ``weight``; yields each level's ``feature, cut, left, right, value``, numbered from ``at``."""
    # One entry per tree and drawn row, always in order of its node.
    node, row = np.nonzero(weight > 0)
    w, label, count, depth = weight[node, row], own[row], len(weight), 0
    while count:
        sums = np.bincount(node * k + label, w, count * k).reshape(count, k)
        feature, cut = np.zeros((2, count), dtype=np.int64)
        left = at + np.arange(count)
        right = left.copy()
        mixed = ((sums > 0).sum(axis=1) > 1) & (depth < max_depth)
        kept = np.flatnonzero(mixed.take(node))
        node, row, w, label = (np.cumsum(mixed) - 1).take(node.take(kept)), row.take(kept), w.take(kept), label.take(kept)
        best, bin_, found = _forest_splits(binned, node, row, w, label, sums[mixed], rng)
        split = np.flatnonzero(mixed)[found]
        feature[split], cut[split] = best[found], bin_[found]
        left[split] = at + count + np.arange(len(split))
        right[split] = left[split] + len(split)
        yield feature, cut, left, right, sums / sums.sum(axis=1, keepdims=True)
        # Left children come first, then right ones, both in their parents' order: entries stay in order of their node.
        low = binned.take(row * binned.shape[1] + best.take(node)) <= bin_.take(node)
        on = found.take(node)
        order = np.concatenate([np.flatnonzero(on & low), np.flatnonzero(on & ~low)])
        node = (np.cumsum(found) - 1).take(node.take(order)) + len(split) * ~low.take(order)
        row, w, label = row.take(order), w.take(order), label.take(order)
        at, count, depth = at + count, 2 * len(split), depth + 1


def _forest_splits(binned, node, row, w, label, sums, rng):
    """The best feature and bin to split each node at, of a few features drawn for it, and whether it gains anything."""
    count, k = sums.shape
    features = binned.shape[1]
    tried = max(1, int(np.sqrt(features)))
    drawn = rng.random((count, features)).argsort(axis=1)[:, :tried]
    best, cut, gained = np.zeros(count, dtype=np.int64), np.zeros(count, dtype=np.int64), np.zeros(count)
    size, fewer = np.bincount(node, minlength=count), 0
    for width in WIDTHS:
        chosen = (size > fewer) & ((size <= width) | (width == BINS))
        nodes, entries, fewer = np.flatnonzero(chosen), np.flatnonzero(chosen.take(node)), width
        number = (np.cumsum(chosen) - 1).take(node.take(entries))
        step = max(1, CELLS // (tried * width * k))
        ends = np.searchsorted(number, np.arange(0, len(nodes) + step, step))
        for i, a in enumerate(range(0, len(nodes), step)):
            part, at = entries[ends[i] : ends[i + 1]], nodes[a : a + step]
            own, n = number[ends[i] : ends[i + 1]] - a, len(at)
            place = binned.take((row.take(part) * features)[:, None] + drawn.take(at, axis=0).take(own, axis=0)).astype(np.int64)
            column = own[:, None] * tried + np.arange(tried)
            if width < BINS:
                # A node of few rows fills few bins: only these are numbered and weighed up.
                place += column * BINS
                filled = np.zeros(n * tried * BINS, dtype=np.uint8)
                filled[place] = 1
                rank = filled.reshape(-1, BINS).cumsum(axis=1, dtype=np.uint8)
                place = rank.ravel().take(place).astype(np.int64) - 1
            place += (column + (label.take(part) * n * tried)[:, None]) * width
            low = np.bincount(place.ravel(), np.repeat(w.take(part), tried), k * n * tried * width)
            low = low.reshape(k, n, tried, width).cumsum(axis=3)
            high = low[..., -1:] - low
            gain = np.einsum("cntb,cntb->ntb", low, low) / (low.sum(axis=0) + TINY)
            gain += np.einsum("cntb,cntb->ntb", high, high) / (high.sum(axis=0) + TINY)
            gain = gain.reshape(n, -1)
            top = gain.argmax(axis=1)
            gained[at] = gain[np.arange(n), top]
            column, bin_ = np.divmod(top, width)
            best[at] = drawn[at, column]
            cut[at] = bin_ if width == BINS else (rank[np.arange(n) * tried + column] <= bin_[:, None]).sum(axis=1)
    total = sums.sum(axis=1)
    found = gained - (sums**2).sum(axis=1) / (total + TINY) > 1e-9 * (1 + total)
    return best, cut, found


class _Booster:
    """Grows boosted trees on binned rows, always splitting the leaf that gains most."""

    def __init__(self, x: np.ndarray, growth: Growth):
        self.binned, self.cuts = _binned(x)
        self.growth, self.features = growth, x.shape[1]
        self.place = self.binned + np.arange(self.features) * BINS
        self.columns = np.ascontiguousarray(self.binned.T.astype(np.uint8))
        # Rows need counting only where a leaf must have several: a weight above zero tells that there is one.
        self.counted = growth.min_rows > 1 or growth.min_weight <= 0
        self.nodes: list[tuple[int, float, int, int]] = []
        self.values: list[float] = []
        self.roots: list[int] = []

    def _sums(self, rows: np.ndarray | None, target: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """The running sums over each feature's bins: of the target, of the weight and, if leaves must have several rows, of the rows."""
        place = (self.place if rows is None else self.place.take(rows, axis=0)).ravel()
        sums = np.empty((2, self.features * BINS))
        for i, c in enumerate((target, weight)):
            sums[i] = np.bincount(place, np.repeat(c if rows is None else c.take(rows), self.features), self.features * BINS)
        found = [sums.reshape(2, self.features, BINS).cumsum(axis=2)]
        if self.counted:
            found.append(np.bincount(place, minlength=self.features * BINS).reshape(self.features, BINS).cumsum(axis=1))
        return found

    def _split(self, sums: Sequence[np.ndarray]) -> tuple[float, int] | None:
        """The best ``(gain, feature * BINS + bin)`` of a node, or None."""
        low, ridge = sums[0], self.growth.ridge + TINY
        high = low[:, :1, -1:] - low
        allowed = np.minimum(low[1], high[1]) >= self.growth.min_weight
        if self.counted:
            rows = sums[1]
            allowed &= np.minimum(rows, rows[0, -1] - rows) >= self.growth.min_rows
        g, h = low[:, 0, -1].tolist()
        gain = low[0] * low[0]
        gain /= low[1] + ridge
        high[0] *= high[0]
        high[1] += ridge
        high[0] /= high[1]
        gain += high[0]
        gain *= allowed
        best = int(gain.argmax())
        gained = float(gain.flat[best]) - g**2 / (h + ridge)
        return (gained, best) if gained > 1e-9 * (1 + h) else None

    def grow(self, target: np.ndarray, weight: np.ndarray, rate: float) -> np.ndarray:
        """Add a tree; returns each row's value in it."""
        growth, leaves, queue = self.growth, {}, []

        def add(rows: np.ndarray, depth: int, h: float) -> tuple[int, bool]:
            """The new node, and whether it is large enough to be split."""
            node = len(self.nodes)
            self.nodes.append((0, 0.0, node, node))
            self.values.append(0.0)
            leaves[node] = rows
            return node, depth < growth.max_depth and len(rows) >= 2 * growth.min_rows and h >= 2 * growth.min_weight

        def offer(node: int, depth: int, sums: Sequence[np.ndarray]) -> None:
            if split := self._split(sums):
                heappush(queue, (-split[0], node, depth, split[1], sums))

        root, large = add(np.arange(len(target)), 0, float(weight.sum()))
        self.roots.append(root)
        if large:
            offer(root, 0, self._sums(None, target, weight))
        while queue and len(leaves) < growth.max_leaves:
            _, node, depth, best, sums = heappop(queue)
            feature, cut = divmod(best, BINS)
            rows = leaves.pop(node)
            below = self.columns[feature].take(rows) <= cut
            sides = [rows[below], rows[~below]]
            low, both = float(sums[0][1, feature, cut]), float(sums[0][1, feature, -1])
            (left, left_large), (right, right_large) = (add(side, depth + 1, h) for side, h in zip(sides, (low, both - low)))
            self.nodes[node] = (feature, float(self.cuts[feature][cut]), left, right)
            if len(leaves) < growth.max_leaves and (left_large or right_large):
                # Only the smaller side is summed up; the other one is what remains of their parent.
                small = int(len(sides[1]) < len(sides[0]))
                part = self._sums(sides[small], target, weight)
                for side, child, large in ((0, left, left_large), (1, right, right_large)):
                    if large:
                        offer(child, depth + 1, part if side == small else [a - b for a, b in zip(sums, part)])
        found = np.empty(len(target))
        for node, rows in leaves.items():
            self.values[node] = rate * float(target.take(rows).sum()) / (float(weight.take(rows).sum()) + growth.ridge + TINY)
            found[rows] = self.values[node]
        return found


def fit_boosted(x: np.ndarray, y: np.ndarray, growth: Growth, rate: float, rounds: int = 100) -> Ensemble:
    """Gradient-boosted trees on the multiclass log loss, one tree per class and round; classes not in ``y`` get none."""
    classes, own = np.unique(y, return_inverse=True)
    hot = np.eye(len(classes))[own]
    margin = np.zeros(hot.shape)
    booster, grown_for = _Booster(x, growth), []
    for _ in range(rounds if len(classes) > 1 else 1):
        odds = np.exp(margin - margin.max(axis=1, keepdims=True))
        share = odds / odds.sum(axis=1, keepdims=True)
        for c in range(len(classes)):
            before = len(booster.nodes)
            curve = np.maximum(2 * share[:, c] * (1 - share[:, c]), 1e-16)
            margin[:, c] += booster.grow(hot[:, c] - share[:, c], curve, rate)
            grown_for += [c] * (len(booster.nodes) - before)
    feature, threshold, left, right = (np.array(c) for c in zip(*booster.nodes))
    value = np.eye(len(classes))[grown_for] * np.array(booster.values)[:, None]
    return Ensemble(np.array(booster.roots), feature, threshold, left, right, value, classes)
