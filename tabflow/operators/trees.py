"""One random tree over counts of equal binned rows.

``bins`` holds one row per distinct combination of binned features and ``counts`` how many
records of each class have it, so the work follows the number of combinations, not of records.
A tree grows level by level, and its random draws do not depend on its depth limit: a tree with
a lower limit is the same tree cut at that level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


STORED = {"left": "<i4", "feature": "<i2", "bin": "<i2", "gain": "<f8", "counts": "<f8", "level": "<i2"}


@dataclass
class Tree:
    """Nodes by level; ``left`` is -1 in leaves, and the right child follows the left one."""

    left: np.ndarray
    feature: np.ndarray
    bin: np.ndarray      # records with at most this bin go left
    gain: np.ndarray
    counts: np.ndarray   # records of each class
    level: np.ndarray

    def pack(self) -> dict[str, bytes]:
        """The nodes as one value for each field, to be stored in a table row."""
        return {name: getattr(self, name).astype(kind).tobytes() for name, kind in STORED.items()}

    @classmethod
    def unpack(cls, row) -> "Tree":
        fields = {name: np.frombuffer(getattr(row, name), kind) for name, kind in STORED.items()}
        return cls(**fields | {"counts": fields["counts"].reshape(len(fields["left"]), -1)})

    def importance(self, n_features: int) -> np.ndarray:
        """Each feature's share of the impurity that the splits remove."""
        inner = self.left >= 0
        removed = np.bincount(self.feature[inner], (self.gain * self.counts.sum(1))[inner], n_features)
        return removed / (removed.sum() or 1)

    def cut(self, depth: int) -> "Tree":
        """The tree of at most ``depth`` levels, in which two leaves that agree are one."""
        left, predicted = np.where(self.level < depth, self.left, -1), self.counts.argmax(1)
        parents = [np.flatnonzero((self.level == k) & (left >= 0)) for k in range(self.level[-1] + 1)]
        for nodes in reversed(parents):
            a, b = left[nodes], left[nodes] + 1
            left[nodes[(left[a] < 0) & (left[b] < 0) & (predicted[a] == predicted[b])]] = -1
        kept = np.zeros(len(left), bool)
        kept[0] = True
        for nodes in parents:
            children = left[nodes[kept[nodes] & (left[nodes] >= 0)]]
            kept[children] = kept[children + 1] = True
        place = np.cumsum(kept) - 1
        left = np.where(left >= 0, place[left], -1)
        return Tree(left[kept], self.feature[kept], self.bin[kept], self.gain[kept], self.counts[kept],
                    self.level[kept])

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """The leaf that each binned row reaches."""
        at, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
        while len(rows := rows[self.left[at[rows]] >= 0]):
            node = at[rows]
            at[rows] = self.left[node] + (bins[rows, self.feature[node]] > self.bin[node])
        return at


def _impurity(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Gini impurity times the number of records; the classes are the first axis."""
    return total - (counts ** 2).sum(0) / np.maximum(total, 1)


def grow(bins: np.ndarray, counts: np.ndarray, depth: int, min_instances: int, n_features: int,
         rng: np.random.Generator) -> Tree:
    """Grow a tree on a bootstrap sample, trying ``n_features`` random features at each node.

    Drawing each record a Poisson(1) number of times draws n equal records Poisson(n) times.
    """
    drawn = rng.poisson(counts).astype(float)
    rows = np.flatnonzero(drawn.sum(1))
    bins, drawn = bins[rows], list(drawn[rows].T.copy())
    widths, all_bins = bins.max(0, initial=0).astype(np.int64) + 1, bins.ravel()
    place_of = np.arange(len(rows)) * bins.shape[1]   # of each row's first bin in all_bins
    node, levels, first = np.zeros(len(rows), np.int64), [], 0
    sums = np.array([c.sum() for c in drawn])[:, None]
    for level in range(depth + 1):
        size, n = sums.shape[1], sums.sum(0)
        left, feature, split = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        gain, impurity = np.zeros(size), _impurity(sums, n)
        levels.append((left, feature, split, gain, sums.T, np.full(size, level)))
        open_ = np.flatnonzero((impurity > 1e-9) & (n >= 2 * min_instances)) if level < depth else []
        if not len(open_):
            break
        place = np.full(size, -1)
        place[open_] = np.arange(len(open_))
        at = place[node]
        kept = np.flatnonzero(at >= 0)
        at, place_of, drawn = at[kept], place_of[kept], [c[kept] for c in drawn]
        tried = rng.random((len(open_), len(widths))).argsort(1)[:, :n_features]
        # One cell for each bin of each tried feature of each node, side by side.
        cells = widths[tried].ravel()
        start = np.cumsum(cells) - cells
        starts, total = start.reshape(tried.shape), cells.sum()
        below = np.zeros((len(drawn), total))
        for k in range(tried.shape[1]):
            cell = starts[:, k].take(at) + all_bins.take(place_of + tried[:, k].take(at))
            for sum_, c in zip(below, drawn):
                sum_ += np.bincount(cell, c, total)
        below = below.cumsum(1)
        before = np.where(start > 0, below[:, start - 1], 0)
        below -= before.repeat(cells, 1)
        owner = open_.repeat(tried.shape[1]).repeat(cells)
        m, whole, records = below.sum(0), sums[:, owner], n[owner]
        found = impurity[owner] - _impurity(below, m) - _impurity(whole - below, records - m)
        found[(m < min_instances) | (records - m < min_instances)] = 0
        values = np.maximum.reduceat(found, start).reshape(tried.shape)
        chosen = (np.arange(len(open_)), values.argmax(1))
        best = values[chosen]
        divided = np.flatnonzero(best > 1e-9)
        nodes, first = open_[divided], first + size
        if not len(nodes):
            break
        highest = np.flatnonzero(found == values.ravel().repeat(cells))
        feature[open_] = tried[chosen]
        split[open_] = highest[np.searchsorted(highest, starts[chosen])] - starts[chosen]
        left[nodes], gain[nodes] = first + 2 * np.arange(len(nodes)), best[divided] / n[nodes]
        at = open_[at]
        kept = np.flatnonzero(left[at] >= 0)
        at, place_of, drawn = at[kept], place_of[kept], [c[kept] for c in drawn]
        node = left[at] - first + (all_bins.take(place_of + feature[at]) > split[at])
        sums = np.stack([np.bincount(node, c, 2 * len(nodes)) for c in drawn])
    return Tree(*(np.concatenate(part) for part in zip(*levels)))
