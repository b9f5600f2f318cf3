"""An additive model of lookup tables, one per feature and one per chosen pair of features.

The tables are learned by boosting: in turn each feature gets a shallow tree that
follows what the sum of all tables still misses, and the tree is added to the
feature's table. So a prediction is a sum of table entries.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

BINS, PAIR_BINS = 48, 8  # parts of about equal size that a feature's values fall into
PAIRS = 8
RATE = 0.1
ROUNDS, PATIENCE = 400, 20  # boosting ends after so many rounds, or so many without an improvement
EVERY = 5  # one example in so many tells when to stop


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """(gain, place) of the best cut through bins with gradients ``g`` and curvatures ``h``."""
    if len(g) < 2:
        return 0.0, 0
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    right_g, right_h = g.sum() - left_g, h.sum() - left_h
    gains = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - g.sum() ** 2 / (h.sum() + 1)
    best = int(np.argmax(gains))
    return float(gains[best]), best + 1


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Steps of a tree of depth two over ordered bins."""
    values = np.zeros(len(g))
    gain, middle = _cut(g, h)
    edges = [0, middle, len(g)] if gain > 0 else [0, len(g)]
    for first, end in zip(edges, edges[1:]):
        gain, at = _cut(g[first:end], h[first:end])
        cuts = [first, first + at, end] if gain > 0 else [first, end]
        for a, b in zip(cuts, cuts[1:]):
            values[a:b] = g[a:b].sum() / (h[a:b].sum() + 1)
    return values


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """(gain, steps) of the best tree that cuts one of two features, and in each part the other."""
    best, steps = 0.0, np.zeros_like(g)
    for turned in (False, True):
        a, b = (g.T, h.T) if turned else (g, h)
        for middle in range(1, len(a)):
            gain, values = -(a.sum() ** 2) / (b.sum() + 1), np.zeros_like(a)
            for part in (slice(0, middle), slice(middle, None)):
                own_g, own_h = a[part].sum(0), b[part].sum(0)
                at = _cut(own_g, own_h)[1]
                for cols in (slice(0, at), slice(at, None)):
                    x, y = own_g[cols].sum(), own_h[cols].sum()
                    gain += x * x / (y + 1)
                    values[part, cols] = x / (y + 1)
            if gain > best:
                best, steps = gain, values.T if turned else values
    return best, steps


class AdditiveModel:
    """Probability of a 0/1 label from numeric features."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        count = features.shape[1]
        self.edges = [self._edges(features[:, f], BINS) for f in range(count)]
        self.coarse = [self._edges(features[:, f], PAIR_BINS) for f in range(count)]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables: list[np.ndarray] = []
        mean = (labels.sum() + 0.5) / (len(labels) + 1)
        self.base = float(np.log(mean / (1 - mean)))
        if len(labels) < 2 * EVERY:
            return
        fine, coarse = self._places(self.edges, features), self._places(self.coarse, features)
        total = np.full(len(labels), self.base)
        learn = np.arange(len(labels)) % EVERY > 0

        def sums(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            p = _sigmoid(total[learn])
            return (np.bincount(place[learn], w, size) for w in (labels[learn] - p, p * (1 - p)))

        def boost(tables: list[np.ndarray], places: list[np.ndarray], tree) -> None:
            nonlocal total
            best, kept, since = np.inf, None, 0
            for _ in range(ROUNDS):
                for table, place in zip(tables, places):
                    steps = RATE * tree(*(s.reshape(table.shape) for s in sums(place, table.size)))
                    table += steps
                    total += steps.ravel()[place]
                p = np.clip(_sigmoid(total[~learn]), 1e-9, 1 - 1e-9)
                loss = -np.where(labels[~learn] > 0, np.log(p), np.log(1 - p)).mean()
                since += 1
                if loss < best - 1e-6:
                    best, kept, since = loss, ([t.copy() for t in tables], total.copy()), 0
                elif since >= PATIENCE:
                    break
            for table, good in zip(tables, kept[0]):
                table[:] = good
            total = kept[1]

        boost(self.tables, fine, _tree)
        gains = {}
        for i, j in combinations(range(count), 2):
            shape = (len(self.coarse[i]) + 1, len(self.coarse[j]) + 1)
            both = sums(coarse[i] * shape[1] + coarse[j], shape[0] * shape[1])
            gains[i, j] = _pair_tree(*(s.reshape(shape) for s in both))[0]
        self.pairs = sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]
        self.pair_tables = [np.zeros((len(self.coarse[i]) + 1, len(self.coarse[j]) + 1)) for i, j in self.pairs]
        boost(self.pair_tables, [coarse[i] * t.shape[1] + coarse[j] for (i, j), t in zip(self.pairs, self.pair_tables)], lambda g, h: _pair_tree(g, h)[1])

    @staticmethod
    def _edges(values: np.ndarray, bins: int) -> np.ndarray:
        return np.unique(np.quantile(values, np.arange(1, bins) / bins)) if len(values) else np.zeros(0)

    @staticmethod
    def _places(edges: list[np.ndarray], features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, features[:, f], "right") for f, e in enumerate(edges)]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Probability that each row of ``features`` has label 1."""
        total = np.full(len(features), self.base)
        for table, place in zip(self.tables, self._places(self.edges, features)):
            total += table[place]
        coarse = self._places(self.coarse, features)
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[i], coarse[j]]
        return _sigmoid(total)
