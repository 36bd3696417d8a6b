"""Gradient-boosted regression trees under squared error, for one task.

Spark distributes the fitting: every (series, candidate) group of the model
table is one ``applyInPandas`` task, and the tuning jobs score, rank and store
what the tasks return. This module is only the per-group arithmetic: a
depth-wise tree learner in NumPy that weighs every possible split.

Each boosting round fits a tree to the current residuals ``y - f(x)``; a leaf
holds ``learning_rate * sum(residual) / (rows + reg_lambda)`` and a split is
kept when its gain exceeds ``gamma`` with both children holding at least
``min_child_weight`` rows. ``subsample`` draws the rows and ``colsample`` the
columns of each tree without replacement. With ``subsample == colsample == 1``
the first ``k`` trees of a longer fit are exactly the fit with ``k`` trees, so
one fit scores several tree counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostParams:
    max_depth: int = 3
    learning_rate: float = 0.1
    n_trees: int = 300
    min_child_weight: float = 1.0
    gamma: float = 0.0
    subsample: float = 1.0
    colsample: float = 1.0
    reg_lambda: float = 1.0
    seed: int = 50


@dataclass
class Tree:
    """Nodes in arrays; ``feature == -1`` marks a leaf. A row goes left when
    ``x[feature] <= threshold``."""
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), dtype=np.int64)
        rows = np.arange(len(x))
        while True:
            f = self.feature[node]
            inner = f >= 0
            if not inner.any():
                return self.value[node]
            go_left = x[rows, np.where(inner, f, 0)] <= self.threshold[node]
            node = np.where(inner, np.where(go_left, self.left[node], self.right[node]), node)


def split_points(x: np.ndarray) -> list[np.ndarray]:
    """Candidate thresholds per column: the midpoints between its distinct values."""
    out = []
    for j in range(x.shape[1]):
        distinct = np.unique(x[:, j])
        out.append((distinct[:-1] + distinct[1:]) / 2.0)
    return out


def _grow(bins, residual, rows, cols, points, p: BoostParams) -> tuple[Tree, np.ndarray]:
    """The tree fitted to ``residual``, and the leaf of each of ``rows``."""
    feature, threshold, left, right, value = [-1], [0.0], [-1], [-1], [0.0]
    node_of = np.zeros(len(rows), dtype=np.int64)
    active = np.array([0])
    member = np.ones(len(rows), dtype=bool)
    lam, mcw = p.reg_lambda, p.min_child_weight
    # Each column has its own stretch of the histogram, as long as its number of values.
    sizes = np.array([len(points[j]) + 1 for j in cols])
    stops = np.cumsum(sizes)
    starts, width = stops - sizes, int(stops[-1])
    column = np.repeat(np.arange(len(cols)), sizes)
    places = bins[np.ix_(rows, cols)] + starts
    is_split = np.ones(width, dtype=bool)
    is_split[stops - 1] = False
    for depth in range(p.max_depth + 1):
        r = rows[member]
        g = residual[r]
        compact = np.searchsorted(active, node_of[member])
        k = len(active)
        g_tot = np.bincount(compact, weights=g, minlength=k)
        h_tot = np.bincount(compact, minlength=k).astype(float)
        leaf_value = p.learning_rate * g_tot / (h_tot + lam)
        if depth == p.max_depth:
            for i, nid in enumerate(active):
                value[nid] = leaf_value[i]
            break
        n_cols = len(cols)
        keys = (compact[:, None] * width + places[member]).ravel()
        hg = np.bincount(keys, weights=np.repeat(g, n_cols), minlength=k * width).reshape(k, width)
        hh = np.bincount(keys, minlength=k * width).reshape(k, width).astype(float)
        # Every column's stretch sums to the node's total, so the sums before it are known.
        gl = np.cumsum(hg, axis=1) - g_tot[:, None] * column
        hl = np.cumsum(hh, axis=1) - h_tot[:, None] * column
        gr, hr = g_tot[:, None] - gl, h_tot[:, None] - hl
        allowed = (hl >= mcw) & (hr >= mcw) & (hl > 0) & (hr > 0) & is_split
        parent = (g_tot * g_tot / np.maximum(h_tot + lam, 1e-12))[:, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = 0.5 * (gl * gl / (hl + lam) + gr * gr / (hr + lam) - parent)
        gain = np.where(allowed, gain, -np.inf)
        best = gain.argmax(axis=1)
        best_gain = gain[np.arange(k), best]
        splits = best_gain > max(p.gamma, 1e-12)
        next_active = []
        split_col = np.zeros(k, dtype=np.int64)
        split_bin = np.zeros(k, dtype=np.int64)
        child = np.zeros(k, dtype=np.int64)
        for i, nid in enumerate(active):
            if not splits[i]:
                value[nid] = leaf_value[i]
                continue
            jj = column[best[i]]
            b = int(best[i] - starts[jj])
            split_col[i], split_bin[i], child[i] = cols[jj], b, len(feature)
            feature[nid], threshold[nid] = int(cols[jj]), float(points[cols[jj]][b])
            left[nid], right[nid] = child[i], child[i] + 1
            feature += [-1, -1]
            threshold += [0.0, 0.0]
            left += [-1, -1]
            right += [-1, -1]
            value += [0.0, 0.0]
            next_active += [child[i], child[i] + 1]
        if not next_active:
            break
        idx = np.flatnonzero(member)
        moving = splits[compact]
        c = compact[moving]
        goes_left = bins[rows[idx[moving]], split_col[c]] <= split_bin[c]
        node_of[idx[moving]] = np.where(goes_left, child[c], child[c] + 1)
        member[idx[~moving]] = False
        active = np.array(next_active)
    return Tree(np.array(feature), np.array(threshold), np.array(left), np.array(right),
                np.array(value)), node_of


def fit(x: np.ndarray, y: np.ndarray, p: BoostParams, score_x: np.ndarray | None = None,
        record_at=()) -> tuple[float, list[Tree], dict[int, np.ndarray]]:
    """Fit ``p.n_trees`` trees on ``(x, y)``.

    Returns the base score (the mean label), the trees, and for each tree count
    in ``record_at`` the predictions of that many trees on ``score_x``.
    """
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    n, n_features = x.shape
    rng = np.random.default_rng(p.seed)
    points = split_points(x)
    bins = np.column_stack([np.searchsorted(points[j], x[:, j], side="left")
                            for j in range(n_features)]) if n_features else np.zeros((n, 0), int)
    base = float(y.mean()) if n else 0.0
    fitted = np.full(n, base)
    scored = None if score_x is None else np.full(len(score_x), base)
    record_at = set(record_at)
    recorded: dict[int, np.ndarray] = {}
    trees: list[Tree] = []
    n_rows = max(1, int(round(p.subsample * n)))
    n_cols = max(1, int(round(p.colsample * n_features)))
    for t in range(1, p.n_trees + 1):
        rows = np.arange(n) if n_rows >= n else np.sort(rng.choice(n, n_rows, replace=False))
        cols = (np.arange(n_features) if n_cols >= n_features
                else np.sort(rng.choice(n_features, n_cols, replace=False)))
        tree, leaves = _grow(bins, y - fitted, rows, cols, points, p)
        trees.append(tree)
        fitted += tree.value[leaves] if len(rows) == n else tree.predict(x)
        if scored is not None:
            scored += tree.predict(score_x)
            if t in record_at:
                recorded[t] = scored.copy()
    return base, trees, recorded


def predict(base: float, trees: list[Tree], x: np.ndarray) -> np.ndarray:
    out = np.full(len(x), base)
    for tree in trees:
        out += tree.predict(np.asarray(x, dtype=float))
    return out


def fill_missing(fit_x: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    """Replace NaN in every matrix with the column means of ``fit_x`` (0 for a
    column with no value there), so nothing is learned from scored rows."""
    present = ~np.isnan(fit_x)
    counts = present.sum(axis=0)
    sums = np.where(present, fit_x, 0.0).sum(axis=0)
    means = np.divide(sums, counts, out=np.zeros(fit_x.shape[1]), where=counts > 0)
    return [np.where(np.isnan(m), means[None, :], m) for m in (fit_x, *others)]
