"""Per-series model fitting with NumPy, called inside grouped pandas tasks.

Each function sees one already-aggregated series (a few dozen monthly or a
few thousand daily values), never raw fact rows; Spark shuffles the series
to executors and runs many of them in parallel.

* `stl`: seasonal-trend decomposition by loess with a periodic season and
  bisquare robustness weights (Cleveland et al., 1990).
* `isolation_scores`: isolation forest scores (Liu, Ting and Zhou, 2008).
"""

from __future__ import annotations

import math
import zlib

import numpy as np


def seed_for(*parts) -> int:
    """A stable seed from a series key, independent of partitioning."""
    return zlib.crc32("|".join("" if p is None else str(p) for p in parts).encode("utf-8"))


# Loess and STL


def loess(y: np.ndarray, span: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Local linear regression with tricube weights over the `span`
    nearest points, evaluated at every position 0..n-1."""
    n = len(y)
    if n == 0:
        return y.copy()
    w_rob = np.ones(n) if weights is None else weights
    q = int(min(max(span, 2), n))
    x = np.arange(n, dtype=float)
    starts = np.clip(np.arange(n) - q // 2, 0, n - q)
    idx = starts[:, None] + np.arange(q)[None, :]
    d = np.abs(idx - x[:, None])
    h = d.max(axis=1)
    if span > n:
        h = h + (span - n) / 2.0
    h = np.maximum(h, 1e-9) * 1.000001
    u = np.clip(d / h[:, None], 0.0, 1.0)
    w = (1 - u ** 3) ** 3 * w_rob[idx]
    sw = w.sum(axis=1)
    ok = sw > 1e-12
    sw = np.where(ok, sw, 1.0)
    xm = (w * idx).sum(axis=1) / sw
    ym = (w * y[idx]).sum(axis=1) / sw
    dx = idx - xm[:, None]
    sxx = (w * dx * dx).sum(axis=1)
    sxy = (w * dx * (y[idx] - ym[:, None])).sum(axis=1)
    slope = np.where(sxx > 1e-12, sxy / np.where(sxx > 1e-12, sxx, 1.0), 0.0)
    fit = ym + slope * (x - xm)
    return np.where(ok, fit, y)


def _moving_average(x: np.ndarray, k: int) -> np.ndarray:
    c = np.cumsum(np.insert(x, 0, 0.0))
    return (c[k:] - c[:-k]) / k


def _next_odd(v: float) -> int:
    v = int(math.ceil(v))
    return v if v % 2 == 1 else v + 1


def stl(y: np.ndarray, period: int, robust: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(season, trend, remainder) with a periodic season; they sum to y."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if period < 2 or n < 2 * period + 1:
        raise ValueError("series too short for the period")
    t_span = _next_odd(1.5 * period / (1 - 1.5 / (10 * n + 1)))
    l_span = _next_odd(period)
    inner, outer = (1, 15) if robust else (2, 0)
    trend = np.zeros(n)
    rw = np.ones(n)
    season = np.zeros(n)
    for it in range(outer + 1):
        for _ in range(inner):
            detr = y - trend
            cyc = np.empty(n + 2 * period)
            for k in range(period):
                idx = np.arange(k, n, period)
                wk = rw[idx]
                m = np.sum(wk * detr[idx]) / np.sum(wk) if np.sum(wk) > 0 else float(np.mean(detr[idx]))
                cyc[k::period] = m
            low = _moving_average(_moving_average(_moving_average(cyc, period), period), 3)
            low = loess(low, l_span)
            season = cyc[period:period + n] - low
            trend = loess(y - season, t_span, rw)
        if it < outer:
            r = np.abs(y - season - trend)
            h = 6.0 * np.median(r)
            if h <= 0:
                break
            u = np.clip(r / h, 0.0, 1.0)
            rw = (1 - u ** 2) ** 2
    return season, trend, y - season - trend


# Isolation forest


def _c(n: float) -> float:
    """Average path length of an unsuccessful search in a binary tree."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649) - 2.0 * (n - 1) / n


def _grow(X: np.ndarray, limit: int, rng: np.random.Generator):
    """One isolation tree as parallel arrays (feature, split, left, right,
    size); leaves have feature -1."""
    feat, split, left, right, size = [], [], [], [], []

    def build(rows: np.ndarray, depth: int) -> int:
        i = len(feat)
        feat.append(-1)
        split.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(len(rows))
        if depth >= limit or len(rows) <= 1:
            return i
        lo, hi = rows.min(axis=0), rows.max(axis=0)
        cand = np.flatnonzero(hi > lo)
        if len(cand) == 0:
            return i
        f = int(rng.choice(cand))
        cut = rng.uniform(lo[f], hi[f])
        go_left = rows[:, f] < cut
        feat[i], split[i] = f, cut
        left[i] = build(rows[go_left], depth + 1)
        right[i] = build(rows[~go_left], depth + 1)
        return i

    build(X, 0)
    return np.array(feat), np.array(split), np.array(left), np.array(right), np.array(size, dtype=float)


def _path_lengths(tree, X: np.ndarray) -> np.ndarray:
    """Path length of every row of X in one tree, evaluated level by level."""
    feat, split, left, right, size = tree
    node = np.zeros(len(X), dtype=int)
    depth = np.zeros(len(X))
    rows = np.arange(len(X))
    while True:
        inner = feat[node] >= 0
        if not inner.any():
            break
        f = feat[node[inner]]
        go_left = X[rows[inner], f] < split[node[inner]]
        node[inner] = np.where(go_left, left[node[inner]], right[node[inner]])
        depth[inner] += 1
    leaf_c = np.array([_c(v) for v in size])
    return depth + leaf_c[node]


def isolation_scores(X: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 42) -> np.ndarray:
    """Anomaly score 2^(-E[h(x)] / c(psi)) of every row of X."""
    n = len(X)
    psi = min(sample, n)
    limit = int(math.ceil(math.log2(max(psi, 2))))
    rng = np.random.default_rng(seed)
    total = np.zeros(n)
    for _ in range(trees):
        tree = _grow(X[rng.choice(n, psi, replace=False)], limit, rng)
        total += _path_lengths(tree, X)
    return np.power(2.0, -(total / trees) / _c(psi))
