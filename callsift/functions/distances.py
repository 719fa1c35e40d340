"""Distance kernels for exact neighbour search inside one task.

Distances are computed from coordinate differences, summed over the
dimensions in order, and rounded to a fixed number of decimals before any
comparison, so ties do not depend on blocking or partitioning.
"""

from __future__ import annotations

import numpy as np

METRICS = ("euclid", "manhattan", "clark", "pearson")
DECIMALS = 9


def pairwise(q: np.ndarray, c: np.ndarray, metric: str = "euclid") -> np.ndarray:
    """Rounded distance matrix between the rows of q and the rows of c."""
    nq, nc = q.shape[0], c.shape[0]
    if metric == "pearson":
        qc = q - q.mean(axis=1, keepdims=True)
        cc = c - c.mean(axis=1, keepdims=True)
        qn = np.sqrt((qc * qc).sum(axis=1))
        cn = np.sqrt((cc * cc).sum(axis=1))
        den = np.outer(qn, cn)
        num = qc @ cc.T
        with np.errstate(divide="ignore", invalid="ignore"):
            corr = np.where(den > 0, num / den, 0.0)
        return np.round(1.0 - corr, DECIMALS)
    acc = np.zeros((nq, nc))
    for j in range(q.shape[1]):
        diff = q[:, j][:, None] - c[:, j][None, :]
        if metric == "euclid":
            acc += diff * diff
        elif metric == "manhattan":
            acc += np.abs(diff)
        elif metric == "clark":
            den = np.abs(q[:, j])[:, None] + np.abs(c[:, j])[None, :]
            with np.errstate(divide="ignore", invalid="ignore"):
                term = np.where(den > 0, diff / den, 0.0)
            acc += term * term
        else:
            raise ValueError(f"unknown metric {metric!r}")
    if metric in ("euclid", "clark"):
        acc = np.sqrt(acc)
    return np.round(acc, DECIMALS)


def neighbour_cut(d: np.ndarray, weights: np.ndarray, k: int, ties: str, with_counts: bool = False):
    """Per query row, the largest distance inside its k-neighbourhood.

    Zero distances never count.  ``ties='distinct'`` counts distinct
    distances; ``ties='points'`` counts candidates with their weights.
    Rows without any non-zero distance get -inf.  With ``with_counts``,
    also returns per row how many distances (distinct, or weighted points)
    there are, so a caller can tell a full k-neighbourhood from a short one.
    """
    d = np.where(d > 0, d, np.inf)
    if ties == "points":
        order = np.argsort(d, axis=1, kind="stable")
        s = np.take_along_axis(d, order, axis=1)
    else:
        s = np.sort(d, axis=1)
    finite = np.isfinite(s)
    new = np.ones_like(s, dtype=bool)
    new[:, 1:] = s[:, 1:] != s[:, :-1]
    if ties == "distinct":
        rank = np.cumsum(new, axis=1)
        keep = finite & (rank <= k)
        count = np.where(finite, rank, 0).max(axis=1)
    elif ties == "points":
        w = weights[order]
        cum = np.cumsum(w, axis=1)
        before = cum - w
        # weight strictly closer than each position's distance
        start = np.where(new, before, -1)
        start = np.maximum.accumulate(start, axis=1)
        keep = finite & (start < k)
        count = np.where(finite, w, 0).sum(axis=1)
    else:
        raise ValueError(f"unknown ties rule {ties!r}")
    cut = np.where(keep, s, -np.inf).max(axis=1)
    return (cut, count) if with_counts else cut
