"""Exact top-k inner products by the threshold algorithm over sorted lists."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_FIRST_DEPTH, _GROWTH = 32, 4
_SCORES_AT_ONCE = 1 << 22


@dataclass
class Lists:
    """Rows of a shard and, per dimension, the row numbers in ascending order of their component."""

    rows: np.ndarray
    order: np.ndarray


def build(rows: np.ndarray) -> Lists:
    """Sorted lists of integer ``rows``."""
    return Lists(rows, np.argsort(rows, axis=0, kind="stable").T.astype(np.int32).copy())


def _best(rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores with their rows, ties to the smaller row."""
    if len(scores) > k:
        enough = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        rows, scores = rows[enough], scores[enough]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def top_rows(lists: Lists, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each integer query its k rows of highest inner product, best first, ties to the smaller row.

    The lists are read from the end that a query's sign prefers, to ever
    greater depths.  No row that is still unseen can score more than the sum
    over the dimensions of the query times the component reached; once that
    bound is below the kth score, the rest is not read.  Depths at which the
    bound is above anything two such vectors can reach are passed over, and
    queries that must read most of the lists are scored together.  Inner
    products must fit in 63 bits.
    """
    n, dims = lists.rows.shape
    largest = max(int(np.abs(lists.rows).max(initial=0)), int(np.abs(queries).max(initial=0)))
    kind = np.float64 if largest**2 * dims < 1 << 53 else np.int64  # both are exact
    rows, queries = lists.rows.astype(kind), queries.astype(kind)
    depths = []
    while (depth := _FIRST_DEPTH * _GROWTH**len(depths)) * dims < n:
        depths.append(depth)
    norms = np.sqrt((rows.astype(np.float64)**2).sum(axis=1).max(initial=0))
    reach = np.sqrt((queries.astype(np.float64)**2).sum(axis=1)) * norms * (1 + 1e-9)
    column = np.arange(dims)
    bounds = np.empty((len(queries), len(depths)))
    for i, depth in enumerate(depths):
        low, high = rows[lists.order[:, depth], column], rows[lists.order[:, n - 1 - depth], column]
        bounds[:, i] = np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low

    results: list = [None] * len(queries)
    for q in np.flatnonzero((bounds < reach[:, None]).any(axis=1)).tolist():
        query = queries[q]
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        for depth, bound in zip(depths, bounds[q]):
            if bound >= reach[q]:
                continue
            seen = np.unique(np.concatenate([lists.order[up, n - depth:].ravel(), lists.order[down, :depth].ravel()]))
            found = _best(seen, rows[seen] @ query, k)
            if len(found[0]) == k and bound < found[1][-1]:
                results[q] = found
                break
    rest = np.array([q for q, r in enumerate(results) if r is None], np.int64)
    every, step = np.arange(n), max(1, _SCORES_AT_ONCE // max(1, n))
    for i in range(0, len(rest), step):
        part = rest[i:i + step]
        for q, scores in zip(part.tolist(), queries[part] @ rows.T):
            results[q] = _best(every, scores, k)
    return results
