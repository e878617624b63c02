"""Hierarchical navigable small-world graph of one shard, as flat arrays.

Vectors are lengthened by one coordinate that gives all of them the same norm,
so that the nearest neighbour and the largest inner product are the same.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Links kept per node and direction; candidates they are chosen from.
LINKS, CANDIDATES = 16, 48
#: Best nodes that a search keeps at the bottom and above it, and how many nodes it follows at a time.
BEAM, _ENTRIES, _STEP = 224, 48, 4
_QUERIES_AT_ONCE = 512


@dataclass
class Graph:
    """``layers``: from the bottom up, the nodes of a layer and, for each, its neighbours (-1: none)."""

    vectors: np.ndarray
    layers: list[tuple[np.ndarray, np.ndarray]]


def _neighbours(vectors: np.ndarray) -> np.ndarray:
    """Neighbour array of one layer: each node's diverse nearest nodes, and the links back."""
    n = len(vectors)
    if n == 1:
        return np.full((1, 1), -1, np.int32)
    width = min(CANDIDATES, n - 1)
    chosen = []
    for i in range(0, n, 1024):
        own = np.arange(i, min(n, i + 1024))
        near = vectors[own] @ vectors.T
        near[np.arange(len(own)), own] = -np.inf
        found = np.argpartition(-near, width - 1, axis=1)[:, :width]
        value = np.take_along_axis(near, found, axis=1)
        order = np.argsort(-value, axis=1)
        found, value = np.take_along_axis(found, order, axis=1), np.take_along_axis(value, order, axis=1)
        between = np.einsum("ncd,nkd->nck", vectors[found], vectors[found], optimize=True)
        kept = np.zeros(found.shape, bool)
        for c in range(width):  # a candidate nearer to a kept one than to the node is reached through that one
            hidden = (kept & (between[:, c] > value[:, c, None])).any(axis=1)
            kept[:, c] = ~hidden & (kept.sum(axis=1) < LINKS)
        rank = np.argsort(~kept, axis=1, kind="stable")[:, :LINKS]  # the nearest others fill up
        pick = np.take_along_axis(found, rank, axis=1)
        chosen.append(np.stack([np.repeat(own, pick.shape[1]), pick.ravel()]))
    start, end = np.concatenate(chosen, axis=1)
    edges = np.unique(np.concatenate([start * n + end, end * n + start]))
    start, end = edges // n, edges % n
    value = np.einsum("nd,nd->n", vectors[start], vectors[end])
    order = np.lexsort((-value, start))
    start, end = start[order], end[order]
    rank = np.arange(len(start)) - np.searchsorted(start, start)
    table = np.full((n, 2 * LINKS), -1, np.int32)
    fits = rank < 2 * LINKS
    table[start[fits], rank[fits]] = end[fits]
    return table


def _islands(table: np.ndarray) -> np.ndarray:
    """For every node the smallest node that its links lead to, over any number of steps."""
    least = np.arange(len(table))
    linked = np.where(table < 0, least[:, None], table)
    while True:
        lower = np.minimum(least, least[linked].min(axis=1))
        np.minimum.at(lower, linked.ravel(), np.repeat(lower, linked.shape[1]))
        lower = lower[lower]
        if (lower == least).all():
            return least
        least = lower


def build(vectors: np.ndarray, seed: int = 0) -> Graph:
    """Graph over distinct ``vectors``; each layer holds about one in ``LINKS`` of the one below.

    Groups of close vectors can be islands of a layer, without links to the
    rest.  The layer above holds a node of every island, so a search can
    enter all of them.
    """
    vectors = vectors.astype(np.float32)
    squares = (vectors.astype(np.float64)**2).sum(axis=1)
    extra = np.sqrt(np.maximum(squares.max() - squares, 0)).astype(np.float32)
    vectors = np.column_stack([vectors, extra])
    level = (np.random.default_rng(seed).exponential(size=len(vectors)) / np.log(LINKS)).astype(int)
    layers, height = [], 0
    while True:
        nodes = np.flatnonzero(level >= height).astype(np.int32)
        table = _neighbours(vectors[nodes])
        layers.append((nodes, np.where(table < 0, -1, nodes[table]).astype(np.int32)))
        island = _islands(table)
        if island.any():
            entered = np.unique(island[level[nodes] > height])
            missed = np.setdiff1d(island, entered)
            level[nodes[missed]] = height + 1
        if height >= level.max():
            break
        height += 1
    return Graph(vectors, layers)


def _walk(graph: Graph, queries: np.ndarray, entries: np.ndarray, height: int, beam: int) -> np.ndarray:
    """Best-first search of one layer for all queries at once, from several ``entries`` each (-1: none).

    Returns their best nodes, best first.
    """
    nodes, table = graph.layers[height]
    place = np.full(len(graph.vectors), -1, np.int32)
    place[nodes] = np.arange(len(nodes))
    rows = np.arange(len(queries))
    stamp = np.zeros((len(queries), len(graph.vectors) + 1), np.int16)  # the last column is for -1
    best = np.full((len(queries), beam), -1, np.int32)
    value = np.full((len(queries), beam), -np.inf, np.float32)
    followed = np.ones((len(queries), beam), bool)
    width = min(beam, entries.shape[1])
    best[:, :width], followed[:, :width] = entries[:, :width], entries[:, :width] < 0
    value[:, :width] = np.einsum("qed,qd->qe", graph.vectors[best[:, :width]], queries)
    value[followed] = -np.inf
    stamp[rows[:, None], best[:, :width]] = 1
    live = rows
    while len(live):
        waiting = np.where(followed[live], -np.inf, value[live])
        step = min(_STEP, beam)
        pick = np.argpartition(-waiting, step - 1, axis=1)[:, :step]
        real = np.take_along_axis(waiting, pick, axis=1) > -np.inf
        followed[live[:, None], pick] = True
        going = real.any(axis=1)
        live, pick, real = live[going], pick[going], real[going]
        if not len(live):
            break
        reached = table[place[best[live[:, None], pick]]]
        reached[~real] = -1
        reached = reached.reshape(len(live), -1)
        mark = np.arange(2, reached.shape[1] + 2, dtype=np.int16)
        at = (live[:, None], reached)
        fresh = (reached >= 0) & (stamp[at] == 0)
        stamp[at] = np.where(fresh, mark, np.maximum(stamp[at], 1))
        fresh &= stamp[at] == mark  # of a node reached twice in one step, one stays
        found = np.einsum("qkd,qd->qk", graph.vectors[reached], queries[live], optimize=True)
        found[~fresh] = -np.inf
        value_all = np.concatenate([value[live], found], axis=1)
        top = np.argpartition(-value_all, beam - 1, axis=1)[:, :beam]
        value[live] = np.take_along_axis(value_all, top, axis=1)
        best[live] = np.take_along_axis(np.concatenate([best[live], reached], axis=1), top, axis=1)
        done = np.concatenate([followed[live], ~fresh], axis=1)
        followed[live] = np.take_along_axis(done, top, axis=1)
    order = np.argsort(-value, axis=1)
    return np.where(np.take_along_axis(value, order, axis=1) > -np.inf, np.take_along_axis(best, order, axis=1), -1)


def search(graph: Graph, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """For each query, ``beam`` nodes of large inner product, best first (-1: no more)."""
    queries = np.column_stack([queries.astype(np.float32), np.zeros(len(queries), np.float32)])
    out = []
    for i in range(0, len(queries), _QUERIES_AT_ONCE):
        part = queries[i:i + _QUERIES_AT_ONCE]
        top = graph.layers[-1][0][:_ENTRIES]
        entries = np.repeat(top[None], len(part), axis=0)
        for height in range(len(graph.layers) - 1, 0, -1):
            entries = _walk(graph, part, entries, height, _ENTRIES)
        out.append(_walk(graph, part, entries, 0, beam))
    return np.concatenate(out)
