"""Flat neighbour graph of vectors with robust pruning, searched for all vectors in a radius.

Vectors are unit length, so a higher dot product means closer.
"""

from __future__ import annotations

import numpy as np

DEGREE, CANDIDATES, SLACK, BEAM = 24, 64, 1.2, 12
BLOCK = 512


def build(x: np.ndarray) -> np.ndarray:
    """Neighbour numbers of each vector, padded with -1.

    From its nearest candidates a vector keeps the closest and drops those that a kept neighbour is
    closer to by SLACK; they are reached through it.
    """
    n = len(x)
    width = min(CANDIDATES, n - 1)
    graph = np.full((n, DEGREE), -1, np.int64)
    for low in range(0, n if width > 0 else 0, BLOCK):
        rows = np.arange(low, min(low + BLOCK, n))
        near = x[rows] @ x.T
        near[np.arange(len(rows)), rows] = -2
        top = np.argpartition(-near, width - 1, axis=1)[:, :width]
        top = np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, axis=1), axis=1), axis=1)
        own = 1 - np.take_along_axis(near, top, axis=1)
        between = 1 - np.einsum("ncd,nkd->nck", x[top], x[top])
        open_, taken = np.ones(top.shape, bool), np.zeros(len(rows), int)
        for c in range(width):
            kept = np.flatnonzero(open_[:, c] & (taken < DEGREE))
            graph[rows[kept], taken[kept]] = top[kept, c]
            taken[kept] += 1
            open_[kept] &= SLACK * between[kept, c] > own[kept]
    return graph


def medoid(x: np.ndarray) -> int:
    return int(np.argmax(x @ x.mean(axis=0)))


def greedy(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, start: int) -> np.ndarray:
    """For each query vector the BEAM best vectors that a walk from ``start`` comes across."""
    n = len(queries)
    beam = np.full((n, BEAM), -1, np.int64)
    score = np.full((n, BEAM), -3.0, np.float32)
    done = np.ones((n, BEAM), bool)
    beam[:, 0], score[:, 0], done[:, 0] = start, queries @ x[start], False
    active = np.arange(n)
    while len(active):
        best = np.argmax(np.where(done[active], -4.0, score[active]), axis=1)
        done[active, best] = True
        near = graph[beam[active, best]]
        s = np.where(near >= 0, np.einsum("nkd,nd->nk", x[near], queries[active]), -3.0).astype(np.float32)
        s[(near[:, :, None] == beam[active][:, None, :]).any(axis=2)] = -3.0
        all_ids, all_scores = np.concatenate([beam[active], near], axis=1), np.concatenate([score[active], s], axis=1)
        all_done = np.concatenate([done[active], s <= -3.0], axis=1)
        order = np.argsort(-all_scores, axis=1, kind="stable")[:, :BEAM]
        beam[active], score[active], done[active] = (np.take_along_axis(a, order, axis=1) for a in (all_ids, all_scores, all_done))
        active = active[~done[active].all(axis=1)]
    return beam


def smallest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n numbers the smallest that the links (a, b) reach from it."""
    label = np.arange(n)
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        np.minimum.at(least, b, label[a])
        least = least[least]  # long chains take few passes
        if (least == label).all():
            return label
        label = least


def groups_within(x: np.ndarray, graph: np.ndarray, least: float) -> np.ndarray:
    """For each vector the smallest number in its group, which links with a dot product of ``least`` connect.

    A greedy walk from the medoid finds each vector's surroundings. The search then spreads from every
    vector in range to its neighbours, as long as that brings in vectors of another group.
    """
    n, wide, start = len(x), x.astype(np.float64), medoid(x)
    label = np.arange(n)
    for low in range(0, n, BLOCK):
        rows = np.arange(low, min(low + BLOCK, n))
        near = np.concatenate([greedy(x, graph, x[rows], start), graph[rows]], axis=1)
        fresh = np.unique((rows[:, None] * n + near)[near >= 0])
        while len(fresh):
            q, node = fresh // n, fresh % n
            inside = np.concatenate([np.einsum("nd,nd->n", wide[q[at:at + 65_536]], wide[node[at:at + 65_536]]) >= least for at in range(0, len(q), 65_536)])
            q, node = q[inside], node[inside]
            new = label[q] != label[node]
            q, node = q[new], node[new]
            label = smallest_reached(n, np.concatenate([np.arange(n), q]), np.concatenate([label, node]))
            near = graph[node]
            fresh = np.unique((q[:, None] * n + near)[near >= 0])
    return label
