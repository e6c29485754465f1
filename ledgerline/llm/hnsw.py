"""A hierarchical navigable small-world graph over one shard of unit vectors, built and searched in batches.

All queries of a batch walk the graph side by side, so every step is a few
array operations rather than a loop over vectors.
"""

from __future__ import annotations

import numpy as np


class Graph:
    """Layers of neighbour lists; the lowest layer holds all vectors, each higher one a sixteenth of the one below."""

    def __init__(self, vectors: np.ndarray, degree: int = 16, beam: int = 64, batch: int = 512, seed: int = 0):
        self.vectors, self.degree, self.beam = vectors, degree, beam
        n = len(vectors)
        rng = np.random.default_rng(seed)
        levels = np.minimum((-np.log(1 - rng.random(n)) / np.log(degree)).astype(int), 3)
        order = np.lexsort((rng.random(n), -levels))  # the highest first, so that every layer starts connected
        self.layers = [np.full((n, 2 * degree if level == 0 else degree), -1) for level in range(levels.max(initial=0) + 1)]
        self.entry = order[:1]
        at = 0
        while at < n:
            new = order[at:at + min(batch, max(32, at))]
            at += len(new)
            start = np.repeat(self.entry[None], len(new), 0)
            for level in range(len(self.layers) - 1, -1, -1):
                here = new[levels[new] >= level]
                found, _ = self.search(vectors[new], start, beam if len(here) else 1, level)
                if len(here):
                    self._link(here, found[levels[new] >= level], level)
                start = found[:, :8]

    def _link(self, new: np.ndarray, found: np.ndarray, level: int) -> None:
        """Connect new members with what their search found, with each other, and back."""
        near = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(near, -np.inf)
        width = min(len(new), self.beam // 2)
        peers = new[np.argpartition(-near, width - 1, axis=1)[:, :width]]
        peers[peers == new[:, None]] = -1
        found = np.where(found == new[:, None], -1, found)
        links = self.layers[level]
        links[new] = self._diverse(new, np.concatenate((found, peers), 1), links.shape[1])
        source, target = np.repeat(new, links.shape[1]), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("ij,ij->i", self.vectors[source], self.vectors[target]), target))
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        back = np.full((len(nodes), links.shape[1]), -1)
        fits = place < links.shape[1]
        back[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = source[fits]
        links[nodes] = self._diverse(nodes, np.concatenate((links[nodes], back), 1), links.shape[1])

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, keep: int) -> np.ndarray:
        """The nearest candidates that are nearer to the node than to one another, then the nearest of the rest."""
        out = np.full((len(nodes), keep), -1)
        for at in range(0, len(nodes), 128):
            some = np.sort(candidates[at:at + 128], 1)
            some[:, 1:][some[:, 1:] == some[:, :-1]] = -1
            close = np.einsum("ijk,ik->ij", self.vectors[some], self.vectors[nodes[at:at + 128]])
            close[some < 0] = -np.inf
            order = np.argsort(-close, axis=1, kind="stable")
            some, close = np.take_along_axis(some, order, 1), np.take_along_axis(close, order, 1)
            own = self.vectors[some]
            between = own @ own.transpose(0, 2, 1)
            taken = np.zeros(some.shape, bool)
            for c in range(some.shape[1]):
                rival = np.where(taken[:, :c], between[:, c, :c], -np.inf).max(1, initial=-np.inf)
                taken[:, c] = (close[:, c] > rival) & (taken.sum(1) < keep // 2)
            rank = np.argsort(~taken, axis=1, kind="stable")[:, :keep]
            best = np.take_along_axis(some, rank, 1)
            out[at:at + 128, :best.shape[1]] = best
        return out

    def search(self, queries: np.ndarray, start: np.ndarray, beam: int, level: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest members that each query reaches in a layer, and their cosines; -1 where there are fewer."""
        links, count, n = self.layers[level], len(queries), len(self.vectors)
        seen, mark = np.zeros(count * n, bool), np.empty(count * n, np.int32)
        ids, cosines = np.full((count, beam), -1), np.full((count, beam), -np.inf)
        done = np.ones((count, beam), bool)
        rows = np.repeat(np.arange(count), start.shape[1])
        nodes, step = start.ravel(), max(2, beam // 16)
        while True:
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
            flat = rows * n + nodes
            fresh = ~seen[flat]
            rows, nodes, flat = rows[fresh], nodes[fresh], flat[fresh]
            mark[flat] = np.arange(len(flat))
            once = mark[flat] == np.arange(len(flat))
            rows, nodes, flat = rows[once], nodes[once], flat[once]
            seen[flat] = True
            if len(rows):
                close = np.einsum("ij,ij->i", queries[rows], self.vectors[nodes])
                better = close > cosines[rows, -1]
                rows, nodes, close = rows[better], nodes[better], close[better]
            if len(rows):
                counts = np.bincount(rows, minlength=count)
                order = np.argsort(rows, kind="stable")
                place = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
                more = np.full((count, counts.max()), -1)
                more_close = np.full(more.shape, -np.inf)
                more[rows[order], place], more_close[rows[order], place] = nodes[order], close[order]
                ids, cosines = np.concatenate((ids, more), 1), np.concatenate((cosines, more_close), 1)
                done = np.concatenate((done, more < 0), 1)
                best = np.argsort(-cosines, axis=1, kind="stable")[:, :beam]
                ids, cosines, done = (np.take_along_axis(x, best, 1) for x in (ids, cosines, done))
            rank = np.cumsum(~done, axis=1)
            rows, columns = np.nonzero(~done & (rank <= step))
            if not len(rows):
                return ids, cosines
            done[rows, columns] = True
            nodes = links[ids[rows, columns]]
            rows, nodes = np.repeat(rows, nodes.shape[1]), nodes.ravel()


def _complete(linked: np.ndarray, vectors: np.ndarray, least: float) -> None:
    """Compare members with what their first and last links are linked with, until that finds nothing more."""
    while True:
        some = np.flatnonzero(linked.sum(1) > 1)
        via_first = linked[some].argmax(1)
        via_last = linked.shape[1] - 1 - linked[some][:, ::-1].argmax(1)
        rows, columns = np.nonzero((linked[via_first] | linked[via_last]) & ~linked[some])
        close = np.einsum("ij,ij->i", vectors[some[rows]], vectors[columns]) >= least
        if not close.any():
            return
        rows, columns = some[rows[close]], columns[close]
        linked[rows, columns] = linked[columns, rows] = True


def links_within(graph: Graph, queries: np.ndarray, own: np.ndarray | None, least: float, audit: int = 256) -> np.ndarray:
    """Which members have a cosine of at least ``least`` with which queries, as a queries x members table of booleans.

    ``own`` is given if the queries are the members themselves, in their order. A query whose
    whole beam is that close gets a wider one. Then an audit compares evenly
    spread queries with all members; while one misses a link, all beams widen.
    """
    count, n = len(queries), len(graph.vectors)
    linked = np.zeros((count, n), bool)
    checked = np.unique(np.linspace(0, count - 1, min(count, audit)).astype(int))
    truth = queries[checked] @ graph.vectors.T >= least + 1e-9
    beam, todo = graph.beam, np.arange(count)
    while True:
        wide, open_ = beam, todo
        while len(open_):
            full = []
            size = max(16, min(512, (1 << 22) // max(n, wide * 8)))
            for at in range(0, len(open_), size):
                some = open_[at:at + size]
                start = np.repeat(graph.entry[None], len(some), 0)
                for level in range(len(graph.layers) - 1, 0, -1):
                    start, _ = graph.search(queries[some], start, 4, level)
                if own is not None:
                    start = np.concatenate((start, own[some][:, None]), 1)
                ids, cosines = graph.search(queries[some], start, min(wide, n))
                rows, columns = np.nonzero(cosines >= least)
                linked[some[rows], ids[rows, columns]] = True
                full.append(some[cosines[:, -1] >= least])
            open_ = np.concatenate(full) if wide < n else todo[:0]
            wide *= 4
        if own is not None:
            linked[:, own] |= linked[:, own].T
            _complete(linked, queries, least)
        if beam >= n or not (truth & ~linked[checked]).any():
            return linked
        beam *= 2
