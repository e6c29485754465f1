"""Ranked lexical search: the best documents for each item, found in trees of shared term paths.

Every document is reduced to the terms that occur in some item, the commonest
first. Documents whose vectors begin alike share a path of a tree, so a branch
holds similar documents. Each node keeps the highest frequency of every term
below it and the least length norm, which together bound the score of all its
documents. An item goes through a tree depth-first, the most promising branch
first, and leaves out every branch whose bound is below its worst hit so far.

Scores follow a saturating term-frequency formula in 64-bit integers, so equal
inputs give equal scores on every machine.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored
from ledgerline.operators.sequence import top_k_per_group

#: Items searched for in one pass over the documents; more are searched in further passes.
BLOCK = 2048
#: Documents and term entries of one tree, and documents of a leaf.
TREE_DOCS, TREE_ENTRIES, LEAF = 1 << 14, 1 << 22, 64

VECTORS = "doc_id long, length long, terms array<int>, counts array<int>"
HITS = "item_id long, doc_id long, score long"

#: ASCII letters in lower case, digits and all bytes of other characters are parts of terms; the rest divides them.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Every document's length in terms and its frequencies of the vocabulary's terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, held, counts = [], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                held.append(list(found))
                counts.append(list(found.values()))
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(held, ints), pa.array(counts, ints)],
                [field.split()[0] for field in VECTORS.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, VECTORS)


def saturated(counts: np.ndarray, norms: np.ndarray | int) -> np.ndarray:
    """What a term's frequency is worth, in millionths, in a document with the given length norm."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * norms)


class Node:
    """A branch: the highest frequency of each term below it, the least norm, and its branches or documents."""

    def __init__(self, ranks: np.ndarray, counts: np.ndarray, norm: int, branches: list[Node] | None = None, leaf: tuple | None = None):
        order = np.argsort(ranks, kind="stable")
        self.ranks, first = np.unique(ranks[order], return_index=True)
        self.most = np.maximum.reduceat(counts[order], first) if len(first) else counts
        self.norm, self.branches, self.leaf = norm, branches, leaf

    def bound(self, ranks: np.ndarray, weights: np.ndarray) -> int:
        """No document below scores higher for an item with these terms."""
        if not len(self.ranks):
            return 0
        at = np.minimum(np.searchsorted(self.ranks, ranks), len(self.ranks) - 1)
        return int((weights * saturated(np.where(self.ranks[at] == ranks, self.most[at], 0), self.norm)).sum())


class Tree:
    """Documents in the order of their term paths.

    ``starts`` bounds each document's entries in ``ranks`` (ascending in a
    document; the commonest term has rank 0) and ``counts``.
    """

    def __init__(self, ids: list, norms: np.ndarray, starts: np.ndarray, ranks: np.ndarray, counts: np.ndarray):
        paths = ranks.astype(">u4")
        keys = [paths[a:b].tobytes() for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
        self._order = sorted(range(len(keys)), key=keys.__getitem__)
        self._keys, self._ids, self._norms, self._starts, self._ranks, self._counts = keys, ids, norms, starts, ranks, counts
        self.root = self._branch(0, len(keys))

    def _branch(self, low: int, high: int) -> Node:
        first, last = self._keys[self._order[low]], self._keys[self._order[high - 1]]
        if high - low <= LEAF or first == last:
            return self._leaf(low, high)
        shared = 0  # documents between two that begin alike begin alike too
        while first[shared:shared + 4] == last[shared:shared + 4]:
            shared += 4
        cuts, step = [low], first[shared:shared + 4]
        for i in range(low + 1, high):
            here = self._keys[self._order[i]][shared:shared + 4]
            if here != step:
                cuts.append(i)
                step = here
        cuts.append(high)
        branches, start = [], low
        for cut, after in zip(cuts[1:], [*cuts[2:], high]):  # small neighbours share a leaf
            if after - start > LEAF or cut == high:
                branches.append(self._branch(start, cut))
                start = cut
        return Node(np.concatenate([b.ranks for b in branches]), np.concatenate([b.most for b in branches]),
                    min(b.norm for b in branches), branches)

    def _leaf(self, low: int, high: int) -> Node:
        docs = np.array(self._order[low:high])
        sizes = self._starts[docs + 1] - self._starts[docs]
        owner = np.repeat(np.arange(len(docs)), sizes)
        at = np.arange(len(owner)) + np.repeat(self._starts[docs] - np.cumsum(sizes) + sizes, sizes)
        ranks, counts = self._ranks[at], self._counts[at]
        order = np.argsort(ranks, kind="stable")
        norms = self._norms[docs]
        return Node(ranks, counts, int(norms.min()), leaf=(ranks[order], counts[order], owner[order], norms, [self._ids[d] for d in docs]))

    def search(self, ranks: np.ndarray, weights: np.ndarray, best: list, k: int) -> None:
        """Bring ``best``, a heap of an item's ``k`` best hits so far, up to date with this tree's documents."""
        waiting = [(self.root.bound(ranks, weights), self.root)]
        while waiting:
            bound, node = waiting.pop()
            if bound <= 0 or len(best) == k and bound < best[0][0]:
                continue
            if node.leaf is None:
                branches = [(b.bound(ranks, weights), b) for b in node.branches]
                waiting += sorted(branches, key=lambda branch: branch[0])
                continue
            held, counts, owner, norms, ids = node.leaf
            low, high = np.searchsorted(held, ranks), np.searchsorted(held, ranks, "right")
            sizes = high - low
            at = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
            scores = np.zeros(len(ids), np.int64)
            np.add.at(scores, owner[at], np.repeat(weights, sizes) * saturated(counts[at], norms[owner[at]]))
            for i in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)).tolist():
                hit = (int(scores[i]), -math.inf if ids[i] is None else -ids[i], ids[i])
                if len(best) < k:
                    heapq.heappush(best, hit)
                elif hit > best[0]:
                    heapq.heapreplace(best, hit)


def _search_block(docs: DataFrame, items: dict[int | None, set[bytes]], k: int) -> DataFrame:
    """The documents that rank highest for a block of items."""
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    found = stored(vectors(docs, vocabulary), "vectors")
    size = found.where("length > 0").agg(F.count("*").alias("documents"), F.sum("length").alias("terms")).first()
    n_docs, n_terms = size["documents"], size["terms"] or 1
    frequency = {r["term"]: r["n"] for r in found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()}
    order = sorted(frequency, key=lambda term: (-frequency[term], term))
    rank = np.full(len(vocabulary) + 1, -1)
    rank[order] = np.arange(len(order))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[term] + 1))) for term in order], np.int64)
    wanted = []
    for item_id, words in items.items():
        ranks = np.sort(rank[[vocabulary[word] for word in words]])
        ranks = ranks[ranks >= 0]
        wanted.append((item_id, ranks, weight[ranks]))
    shared = spark.sparkContext.broadcast((rank, wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, wanted = shared.value
        best: list[list] = [[] for _ in wanted]

        def search(parts: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(parts).combine_chunks()
            lists, counts = (table.column(c).combine_chunks() for c in ("terms", "counts"))
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            ranks = rank[lists.flatten().to_numpy()]
            order = np.lexsort((ranks, np.repeat(np.arange(len(sizes)), sizes)))
            norms = 50 + 50 * table.column("length").to_numpy() * n_docs // n_terms
            tree = Tree(table.column("doc_id").to_pylist(), norms, np.concatenate(([0], np.cumsum(sizes))),
                        ranks[order], counts.flatten().to_numpy().astype(np.int64)[order])
            for hits, (_, terms_, weights) in zip(best, wanted):
                tree.search(terms_, weights, hits, k)

        parts, docs_held, entries = [], 0, 0
        for batch in batches:
            parts.append(batch)
            docs_held, entries = docs_held + batch.num_rows, entries + len(batch.column("terms").flatten())
            if docs_held >= TREE_DOCS or entries >= TREE_ENTRIES:
                search(parts)
                parts, docs_held, entries = [], 0, 0
        if docs_held:
            search(parts)
        rows = [(item_id, doc_id, score) for (item_id, _, _), hits in zip(wanted, best) for score, _, doc_id in hits]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, pa.int64()) for column in list(zip(*rows)) or [()] * 3], ["item_id", "doc_id", "score"])

    return found.where(F.size("terms") > 0).mapInArrow(run, HITS)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50, block: int = BLOCK) -> DataFrame:
    """The ``k`` documents that score highest for each item, by the terms they share.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``. Rarer
    terms weigh more, repeats of a term add less and less, and long documents
    need more of them. Items are searched for in blocks, each in one pass over
    all documents, so any number of items fits in memory.

    Returns ``item_id, rank, doc_id, score``, ranks from 1; equal scores are
    ordered by ``doc_id``, nulls last. Documents without a common term are no
    hits, so an item may have fewer than ``k`` or no rows. Every input row of
    ``docs`` is a document of its own; rows of ``items`` with the same item_id
    are one item. Null and empty texts have no terms. Other columns are ignored.
    """
    found = None
    ids = items.select(F.col("item_id").cast("long").alias("item_id"), "text").orderBy("item_id", "text")
    held: dict[int | None, set[bytes]] = {}
    for row in ids.toLocalIterator():
        if row["item_id"] not in held and len(held) == block:
            hits = _search_block(docs, held, k)
            found, held = hits if found is None else found.union(hits), {}
        held.setdefault(row["item_id"], set()).update(terms(row["text"]))
    hits = _search_block(docs, held, k)
    found = hits if found is None else found.union(hits)
    ranked = top_k_per_group(found, ["item_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], k, spread_col="doc_id")
    return ranked.select("item_id", "rank", "doc_id", "score")
