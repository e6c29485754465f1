"""Approximate nearest neighbours by inner product with a forest of random-projection trees.

Every tree halves the space again and again at the median of a random
projection; every vector lies in one leaf per tree. A query walks all trees
with one priority queue, always opening the leaf that lies nearest on the near
side of the cuts, whichever tree it belongs to. All vectors of the opened leaves
are compared exactly. How many leaves are opened follows from an audit: some
queries are answered by brute force first, and the search goes as deep as their
true neighbours lie.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored
from ledgerline.llm.vectors import matrix, usable

#: Vectors that the cuts are fitted on, and queries answered by brute force, at most.
SAMPLE, AUDIT = 20_000, 200
TREES, LEAF = 3, 1500
#: Share of the audited neighbours that the opened leaves must hold.
RECALL = 0.97
#: Neighbouring leaves that one task searches together, so that it returns each query's best of all of them.
SHELF = 16
#: Vectors of a shelf, and queries, that one task holds, at most; and queries whose scores it holds at once.
BLOCK, QUEUE, SLICE = 24_576, 4096, 256


class Forest:
    """Cuts of complete binary trees, stored level by level."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int = TREES, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.depth, self.trees, width = depth, trees, (1 << depth) - 1
        self.directions = rng.standard_normal((trees, width, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.cuts = np.zeros((trees, width))
        for tree in range(trees):
            node = np.zeros(len(sample), np.int64)
            for _ in range(depth):
                height = np.einsum("ij,ij->i", sample, self.directions[tree, node])
                for n in np.unique(node):
                    self.cuts[tree, n] = np.median(height[node == n])
                node = 2 * node + 1 + (height > self.cuts[tree, node])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree, numbered over the whole forest."""
        found = np.zeros((len(vectors), self.trees), np.int64)
        for tree in range(self.trees):
            node = np.zeros(len(vectors), np.int64)
            heights = vectors @ self.directions[tree].T - self.cuts[tree] if self.depth else None
            for _ in range(self.depth):
                node = 2 * node + 1 + (heights[np.arange(len(vectors)), node] > 0)
            found[:, tree] = node - (1 << self.depth) + 1 + (tree << self.depth)
        return found

    def search(self, query: np.ndarray) -> Iterator[int]:
        """All leaves of the forest, the most promising first, from one priority queue over all trees."""
        heights = np.einsum("tnd,d->tn", self.directions, query) - self.cuts
        queue, inner = [(0.0, tree, 0) for tree in range(self.trees)], (1 << self.depth) - 1
        while queue:
            miss, tree, node = heapq.heappop(queue)
            if node >= inner:
                yield node - inner + (tree << self.depth)
                continue
            height = heights[tree, node]
            near = 2 * node + 1 + (height > 0)
            heapq.heappush(queue, (miss, tree, near))
            heapq.heappush(queue, (miss + height * height, tree, 4 * node + 3 - near))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best scores of each row; among equal ones, smaller ids first."""
    if scores.shape[1] <= 2 * k:
        return np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)[:, :k]
    at = np.argpartition(-scores, 2 * k - 1, axis=1)[:, :2 * k]
    near = np.take_along_axis(scores, at, 1)
    order = np.lexsort((ids[at], -near), axis=1)[:, :k]
    best = np.take_along_axis(at, order, 1)
    # Where the last place is tied with what was cut off, the whole row decides.
    for row in np.flatnonzero(np.take_along_axis(near, order[:, -1:], 1)[:, 0] <= near.min(1)):
        best[row] = np.lexsort((ids, -scores[row]))[:k]
    return best


def _exact(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products added up in one fixed order, so equal vectors get equal scores."""
    return (queries * vectors).sum(axis=-1)


def _neighbours(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k best of the vectors for each query, found for a slice of the queries at a time."""
    at = np.concatenate([_best(queries[i:i + SLICE] @ vectors.T, ids, k) for i in range(0, len(queries), SLICE)])
    return pd.DataFrame({
        "query": np.repeat(query_ids, at.shape[1]), "found": ids[at].ravel(),
        "score": _exact(queries[:, None, :], vectors[at]).ravel()})


FOUND = "query long, found long, score double"


def _audit(distinct: DataFrame, queries: np.ndarray, forest: Forest, k: int) -> int:
    """Leaves to open so that they hold the wanted share of the audited queries' true neighbours."""
    numbers = np.arange(len(queries))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = pd.DataFrame()
        for batch in batches:
            vectors = matrix(batch.column("embedding"))
            near = _neighbours(queries, numbers, vectors, np.arange(len(vectors)), k)
            near["leaves"] = list(forest.leaves(vectors)[near["found"]])
            best = pd.concat((best, near)).sort_values(["query", "score"], ascending=[True, False]).groupby("query").head(k)
        if len(best):
            best = best[["query", "score", "leaves"]]
            yield pa.RecordBatch.from_pandas(best, preserve_index=False)

    order = Window.partitionBy("query").orderBy(F.col("score").desc())
    true = distinct.select("embedding").mapInArrow(scan, "query long, score double, leaves array<long>") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).collect()
    opened = {}
    for number in range(len(queries)):
        opened[number] = {leaf: i + 1 for i, leaf in enumerate(forest.search(queries[number]))}
    steps = sorted(min(opened[row["query"]][leaf] for leaf in row["leaves"]) for row in true)
    return steps[min(len(steps) - 1, int(RECALL * len(steps)))] if steps else 1


def _shelved(rows: DataFrame) -> DataFrame:
    """One row for every shelf that holds some of a row's leaves, with those leaves."""
    shelf = lambda leaf: F.floor(leaf / SHELF)
    return rows.select("*", F.explode(F.array_distinct(F.transform("leaves", shelf))).alias("shelf")) \
        .withColumn("leaves", F.filter("leaves", lambda leaf: shelf(leaf) == F.col("shelf")))


def _by_leaf(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """Vectors and ids of a group, and the positions of the rows that belong to each leaf."""
    leaves = rows.column("leaves").combine_chunks()
    row, leaf = pc.list_parent_indices(leaves).to_numpy(), pc.list_flatten(leaves).to_numpy()
    return matrix(rows.column("embedding").combine_chunks()), rows.column("id").to_numpy(), \
        {int(n): at.to_numpy() for n, at in pd.Series(row).groupby(leaf)}


def nearest(vectors: DataFrame, query: str, k: int = 20, sample: int = SAMPLE, leaf: int = LEAF) -> DataFrame:
    """The ``k`` rows nearest to every row for which the condition ``query`` holds, itself left out.

    Returns ``query_id, rank, vec_id, score``: nearest first, ties to the smaller
    vec_id; the score is the inner product in double precision. Vectors that are
    null, zero, of unusual length, or hold null or non-finite components take no
    part, nor do rows with a null vec_id. Rows with the same vec_id and vector
    count once; if one vec_id has several vectors, each may be found. Exact
    copies are indexed once and named again at the end, so thousands of copies
    cost no more than one. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = stored(usable(vectors.select("vec_id", "embedding").where("vec_id is not null")).distinct(), "vectors")
    copies = rows.withColumn("copy", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))) \
        .where(F.col("copy") <= k + 1)
    # Numbered in the order of their smallest vec_id, so that every cut on the way settles ties as the result does.
    distinct = stored(copies.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                      .orderBy(F.col("ids")[0]).withColumn("found", F.monotonically_increasing_id()), "distinct")
    asked = rows.where(query).select("vec_id", "embedding").withColumn("query", F.monotonically_increasing_id())
    asked = stored(asked, "queries")
    count, ticket = distinct.count(), F.xxhash64("embedding")
    fitted = matrix_of(distinct.orderBy(ticket).limit(sample))
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    depth = max(0, min(int(np.ceil(np.log2(count / leaf))), int(np.log2(len(fitted) / 8)) if len(fitted) > 8 else 0))
    forest = Forest(fitted, depth)
    opened = _audit(distinct, matrix_of(asked.orderBy(ticket).limit(AUDIT)), forest, k)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.leaves(matrix(batch.column("embedding")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(leaves), pa.list_(pa.int64()))], ["id", "embedding", "leaves"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [[leaf for leaf, _ in zip(forest.search(q), range(opened))] for q in matrix(batch.column("embedding"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], ["id", "embedding", "leaves"])

    kind = "id long, embedding array<double>, leaves array<long>"
    members = _shelved(distinct.select("found", "embedding").mapInArrow(index, kind))
    probes = _shelved(asked.select("query", "embedding").mapInArrow(walk, kind))
    sizes = {r["shelf"]: r["count"] for r in members.groupBy("shelf").count().collect()}  # a row for every few leaves of the forest
    visits = {r["shelf"]: r["count"] for r in probes.groupBy("shelf").count().collect()}
    parts = F.broadcast(spark.createDataFrame(
        [(n, -(-sizes.get(n, 0) // BLOCK) or 1, -(-visits.get(n, 0) // QUEUE) or 1) for n in sizes.keys() | visits.keys()],
        "shelf long, blocks int, queues int"))
    # A large shelf is cut into blocks and its queries into queues; each block meets each queue in one group.
    spread = lambda own, other: F.transform(F.sequence(F.lit(0), F.col(other) - 1), lambda x: F.struct(
        F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias("own"), x.alias("other")))
    members = members.join(parts, "shelf").select("shelf", "id", "embedding", "leaves", F.explode(spread("blocks", "queues")).alias("at")) \
        .select("shelf", F.col("at.own").alias("block"), F.col("at.other").alias("queue"), "id", "embedding", "leaves")
    probes = probes.join(parts, "shelf").select("shelf", "id", "embedding", "leaves", F.explode(spread("queues", "blocks")).alias("at")) \
        .select("shelf", F.col("at.other").alias("block"), F.col("at.own").alias("queue"), "id", "embedding", "leaves")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        near = [pd.DataFrame({"query": [], "found": [], "score": []}).astype({"query": "int64", "found": "int64", "score": "float64"})]
        if len(left) and len(right):
            (vectors, ids, held), (queries, query_ids, wanted) = _by_leaf(left), _by_leaf(right)
            for leaf in held.keys() & wanted.keys():
                a, b = held[leaf], wanted[leaf]
                near.append(_neighbours(queries[b], query_ids[b], vectors[a], ids[a], k + 1))
        best = pd.concat(near).drop_duplicates(["query", "found"]) \
            .sort_values(["query", "score", "found"], ascending=[True, False, True]).groupby("query").head(k + 1)
        return pa.Table.from_pandas(best, preserve_index=False)

    keys = ("shelf", "block", "queue")
    found = members.groupBy(*keys).cogroup(probes.groupBy(*keys)).applyInArrow(compare, FOUND)
    # Trees share neighbours: one row for each, then the k+1 nearest distinct vectors and the copies behind them.
    found = found.groupBy("query", "found").agg(F.max("score").alias("score"))
    by_score = Window.partitionBy("query").orderBy(F.col("score").desc())
    found = found.withColumn("level", F.rank().over(by_score)).where(F.col("level") <= k + 1).drop("level")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "first_id", "found")
    named = found.join(distinct.select("found", "ids", F.col("ids")[0].alias("first_id")), "found") \
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    pairs = named.join(asked.select("query", F.col("vec_id").alias("query_id")), "query") \
        .select("query", "query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id")
    final = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def matrix_of(rows: DataFrame) -> np.ndarray:
    """The vectors of a bounded selection of rows."""
    table = rows.select("embedding").toArrow()
    return matrix(table.column("embedding").combine_chunks()) if len(table) else np.zeros((0, 1))
