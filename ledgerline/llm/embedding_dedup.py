"""Near-duplicate vectors: a small-world graph per shard, every shard queried, links verified by cosine.

Exact copies are folded into classes first. The classes of a label are dealt
into shards of bounded size, and every pair of shards meets in one task, which
builds the graph of one shard and queries it with the other's members. Tasks
return how many vectors each class is linked with, and a spanning forest of the
links instead of all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.hnsw import Graph, links_within
from ledgerline.llm.tables import stored
from ledgerline.llm.vectors import finite, matrix

COSINE = 0.93
#: Classes in a shard, about.
SHARD = 6000


def _forest(linked: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ids as the whole table does, by breadth-first search."""
    new_rows, new_columns, a, b = linked.any(1), np.ones(linked.shape[1], bool), [], []
    while new_rows.any():
        frontier = np.flatnonzero(new_rows)[:1]
        while len(frontier):
            new_rows[frontier] = False
            reach = linked[frontier] & new_columns
            columns = np.flatnonzero(reach.any(0))
            a.append(row_ids[frontier[reach[:, columns].argmax(0)]])
            b.append(column_ids[columns])
            new_columns[columns] = False
            reach = linked[:, columns] & new_rows[:, None]
            frontier = np.flatnonzero(reach.any(1))
            if len(frontier):
                a.append(row_ids[frontier])
                b.append(column_ids[columns[reach[frontier].argmax(1)]])
    none = np.zeros(0, np.int64)
    return np.concatenate(a or [none]), np.concatenate(b or [none])


def shard_links(classes: DataFrame, least: float, shard: int = SHARD) -> DataFrame:
    """``id, links, other``: vectors linked with a class (``other`` null), and links between classes.

    ``classes`` has ``id, label, embedding`` and ``copies``. Only equal labels are
    compared; vectors with the same label must be equally long.
    """
    sizes = classes.groupBy("label").agg(F.ceil(F.count("*") / shard).cast("int").alias("shards"))
    own = F.pmod(F.xxhash64("id"), F.col("shards")).cast("int")
    dealt = classes.join(sizes, "label").withColumn("shard", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    pairs = dealt.select("label", F.least("shard", "other").alias("a"), F.greatest("shard", "other").alias("b"), "shard", "id", "embedding", "copies")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        vectors = matrix(table.column("embedding").combine_chunks())
        vectors = vectors / np.abs(vectors).max(1, keepdims=True)
        vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        ids, copies, shards = (table.column(c).to_numpy() for c in ("id", "copies", "shard"))
        first = shards == table.column("a")[0].as_py()
        if first.all():
            linked = links_within(Graph(vectors), vectors, np.arange(len(ids)), least)
            np.fill_diagonal(linked, True)  # a class is linked with its own copies
            counts, (a, b) = linked @ copies - 1, _forest(linked, ids, ids)
        elif first.any():
            linked = links_within(Graph(vectors[first]), vectors[~first], None, least)
            counts = np.zeros(len(ids), np.int64)
            counts[~first], counts[first] = linked @ copies[first], copies[~first] @ linked
            a, b = _forest(linked, ids[~first], ids[first])
        else:
            counts, a, b = np.zeros(len(ids), np.int64), ids[:0], ids[:0]
        some, real = counts > 0, a != b
        return pa.table({
            "id": np.concatenate((ids[some], a[real])), "links": np.concatenate((counts[some], np.zeros(real.sum(), np.int64))),
            "other": pa.concat_arrays([pa.nulls(int(some.sum()), pa.int64()), pa.array(b[real], pa.int64())])})

    # A fixed number of partitions: groups are few and heavy, so small ones must not be merged into one task.
    tasks = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(tasks, "label", "a", "b").groupBy("label", "a", "b").applyInArrow(compare, "id long, links long, other long")


def near_duplicates(vectors: DataFrame, least: float = COSINE, shard: int = SHARD) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``, and group what is linked.

    Returns one row per vector: ``vec_id``; ``n_links``, the other vectors linked
    with it directly; ``component_id``, the smallest vec_id that links reach,
    itself included; ``kept``, whether the vector stands for its group. Rows that
    repeat exactly are one vector; a vec_id with several vectors has a row for
    each. Only vectors of equal length are compared. Vectors with a null label, and
    those that are null, zero or hold null or non-finite components, link with nothing. A null
    vec_id links with nothing and has no component. Other columns are ignored.
    """
    doubles = F.transform(F.col("embedding").cast("array<double>"), lambda x: x + F.lit(0.0))
    rows = stored(vectors.select("vec_id", "label", doubles.alias("embedding")).distinct().withColumn(
        "vector", F.struct(F.xxhash64("label", "embedding").alias("x"), F.hash("embedding", "label").alias("y"))), "vectors")
    good = finite(rows.where("vec_id is not null and label is not null"))
    classes = stored(good.groupBy("vector").agg(
        F.first(F.struct("label", F.size("embedding").alias("length"))).alias("label"), F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")).withColumn("id", F.monotonically_increasing_id()), "classes")
    found = stored(shard_links(classes, least, shard), "links")
    links = found.where("other is null").groupBy("id").agg(F.sum("links").alias("links"))
    grouped = connected_components(found.where("other is not null"), "id", "other")
    named = classes.join(grouped, F.col("id") == F.col("node"), "left").select(
        "vector", "id", "first_id", F.coalesce("component", "id").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    facts = named.join(smallest, "component").join(links, "id", "left").select("vector", "links", "component_id")
    return rows.join(facts, "vector", "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
