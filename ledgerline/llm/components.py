"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node of an edge table with the smallest node it can reach.

    Alternates two contractions until nothing changes: every node hands its
    larger neighbours to its smallest one (large star), then does the same for
    its smaller neighbours (small star). Both are a minimum per node and a join,
    so a node with millions of neighbours is pre-aggregated and never gathered.
    The number of passes grows with the logarithm of the longest path.

    Returns ``node, component`` for nodes with at least one link to another
    node. Self-links and nulls are ignored; an empty table gives an empty one.
    """
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")) \
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    links = stored(links, "components")
    seen = _state(links)
    while seen[0]:
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
        )).alias("e")).select("e.u", "e.v").where("u != v").distinct()
        links = stored(small, "components")
        now = _state(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _state(links: DataFrame) -> tuple[int, int]:
    """Row count and an order-free checksum, to tell when a pass changed nothing."""
    row = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")).first()
    return row["n"], row["h"] or 0
