"""Handing a stream from one job to another at known offsets.

A stopped job's group has committed offsets (the next record to read) on each
partition. The continuing job starts each partition at that offset, inclusive,
and partitions without a commit at the earliest record. Two operators support
the switch: exporting the start positions in the list form and as the
per-partition JSON a log source accepts, and auditing the outputs of both jobs
against the source afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import offsets
from ledgerline.sources.logs import POSITION, records

EARLIEST = -2  # start-position marker for "earliest available record"


def positions_export(commits: DataFrame, partitions: DataFrame) -> DataFrame:
    """Per group and listed topic with a valid offset: the position list and its JSON form.

    ``spec`` lists partitions with a valid offset in ascending order as
    ``partition:P,offset:O;``; ``starting_offsets`` maps every listed
    partition of the topic to its offset, or -2 (earliest) where there is none.
    One row per (group, topic) aggregates at most the topic's partitions.
    """
    valid = offsets.valid_offsets(commits, partitions).select(
        "group_id", "topic", "partition", "committed_offset")
    pairs = valid.select("group_id", "topic").distinct()
    grid = (
        pairs.join(offsets.listed_partitions(partitions), ["topic"])
        .join(valid, ["group_id", "topic", "partition"], "left")
    )
    per = grid.groupBy("group_id", "topic").agg(
        F.sort_array(F.collect_list(F.struct("partition", "committed_offset"))).alias("ps")
    )
    spec = F.array_join(
        F.transform(
            F.filter("ps", lambda e: e["committed_offset"].isNotNull()),
            lambda e: F.concat(F.lit("partition:"), e["partition"].cast("string"),
                               F.lit(",offset:"), e["committed_offset"].cast("string"), F.lit(";")),
        ),
        "",
    )
    starting = F.to_json(F.create_map(
        F.col("topic"),
        F.map_from_entries(F.transform(
            "ps",
            lambda e: F.struct(e["partition"].cast("string"),
                               F.coalesce(e["committed_offset"], F.lit(EARLIEST))),
        )),
    ))
    return per.select("group_id", "topic", spec.alias("spec"), starting.alias("starting_offsets"))


def start_positions(commits: DataFrame, group, topic: str) -> DataFrame:
    """(partition, start_offset) for a group's valid current offsets on a topic."""
    group_col = F.lit(group) if isinstance(group, str) else group
    return (
        offsets.valid_offsets(commits.where(F.col("topic") == topic))
        .where(F.col("group_id") == group_col)
        .select("partition", F.col("committed_offset").alias("start_offset"))
    )


def handoff_audit(source: DataFrame, outputs: list[DataFrame]) -> DataFrame:
    """Per source partition: records expected, delivered, missing, repeated and unexpected.

    ``source`` is the log the jobs read; ``outputs`` are what they wrote, each
    carrying the source position. Everything is counted per position, then per
    partition, so the check is a pair of aggregates and one outer join.
    """
    delivered = reduce(
        DataFrame.unionByName, [o.select(*POSITION) for o in outputs]
    ).groupBy(*POSITION).agg(F.count(F.lit(1)).alias("_copies"))
    expected = records(source).select(*POSITION).withColumn("_expected", F.lit(True))
    both = expected.join(delivered, POSITION, "full_outer")
    return both.groupBy("topic", "partition").agg(
        F.count("_expected").alias("source_records"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("delivered_rows"),
        F.count(F.when(F.col("_expected") & F.col("_copies").isNull(), True)).alias("missing"),
        F.count(F.when(F.col("_copies") > 1, True)).alias("repeated"),
        F.count(F.when(F.col("_expected").isNull(), True)).alias("unexpected"),
    )
