"""Moving a topic to a new number of partitions, and its consumer groups with it.

New offsets count the records of a new partition from 0, in the order of their
old offsets. They are numbered inside ranges of old offsets first, then carried
across the ranges, so one crowded partition is spread over many tasks. Payloads
are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.hashing import crc32_partition
from ledgerline.operators.sequence import running_max_before, running_total

#: More than any partition number; with an old offset in front it orders records of several partitions.
PARTITIONS = 1 << 20
#: Old offsets numbered together in one task, for each old partition.
OFFSETS_TOGETHER = 1 << 14


def new_partition(partitions: int) -> Column:
    """Where a record goes: by the CRC-32 of its key; without a key, by its old partition."""
    return F.when(F.col("key").isNull(), F.pmod("partition", F.lit(partitions))) \
        .otherwise(crc32_partition(F.col("key"), F.lit(partitions))).cast("int")


def number_records(placed: DataFrame) -> DataFrame:
    """Add ``new_offset``: a record's number in its ``new_partition``, by old offset, then old partition."""
    ordered = placed.withColumns({"_one": F.lit(1), "_order": F.col("offset") * PARTITIONS + F.col("partition")})
    numbered = running_total(ordered, ["new_partition"], "_order", "_one", "_number", OFFSETS_TOGETHER * PARTITIONS)
    return numbered.withColumn("new_offset", F.col("_number") - 1).drop("_one", "_order", "_number")


def repartition_topic(records: DataFrame, partitions: int) -> DataFrame:
    """Add ``new_partition`` and ``new_offset`` to a topic's records, each of which comes once.

    Records with equal keys meet in one partition, and records that shared an
    old partition and share a new one keep their order.
    """
    return number_records(records.withColumn("new_partition", new_partition(partitions)))


def carried_positions(moved: DataFrame, current: DataFrame, partitions: int) -> DataFrame:
    """Where each group starts on the new partitions so that it misses nothing.

    ``moved`` has the positions of :func:`repartition_topic`, ``current`` the
    ``group_id, partition, committed_offset`` of the groups on the old topic. A
    group starts at the first record that it hasn't consumed. ``records_left``
    counts those it hasn't consumed, ``records_repeated`` those that it has and
    reads again. Groups are joined with prefix counts of the log, never with its records.
    """
    cell = ["partition", "new_partition"]
    held = moved.groupBy(*cell).agg(F.count("*").alias("held"))
    old = [row["partition"] for row in held.select("partition").distinct().collect()]  # a topic's partitions
    starts = current.select("group_id").distinct() \
        .withColumn("partition", F.explode(F.lit(old).cast("array<int>"))) \
        .join(current, ["group_id", "partition"], "left") \
        .select("group_id", "partition", F.coalesce("committed_offset", F.lit(0)).alias("start"))
    # An asked offset stands before the record of the same offset and weighs nothing.
    asked = starts.select("partition", "start").distinct().join(held, "partition").select(
        *cell, (2 * F.col("start")).alias("at"), F.lit(0).alias("weight"), F.lit(None).cast("bigint").alias("before"))
    records = moved.select(*cell, (2 * F.col("offset") + 1).alias("at"), F.lit(1).alias("weight"), (-F.col("new_offset")).alias("before"))
    counted = running_total(asked.unionByName(records), cell, "at", "weight", "consumed", 2 * OFFSETS_TOGETHER) \
        .withColumn("back", -F.col("at"))
    answers = running_max_before(counted, cell, "back", "before", "next", 2 * OFFSETS_TOGETHER).where("weight = 0").select(
        *cell, (F.col("at") / 2).cast("bigint").alias("start"), "consumed", (-F.col("next")).alias("next"))
    reached = starts.join(answers, ["partition", "start"]).groupBy("group_id", "new_partition").agg(
        F.sum("consumed").alias("consumed"), F.min("next").alias("next"))
    totals = held.groupBy("new_partition").agg(F.sum("held").alias("total"))
    total, consumed = F.coalesce("total", F.lit(0)), F.coalesce("consumed", F.lit(0))
    start = F.coalesce("next", total)
    # All records before the start have been consumed, and there are as many as its offset says.
    return current.select("group_id").distinct() \
        .withColumn("new_partition", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1)))) \
        .join(reached, ["group_id", "new_partition"], "left").join(totals, "new_partition", "left").select(
            "group_id", "new_partition", start.alias("start_offset"), (total - consumed).alias("records_left"),
            (consumed - start).alias("records_repeated"))
