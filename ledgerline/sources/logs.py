"""Reading a record log: whole topics, from saved positions, or from a group's commits.

A record is identified by its position (topic, partition, offset). An
exported log can hold exact copies of a row (a replayed export); every reader
here returns each position once.

Reads from positions push the topic filter and, for position lists of bounded
length (one row per partition of a topic), the per-partition offset bounds
into the Parquet scan as literal predicates, so row groups below a start
offset are skipped. Longer lists are joined (broadcast only when Spark measures
the list under its broadcast threshold).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.hashing import crc32_partition
from ledgerline.operators import offsets
from ledgerline.session import new_work_dir

POSITION = ["topic", "partition", "offset"]
LOG_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def records(log: DataFrame) -> DataFrame:
    """Each position once (copies of a position are identical rows)."""
    return log.dropDuplicates(POSITION)


def whole_records(log: DataFrame) -> DataFrame:
    """Each position once, with its payload left where it is read.

    Repeated rows are few, so we find them by position alone and note where the
    extra ones lie: file and row number. The log is then read without these
    rows, and no shuffle carries a payload as long as their list is small enough
    for Spark to broadcast. The search runs at once; logs that aren't read from
    files, and streams, are deduplicated by a shuffle instead.
    """
    if log.isStreaming:
        return records(log)
    spark, where_read = log.sparkSession, ["_file", "_row"]
    try:
        placed = log.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    except AnalysisException:
        return records(log)
    held = placed.select(*POSITION, *where_read)
    repeated = held.groupBy(*POSITION).count().where("count > 1")
    copy = F.row_number().over(Window.partitionBy(*POSITION).orderBy(*where_read))
    extra = held.join(repeated, POSITION, "left_semi").withColumn("_copy", copy).where("_copy > 1").select(*where_read)
    found_dir = new_work_dir(spark, "repeated-rows")
    extra.write.parquet(found_dir)
    return placed.join(spark.read.schema(extra.schema).parquet(found_dir), where_read, "left_anti").select(*log.columns)


def log_scan(log: DataFrame, topic: str) -> DataFrame:
    """All records of one topic, every partition, from the earliest offset (batch or stream)."""
    return whole_records(log.where(F.col("topic") == topic)).select(*LOG_COLUMNS)


MAX_LITERAL_POSITIONS = 1024


def from_positions(log: DataFrame, topic: str, positions: DataFrame | None,
                   max_literal: int = MAX_LITERAL_POSITIONS) -> DataFrame:
    """Records of ``topic`` at or past each partition's start offset.

    ``positions`` has (partition, start_offset); partitions without a row start
    at the earliest record. A position list has at most one row per partition
    of the topic; when it is at most ``max_literal`` rows long it becomes
    literal ``partition = p AND offset >= o`` predicates, which reach the
    Parquet scan and skip row groups by their offset statistics. Longer lists
    are joined instead.
    """
    topic_log = log.where(F.col("topic") == topic)
    if positions is None:
        return whole_records(topic_log).select(*LOG_COLUMNS)
    starts = positions.select("partition", "start_offset")
    known = starts.limit(max_literal + 1).collect()
    if len(known) <= max_literal:
        listed = [r["partition"] for r in known]
        cond = ~F.col("partition").isin(listed) if listed else F.lit(True)
        for r in known:
            cond = cond | ((F.col("partition") == r["partition"]) & (F.col("offset") >= r["start_offset"]))
        return whole_records(topic_log.where(cond)).select(*LOG_COLUMNS)
    unread = topic_log.join(starts, ["partition"], "left").where(
        F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
    return records(unread.select(*LOG_COLUMNS))


def group_positions(commits: DataFrame, group: str | object, topic: str) -> DataFrame:
    """A group's valid current offsets on a topic as (partition, start_offset).

    ``group`` is a group id or a Column (for example a scalar subquery).
    """
    group_col = F.lit(group) if isinstance(group, str) else group
    cur = offsets.valid_offsets(commits.where(F.col("topic") == topic))
    return cur.where(F.col("group_id") == group_col).select(
        "partition", F.col("committed_offset").alias("start_offset")
    )


def resume_group(log: DataFrame, commits: DataFrame, group, topic: str) -> DataFrame:
    """What a group has not consumed on a topic: from its committed offsets, else the earliest."""
    return from_positions(log, topic, group_positions(commits, group, topic))


def consume_limit(log: DataFrame, commits: DataFrame, group, topic: str, n: int = 5) -> DataFrame:
    """The first ``n`` unread records, ordered by offset then partition, numbered from 1.

    The first positions are found without reading payloads: each task keeps its
    n best and only those reach the final merge. Payloads are then fetched for
    these positions alone.
    """
    unread = resume_group(log, commits, group, topic).select(*POSITION)
    positions = unread.orderBy("offset", "partition").limit(n)
    first = records(log.where(F.col("topic") == topic).join(positions, POSITION, "left_semi"))
    numbered = first.withColumn(
        "row_no", F.row_number().over(Window.orderBy("offset", "partition")).cast("int")
    )
    return numbered.select("row_no", "topic", "partition", "offset", "key", "value")


def commit_positions(consumed: DataFrame, group) -> DataFrame:
    """The offsets to commit after a read: one past the last consumed record per partition."""
    group_col = F.lit(group) if isinstance(group, str) else group
    return consumed.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("committed_offset")
    ).select(group_col.alias("group_id"), "topic", "partition", "committed_offset")


def append_commits(new_positions: DataFrame, top: int) -> DataFrame:
    """Commit rows for new positions, numbered after ``top``, the highest stored commit_seq."""
    order = Window.orderBy("group_id", "topic", "partition")
    return new_positions.select(
        "group_id", "topic", "partition", "committed_offset",
        F.lit(None).cast("string").alias("metadata"),
        (F.lit(top) + F.row_number().over(order)).cast("bigint").alias("commit_seq"),
        F.lit("committed").alias("txn_state"),
        F.current_timestamp().alias("committed_at"),
    )


def device_messages_from(spark: SparkSession, first: int, count: int, start_seq: int, devices: int = 5) -> DataFrame:
    """Round-robin device messages ``first`` to ``first + count - 1``: message i has key device-(i mod devices + 1)
    and value {"device_id":"device-K","value":"hello_(start_seq + i)"}."""
    i = F.col("id")
    k = F.concat(F.lit("device-"), (i % devices + 1).cast("string"))
    return spark.range(first, first + count).select(
        (F.lit(start_seq) + i).alias("seq"),
        F.encode(k, "UTF-8").alias("key"),
        F.encode(
            F.to_json(F.struct(k.alias("device_id"),
                               F.concat(F.lit("hello_"), (F.lit(start_seq) + i).cast("string")).alias("value"))),
            "UTF-8",
        ).alias("value"),
    )


def device_messages(rounds: int = 3, start_seq: int = 5, devices: int = 5, spark=None) -> DataFrame:
    """``rounds`` whole rounds of device messages, one of each device in turn."""
    return device_messages_from(spark, 0, rounds * devices, start_seq, devices)


def log_append(log: DataFrame, partitions: DataFrame, new: DataFrame, topic: str) -> DataFrame:
    """Route new keyed records by CRC-32 and number them after each partition's end.

    ``new`` has (seq, key, value). The partition count comes from the topic's
    listed partitions; offsets continue one past the highest existing offset
    of the partition (0 if empty), consecutive in seq order. Numbering runs
    per partition over the new rows only.
    """
    n = partitions.where(F.col("topic") == topic).select(F.countDistinct("partition")).scalar()
    ends = (
        log.where(F.col("topic") == topic).groupBy("partition")
        .agg((F.max("offset") + 1).alias("_end"))
    )
    routed = new.select(
        "seq", "key", "value", F.lit(topic).alias("topic"),
        crc32_partition(F.col("key"), n).alias("partition"),
    )
    within = Window.partitionBy("partition").orderBy("seq")
    return (
        routed.join(ends, ["partition"], "left")
        .select(
            "seq", "key", "value", "topic", "partition",
            (F.coalesce(F.col("_end"), F.lit(0)) + F.row_number().over(within) - 1).alias("offset"),
        )
    )


def produce_summary(produced: DataFrame) -> DataFrame:
    """What a producer run reports: messages per topic, distinct keys, rounds over the keys,
    and the first, last and next value sequence numbers.

    ``produced`` has (topic, key, seq) for the records one run produced.
    """
    return produced.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("key").alias("keys"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    ).select(
        "topic", "messages", "keys",
        F.ceil(F.col("messages") / F.col("keys")).cast("bigint").alias("rounds"),
        "first_seq", "last_seq", (F.col("last_seq") + 1).alias("next_seq"),
    )
