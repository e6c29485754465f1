"""Offsets against time: lag at every commit, how long records wait for one, and moving groups to a moment.

A log's offsets follow arrival and its timestamps follow the producers, so late
records make the two orders differ. "Where did the log stand at 10:06" is the
lowest offset among all records later than 10:06, a running minimum from the
end of the log. We take it over time buckets first and inside a bucket after
that, so a partition of any length is spread over many tasks.

Only positions and timestamps of the log are read, never its payloads.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import offsets
from ledgerline.operators.percentiles import exact_percentiles
from ledgerline.operators.sequence import running_max_before, running_total

PARTITION = ["topic", "partition"]
TIME_BUCKET_SECONDS = 600
#: Offsets in a row that are matched with commits together.
OFFSET_BUCKET = 32
#: Records that one task matches with commits, about, so that its memory doesn't grow with the log.
RECORDS_PER_TASK = 100_000
DAY_US = 86_400_000_000
#: More than any commit sequence number. With a time in front that makes 34 digits, as many as Spark negates exactly.
SEQUENCES = Decimal(10**18)
STILL_OPEN = (1 << 63) - 1


def _end(log: DataFrame) -> DataFrame:
    """``log_end`` per partition: one more than its highest offset."""
    return log.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("log_end"))


def lag_trend(commits: DataFrame, log: DataFrame, bucket_seconds: int = TIME_BUCKET_SECONDS) -> DataFrame:
    """How far each group was behind at each of its commits.

    ``commits`` has ``group_id, topic, partition, committed_offset, append_seq,
    appended_at`` with times on the log's clock. The log end at a commit is the
    lowest offset whose record is later than the commit; if none is, one more
    than the highest offset; 0 for a partition without records. ``lag`` may be
    negative and is null where the commit holds no offset. Repeated rows count
    once.
    """
    held = commits.dropDuplicates()
    # On one descending axis, a commit stands before the records of its own microsecond.
    at = -2 * F.unix_micros("appended_at")
    moments = held.select(*PARTITION, at.alias("at"), F.lit(None).cast("bigint").alias("before_end"), F.struct(*held.columns).alias("commit"))
    records = log.select(*PARTITION, (1 - 2 * F.unix_micros("timestamp")).alias("at"), (-F.col("offset")).alias("before_end"),
                         F.lit(None).cast(moments.schema["commit"].dataType).alias("commit"))
    records = records.join(held.select(*PARTITION).distinct(), PARTITION, "left_semi")
    later = running_max_before(moments.unionByName(records), PARTITION, "at", "before_end", "lowest", bucket_seconds * 2_000_000)
    committed = offsets.normalize_offset(F.col("commit.committed_offset"))
    end = F.coalesce(-F.col("lowest"), F.col("log_end"), F.lit(0))
    return later.where("commit is not null").join(_end(log), PARTITION, "left").select(
        "commit.group_id", *PARTITION, "commit.append_seq", "commit.appended_at", committed.alias("committed_offset"),
        end.alias("log_end_offset"), (end - committed).alias("lag"))


def spans_behind(trend: DataFrame, limit: int) -> DataFrame:
    """``group_id, topic, partition, start, end, peak``: when a group was more than ``limit`` behind on a partition.

    ``trend`` has the rows of :func:`lag_trend`. A span runs from a commit above
    the limit to the next one that isn't, in microseconds; ``end`` is null if there is none.
    """
    at = F.unix_micros("appended_at")
    # One descending number orders commits by time, then by sequence.
    order = -(at.cast("decimal(20,0)") * F.lit(SEQUENCES) + F.col("append_seq"))
    commits = trend.where("lag is not null").select(
        "group_id", *PARTITION, "lag", at.alias("at"), order.cast("decimal(38,0)").alias("order"), F.when(F.col("lag") <= limit, -at).alias("caught_up"))
    following = running_max_before(commits, ["group_id", *PARTITION], "order", "caught_up", "next", DAY_US * SEQUENCES)
    return following.where(F.col("lag") > limit).groupBy("group_id", *PARTITION, (-F.col("next")).alias("end")).agg(
        F.min("at").alias("start"), F.max("lag").alias("peak"))


def lag_incidents(trend: DataFrame, limit: int) -> DataFrame:
    """Stretches of time in which a group was more than ``limit`` behind on at least one partition.

    Spans of a group that overlap or touch are one incident; ``ended_at`` is null while one of them is open.
    """
    spans = spans_behind(trend, limit).withColumn("end", F.coalesce("end", F.lit(STILL_OPEN)))
    starts = spans.groupBy("group_id", "start").agg(F.max("end").alias("end"))
    starts = running_max_before(starts, ["group_id"], "start", "end", "reached", DAY_US) \
        .withColumn("first", F.when(F.col("reached").isNull() | (F.col("start") > F.col("reached")), F.col("start")))
    # A start that opens no incident belongs to the last one that was opened before it.
    starts = running_max_before(starts, ["group_id"], "start", "first", "opened", DAY_US) \
        .select("group_id", "start", F.coalesce("first", "opened").alias("started"))
    incidents = spans.join(starts, ["group_id", "start"]).groupBy("group_id", "started").agg(
        F.max("end").alias("ended"), F.countDistinct(*PARTITION).alias("partitions"), F.max("peak").alias("peak_lag"))
    return incidents.select("group_id", F.timestamp_micros("started").alias("started_at"),
                            F.timestamp_micros(F.when(F.col("ended") < STILL_OPEN, F.col("ended"))).alias("ended_at"), "partitions", "peak_lag")


def advances(commits: DataFrame) -> DataFrame:
    """Commits that took a group further than ever before, as ``[start, end)`` of the offsets they were the first to cover.

    A group's first commit on a partition shows where its history starts and
    covers nothing. Rewinds, repeats and commits without an offset are left out.
    """
    held = commits.where(F.col("committed_offset") != offsets.NO_OFFSET).dropDuplicates()
    reached = running_max_before(held, ["group_id", *PARTITION], "append_seq", "committed_offset", "start")
    return reached.where("committed_offset > start").select(
        "group_id", *PARTITION, "start", F.col("committed_offset").alias("end"), "appended_at")


def covered_records(commits: DataFrame, log: DataFrame, width: int = OFFSET_BUCKET) -> DataFrame:
    """``group_id, topic, partition, offset, latency_us``: each record with the commit of each group that first covered it.

    Records and commits meet in buckets of ``width`` offsets, so a record is
    compared with the few commits around it and not with a group's history.
    """
    bounds = log.groupBy(*PARTITION).agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    spans = advances(commits).join(bounds, PARTITION).select(
        "group_id", *PARTITION, "appended_at", F.greatest("start", "low").alias("start"), F.least("end", F.col("high") + 1).alias("end"))
    # A commit can lie far outside the log; only the part with records is spread over buckets.
    spans = spans.where("start < end").withColumn("bucket", F.explode(F.expr(f"sequence(start div {width}, (end - 1) div {width})")))
    tasks = max(int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")), log.count() // RECORDS_PER_TASK + 1)
    records = log.select(*PARTITION, "offset", "timestamp", F.expr(f"offset div {width}").alias("bucket")) \
        .repartition(tasks, *PARTITION, "bucket").dropDuplicates([*PARTITION, "bucket", "offset"])
    return records.join(spans, [*PARTITION, "bucket"]).where("offset >= start and offset < end").select(
        "group_id", *PARTITION, "offset", (F.unix_micros("appended_at") - F.unix_micros("timestamp")).alias("latency_us"))


def commit_latency(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Per group, how long records waited between their timestamp and the commit that first covered them.

    ``records`` counts covered records over all topics; the interpolated
    percentiles and the maximum are in milliseconds and may be negative where
    clocks differ. Groups that covered no record have no row.
    """
    covered = covered_records(commits, log)
    # Whole microseconds keep the percentiles exact until the one division at the end.
    found = exact_percentiles(covered, ["group_id"], "latency_us", {"p50": 0.5, "p95": 0.95, "p99": 0.99, "top": 1.0}, "records")
    return found.select("group_id", "records", *[(F.col(name) / 1000).alias(to) for name, to in (
        ("p50", "p50_ms"), ("p95", "p95_ms"), ("p99", "p99_ms"), ("top", "max_ms"))])


def offsets_at(log: DataFrame, partitions: DataFrame, moment: Column) -> DataFrame:
    """``new_offset`` per listed partition: the lowest offset at or after a moment, else the log's end, else 0."""
    found = log.groupBy(*PARTITION).agg(
        F.min(F.when(F.col("timestamp") >= moment, F.col("offset"))).alias("first"), (F.max("offset") + 1).alias("log_end"))
    return offsets.listed_partitions(partitions).join(found, PARTITION, "left").select(
        *PARTITION, F.coalesce("first", "log_end", F.lit(0)).alias("new_offset"))


def records_before(log: DataFrame, positions: DataFrame) -> DataFrame:
    """``positions`` (``topic, partition, offset``, each once) with ``records_before``, the records below each offset.

    The log's distinct positions are held as one bit each, 64 offsets to a row.
    A prefix count over these rows, in which the asked positions stand as rows
    of no weight, gives the records before a position's 64; its own bits give the rest.
    """
    word, bit = F.shiftright("offset", 6).alias("word"), F.expr("cast(offset & 63 as int)")
    held = log.select(*PARTITION, word, F.expr("shiftleft(1L, cast(offset & 63 as int))").alias("held")) \
        .groupBy(*PARTITION, "word").agg(F.bit_or("held").alias("held"))
    asked = positions.select(*PARTITION, "offset", word, F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("bigint"), bit)).alias("below"))
    marks = asked.select(*PARTITION, (2 * F.col("word")).alias("at"), F.lit(0).alias("weight")).distinct()
    weights = held.select(*PARTITION, (2 * F.col("word") + 1).alias("at"), F.bit_count("held").alias("weight"))
    counted = running_total(marks.unionByName(weights), PARTITION, "at", "weight", "earlier").where("at % 2 = 0") \
        .select(*PARTITION, F.shiftright("at", 1).alias("word"), "earlier")
    inside = F.coalesce(F.bit_count(F.col("held").bitwiseAND(F.col("below"))), F.lit(0))
    return asked.join(counted, [*PARTITION, "word"]).join(held, [*PARTITION, "word"], "left") \
        .select(*PARTITION, "offset", (F.col("earlier") + inside).alias("records_before"))


def rewind_to_time(groups: DataFrame, partitions: DataFrame, commits: DataFrame, log: DataFrame, moment: Column) -> DataFrame:
    """Where each group would start if it were moved to ``moment``, and what it would read again or miss.

    One row per listed group and listed partition with a current offset.
    ``records_repeated`` lie from the new offset up to the current one,
    ``records_skipped`` from the current one up to the new one; gaps between
    offsets and repeated rows don't count.
    """
    moved = offsets.valid_offsets(commits, partitions, groups).select(
        "group_id", *PARTITION, F.col("committed_offset").alias("current_offset")).join(offsets_at(log, partitions, moment), PARTITION)
    asked = moved.select(*PARTITION, F.explode(F.array("current_offset", "new_offset")).alias("offset")).distinct()
    counted = records_before(log, asked)
    current, new = (counted.select(*PARTITION, F.col("offset").alias(f"{side}_offset"), F.col("records_before").alias(side))
                    for side in ("current", "new"))
    change = F.col("current") - F.col("new")
    return moved.join(current, [*PARTITION, "current_offset"]).join(new, [*PARTITION, "new_offset"]).select(
        "group_id", *PARTITION, "current_offset", "new_offset",
        F.greatest(change, F.lit(0)).alias("records_repeated"), F.greatest(-change, F.lit(0)).alias("records_skipped"))


def member_lag(members: DataFrame, groups: DataFrame, partitions: DataFrame, commits: DataFrame, log: DataFrame) -> DataFrame:
    """Per member of a listed group, the lag on the listed partitions assigned to it.

    ``assigned_partitions`` counts them, ``without_offset`` those on which the
    group has no current offset; ``total_lag`` and ``max_lag`` are over the
    others and null if there are none. A partition of several members counts for each.
    """
    key = ["group_id", "member_id"]
    assigned = offsets.assignment_entries(members).select(*key, *PARTITION).distinct() \
        .join(offsets.listed_partitions(partitions), PARTITION)
    lags = assigned.join(offsets.valid_offsets(commits, partitions, groups), ["group_id", *PARTITION], "left") \
        .join(_end(log), PARTITION, "left") \
        .withColumn("lag", F.coalesce("log_end", F.lit(0)) - F.col("committed_offset"))
    sums = lags.groupBy(*key).agg(
        F.count("*").alias("assigned"), F.sum(F.col("lag").isNull().cast("bigint")).alias("without"),
        F.sum("lag").alias("total_lag"), F.max("lag").alias("max_lag"))
    return members.join(offsets.listed_groups(groups), "group_id").join(sums, key, "left").select(
        *key, "client_id", "client_host", F.coalesce("assigned", F.lit(0)).alias("assigned_partitions"),
        F.coalesce("without", F.lit(0)).alias("without_offset"), "total_lag", "max_lag")
