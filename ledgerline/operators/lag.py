"""Lag and commit-history checks: how far behind each group is, and which commits look wrong.

The log end of a partition is one past its highest offset. Offsets have gaps
(transaction markers take offsets), so lag is an offset distance, not a count
of unread records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import offsets
from ledgerline.operators.percentiles import exact_percentiles
from ledgerline.operators.sequence import previous_value


def partition_ends(partitions: DataFrame, log: DataFrame) -> DataFrame:
    """Per listed partition: log end offset (0 when empty) and distinct records held.

    One partial aggregate over the log gives both numbers; repeated rows share
    their offset, so they change neither.
    """
    per_partition = log.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end"),
        F.countDistinct("offset").alias("held"),
    )
    return (
        offsets.listed_partitions(partitions)
        .join(per_partition, ["topic", "partition"], "left")
        .select("topic", "partition",
                F.coalesce("end", F.lit(0)).cast("bigint").alias("log_end_offset"),
                F.coalesce("held", F.lit(0)).cast("bigint").alias("records"))
    )


def consumer_lag(groups: DataFrame, partitions: DataFrame, commits: DataFrame,
                 log: DataFrame) -> DataFrame:
    """Lag per listed group and listed partition on which the group has a committed row."""
    cur = offsets.current_offsets(commits, partitions, groups)
    committed = offsets.normalize_offset(F.col("committed_offset"))
    return (
        cur.join(partition_ends(partitions, log), ["topic", "partition"])
        .select("group_id", "topic", "partition", committed.alias("committed_offset"),
                "log_end_offset", (F.col("log_end_offset") - committed).alias("lag"))
    )


def _valid_lags(groups: DataFrame, partitions: DataFrame, commits: DataFrame,
                log: DataFrame) -> DataFrame:
    return (
        offsets.valid_offsets(commits, partitions, groups)
        .join(partition_ends(partitions, log), ["topic", "partition"])
        .withColumn("lag", F.col("log_end_offset") - F.col("committed_offset"))
    )


def group_lag_summary(groups: DataFrame, partitions: DataFrame, commits: DataFrame,
                      log: DataFrame) -> DataFrame:
    """Per listed group and topic: partitions with a valid offset, total and largest lag."""
    return _valid_lags(groups, partitions, commits, log).groupBy("group_id", "topic").agg(
        F.count(F.lit(1)).alias("partitions_with_offset"),
        F.sum("lag").cast("bigint").alias("total_lag"),
        F.max("lag").alias("max_lag"),
        F.count(F.when(F.col("lag") > 0, True)).alias("behind_partitions"),
    )


def topic_lag_overview(groups: DataFrame, partitions: DataFrame, commits: DataFrame,
                       log: DataFrame) -> DataFrame:
    """Per listed topic: records held, summed log ends, consuming groups and their total lag.

    The log is read once, into one row per partition. Commits are summed per
    partition too, so the groups' lags follow from counts and sums.
    """
    key = ["topic", "partition"]
    valid = offsets.valid_offsets(commits, partitions, groups)
    committed = valid.groupBy(*key).agg(
        F.count(F.lit(1)).alias("commits"), F.sum("committed_offset").alias("committed"))
    stored = log.groupBy(*key).agg((F.max("offset") + 1).alias("end"), F.countDistinct("offset").alias("held"))
    listed = offsets.listed_partitions(partitions).withColumn("listed", F.lit(True))
    end = F.when(F.col("listed"), F.coalesce("end", F.lit(0)))
    topics = (
        listed.join(stored, key, "full").join(committed, key, "left").groupBy("topic").agg(
            F.coalesce(F.sum("held"), F.lit(0)).cast("bigint").alias("records"),
            F.sum(end).cast("bigint").alias("end_offset_sum"),
            F.coalesce(F.sum(F.col("commits") * end - F.col("committed")), F.lit(0)).cast("bigint").alias("total_lag"),
            F.max("listed").alias("listed"))
        .where("listed")
    )
    consuming = valid.groupBy("topic").agg(F.countDistinct("group_id").alias("groups"))
    return topics.join(consuming, ["topic"], "left").select(
        "topic", "records", "end_offset_sum", F.coalesce("groups", F.lit(0)).cast("bigint").alias("groups"), "total_lag")


def flag_orphan_commits(commits: DataFrame, partitions: DataFrame, groups: DataFrame) -> DataFrame:
    """Every stored commit row with the first failing check as ``reason`` (null if valid)."""
    topics = partitions.select("topic").distinct().withColumn("_topic_ok", F.lit(True))
    parts = offsets.listed_partitions(partitions).withColumn("_part_ok", F.lit(True))
    listed = offsets.listed_groups(groups).withColumn("_group_ok", F.lit(True))
    flagged = (
        commits.join(topics, ["topic"], "left")
        .join(parts, ["topic", "partition"], "left")
        .join(listed, ["group_id"], "left")
    )
    reason = (
        F.when(F.col("_topic_ok").isNull(), "unknown_topic")
        .when(F.col("_part_ok").isNull(), "unknown_partition")
        .when(F.col("_group_ok").isNull(), "unknown_group")
    )
    return flagged.withColumn("reason", reason).drop("_topic_ok", "_part_ok", "_group_ok")


def orphan_summary(flagged: DataFrame) -> DataFrame:
    """One row per failing (group, topic, partition) with its reason and stored row count."""
    return (
        flagged.where(F.col("reason").isNotNull())
        .groupBy("group_id", "topic", "partition", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def commit_rewinds(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's position backwards, with the offset before and after."""
    committed = commits.where(F.col("txn_state") == "committed").dropDuplicates()
    with_prev = previous_value(
        committed, ["group_id", "topic", "partition"], "commit_seq", "committed_offset",
        "previous_offset",
    )
    return (
        with_prev.where(
            (F.col("committed_offset") < F.col("previous_offset"))
            & (F.col("committed_offset") != offsets.NO_OFFSET)
            & (F.col("previous_offset") != offsets.NO_OFFSET)
        )
        .select("commit_seq", "group_id", "topic", "partition", "previous_offset",
                "committed_offset",
                (F.col("previous_offset") - F.col("committed_offset")).alias("rewind"),
                "committed_at")
    )


def commit_intervals(commits: DataFrame) -> DataFrame:
    """Per group and topic: how often the group commits, from its commit history.

    Over committed rows with a sequence number (exact repeats once): the
    commits, the partitions they cover, the first and last commit time, and
    the gap in seconds between each commit and the previous commit of the same
    partition (by ``commit_seq``), summarised as its median (interpolated) and
    largest value. A gap can be negative where commit times do not follow the
    sequence. Groups whose partitions have one commit each get null gaps.

    The previous commit per partition comes from the two-level bucketed window
    and the median from the histogram rank selection, so neither a long
    history nor a busy group is held in one task.
    """
    triple = ["group_id", "topic", "partition"]
    committed = (
        commits.where((F.col("txn_state") == "committed") & F.col("commit_seq").isNotNull())
        .dropDuplicates()
        .select(*triple, "commit_seq", "committed_at",
                F.unix_micros("committed_at").alias("_us"))
    )
    # Gaps stay in whole microseconds until the end: their median is then an
    # integer or a half, exact in floating point, and seconds are one division.
    gaps = previous_value(committed, triple, "commit_seq", "_us", "_prev_us").withColumn(
        "_gap_us", F.col("_us") - F.col("_prev_us"))
    per_group = gaps.groupBy("group_id", "topic").agg(
        F.count(F.lit(1)).alias("commits"),
        F.countDistinct("partition").alias("partitions"),
        F.min("committed_at").alias("first_commit_at"),
        F.max("committed_at").alias("last_commit_at"),
        (F.max("_gap_us") / F.lit(1e6)).alias("max_gap_s"),
    )
    medians = exact_percentiles(gaps, ["group_id", "topic"], "_gap_us", {"_median_us": 0.5})
    return per_group.join(
        medians.select("group_id", "topic", (F.col("_median_us") / F.lit(1e6)).alias("median_gap_s")),
        [per_group["group_id"].eqNullSafe(medians["group_id"]),
         per_group["topic"].eqNullSafe(medians["topic"])],
        "left",
    ).select(per_group["group_id"], per_group["topic"], "commits", "partitions",
             "first_commit_at", "last_commit_at", "median_gap_s", "max_gap_s")


def assigned_without_offset(members: DataFrame, commits: DataFrame) -> DataFrame:
    """Assigned partitions on which the group holds no valid current offset."""
    assigned = (
        offsets.assignment_entries(members)
        .where(F.col("partition").isNotNull())
        .groupBy("group_id", "topic", "partition")
        .agg(F.countDistinct("member_id").alias("member_count"))
    )
    valid = offsets.valid_offsets(commits).select("group_id", "topic", "partition")
    return assigned.join(valid, ["group_id", "topic", "partition"], "left_anti")


def stale_groups(groups: DataFrame, commits: DataFrame, members: DataFrame) -> DataFrame:
    """Listed groups with valid committed offsets but no current members."""
    held = offsets.valid_offsets(commits).groupBy("group_id").agg(
        F.count(F.lit(1)).alias("partitions_with_offset")
    )
    last = commits.where(F.col("txn_state") == "committed").groupBy("group_id").agg(
        F.max("committed_at").alias("last_commit_at")
    )
    return (
        groups.select("group_id", "state")
        .join(held, ["group_id"])
        .join(members.select("group_id").distinct(), ["group_id"], "left_anti")
        .join(last, ["group_id"])
        .select("group_id", "state", "partitions_with_offset", "last_commit_at")
    )


def stalled_partitions(groups: DataFrame, partitions: DataFrame, commits: DataFrame,
                       log: DataFrame, min_stall_seconds: float = 3600.0,
                       as_of=None) -> DataFrame:
    """Partitions where a group is behind the log end and its offset has stopped moving.

    For each listed group and listed partition with a valid current offset
    below the log end, the trailing run of committed rows at that same offset
    starts at ``since_commit_seq`` (``since_at``); ``commits_at_offset`` counts
    the commits in that run (more than one: the consumer is alive and commits,
    but does not advance). ``stalled_seconds`` is the time from ``since_at`` to
    ``as_of``, by default the latest commit time in the history, so the check
    runs on the commit clock alone. Rows stalled for at least
    ``min_stall_seconds`` are returned. Commit rows without a ``commit_seq``
    cannot be placed in the history and are left out of the run.

    Two partial aggregates over the commit history (the last commit at another
    offset, then the first commit after it) replace an ordered scan, so a
    group with a very long history never sits in one task.
    """
    triple = ["group_id", "topic", "partition"]
    history = commits.where(
        (F.col("txn_state") == "committed") & F.col("commit_seq").isNotNull()
    ).select(
        *triple, "committed_offset", "commit_seq", "committed_at")
    behind = (
        offsets.valid_offsets(commits, partitions, groups)
        .join(partition_ends(partitions, log), ["topic", "partition"])
        .where(F.col("log_end_offset") > F.col("committed_offset"))
        .select(*triple, F.col("committed_offset").alias("_current"), "log_end_offset")
    )
    with_current = history.join(behind, triple)
    moved = with_current.groupBy(*triple).agg(
        F.max(F.when(F.col("committed_offset") != F.col("_current"), F.col("commit_seq")))
        .alias("_moved_seq"))
    trailing = (
        with_current.join(moved, triple)
        .where(F.col("_moved_seq").isNull() | (F.col("commit_seq") > F.col("_moved_seq")))
        .groupBy(*triple, "_current", "log_end_offset")
        .agg(F.min(F.struct("commit_seq", "committed_at")).alias("_first"),
             F.countDistinct("commit_seq").alias("commits_at_offset"))
    )
    if as_of is None:
        now = history.select(F.max("committed_at")).scalar()
    else:
        now = F.lit(as_of).cast("timestamp")
    stalled = (F.unix_micros(now) - F.unix_micros(F.col("_first.committed_at"))) / F.lit(1e6)
    return trailing.select(
        *triple,
        F.col("_current").alias("committed_offset"), "log_end_offset",
        (F.col("log_end_offset") - F.col("_current")).alias("lag"),
        F.col("_first.commit_seq").alias("since_commit_seq"),
        F.col("_first.committed_at").alias("since_at"),
        "commits_at_offset",
        stalled.alias("stalled_seconds"),
    ).where(F.col("stalled_seconds") >= F.lit(float(min_stall_seconds)))
