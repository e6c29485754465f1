"""Consumer-group offsets: the current commit per partition and the offset report.

A committed offset is the *next* record a group will read. The commit history
keeps every stored commit; the current one for a (group, topic, partition) is
the row with txn_state 'committed' and the highest commit_seq, even when a
group rewound to a lower offset. The stored value -1001 means "no offset".

Plan shape (all declarative, so Catalyst prunes columns and pushes the
txn_state filter into the Parquet scan):

    commits --filter committed--> partial max_by per (group, topic, partition)
            --semi join listed partitions / groups--> current offsets
    eligible (group, topic) pairs --equi join on topic--> listed partitions
            --left join--> current offsets  ==> one row per group and partition

Metadata tables (topic_partitions, consumer_groups, fetch errors) are small;
Spark broadcasts them only when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles, so no side is
broadcast without a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_OFFSET = -1001
PLACEHOLDER_NOTE = "assignment_only_offset_request_failed_or_empty"

REPORT_COLUMNS = [
    "group_id", "topic", "partition", "committed_offset", "offset_invalid", "metadata", "note", "error",
]


def listed_groups(groups: DataFrame) -> DataFrame:
    """Distinct listed group ids, compared exactly (case and blanks count)."""
    return groups.select("group_id").where(F.col("group_id").isNotNull()).distinct()


def listed_partitions(partitions: DataFrame) -> DataFrame:
    """Distinct listed (topic, partition) pairs."""
    return partitions.select("topic", "partition").distinct()


def latest_commits(commits: DataFrame,
                   carry: tuple[str, ...] = ("metadata", "commit_seq", "committed_at")) -> DataFrame:
    """The current committed row per (group, topic, partition), over the whole history.

    max_by is a partial aggregate: each task reduces its rows to one per key
    before the shuffle, so a group that stored millions of commits still sends
    one row per partition and task. Exact repeated rows share a commit_seq and
    are identical, so they cannot change the pick. ``carry`` names the other
    columns of the chosen row to keep (fewer columns, narrower scan).
    """
    pick = F.max_by(F.struct("committed_offset", *carry), "commit_seq")
    return (
        commits.where(F.col("txn_state") == "committed")
        .groupBy("group_id", "topic", "partition")
        .agg(pick.alias("c"))
        .select("group_id", "topic", "partition", "c.committed_offset",
                *[f"c.{c}" for c in carry])
    )


def normalize_offset(col: Column) -> Column:
    """-1001 becomes null; every other value (0 and other negatives included) is kept."""
    return F.when(col == F.lit(NO_OFFSET), F.lit(None).cast("bigint")).otherwise(col)


def offsets_normalize(commits: DataFrame) -> DataFrame:
    """Every distinct stored commit with the no-offset marker as a null, invalid offset."""
    return (
        commits.dropDuplicates()
        .select(
            "commit_seq", "group_id", "topic", "partition",
            normalize_offset(F.col("committed_offset")).alias("committed_offset"),
            (F.col("committed_offset") == F.lit(NO_OFFSET)).alias("offset_invalid"),
            "metadata", "txn_state",
        )
    )


def current_offsets(
    commits: DataFrame,
    partitions: DataFrame | None = None,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Current offsets restricted to listed partitions and listed groups when given.

    Adds ``valid`` (the current value is not -1001).
    """
    cur = latest_commits(commits, carry=("metadata",))
    if partitions is not None:
        cur = cur.join(listed_partitions(partitions), ["topic", "partition"], "left_semi")
    if groups is not None:
        cur = cur.join(listed_groups(groups), ["group_id"], "left_semi")
    return cur.withColumn("valid", F.col("committed_offset") != F.lit(NO_OFFSET))


def valid_offsets(commits: DataFrame, partitions: DataFrame | None = None,
                  groups: DataFrame | None = None) -> DataFrame:
    """Only the current offsets that are valid (not -1001)."""
    return current_offsets(commits, partitions, groups).where("valid").drop("valid")


def groups_with_commit(groups: DataFrame, partitions: DataFrame, commits: DataFrame) -> DataFrame:
    """Per listed topic, the listed groups with a valid current offset on a listed partition."""
    return (
        valid_offsets(commits, partitions, groups)
        .groupBy("topic", "group_id")
        .agg(F.count(F.lit(1)).alias("partitions_with_offset"))
    )


def assignment_entries(members: DataFrame) -> DataFrame:
    """One row per member and assigned (topic, partition); null assignments give nothing."""
    return (
        members.select("group_id", "member_id", F.explode("assignment").alias("a"))
        .select("group_id", "member_id", F.col("a.topic").alias("topic"),
                F.col("a.partition").alias("partition"))
        .where(F.col("topic").isNotNull())
    )


def groups_with_assignment(members: DataFrame) -> DataFrame:
    """Per topic, the groups with a member whose described assignment includes it."""
    return (
        assignment_entries(members)
        .groupBy("topic", "group_id")
        .agg(F.countDistinct("member_id").alias("members"),
             F.countDistinct("partition").alias("assigned_partitions"))
    )


def topic_partitions(partitions: DataFrame) -> DataFrame:
    """Sorted partition ids per listed topic, with the number offline (no leader)."""
    return (
        partitions.groupBy("topic")
        .agg(
            F.sort_array(F.collect_set("partition")).alias("partitions"),
            F.countDistinct(F.when(F.col("leader_id").isNull(), F.col("partition"))).cast("int")
            .alias("offline_partitions"),
        )
        .select("topic", "partitions", F.size("partitions").alias("partition_count"),
                "offline_partitions")
    )


def scan_summary(partitions: DataFrame, groups: DataFrame) -> DataFrame:
    """Per listed topic: its sorted partitions and the number of groups scanned.

    The group count is a scalar subquery, evaluated once and inlined, so the
    topic rows need no join to it.
    """
    scanned = groups.select(F.countDistinct("group_id")).scalar()
    return (
        partitions.groupBy("topic")
        .agg(F.sort_array(F.collect_set("partition")).alias("partitions"))
        .select("topic", "partitions", scanned.alias("groups_scanned"))
    )


def _failed_lookups(fetch_errors: DataFrame) -> DataFrame:
    return fetch_errors.select("group_id").distinct()


def _grid(eligible: DataFrame, partitions: DataFrame, current: DataFrame) -> DataFrame:
    """Every listed partition of each eligible (group, topic), with the current offset if any."""
    rows = (
        eligible.join(listed_partitions(partitions), ["topic"])
        .join(current.select("group_id", "topic", "partition", "committed_offset", "metadata"),
              ["group_id", "topic", "partition"], "left")
    )
    offset = normalize_offset(F.col("committed_offset"))
    return rows.select(
        "group_id", "topic", "partition",
        offset.alias("committed_offset"),
        offset.isNull().alias("offset_invalid"),
        "metadata",
        F.lit(None).cast("string").alias("note"),
        F.lit(None).cast("string").alias("error"),
    )


def offset_report(
    groups: DataFrame,
    partitions: DataFrame,
    commits: DataFrame,
    fetch_errors: DataFrame,
    members: DataFrame | None = None,
    show_all: bool = False,
    assignment: bool = False,
    verbose: bool = False,
    stable: bool = False,
) -> DataFrame:
    """Committed offsets of the eligible groups on every listed topic.

    Modes, as the command-line offset tool offers them:

    * default: groups with a valid current offset on the topic;
    * ``assignment``: also groups with a member assigned to the topic; assigned
      groups whose lookup failed get a placeholder row per partition;
    * ``show_all``: every listed group whose lookup did not fail;
    * ``verbose``: one error row per failed lookup and listed topic;
    * ``stable``: a group with an open (pending) transactional commit on a
      listed partition of a topic counts as failed there.

    A failed lookup hides all of the group's commits.
    """
    listed = listed_groups(groups)
    failed = listed.join(_failed_lookups(fetch_errors), ["group_id"], "left_semi")
    current = current_offsets(commits, partitions, listed).join(failed, ["group_id"], "left_anti")
    topics = listed_partitions(partitions).select("topic").distinct()

    if stable:
        open_txn = (
            commits.where(F.col("txn_state") == "pending")
            .join(listed_partitions(partitions), ["topic", "partition"], "left_semi")
            .select("group_id", "topic").distinct()
        )
        current = current.join(open_txn, ["group_id", "topic"], "left_anti")

    if show_all:
        eligible = _all_pairs(listed.join(failed, ["group_id"], "left_anti"), topics)
    else:
        eligible = current.where("valid").select("group_id", "topic").distinct()
    if assignment:
        assigned = (
            assignment_entries(members).select("group_id", "topic").distinct()
            .join(listed, ["group_id"], "left_semi")
            .join(topics, ["topic"], "left_semi")
        )
        eligible = eligible.unionByName(assigned.join(failed, ["group_id"], "left_anti")).distinct()
    if stable:
        eligible = eligible.join(open_txn, ["group_id", "topic"], "left_anti")

    report = _grid(eligible, partitions, current)

    if assignment:
        placeholders = (
            assigned.join(failed, ["group_id"], "left_semi")
            .join(listed_partitions(partitions), ["topic"])
            .select(
                "group_id", "topic", "partition",
                F.lit(None).cast("bigint").alias("committed_offset"),
                F.lit(True).alias("offset_invalid"),
                F.lit(None).cast("string").alias("metadata"),
                F.lit(PLACEHOLDER_NOTE).alias("note"),
                F.lit(None).cast("string").alias("error"),
            )
        )
        report = report.unionByName(placeholders)
    if verbose:
        report = report.unionByName(error_rows(listed, fetch_errors, topics))
    return report.select(*REPORT_COLUMNS)


def _all_pairs(groups: DataFrame, topics: DataFrame) -> DataFrame:
    """Every group with every listed topic.

    The show-all report and the per-topic error rows are by definition the
    full grid of groups and topics. The listed topics (cluster metadata) are
    gathered once into one array by a scalar subquery, and each group row
    expands over it, so the group side stays partitioned as it is and no
    join is needed.
    """
    topic_list = topics.select(F.sort_array(F.collect_set("topic"))).scalar()
    return groups.select("*", F.explode(topic_list).alias("topic"))


def error_rows(listed: DataFrame, fetch_errors: DataFrame, topics: DataFrame) -> DataFrame:
    """One row per listed group with a failed lookup and per listed topic, with the error text."""
    errs = fetch_errors.join(listed, ["group_id"], "left_semi").select("group_id", "error")
    return _all_pairs(errs, topics).select(
        "group_id", "topic",
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("committed_offset"),
        F.lit(None).cast("boolean").alias("offset_invalid"),
        F.lit(None).cast("string").alias("metadata"),
        F.lit(None).cast("string").alias("note"),
        "error",
    )


def report_json(report: DataFrame) -> DataFrame:
    """Each report row as one JSON object; normal, placeholder and error rows have their own key sets.

    Nulls are kept in the normal shape (a null offset prints as JSON null). A
    placeholder row has the same keys and its note.
    """
    keys = ("group_id", "topic", "partition", "committed_offset", "offset_invalid", "metadata")
    normal = F.to_json(F.struct(*keys), {"ignoreNullFields": "false"})
    placeholder = F.to_json(F.struct(*keys, "note"), {"ignoreNullFields": "false"})
    error = F.to_json(F.struct("group_id", "error", "topic"), {"ignoreNullFields": "false"})
    return report.select(
        "group_id", "topic", "partition",
        F.when(F.col("error").isNotNull(), error).when(F.col("note").isNotNull(), placeholder)
        .otherwise(normal).alias("json"),
    )


def _py_text(col: Column) -> Column:
    """Render a value the way the command-line tool prints it (None, True, False)."""
    return F.coalesce(
        F.when(col.cast("string") == "true", F.lit("True"))
        .when(col.cast("string") == "false", F.lit("False"))
        .otherwise(col.cast("string")),
        F.lit("None"),
    )


def report_lines(report: DataFrame, partitions: DataFrame, groups: DataFrame, topic: str) -> DataFrame:
    """The text lines the command-line tool prints for one topic, header first.

    Line numbers are assigned in two levels so no single task sorts the whole
    report: each group's rows are numbered within the group, and the group's
    starting line comes from a running sum over the (much smaller) per-group
    row counts.
    """
    from pyspark.sql import Window

    scanned = groups.select(F.countDistinct("group_id")).scalar()
    header = (
        partitions.where(F.col("topic") == topic)
        .groupBy("topic")
        .agg(F.sort_array(F.collect_set("partition")).alias("ps"))
        .select(
            F.lit(0).alias("line_no"),
            F.concat(
                F.lit(f"topic={topic} partitions=["),
                F.array_join(F.transform("ps", lambda p: p.cast("string")), ", "),
                F.lit("] groups_scanned="),
                scanned.cast("string"),
            ).alias("line"),
        )
    )
    rows = report.where(F.col("topic") == topic).select(
        "group_id", "partition",
        F.when(
            F.col("error").isNotNull(),
            F.concat_ws("\t", "group_id", F.lit("ERROR"), "error"),
        ).otherwise(
            F.concat_ws(
                "\t", "group_id",
                F.concat(F.lit("p"), F.col("partition").cast("string")),
                F.concat(F.lit("committed="), _py_text(F.col("committed_offset"))),
                F.concat(F.lit("invalid="), _py_text(F.col("offset_invalid"))),
                F.concat(F.lit("meta="), F.coalesce(F.col("metadata"), F.lit("None"))),
                "note",  # placeholder rows only; a null adds no field
            )
        ).alias("line"),
    )
    group_key = F.col("group_id").cast("binary")
    per_group = rows.groupBy("group_id").agg(F.count(F.lit(1)).alias("n"))
    starts = per_group.select(
        "group_id",
        (F.sum("n").over(Window.orderBy(group_key).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("before"),
    )
    within = F.row_number().over(
        Window.partitionBy("group_id").orderBy(F.asc_nulls_first("partition"))
    )
    numbered = rows.withColumn("i", within).join(starts, ["group_id"]).select(
        (F.coalesce(F.col("before"), F.lit(0)) + F.col("i")).cast("int").alias("line_no"), "line"
    )
    return header.unionByName(numbered)


def sorted_report(report: DataFrame) -> DataFrame:
    """The report with ``rank``: per topic, by group id in byte order, then partition with
    error rows (no partition) first, numbered from 1.

    Numbering is two-level, like :func:`report_lines`: rows are numbered within
    their (topic, group) and each group's start is a running sum over the
    per-group row counts of the topic.
    """
    from pyspark.sql import Window

    group_key = F.col("group_id").cast("binary")
    per_group = report.groupBy("topic", "group_id").agg(F.count(F.lit(1)).alias("_n"))
    starts = per_group.select(
        "topic", "group_id",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy("topic").orderBy(group_key)
                             .rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    within = F.row_number().over(
        Window.partitionBy("topic", "group_id").orderBy(F.asc_nulls_first("partition")))
    return (
        report.withColumn("_i", within).join(starts, ["topic", "group_id"])
        .select(*REPORT_COLUMNS, (F.col("_before") + F.col("_i")).cast("int").alias("rank"))
    )
