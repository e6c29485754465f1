"""Named offset and lag jobs over a data folder.

Each job takes ``(spark, data_dir)`` plus optional parameters, reads the tables
it needs with their declared schemas and returns a DataFrame. The ``*_SQL``
constants state the same results in plain SQL (DuckDB dialect, one view per
table); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import lag, offsets
from ledgerline.session import ensure_required_conf, new_work_dir
from ledgerline.sources.tables import Tables

# Shared SQL building blocks: listed groups and partitions, failed lookups and
# the current committed row per (group, topic, partition).
_BASE_SQL = """
WITH listed AS (SELECT DISTINCT group_id FROM consumer_groups WHERE group_id IS NOT NULL),
parts AS (SELECT DISTINCT topic, "partition" FROM topic_partitions),
failed AS (SELECT DISTINCT group_id FROM offset_fetch_errors),
cur AS (
  SELECT group_id, topic, "partition", committed_offset, metadata, commit_seq, committed_at
  FROM offset_commits WHERE txn_state = 'committed'
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_seq DESC) = 1
),
listed_cur AS (
  SELECT c.* FROM cur c JOIN parts USING (topic, "partition")
  WHERE c.group_id IN (SELECT group_id FROM listed)
),
okcur AS (SELECT * FROM listed_cur WHERE group_id NOT IN (SELECT group_id FROM failed))
"""

_GRID_SELECT_SQL = """
SELECT e.group_id, e.topic, p."partition",
  CASE WHEN o.committed_offset = -1001 THEN NULL ELSE o.committed_offset END AS committed_offset,
  (o.committed_offset IS NULL OR o.committed_offset = -1001) AS offset_invalid,
  o.metadata, CAST(NULL AS VARCHAR) AS note, CAST(NULL AS VARCHAR) AS error
FROM eligible e JOIN parts p USING (topic)
LEFT JOIN okcur o ON o.group_id = e.group_id AND o.topic = e.topic AND o."partition" = p."partition"
"""

OFFSET_REPORT_SQL = _BASE_SQL + """,
eligible AS (SELECT DISTINCT group_id, topic FROM okcur WHERE committed_offset <> -1001)
""" + _GRID_SELECT_SQL

OFFSET_REPORT_SHOW_ALL_SQL = _BASE_SQL + """,
eligible AS (
  SELECT l.group_id, t.topic FROM listed l, (SELECT DISTINCT topic FROM parts) t
  WHERE l.group_id NOT IN (SELECT group_id FROM failed)
)
""" + _GRID_SELECT_SQL

_ASSIGNED_SQL = """,
assigned AS (
  SELECT DISTINCT m.group_id, a.topic FROM group_members m, unnest(m.assignment) AS u(a)
  WHERE a.topic IS NOT NULL AND m.group_id IN (SELECT group_id FROM listed)
    AND a.topic IN (SELECT topic FROM parts)
)
"""

OFFSET_REPORT_ASSIGNMENT_SQL = _BASE_SQL + _ASSIGNED_SQL + """,
eligible AS (
  SELECT group_id, topic FROM okcur WHERE committed_offset <> -1001
  UNION
  SELECT group_id, topic FROM assigned WHERE group_id NOT IN (SELECT group_id FROM failed)
)
""" + _GRID_SELECT_SQL + """
UNION ALL
SELECT a.group_id, a.topic, p."partition", CAST(NULL AS BIGINT), TRUE, CAST(NULL AS VARCHAR),
  'assignment_only_offset_request_failed_or_empty', CAST(NULL AS VARCHAR)
FROM assigned a JOIN parts p USING (topic)
WHERE a.group_id IN (SELECT group_id FROM failed)
"""

_ERROR_ROWS_SQL = """
UNION ALL
SELECT f.group_id, t.topic, CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), CAST(NULL AS BOOLEAN),
  CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), f.error
FROM offset_fetch_errors f, (SELECT DISTINCT topic FROM parts) t
WHERE f.group_id IN (SELECT group_id FROM listed)
"""

OFFSET_REPORT_VERBOSE_SQL = OFFSET_REPORT_SQL + _ERROR_ROWS_SQL

OFFSET_REPORT_STABLE_SQL = _BASE_SQL + """,
open_txn AS (
  SELECT DISTINCT c.group_id, c.topic FROM offset_commits c JOIN parts USING (topic, "partition")
  WHERE c.txn_state = 'pending'
),
eligible AS (
  SELECT DISTINCT group_id, topic FROM okcur
  WHERE committed_offset <> -1001 AND (group_id, topic) NOT IN (SELECT (group_id, topic) FROM open_txn)
)
""" + _GRID_SELECT_SQL

OFFSETS_SORTED_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY topic ORDER BY CAST(group_id AS BLOB),
  "partition" NULLS FIRST) AS INTEGER) AS rank
FROM (""" + OFFSET_REPORT_VERBOSE_SQL + """)
"""

LATEST_COMMITS_SQL = """
SELECT group_id, topic, "partition", committed_offset, metadata, commit_seq, committed_at
FROM offset_commits WHERE txn_state = 'committed'
QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_seq DESC) = 1
"""

OFFSETS_NORMALIZE_SQL = """
SELECT DISTINCT commit_seq, group_id, topic, "partition",
  CASE WHEN committed_offset = -1001 THEN NULL ELSE committed_offset END AS committed_offset,
  committed_offset = -1001 AS offset_invalid, metadata, txn_state
FROM offset_commits
"""

GROUPS_WITH_COMMIT_SQL = _BASE_SQL + """
SELECT topic, group_id, count(*) AS partitions_with_offset
FROM listed_cur WHERE committed_offset <> -1001 GROUP BY topic, group_id
"""

GROUPS_WITH_ASSIGNMENT_SQL = """
SELECT a.topic, m.group_id, count(DISTINCT m.member_id) AS members,
  count(DISTINCT a."partition") AS assigned_partitions
FROM group_members m, unnest(m.assignment) AS u(a)
WHERE a.topic IS NOT NULL
GROUP BY a.topic, m.group_id
"""

TOPIC_PARTITION_LIST_SQL = """
SELECT topic, list_sort(list(DISTINCT "partition")) AS partitions,
  CAST(count(DISTINCT "partition") AS INTEGER) AS partition_count,
  CAST(count(DISTINCT CASE WHEN leader_id IS NULL THEN "partition" END) AS INTEGER) AS offline_partitions
FROM topic_partitions GROUP BY topic
"""

SCAN_SUMMARY_SQL = """
SELECT topic, list_sort(list(DISTINCT "partition")) AS partitions,
  (SELECT count(DISTINCT group_id) FROM consumer_groups) AS groups_scanned
FROM topic_partitions GROUP BY topic
"""

_LOG_END_SQL = """,
log_end AS (
  SELECT p.topic, p."partition", coalesce(max(l."offset") + 1, 0) AS log_end_offset
  FROM parts p LEFT JOIN log_records l ON l.topic = p.topic AND l."partition" = p."partition"
  GROUP BY p.topic, p."partition"
)
"""

CONSUMER_LAG_SQL = _BASE_SQL + _LOG_END_SQL + """
SELECT c.group_id, c.topic, c."partition",
  CASE WHEN c.committed_offset = -1001 THEN NULL ELSE c.committed_offset END AS committed_offset,
  e.log_end_offset,
  e.log_end_offset - CASE WHEN c.committed_offset = -1001 THEN NULL ELSE c.committed_offset END AS lag
FROM listed_cur c JOIN log_end e USING (topic, "partition")
"""

GROUP_LAG_SUMMARY_SQL = _BASE_SQL + _LOG_END_SQL + """
SELECT c.group_id, c.topic, count(*) AS partitions_with_offset,
  CAST(sum(e.log_end_offset - c.committed_offset) AS BIGINT) AS total_lag,
  max(e.log_end_offset - c.committed_offset) AS max_lag,
  count(*) FILTER (WHERE e.log_end_offset - c.committed_offset > 0) AS behind_partitions
FROM listed_cur c JOIN log_end e USING (topic, "partition")
WHERE c.committed_offset <> -1001
GROUP BY c.group_id, c.topic
"""

TOPIC_LAG_OVERVIEW_SQL = _BASE_SQL + _LOG_END_SQL + """,
held AS (
  SELECT topic, count(*) AS records FROM (SELECT DISTINCT topic, "partition", "offset" FROM log_records)
  GROUP BY topic
),
valid AS (
  SELECT c.group_id, c.topic, e.log_end_offset - c.committed_offset AS lag
  FROM listed_cur c JOIN log_end e USING (topic, "partition") WHERE c.committed_offset <> -1001
)
SELECT t.topic, coalesce(h.records, 0) AS records,
  CAST((SELECT sum(log_end_offset) FROM log_end e WHERE e.topic = t.topic) AS BIGINT) AS end_offset_sum,
  (SELECT count(DISTINCT group_id) FROM valid v WHERE v.topic = t.topic) AS groups,
  CAST(coalesce((SELECT sum(lag) FROM valid v WHERE v.topic = t.topic), 0) AS BIGINT) AS total_lag
FROM (SELECT DISTINCT topic FROM parts) t LEFT JOIN held h USING (topic)
"""

ORPHAN_COMMITS_SQL = """
SELECT c.group_id, c.topic, c."partition",
  CASE WHEN c.topic NOT IN (SELECT topic FROM topic_partitions) THEN 'unknown_topic'
       WHEN (c.topic, c."partition") NOT IN (SELECT (topic, "partition") FROM topic_partitions)
         THEN 'unknown_partition'
       ELSE 'unknown_group' END AS reason,
  count(*) AS "rows"
FROM offset_commits c
WHERE c.topic NOT IN (SELECT topic FROM topic_partitions)
   OR (c.topic, c."partition") NOT IN (SELECT (topic, "partition") FROM topic_partitions)
   OR c.group_id NOT IN (SELECT group_id FROM consumer_groups)
GROUP BY c.group_id, c.topic, c."partition"
"""

COMMIT_REWINDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM offset_commits WHERE txn_state = 'committed'),
s AS (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_seq)
    AS previous_offset
  FROM d
)
SELECT commit_seq, group_id, topic, "partition", previous_offset, committed_offset,
  previous_offset - committed_offset AS rewind, committed_at
FROM s
WHERE committed_offset < previous_offset AND committed_offset <> -1001 AND previous_offset <> -1001
"""

ASSIGNED_WITHOUT_OFFSET_SQL = """
WITH cur AS (
  SELECT group_id, topic, "partition", committed_offset FROM offset_commits WHERE txn_state = 'committed'
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_seq DESC) = 1
),
a AS (
  SELECT m.group_id, m.member_id, u.a.topic AS topic, u.a."partition" AS "partition"
  FROM group_members m, unnest(m.assignment) AS u(a)
  WHERE u.a.topic IS NOT NULL AND u.a."partition" IS NOT NULL
)
SELECT a.group_id, a.topic, a."partition", count(DISTINCT a.member_id) AS member_count
FROM a
WHERE NOT EXISTS (
  SELECT 1 FROM cur c WHERE c.group_id = a.group_id AND c.topic = a.topic
    AND c."partition" = a."partition" AND c.committed_offset <> -1001)
GROUP BY a.group_id, a.topic, a."partition"
"""

STALE_GROUPS_SQL = """
WITH cur AS (
  SELECT group_id, topic, "partition", committed_offset FROM offset_commits WHERE txn_state = 'committed'
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_seq DESC) = 1
),
v AS (SELECT group_id, count(*) AS n FROM cur WHERE committed_offset <> -1001 GROUP BY group_id),
last AS (SELECT group_id, max(committed_at) AS last_commit_at FROM offset_commits
         WHERE txn_state = 'committed' GROUP BY group_id)
SELECT g.group_id, g.state, v.n AS partitions_with_offset, last.last_commit_at
FROM consumer_groups g JOIN v USING (group_id) JOIN last USING (group_id)
WHERE g.group_id NOT IN (SELECT group_id FROM group_members)
"""

STALLED_PARTITIONS_SQL = _BASE_SQL + _LOG_END_SQL + """,
hist AS (SELECT DISTINCT group_id, topic, "partition", committed_offset, commit_seq, committed_at
         FROM offset_commits WHERE txn_state = 'committed' AND commit_seq IS NOT NULL),
behind AS (
  SELECT c.group_id, c.topic, c."partition", c.committed_offset AS cur, e.log_end_offset
  FROM listed_cur c JOIN log_end e USING (topic, "partition")
  WHERE c.committed_offset <> -1001 AND e.log_end_offset > c.committed_offset
),
moved AS (
  SELECT b.group_id, b.topic, b."partition",
    max(CASE WHEN h.committed_offset <> b.cur THEN h.commit_seq END) AS moved_seq
  FROM behind b JOIN hist h USING (group_id, topic, "partition")
  GROUP BY b.group_id, b.topic, b."partition"
),
run AS (
  SELECT b.group_id, b.topic, b."partition", b.cur, b.log_end_offset,
    min(h.commit_seq) AS since_seq, count(DISTINCT h.commit_seq) AS commits_at_offset
  FROM behind b JOIN moved m USING (group_id, topic, "partition")
  JOIN hist h USING (group_id, topic, "partition")
  WHERE m.moved_seq IS NULL OR h.commit_seq > m.moved_seq
  GROUP BY b.group_id, b.topic, b."partition", b.cur, b.log_end_offset
),
since AS (
  SELECT r.*, (SELECT min(h.committed_at) FROM hist h
               WHERE h.group_id = r.group_id AND h.topic = r.topic AND h."partition" = r."partition"
                 AND h.commit_seq = r.since_seq) AS since_at,
    (SELECT max(committed_at) FROM hist) AS as_of
  FROM run r
)
SELECT group_id, topic, "partition", cur AS committed_offset, log_end_offset,
  log_end_offset - cur AS lag, since_seq AS since_commit_seq, since_at, commits_at_offset,
  (epoch_us(as_of) - epoch_us(since_at)) / 1e6 AS stalled_seconds
FROM since
WHERE (epoch_us(as_of) - epoch_us(since_at)) / 1e6 >= 3600
"""

COMMIT_INTERVALS_SQL = """
WITH h AS (
  SELECT DISTINCT * FROM offset_commits WHERE txn_state = 'committed' AND commit_seq IS NOT NULL
),
g AS (
  SELECT group_id, topic, "partition", committed_at,
    epoch_us(committed_at) - epoch_us(lag(committed_at) OVER (
       PARTITION BY group_id, topic, "partition" ORDER BY commit_seq)) AS gap_us
  FROM h
)
SELECT group_id, topic, count(*) AS commits, count(DISTINCT "partition") AS partitions,
  min(committed_at) AS first_commit_at, max(committed_at) AS last_commit_at,
  quantile_cont(gap_us, 0.5) / 1e6 AS median_gap_s, max(gap_us) / 1e6 AS max_gap_s
FROM g GROUP BY group_id, topic
"""

POSITIONS_EXPORT_SQL = """
WITH parts AS (SELECT DISTINCT topic, "partition" FROM topic_partitions),
cur AS (
  SELECT group_id, topic, "partition", committed_offset FROM offset_commits WHERE txn_state = 'committed'
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_seq DESC) = 1
),
v AS (SELECT c.* FROM cur c JOIN parts USING (topic, "partition") WHERE c.committed_offset <> -1001),
gt AS (SELECT DISTINCT group_id, topic FROM v),
grid AS (
  SELECT gt.group_id, gt.topic, p."partition", v.committed_offset
  FROM gt JOIN parts p USING (topic)
  LEFT JOIN v ON v.group_id = gt.group_id AND v.topic = gt.topic AND v."partition" = p."partition"
)
SELECT group_id, topic,
  string_agg('partition:' || "partition" || ',offset:' || committed_offset || ';', '' ORDER BY "partition")
    FILTER (WHERE committed_offset IS NOT NULL) AS spec,
  '{' || to_json(topic) || ':{' ||
    string_agg(to_json(CAST("partition" AS VARCHAR)) || ':' || coalesce(committed_offset, -2), ',' ORDER BY "partition")
    || '}}' AS starting_offsets
FROM grid GROUP BY group_id, topic
"""


def _t(spark: SparkSession, data_dir: str) -> Tables:
    ensure_required_conf(spark)
    return Tables(spark, data_dir)


def _report(spark: SparkSession, data_dir: str, topic: str | None = None, **modes) -> DataFrame:
    """The offset report in the given modes, of every listed topic or of one, which must be listed."""
    t = _t(spark, data_dir)
    partitions, commits = t.topic_partitions, t.offset_commits
    if topic is not None:
        partitions, commits = (table.where(F.col("topic") == topic) for table in (partitions, commits))
        if partitions.isEmpty():
            raise ValueError(f"unknown topic: {topic!r}")
    members = t.group_members if modes.get("assignment") else None
    return offsets.offset_report(
        t.consumer_groups, partitions, commits, t.offset_fetch_errors, members=members, **modes)


def offset_report(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Groups with a valid commit on a topic, one row per listed partition, of every topic or one."""
    return _report(spark, data_dir, topic)


def offset_report_assignment(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Offset report that also covers assigned groups, with placeholders for failed lookups."""
    return _report(spark, data_dir, topic, assignment=True)


def offset_report_show_all(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Offset report over every listed group whose lookup did not fail."""
    return _report(spark, data_dir, topic, show_all=True)


def offset_report_verbose(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Default offset report plus an error row per failed lookup and topic."""
    return _report(spark, data_dir, topic, verbose=True)


def offset_report_stable(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Default report where an open transactional commit counts as a failed lookup."""
    return _report(spark, data_dir, topic, stable=True)


def offset_report_json(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       topic: str | None = None, assignment: bool = False) -> DataFrame:
    """The verbose report as JSON Lines, written to a folder and returned.

    Covers all topics or one; with ``assignment`` also the assigned groups.
    """
    out_dir = out_dir or new_work_dir(spark, "offset-report-json")
    rows = offsets.report_json(_report(spark, data_dir, topic, verbose=True, assignment=assignment))
    rows.select("json").write.mode("errorifexists").text(out_dir)
    return rows


def offset_report_text(spark: SparkSession, data_dir: str, topic: str = "device-telemetry",
                       out_dir: str | None = None, assignment: bool = False) -> DataFrame:
    """The command-line text rendering of the verbose report for one topic.

    Fails on a topic that is not listed. The lines are written as text files
    that follow each other in line order and returned with their numbers. With
    ``assignment`` the report also covers the assigned groups.
    """
    t = _t(spark, data_dir)
    report = _report(spark, data_dir, topic, verbose=True, assignment=assignment)
    lines = offsets.report_lines(report, t.topic_partitions, t.consumer_groups, topic)
    out_dir = out_dir or new_work_dir(spark, "offset-report-text")
    lines.orderBy("line_no").select("line").write.text(out_dir)
    return lines


def offsets_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verbose report of every topic with its print order per topic as ``rank``."""
    return offsets.sorted_report(_report(spark, data_dir, verbose=True))


def latest_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current committed offset per group, topic and partition, honouring rewinds."""
    return offsets.latest_commits(_t(spark, data_dir).offset_commits)


def offsets_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stored commit with -1001 as a null, invalid offset."""
    return offsets.offsets_normalize(_t(spark, data_dir).offset_commits)


def groups_with_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return offsets.groups_with_commit(t.consumer_groups, t.topic_partitions, t.offset_commits)


def groups_with_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return offsets.groups_with_assignment(_t(spark, data_dir).group_members)


def topic_partition_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return offsets.topic_partitions(_t(spark, data_dir).topic_partitions)


def scan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return offsets.scan_summary(t.topic_partitions, t.consumer_groups)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return lag.consumer_lag(t.consumer_groups, t.topic_partitions, t.offset_commits, t.log_records)


def group_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return lag.group_lag_summary(t.consumer_groups, t.topic_partitions, t.offset_commits, t.log_records)


def topic_lag_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return lag.topic_lag_overview(t.consumer_groups, t.topic_partitions, t.offset_commits, t.log_records)


def orphan_commits(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Commit triples pointing at unlisted topics, partitions or groups.

    The failing commit rows themselves are written to a quarantine folder with
    their reason, apart from the valid ones.
    """
    t = _t(spark, data_dir)
    flagged = lag.flag_orphan_commits(t.offset_commits, t.topic_partitions, t.consumer_groups)
    quarantine_dir = quarantine_dir or new_work_dir(spark, "orphan-commits")
    flagged.where(F.col("reason").isNotNull()).write.parquet(f"{quarantine_dir}/quarantine")
    return lag.orphan_summary(flagged)


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return lag.commit_rewinds(_t(spark, data_dir).offset_commits)


def assigned_without_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return lag.assigned_without_offset(t.group_members, t.offset_commits)


def stalled_partitions(spark: SparkSession, data_dir: str,
                       min_stall_seconds: float = 3600.0) -> DataFrame:
    """Partitions a group lags on whose committed offset has not moved for a while."""
    t = _t(spark, data_dir)
    return lag.stalled_partitions(t.consumer_groups, t.topic_partitions, t.offset_commits,
                                  t.log_records, min_stall_seconds)


def commit_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and topic: commit count, time span and the gaps between a partition's commits."""
    return lag.commit_intervals(_t(spark, data_dir).offset_commits)


def stale_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return lag.stale_groups(t.consumer_groups, t.offset_commits, t.group_members)
