"""Named jobs that relate offsets to time, with their SQL statements: lag over time, commit latency, moving groups to a moment."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import timed_offsets
from ledgerline.session import ensure_required_conf, new_work_dir
from ledgerline.sources import logs
from ledgerline.sources.tables import OFFSET_COMMITS, Tables, read_written

DEFAULT_MOMENT = datetime(2025, 6, 8, tzinfo=timezone.utc)

LAG_TREND_SQL = """
WITH c AS (SELECT DISTINCT * FROM broker_commits),
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM log_records GROUP BY ALL),
later AS (
  SELECT c.append_seq, min(r."offset") AS first_later FROM c JOIN log_records r
    ON r.topic = c.topic AND r."partition" = c."partition" AND r."timestamp" > c.appended_at
  GROUP BY c.append_seq
)
SELECT group_id, topic, "partition", append_seq, appended_at, nullif(committed_offset, -1001) AS committed_offset,
  coalesce(first_later, log_end, 0) AS log_end_offset,
  coalesce(first_later, log_end, 0) - nullif(committed_offset, -1001) AS lag
FROM c LEFT JOIN later USING (append_seq) LEFT JOIN ends USING (topic, "partition")
"""

LAG_INCIDENTS_SQL = f"""
WITH trend AS ({LAG_TREND_SQL}),
follow AS (
  SELECT *, min(appended_at) FILTER (WHERE lag <= 20) OVER (
    PARTITION BY group_id, topic, "partition" ORDER BY appended_at, append_seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS until
  FROM trend WHERE lag IS NOT NULL
),
spans AS (
  SELECT group_id, topic, "partition", appended_at AS s, coalesce(until, TIMESTAMPTZ '9999-01-01 00:00:00+00') AS e, lag
  FROM follow WHERE lag > 20
),
marked AS (
  SELECT *, coalesce(s > max(e) OVER (PARTITION BY group_id ORDER BY s, e, topic, "partition", lag
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
  FROM spans
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY group_id ORDER BY s, e, topic, "partition", lag ROWS UNBOUNDED PRECEDING) AS n
  FROM marked
)
SELECT group_id, min(s) AS started_at, nullif(max(e), TIMESTAMPTZ '9999-01-01 00:00:00+00') AS ended_at,
  count(DISTINCT (topic, "partition")) AS partitions, max(lag) AS peak_lag
FROM numbered GROUP BY group_id, n
"""

COMMIT_LATENCY_SQL = """
WITH c AS (
  SELECT *, max(committed_offset) OVER (
    PARTITION BY group_id, topic, "partition" ORDER BY append_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM (SELECT DISTINCT * FROM broker_commits WHERE committed_offset <> -1001)
),
waited AS (
  SELECT c.group_id, (epoch_us(c.appended_at) - epoch_us(r."timestamp")) / 1000 AS ms
  FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records) r JOIN c
    ON r.topic = c.topic AND r."partition" = c."partition" AND r."offset" >= c.reached AND r."offset" < c.committed_offset
)
SELECT group_id, count(*) AS records, quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.95) AS p95_ms,
  quantile_cont(ms, 0.99) AS p99_ms, max(ms) AS max_ms
FROM waited GROUP BY group_id
"""

_CURRENT_SQL = """
WITH parts AS (SELECT DISTINCT topic, "partition" FROM topic_partitions),
cur AS (
  SELECT group_id, topic, "partition", committed_offset AS current_offset FROM offset_commits WHERE txn_state = 'committed'
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_seq DESC) = 1
),
held AS (SELECT * FROM cur WHERE current_offset <> -1001 AND group_id IN (SELECT group_id FROM consumer_groups)),
rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records)
"""

REWIND_TO_TIME_SQL = _CURRENT_SQL + """,
found AS (
  SELECT topic, "partition", coalesce(min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2025-06-08 00:00:00+00'),
    max("offset") + 1, 0) AS new_offset
  FROM parts LEFT JOIN rec USING (topic, "partition") GROUP BY topic, "partition"
)
SELECT group_id, h.topic, h."partition", current_offset, new_offset,
  count(*) FILTER (WHERE r."offset" >= new_offset AND r."offset" < current_offset) AS records_repeated,
  count(*) FILTER (WHERE r."offset" >= current_offset AND r."offset" < new_offset) AS records_skipped
FROM held h JOIN found USING (topic, "partition") LEFT JOIN rec r ON r.topic = h.topic AND r."partition" = h."partition"
GROUP BY ALL
"""

MEMBER_LAG_SQL = _CURRENT_SQL + """,
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM rec GROUP BY ALL),
assigned AS (
  SELECT DISTINCT group_id, member_id, a.topic, a."partition" FROM (SELECT group_id, member_id, unnest(assignment) AS a FROM group_members)
  WHERE (a.topic, a."partition") IN (SELECT (topic, "partition") FROM parts)
),
lags AS (
  SELECT a.group_id, a.member_id, coalesce(log_end, 0) - current_offset AS lag
  FROM assigned a LEFT JOIN held USING (group_id, topic, "partition") LEFT JOIN ends USING (topic, "partition")
)
SELECT m.group_id, m.member_id, client_id, client_host, count(l.group_id) AS assigned_partitions,
  count(*) FILTER (WHERE l.group_id IS NOT NULL AND lag IS NULL) AS without_offset, CAST(sum(lag) AS BIGINT) AS total_lag, max(lag) AS max_lag
FROM group_members m LEFT JOIN lags l ON l.group_id = m.group_id AND l.member_id = m.member_id
WHERE m.group_id IN (SELECT group_id FROM consumer_groups)
GROUP BY m.group_id, m.member_id, client_id, client_host
"""


def _t(spark: SparkSession, data_dir: str) -> Tables:
    ensure_required_conf(spark)
    return Tables(spark, data_dir)


def lag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag of every group on a partition at each of its commits, on the broker's clock."""
    t = _t(spark, data_dir)
    return timed_offsets.lag_trend(t.broker_commits, t.log_records)


def lag_incidents(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """When each group was more than ``limit`` records behind on some partition, and how badly."""
    return timed_offsets.lag_incidents(lag_trend(spark, data_dir), limit)


def commit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long records wait until each group first commits past them."""
    t = _t(spark, data_dir)
    return timed_offsets.commit_latency(t.broker_commits, t.log_records)


def member_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag on the partitions assigned to each group member, to find the instance that holds a group back."""
    t = _t(spark, data_dir)
    return timed_offsets.member_lag(t.group_members, t.consumer_groups, t.topic_partitions, t.offset_commits, t.log_records)


def rewind_to_time(spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_MOMENT,
                   commits_dir: str | None = None) -> DataFrame:
    """Move every listed group to a moment in the log and report what it repeats or skips.

    The new offsets are appended as commits to ``commits_dir``, a history of its
    own that continues the given one; the given history stays as it is.
    """
    t = _t(spark, data_dir)
    commits_dir = commits_dir or new_work_dir(spark, "rewind-commits")
    history = t.offset_commits.unionByName(read_written(spark, commits_dir, OFFSET_COMMITS))
    moved_dir = new_work_dir(spark, "rewind")
    timed_offsets.rewind_to_time(t.consumer_groups, t.topic_partitions, history, t.log_records, F.lit(moment)).write.parquet(moved_dir)
    moved = spark.read.parquet(moved_dir)
    top = history.agg(F.max("commit_seq")).first()[0] or 0
    positions = moved.withColumnRenamed("new_offset", "committed_offset")
    logs.append_commits(positions, top).write.mode("append").parquet(commits_dir)
    return moved
