"""Named jobs over the record log: reads, payload rewrites and health checks.

Parameters that pick a topic default to the device topic; a group, when not
given, is chosen inside the plan (a scalar subquery): the lowest group id,
in byte order, among listed groups holding a valid current offset on the
topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import json_payloads as jp
from ledgerline.functions.specs import ENTRY_PATTERN, kept_positions, spec_validation
from ledgerline.operators import log_checks, offsets, repartition
from ledgerline.session import ensure_required_conf, new_work_dir
from ledgerline.sources import logs
from ledgerline.sources.tables import LOG_RECORDS, OFFSET_COMMITS, Tables, read_written

DEVICE_TOPIC = "device-telemetry"
# The position-list entry pattern, written for a SQL string literal.
ENTRY_SQL_PATTERN = ENTRY_PATTERN.replace("'", "''")

_RECORDS_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "key", "value", "timestamp" FROM log_records)
"""

_DEFAULT_GROUP_SQL = """,
cur AS (
  SELECT group_id, topic, "partition", committed_offset FROM offset_commits WHERE txn_state = 'committed'
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_seq DESC) = 1
),
g AS (
  SELECT min(CAST(group_id AS BLOB)) AS gid FROM cur
  WHERE topic = 'device-telemetry' AND committed_offset <> -1001
    AND group_id IN (SELECT group_id FROM consumer_groups)
),
pos AS (
  SELECT "partition", committed_offset AS start_offset FROM cur
  WHERE topic = 'device-telemetry' AND committed_offset <> -1001
    AND CAST(group_id AS BLOB) = (SELECT gid FROM g)
),
unread AS (
  SELECT r.* FROM rec r LEFT JOIN pos p USING ("partition")
  WHERE r.topic = 'device-telemetry' AND (p.start_offset IS NULL OR r."offset" >= p.start_offset)
)
"""

LOG_SCAN_SQL = _RECORDS_SQL + "SELECT * FROM rec WHERE topic = 'device-telemetry'"

LOG_RESUME_GROUP_SQL = _RECORDS_SQL + _DEFAULT_GROUP_SQL + "SELECT * FROM unread"

CONSUME_LIMIT_SQL = _RECORDS_SQL + _DEFAULT_GROUP_SQL + """
SELECT CAST(row_number() OVER (ORDER BY "offset", "partition") AS INTEGER) AS row_no,
  topic, "partition", "offset", "key", "value"
FROM (SELECT * FROM unread ORDER BY "offset", "partition" LIMIT 5)
"""

COMMIT_POSITIONS_SQL = _RECORDS_SQL + _DEFAULT_GROUP_SQL + """
SELECT CAST((SELECT gid FROM g) AS VARCHAR) AS group_id, topic, "partition",
  max("offset") + 1 AS committed_offset
FROM (SELECT * FROM unread ORDER BY "offset", "partition" LIMIT 5)
GROUP BY topic, "partition"
"""

DUPLICATE_POSITIONS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies,
  count(DISTINCT ("key", "value", "timestamp")) = 1 AS identical
FROM log_records GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

RECORD_DESCRIBE_SQL = _RECORDS_SQL + """
SELECT topic, "partition", "offset", "timestamp",
  CAST(octet_length("key") AS INTEGER) AS key_bytes,
  CAST(octet_length("value") AS INTEGER) AS value_bytes, "value"
FROM rec
"""

HOT_KEYS_SQL = _RECORDS_SQL + """,
counts AS (SELECT topic, "key", count(*) AS records FROM rec GROUP BY topic, "key"),
totals AS (SELECT topic, sum(records) AS total FROM counts GROUP BY topic),
ranked AS (
  SELECT topic, "key", records,
    row_number() OVER (PARTITION BY topic ORDER BY records DESC, "key") AS rank
  FROM counts WHERE "key" IS NOT NULL
)
SELECT r.topic, CAST(r.rank AS INTEGER) AS rank, r."key", r.records, r.records / t.total AS share
FROM ranked r JOIN totals t USING (topic) WHERE r.rank <= 10
"""

LATE_RECORDS_SQL = _RECORDS_SQL + """,
m AS (
  SELECT topic, "partition", "offset", "timestamp",
    max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM rec
)
SELECT topic, "partition", "offset", "timestamp", max_before - epoch_us("timestamp") AS behind_us
FROM m WHERE max_before - epoch_us("timestamp") > 60000000
"""

OFFSET_GAPS_SQL = """
WITH per AS (
  SELECT topic, "partition", count(DISTINCT "offset") AS records, min("offset") AS first_offset,
    max("offset") AS last_offset
  FROM log_records GROUP BY topic, "partition"
)
SELECT p.topic, p."partition", coalesce(per.records, 0) AS records, per.first_offset, per.last_offset,
  coalesce(per.last_offset - per.first_offset + 1 - per.records, 0) AS gaps
FROM (SELECT DISTINCT topic, "partition" FROM topic_partitions) p
LEFT JOIN per USING (topic, "partition")
"""

TOPIC_HOURLY_VOLUME_SQL = _RECORDS_SQL + """
SELECT topic, date_trunc('hour', "timestamp") AS hour, count(*) AS records,
  CAST(sum(coalesce(octet_length("value"), 0)) AS BIGINT) AS value_bytes,
  count(DISTINCT "key") AS keys, count(*) FILTER (WHERE "key" IS NULL) AS null_keys
FROM rec GROUP BY topic, date_trunc('hour', "timestamp")
"""

_SPEC_ENTRIES_SQL = """
WITH parts AS (SELECT DISTINCT topic, "partition" FROM topic_partitions),
e AS (
  SELECT s.spec_id, s.group_id, s.topic, u.i AS pos, list_extract(string_split(s.spec, ';'), u.i) AS entry
  FROM handoff_specs s, unnest(generate_series(1, len(string_split(s.spec, ';')))) AS u(i)
  WHERE s.spec IS NOT NULL
),
c AS (
  SELECT *, TRY_CAST(nullif(regexp_extract(entry, '""" + ENTRY_SQL_PATTERN + r"""', 1), '') AS INTEGER) AS p,
    TRY_CAST(nullif(regexp_extract(entry, '""" + ENTRY_SQL_PATTERN + r"""', 2), '') AS BIGINT) AS o
  FROM e WHERE trim(entry) <> ''
),
s AS (
  SELECT c.*, CASE WHEN p IS NULL OR o IS NULL THEN 'malformed'
                   WHEN o < 0 THEN 'negative_offset'
                   WHEN (topic, p) NOT IN (SELECT (topic, "partition") FROM parts) THEN 'unknown_partition'
              END AS st
  FROM c
),
r AS (
  SELECT s.*, coalesce(st, CASE WHEN row_number() OVER (PARTITION BY spec_id, p, st IS NULL ORDER BY pos DESC) = 1
                               THEN 'kept' ELSE 'repeated' END) AS status
  FROM s
),
kept AS (SELECT spec_id, group_id, topic, p AS "partition", o AS start_offset FROM r WHERE status = 'kept')
"""

POSITIONS_IMPORT_SQL = _SPEC_ENTRIES_SQL + "SELECT * FROM kept"

HANDOFF_SPEC_VALIDATION_SQL = _SPEC_ENTRIES_SQL + """
SELECT h.spec_id, CAST(count(r.pos) AS INTEGER) AS entries,
  CAST(count(*) FILTER (WHERE r.status = 'kept') AS INTEGER) AS kept,
  CAST(count(*) FILTER (WHERE r.status = 'malformed') AS INTEGER) AS malformed,
  CAST(count(*) FILTER (WHERE r.status = 'negative_offset') AS INTEGER) AS negative_offset,
  CAST(count(*) FILTER (WHERE r.status = 'unknown_partition') AS INTEGER) AS unknown_partition,
  CAST(count(*) FILTER (WHERE r.status = 'repeated') AS INTEGER) AS repeated,
  (h.spec IS NULL OR trim(h.spec) = '') AS empty,
  CASE WHEN h.spec IS NOT NULL THEN ends_with(trim(h.spec), ';') END AS trailing_separator
FROM handoff_specs h LEFT JOIN r USING (spec_id) GROUP BY h.spec_id, h.spec
"""

LOG_FROM_OFFSETS_SQL = _SPEC_ENTRIES_SQL + """,
rec AS (SELECT DISTINCT topic, "partition", "offset", "key", "value", "timestamp" FROM log_records)
SELECT r.* FROM rec r LEFT JOIN (SELECT * FROM kept WHERE spec_id = 1) k USING ("partition")
WHERE r.topic = (SELECT topic FROM handoff_specs WHERE spec_id = 1)
  AND (k.start_offset IS NULL OR r."offset" >= k.start_offset)
"""

PARTITION_BALANCE_SQL = _RECORDS_SQL + """,
per AS (
  SELECT p.topic, p."partition", count(r."offset") AS records,
    CAST(coalesce(sum(coalesce(octet_length(r."value"), 0)), 0) AS BIGINT) AS value_bytes
  FROM (SELECT DISTINCT topic, "partition" FROM topic_partitions) p
  LEFT JOIN rec r ON r.topic = p.topic AND r."partition" = p."partition"
  GROUP BY p.topic, p."partition"
),
tot AS (SELECT topic, sum(records) AS total, count(*) AS n FROM per GROUP BY topic)
SELECT per.topic, per."partition", per.records, per.value_bytes,
  CASE WHEN tot.total <> 0 THEN per.records / tot.total END AS records_share,
  CASE WHEN tot.total <> 0 THEN per.records * tot.n / tot.total END AS skew_ratio
FROM per JOIN tot USING (topic)
"""

LOG_DISCARD_COUNT_SQL = 'SELECT topic, count(*) AS "rows" FROM log_records GROUP BY topic'


def _t(spark: SparkSession, data_dir: str) -> Tables:
    ensure_required_conf(spark)
    return Tables(spark, data_dir)


def default_group(t: Tables, topic: str) -> Column:
    """Scalar subquery: the lowest listed group id (byte order) with a valid offset on ``topic``."""
    valid = offsets.valid_offsets(
        t.offset_commits.where(F.col("topic") == topic), groups=t.consumer_groups
    )
    return valid.select(F.min(F.col("group_id").cast("binary")).cast("string")).scalar()


def _group(t: Tables, group: str | None, topic: str):
    return group if group is not None else default_group(t, topic)


def log_scan(spark: SparkSession, data_dir: str, topic: str = DEVICE_TOPIC,
             streaming: bool = False) -> DataFrame:
    """One topic's records from the start; ``streaming=True`` returns a streaming DataFrame."""
    t = _t(spark, data_dir)
    if streaming:
        from ledgerline.streaming.jobs import log_stream

        return logs.log_scan(log_stream(spark, data_dir), topic)
    return logs.log_scan(t.log_records, topic)


def log_from_offsets(spark: SparkSession, data_dir: str, spec_id: int = 1) -> DataFrame:
    """Records of a saved spec's topic from its start positions (omitted partitions: earliest)."""
    t = _t(spark, data_dir)
    spec = t.handoff_specs.where(F.col("spec_id") == spec_id)
    topic = spec.select("topic").first()
    if topic is None:
        raise ValueError(f"unknown spec_id: {spec_id}")
    positions = kept_positions(spec, t.topic_partitions)
    return logs.from_positions(t.log_records, topic["topic"], positions)


def log_resume_group(spark: SparkSession, data_dir: str, group: str | None = None,
                     topic: str = DEVICE_TOPIC) -> DataFrame:
    t = _t(spark, data_dir)
    return logs.resume_group(t.log_records, t.offset_commits, _group(t, group, topic), topic)


def consume_limit(spark: SparkSession, data_dir: str, group: str | None = None,
                  topic: str = DEVICE_TOPIC, n: int = 5, commits_dir: str | None = None) -> DataFrame:
    """A bounded read of at most ``n`` unread records; the new positions are committed.

    The commits are appended (with new commit_seq values) to a commit-history
    folder; the read rows are returned. With the same ``commits_dir`` the next
    read starts where this one ended.
    """
    return _consume(spark, data_dir, group, topic, n, commits_dir)[0]


def _consume(spark: SparkSession, data_dir: str, group: str | None, topic: str, n: int,
             commits_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """Read and commit; returns the read rows and the committed positions.

    The few rows read are stored first, so what is committed, and returned, is
    exactly what was read.
    """
    t = _t(spark, data_dir)
    g = _group(t, group, topic)
    commits_dir = commits_dir or new_work_dir(spark, "consumer-commits")
    history = t.offset_commits.unionByName(read_written(spark, commits_dir, OFFSET_COMMITS))
    read_dir = new_work_dir(spark, "consumer-read")
    logs.consume_limit(t.log_records, history, g, topic, n).write.parquet(read_dir)
    read = spark.read.parquet(read_dir)
    positions = logs.commit_positions(read, g)
    top = history.agg(F.max("commit_seq")).first()[0] or 0
    logs.append_commits(positions, top).write.mode("append").parquet(commits_dir)
    return read, positions


def commit_positions(spark: SparkSession, data_dir: str, group: str | None = None,
                     topic: str = DEVICE_TOPIC, n: int = 5, commits_dir: str | None = None) -> DataFrame:
    """Positions a group commits after a bounded read, appended to the commit history."""
    return _consume(spark, data_dir, group, topic, n, commits_dir)[1]


def log_append(spark: SparkSession, data_dir: str, topic: str = DEVICE_TOPIC, rounds: int = 3,
               start_seq: int = 5, log_dir: str | None = None) -> DataFrame:
    """Append generated device messages to a topic, routed by key; returns their positions.

    The records are written to a log folder partitioned by topic and partition.
    With the same ``log_dir`` the next append continues after this one.
    """
    t = _t(spark, data_dir)
    log_dir = log_dir or new_work_dir(spark, "log-append")
    log = t.log_records.unionByName(read_written(spark, log_dir, LOG_RECORDS))
    new = logs.device_messages(rounds, start_seq, spark=spark)
    placed_dir = new_work_dir(spark, "log-append-placed")
    logs.log_append(log, t.topic_partitions, new, topic).write.parquet(placed_dir)
    appended = spark.read.parquet(placed_dir)
    (appended.select("topic", "partition", "offset", "key", "value",
                     F.current_timestamp().alias("timestamp"))
     .write.partitionBy("topic", "partition").mode("append").parquet(log_dir))
    return appended.select("seq", "key", "value", "topic", "partition", "offset")


def topic_repartition(spark: SparkSession, data_dir: str, topic: str = DEVICE_TOPIC, partitions: int = 24,
                      out_dir: str | None = None) -> DataFrame:
    """Copy a topic to ``partitions`` new partitions, with equal keys together and in order.

    The new topic is written to ``out_dir``, one folder for each new partition; the old one stays.
    """
    t = _t(spark, data_dir)
    out_dir = out_dir or new_work_dir(spark, "repartitioned")
    moved = repartition.repartition_topic(logs.log_scan(t.log_records, topic).drop("topic"), partitions)
    columns = ["partition", "offset", "new_partition", "new_offset", "key", "value", "timestamp"]
    moved.select(*columns).write.partitionBy("new_partition").parquet(out_dir)
    return spark.read.schema(moved.select(*columns).schema).parquet(out_dir).select(*columns)


def repartition_positions(spark: SparkSession, data_dir: str, topic: str = DEVICE_TOPIC, partitions: int = 24,
                          commits_dir: str | None = None) -> DataFrame:
    """Start offsets of every listed group on a topic that :func:`topic_repartition` has moved.

    They are written to ``commits_dir`` as commits on ``<topic>-<partitions>``; the given history stays as it is.
    """
    t = _t(spark, data_dir)
    work = new_work_dir(spark, "carried-positions")
    log = logs.records(t.log_records.where(F.col("topic") == topic).select(*logs.POSITION, repartition.new_partition(partitions).alias("to")))
    repartition.number_records(log.withColumnRenamed("to", "new_partition")) \
        .select("partition", "offset", "new_partition", "new_offset").write.parquet(f"{work}/moved")
    current = offsets.valid_offsets(t.offset_commits.where(F.col("topic") == topic), groups=t.consumer_groups)
    repartition.carried_positions(spark.read.parquet(f"{work}/moved"), current.select("group_id", "partition", "committed_offset"), partitions) \
        .write.parquet(f"{work}/positions")
    positions = spark.read.parquet(f"{work}/positions")
    top = t.offset_commits.agg(F.max("commit_seq")).first()[0] or 0
    commits = positions.select("group_id", F.lit(f"{topic}-{partitions}").alias("topic"), F.col("new_partition").alias("partition"),
                               F.col("start_offset").alias("committed_offset"))
    logs.append_commits(commits, top).write.parquet(commits_dir or f"{work}/commits")
    return positions


def produce_summary(spark: SparkSession, data_dir: str, topic: str = DEVICE_TOPIC, rounds: int = 3,
                    start_seq: int = 5, log_dir: str | None = None) -> DataFrame:
    """Append one producer run of device messages and report what it produced."""
    appended = log_append(spark, data_dir, topic, rounds, start_seq, log_dir)
    return logs.produce_summary(appended)


def duplicate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_checks.duplicate_positions(_t(spark, data_dir).log_records)


def record_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_checks.record_describe(_t(spark, data_dir).log_records)


def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_checks.payload_decode(_t(spark, data_dir).log_records)


def json_upper_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's payload with its JSON value field uppercased (text fallback otherwise)."""
    return log_checks.transform_values(_t(spark, data_dir).log_records, jp.json_upper_value)


def plain_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_checks.transform_values(_t(spark, data_dir).log_records, jp.plain_upper)


def handoff_projection(spark: SparkSession, data_dir: str, topic: str = DEVICE_TOPIC) -> DataFrame:
    log = _t(spark, data_dir).log_records.where(F.col("topic") == topic)
    return log_checks.extract_values(log, jp.handoff_projection)


def handoff_prefixed_value(spark: SparkSession, data_dir: str, topic: str = DEVICE_TOPIC) -> DataFrame:
    log = _t(spark, data_dir).log_records.where(F.col("topic") == topic)
    return log_checks.extract_values(log, jp.handoff_prefixed_value)


def hot_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return log_checks.hot_keys(_t(spark, data_dir).log_records, k)


def late_records(spark: SparkSession, data_dir: str, lateness_seconds: int = 60) -> DataFrame:
    return log_checks.late_records(_t(spark, data_dir).log_records, lateness_seconds)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return log_checks.offset_gaps(t.log_records, t.topic_partitions)


def misrouted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return log_checks.misrouted_records(t.log_records, t.topic_partitions)


def key_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return log_checks.key_partition(t.log_records, t.topic_partitions)


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and bytes per listed partition against the topic's mean, to expose partition skew."""
    t = _t(spark, data_dir)
    return log_checks.partition_balance(t.log_records, t.topic_partitions)


def topic_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_checks.topic_hourly_volume(_t(spark, data_dir).log_records)


def key_cardinality_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    return log_checks.key_cardinality_approx(_t(spark, data_dir).log_records, rsd)


def payload_kinds(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Payload kinds per topic; records with invalid UTF-8 or broken JSON go to a quarantine folder.

    The log is read and parsed once: each record's (position, kind), plus the
    full row for records of a bad kind only, is checkpointed to the shared
    checkpoint folder. The counts and the quarantine both come from that
    table, so the log is neither read again nor joined.
    """
    from ledgerline.session import shared_dir

    log = _t(spark, data_dir).log_records
    shared_dir(spark)
    kinds = log_checks.classify_payloads(log, keep_bad_rows=True).checkpoint()
    quarantined = kinds.where(F.col("kind").isin(*log_checks.BAD_KINDS)).select(
        *logs.POSITION, "key", "value", "timestamp", "kind")
    quarantined.write.parquet(quarantine_dir or new_work_dir(spark, "payload-quarantine"))
    return log_checks.payload_kinds(kinds.select(*logs.POSITION, "kind"))


def log_discard_count(spark: SparkSession, data_dir: str, streaming: bool = False) -> DataFrame:
    """Every row read in full and discarded; only the per-topic counts are kept."""
    if streaming:
        from ledgerline.streaming.jobs import discard_count_stream

        return discard_count_stream(spark, data_dir)
    return log_checks.discard_counts(_t(spark, data_dir).log_records)


def positions_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved start-position texts expanded to one row per spec and kept partition."""
    t = _t(spark, data_dir)
    return kept_positions(t.handoff_specs, t.topic_partitions)


def handoff_spec_validation(spark: SparkSession, data_dir: str,
                            quarantine_dir: str | None = None) -> DataFrame:
    """Per spec: entries kept and rejected by reason; specs with rejections are quarantined."""
    t = _t(spark, data_dir)
    report = spec_validation(t.handoff_specs, t.topic_partitions)
    rejected = report.where(F.col("kept") < F.col("entries")).select("spec_id")
    (t.handoff_specs.join(rejected, ["spec_id"], "left_semi")
     .write.parquet(quarantine_dir or new_work_dir(spark, "spec-quarantine")))
    return report


def w2_parse_map(spark: SparkSession, data_dir: str, topic: str = DEVICE_TOPIC,
                 write_back_dir: str | None = None) -> DataFrame:
    """Workload W2: parse each device payload to (device_id, value); optionally write back.

    With ``write_back_dir`` the mapped records are written to a log folder
    (topic ``<topic>-parsed``); otherwise they go to the discarding sink.
    """
    t = _t(spark, data_dir)
    mapped = log_checks.device_readings(t.log_records.where(F.col("topic") == topic))
    out = mapped.select("topic", "partition", "offset", "key", "timestamp", "device_id", "value")
    if write_back_dir:
        (out.select(F.lit(f"{topic}-parsed").alias("topic"), "partition", "offset", "key",
                    F.encode(F.to_json(F.struct("device_id", "value")), "UTF-8").alias("value"),
                    "timestamp")
         .write.partitionBy("topic", "partition").mode("append").parquet(write_back_dir))
    else:
        out.write.format("noop").mode("overwrite").save()
    return out
