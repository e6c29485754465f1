"""Named benchmark-run analytics over a data folder, with SQL statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import run_metrics as rm
from ledgerline.session import ensure_required_conf
from ledgerline.sources.tables import Tables

_MEASURED_SQL = """
WITH ms AS (
  SELECT DISTINCT s.* FROM bench_samples s JOIN bench_runs r USING (run_id)
  WHERE s.elapsed_sec - s.window_sec >= r.variables.run_warmup_sec
    AND s.elapsed_sec <= r.variables.run_warmup_sec + r.variables.run_measurement_sec
),
ml AS (
  SELECT l.run_id, l.latency_ms FROM bench_latencies l JOIN bench_runs r USING (run_id)
  WHERE l.elapsed_sec > r.variables.run_warmup_sec
    AND l.elapsed_sec <= r.variables.run_warmup_sec + r.variables.run_measurement_sec
    AND l.latency_ms IS NOT NULL
),
per_run AS (
  SELECT run_id, sum(records_in) / sum(window_sec) AS t,
    sum(backpressured_ms) / (1000.0 * sum(window_sec)) AS bp
  FROM ms GROUP BY run_id
),
p99 AS (SELECT run_id, quantile_cont(latency_ms, 0.99) AS p FROM ml GROUP BY run_id),
facts AS (
  SELECT r.*, """ + rm.settings_key_sql(alias="r") + """ AS config_id, per_run.t, per_run.bp, p99.p
  FROM bench_runs r LEFT JOIN per_run USING (run_id) LEFT JOIN p99 USING (run_id)
),
summary AS (
  SELECT config_id, any_value(workload_id) AS workload_id, any_value(profile_id) AS profile_id,
    any_value(variables) AS variables, count(*) AS runs, count(t) AS measured,
    median(t) AS tm, min(t) AS tput_min, max(t) AS tput_max, stddev_samp(t) AS tput_stddev,
    avg(t) AS tput_mean, median(p) AS pm, median(bp) AS bm
  FROM facts GROUP BY config_id
)
"""

SAMPLES_DROP_WARMUP_SQL = _MEASURED_SQL + "SELECT * FROM ms"

RUN_THROUGHPUT_SQL = _MEASURED_SQL + """
SELECT run_id, count(*) AS windows,
  sum(records_in) / sum(window_sec) AS records_in_per_sec,
  sum(records_out) / sum(window_sec) AS records_out_per_sec
FROM ms GROUP BY run_id
"""

RUN_LATENCY_PERCENTILES_SQL = _MEASURED_SQL + """
SELECT run_id, count(*) AS samples, quantile_cont(latency_ms, 0.5) AS p50_ms,
  quantile_cont(latency_ms, 0.95) AS p95_ms, quantile_cont(latency_ms, 0.99) AS p99_ms
FROM ml GROUP BY run_id
"""

RUN_LATENCY_HISTOGRAM_SQL = _MEASURED_SQL + """,
est AS (SELECT run_id, latency_ms AS v, CAST(floor(log2(latency_ms)) AS INTEGER) AS e
        FROM ml WHERE NOT isnan(latency_ms) AND latency_ms >= 1),
b AS (
  SELECT run_id, 1 + CASE WHEN pow(2.0, e) > v THEN e - 1 WHEN pow(2.0, e + 1) <= v THEN e + 1 ELSE e END
    AS bucket FROM est
  UNION ALL
  SELECT run_id, 0 AS bucket FROM ml WHERE NOT isnan(latency_ms) AND latency_ms < 1
),
c AS (SELECT run_id, bucket, count(*) AS samples FROM b GROUP BY run_id, bucket)
SELECT run_id, bucket, CASE WHEN bucket > 0 THEN pow(2.0, bucket - 1) END AS lower_ms,
  pow(2.0, bucket) AS upper_ms, samples,
  sum(samples) OVER (PARTITION BY run_id ORDER BY bucket) / sum(samples) OVER (PARTITION BY run_id)
    AS cumulative_share
FROM c
"""

RUN_CHECKPOINT_STATS_SQL = _MEASURED_SQL + """
SELECT run_id, avg(checkpoint_ms) AS checkpoint_ms_avg, max(checkpoint_ms) AS checkpoint_ms_max,
  avg(alignment_ms) AS alignment_ms_avg, max(alignment_ms) AS alignment_ms_max,
  CAST(sum(failed_checkpoints) AS BIGINT) AS failed_checkpoints
FROM ms GROUP BY run_id
"""

RUN_UTILIZATION_SQL = _MEASURED_SQL + """
SELECT run_id,
  sum(backpressured_ms) / (1000.0 * sum(window_sec)) AS backpressured_ratio,
  sum(busy_ms) / (1000.0 * sum(window_sec)) AS busy_ratio,
  sum(idle_ms) / (1000.0 * sum(window_sec)) AS idle_ratio,
  avg(cpu) AS cpu_avg, max(cpu) AS cpu_max,
  max(heap_bytes) AS heap_bytes_max, max(offheap_bytes) AS offheap_bytes_max
FROM ms GROUP BY run_id
"""

THROUGHPUT_CV_SQL = _MEASURED_SQL + """
SELECT run_id, count(*) AS windows,
  CASE WHEN count(*) >= 2 AND avg(records_in / window_sec) <> 0
       THEN stddev_samp(records_in / window_sec) / avg(records_in / window_sec) END AS cv
FROM ms GROUP BY run_id
"""

REPETITION_SUMMARY_SQL = _MEASURED_SQL + """
SELECT config_id, workload_id, profile_id, variables.parallelism AS parallelism, runs, measured,
  tm AS tput_median, tput_min, tput_max, tput_stddev,
  CASE WHEN tput_mean <> 0 THEN tput_stddev / tput_mean END AS tput_cv, pm AS p99_median
FROM summary
"""

SCALE_EFFICIENCY_SQL = _MEASURED_SQL + """,
m AS (
  SELECT *, """ + rm.settings_key_sql(("parallelism",)) + """ AS family,
    variables.parallelism AS n
  FROM summary WHERE tm IS NOT NULL
),
b AS (
  SELECT family, min(n) AS b FROM m GROUP BY family
),
base AS (SELECT m.family, b.b, m.tm AS tm_b FROM m JOIN b ON m.family = b.family AND m.n = b.b)
SELECT m.config_id, m.workload_id, m.n AS parallelism, base.b AS baseline_parallelism,
  m.tm AS throughput,
  CASE WHEN base.tm_b = 0 THEN NULL WHEN m.n = base.b THEN 1.0
       ELSE (m.tm / m.n) / (base.tm_b / base.b) END AS efficiency
FROM m JOIN base USING (family)
"""

CHECKPOINT_PENALTY_SQL = _MEASURED_SQL + """,
k AS (
  SELECT *, """ + rm.settings_key_sql(("checkpoint_interval_ms", "checkpoint_unaligned")) + """ AS twin
  FROM summary
)
SELECT a.config_id, b.config_id AS base_config_id,
  a.variables.checkpoint_interval_ms AS checkpoint_interval_ms,
  CASE WHEN b.pm <> 0 THEN a.pm / b.pm END AS penalty,
  a.pm - b.pm AS p99_delta_ms, a.tm - b.tm AS tput_delta
FROM k a JOIN k b ON a.twin = b.twin
WHERE a.variables.checkpoint_interval_ms > 0 AND b.variables.checkpoint_interval_ms = 0
"""

BACKEND_COMPARISON_SQL = _MEASURED_SQL + """,
k AS (
  SELECT *, """ + rm.settings_key_sql(("state_backend",)) + """ AS twin
  FROM summary WHERE workload_id = 'W3' AND tm IS NOT NULL
)
SELECT h.config_id AS hashmap_config_id, r.config_id AS rocksdb_config_id,
  h.variables.key_cardinality AS key_cardinality, h.variables.key_skew_mode AS key_skew_mode,
  CASE WHEN h.tm <> 0 THEN r.tm / h.tm END AS tput_ratio,
  CASE WHEN h.pm <> 0 THEN r.pm / h.pm END AS p99_ratio
FROM k h JOIN k r ON h.twin = r.twin
WHERE h.variables.state_backend = 'hashmap' AND r.variables.state_backend = 'rocksdb'
"""

SOURCE_OVERHEAD_SQL = _MEASURED_SQL + """,
k AS (
  SELECT *, """ + rm.settings_key_sql(("workload_id",)) + """ AS twin
  FROM summary WHERE tm IS NOT NULL
)
SELECT a.config_id AS w1_config_id, b.config_id AS w2_config_id, a.tm AS tput_w1, b.tm AS tput_w2,
  CASE WHEN a.tm <> 0 THEN b.tm / a.tm END AS ratio,
  1 - CASE WHEN a.tm <> 0 THEN b.tm / a.tm END AS overhead
FROM k a JOIN k b ON a.twin = b.twin
WHERE a.workload_id = 'W1' AND b.workload_id = 'W2'
"""

THROUGHPUT_CEILING_SQL = _MEASURED_SQL + """
SELECT workload_id, profile_id, variables.parallelism AS parallelism,
  max(tm) FILTER (WHERE bm <= 0.1) AS ceiling,
  count(*) FILTER (WHERE bm <= 0.1) AS sustained_configs
FROM summary WHERE tm IS NOT NULL
GROUP BY workload_id, profile_id, variables.parallelism
"""

BENCHMARK_REPORT_SQL = f"""
WITH scaled AS ({SCALE_EFFICIENCY_SQL}), penalties AS ({CHECKPOINT_PENALTY_SQL}), backends AS ({BACKEND_COMPARISON_SQL}),
configs AS ({_MEASURED_SQL} SELECT config_id, profile_id, workload_id FROM summary),
vals AS (
  SELECT config_id, 'scale_efficiency' AS comparison, CAST(parallelism AS BIGINT) AS setting, NULL AS key_skew_mode, efficiency AS v
  FROM scaled WHERE parallelism <> baseline_parallelism
  UNION ALL SELECT config_id, 'checkpoint_p99', checkpoint_interval_ms, NULL, penalty FROM penalties
  UNION ALL SELECT config_id, 'checkpoint_throughput', checkpoint_interval_ms, NULL, tput_delta FROM penalties
  UNION ALL SELECT hashmap_config_id, 'rocksdb_throughput', key_cardinality, key_skew_mode, tput_ratio FROM backends
  UNION ALL SELECT hashmap_config_id, 'rocksdb_p99', key_cardinality, key_skew_mode, p99_ratio FROM backends
)
SELECT profile_id, workload_id, comparison, setting, key_skew_mode, count(*) AS cases,
  median(v) AS median_value, min(v) AS min_value, max(v) AS max_value
FROM vals JOIN configs USING (config_id) WHERE v IS NOT NULL GROUP BY ALL
"""

ENGINE_UPGRADE_SQL = _MEASURED_SQL + """,
vals AS (
  SELECT config_id, profile_id, workload_id, engine_version, 'throughput' AS metric, t AS v FROM facts
  UNION ALL SELECT config_id, profile_id, workload_id, engine_version, 'p99', p FROM facts
),
medians AS (
  SELECT config_id, profile_id, workload_id, metric, median(v) FILTER (WHERE engine_version = '2.0.0') AS a,
    median(v) FILTER (WHERE engine_version = '2.0.1') AS b
  FROM vals GROUP BY ALL
),
compared AS (
  SELECT profile_id, workload_id, metric, count(*) AS configs, median(b / a) AS median_ratio,
    count(*) FILTER (WHERE b / a > 1) AS higher, count(*) FILTER (WHERE b / a < 1) AS lower
  FROM medians WHERE a > 0 AND b IS NOT NULL GROUP BY ALL
)
SELECT *, least(1.0, 2 * list_sum(list_transform(range(0, least(higher, lower) + 1), lambda i:
  exp(lgamma(higher + lower + 1) - lgamma(i + 1) - lgamma(higher + lower - i + 1) - (higher + lower) * ln(2))))) AS p_value
FROM compared
"""


def _t(spark: SparkSession, data_dir: str) -> Tables:
    ensure_required_conf(spark)
    return Tables(spark, data_dir)


def _measured(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return rm.measured_samples(t.bench_samples, t.bench_runs)


def _summary(spark: SparkSession, data_dir: str, with_latency: bool) -> DataFrame:
    t = _t(spark, data_dir)
    facts = rm.run_facts(t.bench_runs, t.bench_samples, t.bench_latencies if with_latency else None)
    return rm.config_summary(facts)


def samples_drop_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement-phase sample windows of every listed run."""
    return _measured(spark, data_dir)


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return rm.run_throughput(_measured(spark, data_dir))


def run_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return rm.run_latency_percentiles(rm.measured_latencies(t.bench_latencies, t.bench_runs))


def run_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the measured latency distribution in power-of-two millisecond buckets."""
    t = _t(spark, data_dir)
    return rm.run_latency_histogram(rm.measured_latencies(t.bench_latencies, t.bench_runs))


def run_latency_percentiles_approx(spark: SparkSession, data_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    t = _t(spark, data_dir)
    return rm.run_latency_percentiles_approx(
        rm.measured_latencies(t.bench_latencies, t.bench_runs), accuracy)


def run_checkpoint_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rm.run_checkpoint_stats(_measured(spark, data_dir))


def run_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return rm.run_utilization(_measured(spark, data_dir))


def throughput_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return rm.throughput_cv(_measured(spark, data_dir))


def repetition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rm.repetition_summary(_summary(spark, data_dir, with_latency=True))


def scale_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return rm.scale_efficiency(_summary(spark, data_dir, with_latency=False))


def checkpoint_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    return rm.checkpoint_penalty(_summary(spark, data_dir, with_latency=True))


def backend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return rm.backend_comparison(_summary(spark, data_dir, with_latency=True))


def source_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    return rm.source_overhead(_summary(spark, data_dir, with_latency=False))


def throughput_ceiling(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    return rm.throughput_ceiling(_summary(spark, data_dir, with_latency=False), threshold)


def run_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five acceptance criteria over all runs.

    The per-run facts (one small row per run) feed every criterion, so they
    are computed once and checkpointed to the shared checkpoint folder; the
    criteria then read that instead of repeating the sample and latency scans.
    """
    from ledgerline.session import shared_dir

    t = _t(spark, data_dir)
    shared_dir(spark)
    facts = rm.run_facts(t.bench_runs, t.bench_samples, t.bench_latencies).checkpoint()
    return rm.run_acceptance(facts, rm.config_summary(facts))


def benchmark_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scaling, checkpoint cost and state backends compared per profile and workload.

    The report is also written as a Markdown table to ``out_dir``.
    """
    from ledgerline.session import new_work_dir

    out_dir = out_dir or new_work_dir(spark, "benchmark-report")
    summary = _summary(spark, data_dir, with_latency=True).checkpoint()
    report = rm.benchmark_report(summary).checkpoint()
    rm.markdown_table(report, ["profile_id", "workload_id", "comparison", "setting", "key_skew_mode"]).write.text(out_dir)
    return report


def engine_upgrade(spark: SparkSession, data_dir: str, old: str = "2.0.0", new: str = "2.0.1") -> DataFrame:
    """Whether a new engine version changed throughput or latency, with a sign test over equal configurations."""
    t = _t(spark, data_dir)
    facts = rm.run_facts(t.bench_runs, t.bench_samples, t.bench_latencies)
    return rm.engine_upgrade(facts, t.bench_runs, old, new)


# ISO-8601 with microseconds and offset, so run start times survive the JSON round trip.
ARTIFACT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def run_artifacts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON artifact per run to a results folder and read the folder back.

    The folder is read with the artifacts' own schema, so a results folder
    written by an earlier run reads back with the same nested types.
    """
    from ledgerline.session import new_work_dir

    t = _t(spark, data_dir)
    artifacts = rm.run_artifacts(t.bench_runs, t.bench_samples, t.bench_latencies)
    out_dir = out_dir or new_work_dir(spark, "run-artifacts")
    (artifacts.write.option("ignoreNullFields", "false")
     .option("timestampFormat", ARTIFACT_TIMESTAMP_FORMAT).json(out_dir))
    return (spark.read.schema(artifacts.schema)
            .option("timestampFormat", ARTIFACT_TIMESTAMP_FORMAT).json(out_dir))
