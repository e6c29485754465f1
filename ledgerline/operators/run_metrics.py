"""Statistics over stream benchmark runs: throughput, latency, checkpoints, scaling.

Inputs are one row per run (``bench_runs``, with a ``variables`` struct of the
run's settings), per-window metric samples and latency samples. Only the
measurement phase counts: a sample window ending ``elapsed_sec`` after the
start and lasting ``window_sec`` is measured when it starts at or after the
warm-up and ends by warm-up + measurement; a latency sample when
``warmup < elapsed_sec <= warmup + measurement``.

A *configuration* is the workload, the profile and the whole variables struct
(nulls equal); repeated runs of one configuration are summarised by medians.
Per-configuration tables are tiny (one row per configuration), so comparisons
between configurations are joins on text keys built from the settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.percentiles import approx_percentiles, exact_percentiles
from ledgerline.sources.tables import RUN_VARIABLES

VARIABLE_NAMES = [f.name for f in RUN_VARIABLES.fields]
LATENCY_PROBS = {"p50_ms": 0.50, "p95_ms": 0.95, "p99_ms": 0.99}


def settings_key(exclude: tuple[str, ...] = ()) -> Column:
    """A stable text naming workload, profile and every setting except ``exclude``.

    Nulls print as ``null``, so two settings equal-or-both-null give equal keys.
    ``exclude`` may also name ``workload_id``.
    """
    parts = [F.col("profile_id")] if "workload_id" in exclude else [F.col("workload_id"), F.col("profile_id")]
    for name in VARIABLE_NAMES:
        if name in exclude:
            continue
        parts.append(F.concat(
            F.lit(f"{name}="),
            F.coalesce(F.col(f"variables.{name}").cast("string"), F.lit("null")),
        ))
    return F.concat_ws("|", *parts)


def settings_key_sql(exclude: tuple[str, ...] = (), alias: str = "") -> str:
    """The same key as :func:`settings_key`, as a SQL expression."""
    pre = f"{alias}." if alias else ""
    parts = [f"{pre}profile_id"] if "workload_id" in exclude else [f"{pre}workload_id", f"{pre}profile_id"]
    for name in VARIABLE_NAMES:
        if name in exclude:
            continue
        parts.append(f"'{name}=' || coalesce(CAST({pre}variables.{name} AS VARCHAR), 'null')")
    return " || '|' || ".join(parts)


def measured_samples(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct sample rows of listed runs inside the measurement phase."""
    v = runs.select("run_id", F.col("variables.run_warmup_sec").alias("_warm"),
                    F.col("variables.run_measurement_sec").alias("_meas"))
    return (
        samples.dropDuplicates()
        .join(v, ["run_id"])
        .where((F.col("elapsed_sec") - F.col("window_sec") >= F.col("_warm"))
               & (F.col("elapsed_sec") <= F.col("_warm") + F.col("_meas")))
        .drop("_warm", "_meas")
    )


def measured_latencies(latencies: DataFrame, runs: DataFrame) -> DataFrame:
    """Non-null latency samples of listed runs inside the measurement phase (repeats kept)."""
    v = runs.select("run_id", F.col("variables.run_warmup_sec").alias("_warm"),
                    F.col("variables.run_measurement_sec").alias("_meas"))
    return (
        latencies.join(v, ["run_id"])
        .where((F.col("elapsed_sec") > F.col("_warm"))
               & (F.col("elapsed_sec") <= F.col("_warm") + F.col("_meas"))
               & F.col("latency_ms").isNotNull())
        .select("run_id", "elapsed_sec", "latency_ms")
    )


def run_throughput(measured: DataFrame) -> DataFrame:
    """Records in and out per second over each run's measured windows."""
    secs = F.sum("window_sec")
    return measured.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.try_divide(F.sum("records_in").cast("double"), secs).alias("records_in_per_sec"),
        F.try_divide(F.sum("records_out").cast("double"), secs).alias("records_out_per_sec"),
    )


def run_latency_percentiles(measured_lat: DataFrame) -> DataFrame:
    """Exact interpolated p50, p95 and p99 per run."""
    return exact_percentiles(measured_lat, ["run_id"], "latency_ms", LATENCY_PROBS).select(
        "run_id", "samples", *LATENCY_PROBS
    )


def _octave(v: Column) -> Column:
    """The power-of-two bucket of a latency: 0 below 1 ms, else k for [2^(k-1), 2^k) ms.

    ``log2`` gives the exponent up to rounding; the estimate is corrected
    against exact powers of two, so values on a bucket edge land in the upper
    bucket.
    """
    est = F.floor(F.log2(v)).cast("int")
    exp = (F.when(F.pow(F.lit(2.0), est) > v, est - 1)
           .when(F.pow(F.lit(2.0), est + 1) <= v, est + 1)
           .otherwise(est))
    return F.when(v < 1, F.lit(0)).otherwise(exp + 1)


def run_latency_histogram(measured_lat: DataFrame) -> DataFrame:
    """Per run, measured latencies counted in power-of-two buckets, with the cumulative share.

    ``lower_ms`` is inclusive and ``upper_ms`` exclusive; the first bucket
    (everything under 1 ms, clock-skewed negative samples included) has no
    lower bound. Only non-empty buckets are returned. NaN samples are ignored.
    The counts are a partial aggregate; the running share runs over the bucket
    rows of a run (a few dozen), never over the samples.
    """
    v = F.col("latency_ms")
    counts = (
        measured_lat.where(v.isNotNull() & ~F.isnan(v))
        .groupBy("run_id", _octave(v).alias("bucket")).agg(F.count(F.lit(1)).alias("samples"))
    )
    per_run = Window.partitionBy("run_id")
    upto = per_run.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select(
        "run_id", "bucket",
        F.when(F.col("bucket") > 0, F.pow(F.lit(2.0), F.col("bucket") - 1)).alias("lower_ms"),
        F.pow(F.lit(2.0), F.col("bucket")).alias("upper_ms"),
        "samples",
        (F.sum("samples").over(upto) / F.sum("samples").over(per_run)).alias("cumulative_share"),
    )


def run_latency_percentiles_approx(measured_lat: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based p50, p95 and p99 per run (rank error at most 1/accuracy of the count)."""
    return approx_percentiles(measured_lat, ["run_id"], "latency_ms", LATENCY_PROBS, accuracy)


def run_checkpoint_stats(measured: DataFrame) -> DataFrame:
    return measured.groupBy("run_id").agg(
        F.avg("checkpoint_ms").alias("checkpoint_ms_avg"),
        F.max("checkpoint_ms").alias("checkpoint_ms_max"),
        F.avg("alignment_ms").alias("alignment_ms_avg"),
        F.max("alignment_ms").alias("alignment_ms_max"),
        F.sum("failed_checkpoints").cast("bigint").alias("failed_checkpoints"),
    )


def run_utilization(measured: DataFrame) -> DataFrame:
    window_ms = F.sum("window_sec") * F.lit(1000)
    return measured.groupBy("run_id").agg(
        F.try_divide(F.sum("backpressured_ms").cast("double"), window_ms).alias("backpressured_ratio"),
        F.try_divide(F.sum("busy_ms").cast("double"), window_ms).alias("busy_ratio"),
        F.try_divide(F.sum("idle_ms").cast("double"), window_ms).alias("idle_ratio"),
        F.avg("cpu").alias("cpu_avg"),
        F.max("cpu").alias("cpu_max"),
        F.max("heap_bytes").alias("heap_bytes_max"),
        F.max("offheap_bytes").alias("offheap_bytes_max"),
    )


def throughput_cv(measured: DataFrame) -> DataFrame:
    """Coefficient of variation of per-window input throughput within each run."""
    tput = F.col("records_in") / F.col("window_sec")
    out = measured.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.stddev_samp(tput).alias("_sd"),
        F.avg(tput).alias("_mean"),
    )
    return out.select(
        "run_id", "windows",
        F.when((F.col("windows") >= 2) & (F.col("_mean") != 0), F.col("_sd") / F.col("_mean"))
        .alias("cv"),
    )


def run_facts(runs: DataFrame, samples: DataFrame, latencies: DataFrame | None = None) -> DataFrame:
    """One row per run: its configuration key, T (measured records in per second),
    B (backpressure ratio) and, when latencies are given, P (interpolated p99)."""
    measured = measured_samples(samples, runs)
    per_run = measured.groupBy("run_id").agg(
        F.try_divide(F.sum("records_in").cast("double"), F.sum("window_sec")).alias("t"),
        F.try_divide(F.sum("backpressured_ms").cast("double"), F.sum("window_sec") * 1000).alias("bp"),
        F.count(F.when(F.col("checkpoint_ms").isNotNull(), True)).alias("checkpointed_windows"),
    )
    facts = runs.select(
        "run_id", "workload_id", "profile_id", "notes_ref", "variables",
        settings_key().alias("config_id"),
    ).join(per_run, ["run_id"], "left")
    if latencies is not None:
        p99 = exact_percentiles(
            measured_latencies(latencies, runs), ["run_id"], "latency_ms", {"p": 0.99}
        ).select("run_id", F.col("p"), F.col("samples").alias("latency_samples"))
        facts = facts.join(p99, ["run_id"], "left")
    return facts


def config_summary(facts: DataFrame) -> DataFrame:
    """Per configuration: run counts and medians of T (and P, B when present).

    Medians run over the repeated runs of one configuration, a handful of
    values per group.
    """
    aggs = [
        F.count(F.lit(1)).alias("runs"),
        F.count("t").alias("measured"),
        F.median("t").alias("tm"),
        F.min("t").alias("tput_min"),
        F.max("t").alias("tput_max"),
        F.stddev_samp("t").alias("tput_stddev"),
        F.avg("t").alias("tput_mean"),
        F.median("bp").alias("bm"),
    ]
    if "p" in facts.columns:
        aggs.append(F.median("p").alias("pm"))
    return facts.groupBy("config_id", "workload_id", "profile_id", "variables").agg(*aggs)


def repetition_summary(summary: DataFrame) -> DataFrame:
    return summary.select(
        "config_id", "workload_id", "profile_id",
        F.col("variables.parallelism").alias("parallelism"),
        "runs", "measured",
        F.col("tm").alias("tput_median"), "tput_min", "tput_max", "tput_stddev",
        F.when(F.col("tput_mean") != 0, F.col("tput_stddev") / F.col("tput_mean")).alias("tput_cv"),
        F.col("pm").alias("p99_median"),
    )


def _key(summary: DataFrame, exclude: tuple[str, ...], name: str) -> DataFrame:
    return summary.withColumn(name, settings_key(exclude))


def scale_efficiency(summary: DataFrame) -> DataFrame:
    """Efficiency against the lowest parallelism measured in the same family.

    A family is the configurations equal in everything but parallelism.
    """
    measured = _key(summary.where(F.col("tm").isNotNull()), ("parallelism",), "family")
    family = Window.partitionBy("family")
    with_base = measured.withColumn("n", F.col("variables.parallelism")).withColumn(
        "b", F.min("n").over(family)
    )
    with_base = with_base.withColumn(
        "tm_b", F.max(F.when(F.col("n") == F.col("b"), F.col("tm"))).over(family)
    )
    eff = F.try_divide(F.try_divide(F.col("tm"), F.col("n")), F.try_divide(F.col("tm_b"), F.col("b")))
    return with_base.select(
        "config_id", "workload_id", F.col("n").alias("parallelism"),
        F.col("b").alias("baseline_parallelism"), F.col("tm").alias("throughput"),
        F.when(F.col("tm_b") == 0, F.lit(None).cast("double"))
        .when(F.col("n") == F.col("b"), F.lit(1.0)).otherwise(eff).alias("efficiency"),
    )


def checkpoint_penalty(summary: DataFrame) -> DataFrame:
    """Each checkpointed configuration against its twin with checkpoints off."""
    excl = ("checkpoint_interval_ms", "checkpoint_unaligned")
    keyed = _key(summary, excl, "twin")
    on = keyed.where(F.col("variables.checkpoint_interval_ms") > 0)
    off = keyed.where(F.col("variables.checkpoint_interval_ms") == 0).select(
        "twin", F.col("config_id").alias("base_config_id"),
        F.col("pm").alias("pm_base"), F.col("tm").alias("tm_base"),
    )
    return on.join(off, ["twin"]).select(
        "config_id", "base_config_id",
        F.col("variables.checkpoint_interval_ms").alias("checkpoint_interval_ms"),
        F.try_divide(F.col("pm"), F.col("pm_base")).alias("penalty"),
        (F.col("pm") - F.col("pm_base")).alias("p99_delta_ms"),
        (F.col("tm") - F.col("tm_base")).alias("tput_delta"),
    )


def backend_comparison(summary: DataFrame) -> DataFrame:
    """RocksDB against heap state for the keyed workload at otherwise equal settings."""
    keyed = _key(summary.where((F.col("workload_id") == "W3") & F.col("tm").isNotNull()),
                 ("state_backend",), "twin")
    heap = keyed.where(F.col("variables.state_backend") == "hashmap").select(
        "twin", F.col("config_id").alias("hashmap_config_id"),
        F.col("tm").alias("tm_h"), F.col("pm").alias("pm_h"),
        F.col("variables.key_cardinality").alias("key_cardinality"),
        F.col("variables.key_skew_mode").alias("key_skew_mode"),
    )
    rocks = keyed.where(F.col("variables.state_backend") == "rocksdb").select(
        "twin", F.col("config_id").alias("rocksdb_config_id"),
        F.col("tm").alias("tm_r"), F.col("pm").alias("pm_r"),
    )
    return heap.join(rocks, ["twin"]).select(
        "hashmap_config_id", "rocksdb_config_id", "key_cardinality", "key_skew_mode",
        F.try_divide(F.col("tm_r"), F.col("tm_h")).alias("tput_ratio"),
        F.try_divide(F.col("pm_r"), F.col("pm_h")).alias("p99_ratio"),
    )


def source_overhead(summary: DataFrame) -> DataFrame:
    """Log-ingest workload (W2) against generate-and-filter (W1) at equal settings."""
    keyed = _key(summary.where(F.col("tm").isNotNull()), ("workload_id",), "twin")
    w1 = keyed.where(F.col("workload_id") == "W1").select(
        "twin", F.col("config_id").alias("w1_config_id"), F.col("tm").alias("tput_w1"))
    w2 = keyed.where(F.col("workload_id") == "W2").select(
        "twin", F.col("config_id").alias("w2_config_id"), F.col("tm").alias("tput_w2"))
    ratio = F.try_divide(F.col("tput_w2"), F.col("tput_w1"))
    return w1.join(w2, ["twin"]).select(
        "w1_config_id", "w2_config_id", "tput_w1", "tput_w2",
        ratio.alias("ratio"), (F.lit(1.0) - ratio).alias("overhead"),
    )


def throughput_ceiling(summary: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Per workload, profile and parallelism: the best median throughput without persistent backpressure."""
    ok = F.col("bm") <= F.lit(threshold)
    return (
        summary.where(F.col("tm").isNotNull())
        .groupBy("workload_id", "profile_id", F.col("variables.parallelism").alias("parallelism"))
        .agg(F.max(F.when(ok, F.col("tm"))).alias("ceiling"),
             F.count(F.when(ok, True)).alias("sustained_configs"))
    )


def run_acceptance(facts: DataFrame, summary: DataFrame, max_cv: float = 0.15) -> DataFrame:
    """The five acceptance criteria, each with the number of offending items.

    AC1 stable smoke configurations (throughput CV across repeats, unless a run
    carries a note); AC2 complete metrics per run; AC3 a scaling family per
    full-profile workload; AC4 a checkpoint twin; AC5 both state backends.
    """
    notes = facts.groupBy("config_id").agg(F.count("notes_ref").alias("_notes"))
    ac1 = (
        summary.where((F.col("profile_id") == "smoke") & (F.col("measured") >= 2))
        .join(notes, ["config_id"])
        .where((F.col("_notes") == 0)
               & (F.try_divide(F.col("tput_stddev"), F.col("tput_mean")) > F.lit(max_cv)))
        .agg(F.count(F.lit(1)).alias("failing"))
        .select(F.lit("AC1").alias("criterion"), "failing")
    )
    lacking = (
        F.col("t").isNull()
        | (F.coalesce(F.col("latency_samples"), F.lit(0)) == 0)
        | ((F.col("variables.checkpoint_interval_ms") > 0)
           & (F.coalesce(F.col("checkpointed_windows"), F.lit(0)) == 0))
    )
    ac2 = facts.agg(F.count(F.when(lacking, True)).alias("failing")).select(
        F.lit("AC2").alias("criterion"), "failing")
    families = (
        _key(summary.where((F.col("profile_id") == "full") & F.col("tm").isNotNull()),
             ("parallelism",), "family")
        .groupBy("workload_id", "family")
        .agg(F.countDistinct("variables.parallelism").alias("_ps"))
        .groupBy("workload_id").agg(F.max("_ps").alias("_best"))
    )
    full_workloads = summary.where(F.col("profile_id") == "full").select("workload_id").distinct()
    ac3 = (
        full_workloads.join(families, ["workload_id"], "left")
        .agg(F.count(F.when(F.coalesce(F.col("_best"), F.lit(0)) < 2, True)).alias("failing"))
        .select(F.lit("AC3").alias("criterion"), "failing")
    )
    # Only the side without checkpoints must have been measured.
    twins = checkpoint_penalty(summary.where(
        F.col("tm").isNotNull() | (F.col("variables.checkpoint_interval_ms") > 0)))
    ac4 = twins.agg(F.when(F.count(F.lit(1)) > 0, F.lit(0)).otherwise(F.lit(1)).cast("bigint")
                    .alias("failing")).select(F.lit("AC4").alias("criterion"), "failing")
    w3 = summary.where((F.col("workload_id") == "W3") & F.col("tm").isNotNull()).select(
        F.col("variables.state_backend").alias("backend"),
        F.concat_ws("|",
                    F.coalesce(F.col("variables.key_cardinality").cast("string"), F.lit("null")),
                    F.coalesce(F.col("variables.key_skew_mode"), F.lit("null"))).alias("load"),
    )
    pairs = (
        w3.where(F.col("backend") == "hashmap").select("load").distinct()
        .join(w3.where(F.col("backend") == "rocksdb").select("load").distinct(), ["load"])
    )
    ac5 = pairs.agg(F.when(F.count(F.lit(1)) > 0, F.lit(0)).otherwise(F.lit(1)).cast("bigint")
                    .alias("failing")).select(F.lit("AC5").alias("criterion"), "failing")
    out = ac1.unionByName(ac2).unionByName(ac3).unionByName(ac4).unionByName(ac5)
    return out.select("criterion", (F.col("failing") == 0).alias("passed"),
                      F.col("failing").cast("bigint").alias("failing"))


def run_artifacts(runs: DataFrame, samples: DataFrame, latencies: DataFrame) -> DataFrame:
    """One nested record per run: the run's settings, its metrics and derived indicators.

    ``metrics`` gathers throughput, latency percentiles, checkpoint and
    utilisation statistics over the measurement phase; ``derived`` holds the
    run's throughput stability (CV across its windows) and its configuration's
    scaling efficiency and checkpoint latency penalty. Every part is a
    per-run or per-configuration aggregate joined on the run or configuration id.
    """
    measured = measured_samples(samples, runs)
    lat = run_latency_percentiles(measured_latencies(latencies, runs))
    facts = run_facts(runs, samples, latencies)
    summary = config_summary(facts)
    per_run = (
        run_throughput(measured)
        .join(run_checkpoint_stats(measured), ["run_id"], "left")
        .join(run_utilization(measured), ["run_id"], "left")
        .join(throughput_cv(measured).drop("windows"), ["run_id"], "left")
    )
    per_config = (
        summary.select("config_id")
        .join(scale_efficiency(summary).select("config_id", "efficiency"), ["config_id"], "left")
        .join(checkpoint_penalty(summary).select("config_id", "penalty"), ["config_id"], "left")
    )
    metric_cols = [c for c in per_run.columns if c not in ("run_id", "cv")]
    return (
        facts.select("run_id", "config_id")
        .join(runs, ["run_id"])
        .join(per_run, ["run_id"], "left")
        .join(lat.withColumnRenamed("samples", "latency_samples"), ["run_id"], "left")
        .join(per_config, ["config_id"], "left")
        .select(
            "run_id", "timestamp_utc", "engine_version", "workload_id", "profile_id", "notes_ref",
            "variables",
            F.struct(*metric_cols, "latency_samples", *LATENCY_PROBS).alias("metrics"),
            F.struct(F.col("cv").alias("throughput_stability_cv"),
                     F.col("efficiency").alias("scale_efficiency"),
                     F.col("penalty").alias("checkpoint_latency_penalty")).alias("derived"),
        )
    )


def comparison_values(summary: DataFrame) -> DataFrame:
    """What each configuration says about scaling, checkpoint cost and state backends, one value a row.

    ``setting`` is the parallelism, the checkpoint interval in milliseconds or
    the key cardinality. Configurations at their own baseline are left out.
    """
    none = F.lit(None).cast("string")

    def values(rows: DataFrame, comparison: str, config: str, setting: str, value: str, skew: Column = none) -> DataFrame:
        return rows.select(F.col(config).alias("config_id"), F.lit(comparison).alias("comparison"), F.col(setting).cast("bigint").alias("setting"),
                           skew.alias("key_skew_mode"), F.col(value).alias("value"))

    scaled = scale_efficiency(summary).where("parallelism <> baseline_parallelism")
    penalties, backends, skew = checkpoint_penalty(summary), backend_comparison(summary), F.col("key_skew_mode")
    found = (
        values(scaled, "scale_efficiency", "config_id", "parallelism", "efficiency")
        .unionByName(values(penalties, "checkpoint_p99", "config_id", "checkpoint_interval_ms", "penalty"))
        .unionByName(values(penalties, "checkpoint_throughput", "config_id", "checkpoint_interval_ms", "tput_delta"))
        .unionByName(values(backends, "rocksdb_throughput", "hashmap_config_id", "key_cardinality", "tput_ratio", skew))
        .unionByName(values(backends, "rocksdb_p99", "hashmap_config_id", "key_cardinality", "p99_ratio", skew))
    )
    return found.where("value is not null").join(summary.select("config_id", "profile_id", "workload_id"), "config_id")


def benchmark_report(summary: DataFrame) -> DataFrame:
    """Median and range of every comparison per profile, workload and setting."""
    key = ["profile_id", "workload_id", "comparison", "setting", "key_skew_mode"]
    return comparison_values(summary).groupBy(*key).agg(
        F.count("*").alias("cases"), F.median("value").alias("median_value"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def markdown_table(rows: DataFrame, order: list[str]) -> DataFrame:
    """``line``: a small result as a Markdown table in the order of some columns, in one partition."""
    def line(cells: list[Column]) -> Column:
        return F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |"))

    cells = [F.coalesce(F.replace(F.col(name).cast("string"), F.lit("|"), F.lit("\\|")), F.lit("")) for name in rows.columns]
    body = rows.select(F.lit(2).alias("part"), *[F.col(name).alias(f"by_{name}") for name in order], line(cells).alias("line"))
    head = rows.sparkSession.createDataFrame(
        [(0, "| " + " | ".join(rows.columns) + " |"), (1, "|" + " --- |" * len(rows.columns))], "part int, line string")
    return body.unionByName(head, allowMissingColumns=True).coalesce(1).sortWithinPartitions("part", *[f"by_{name}" for name in order]).select("line")


def sign_test(higher: Column, lower: Column) -> Column:
    """Two-sided p-value of the exact sign test: how likely fair tosses are to be this uneven.

    The binomial terms are summed from their logarithms, so large counts don't underflow.
    """
    n = higher + lower
    start = F.struct((-n * F.log(F.lit(2.0))).alias("log_term"), F.lit(0.0).alias("total"))

    def add(sums: Column, i: Column) -> Column:
        log_term = F.when(i == 0, sums["log_term"]).otherwise(sums["log_term"] + F.log((n - i + 1) / i))
        return F.struct(log_term.alias("log_term"), (sums["total"] + F.exp(log_term)).alias("total"))

    chance = F.aggregate(F.sequence(F.lit(0).cast("bigint"), F.least(higher, lower)), start, add, lambda sums: sums["total"])
    return F.least(F.lit(1.0), 2 * chance)


def engine_upgrade(facts: DataFrame, runs: DataFrame, old: str, new: str) -> DataFrame:
    """Throughput and p99 latency of equal configurations on a new engine version against an old one.

    A configuration counts where both versions have a value and the old one's is above 0.
    """
    metrics = F.explode(F.array(F.struct(F.lit("throughput").alias("metric"), F.col("t").alias("value")),
                                F.struct(F.lit("p99").alias("metric"), F.col("p").alias("value"))))
    values = facts.join(runs.select("run_id", "engine_version"), "run_id").where(F.col("engine_version").isin(old, new)) \
        .select("config_id", "profile_id", "workload_id", "engine_version", metrics.alias("m")).select("*", "m.*")

    def median_on(version: str) -> Column:
        return F.median(F.when(F.col("engine_version") == version, F.col("value")))

    ratios = values.groupBy("config_id", "profile_id", "workload_id", "metric").agg(median_on(old).alias("before"), median_on(new).alias("after")) \
        .where("before > 0 and after is not null").withColumn("ratio", F.col("after") / F.col("before"))
    compared = ratios.groupBy("profile_id", "workload_id", "metric").agg(
        F.count("*").alias("configs"), F.median("ratio").alias("median_ratio"),
        F.count_if(F.col("ratio") > 1).alias("higher"), F.count_if(F.col("ratio") < 1).alias("lower"))
    return compared.withColumn("p_value", sign_test(F.col("higher"), F.col("lower")))
