"""Benchmark statistics on small made-up runs with hand-worked results."""

from __future__ import annotations

import pytest

from ledgerline.operators import run_metrics as rm
from ledgerline.sources.tables import BENCH_LATENCIES, BENCH_RUNS, BENCH_SAMPLES


def _run(run_id, workload="W1", parallelism=1, interval=0, backend="hashmap", profile="smoke"):
    variables = (parallelism, 2, 1000, 64, None, None, interval, None if interval == 0 else False,
                 backend, 10, 30, 2)
    return (run_id, None, "2.0.0", workload, profile, None, variables)


def _samples(run_id, per_window_in, window=10, warmup=10):
    rows = [(run_id, 10, window, 999999, 0, None, None, 0, 0, 0, 0, None, 1, 1)]  # warm-up window
    for i, n in enumerate(per_window_in):
        rows.append((run_id, warmup + window * (i + 1), window, n, n, 5 if i else None, None, 0,
                     100, 9000, 900, 0.5, 10, 20))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    runs = [_run("a", parallelism=1), _run("b", parallelism=4),
            _run("c", parallelism=2, interval=60000), _run("d", parallelism=2)]
    samples = (_samples("a", [900, 1000, 1100]) + _samples("b", [3200, 3200, 3200])
               + _samples("c", [2000, 2000, 2000]) + _samples("d", [2000, 2000, 2000]))
    samples += [samples[1]]  # an exact repeat counts once
    lat = [("c", 20, float(v)) for v in range(1, 101)] + [("d", 20, float(v)) for v in range(1, 81)]
    lat += [("c", 5, 1e9), ("d", 20, None)]  # warm-up and null samples are ignored
    return (spark.createDataFrame(runs, BENCH_RUNS), spark.createDataFrame(samples, BENCH_SAMPLES),
            spark.createDataFrame(lat, BENCH_LATENCIES))


def test_throughput_and_cv(tables):
    runs, samples, _ = tables
    measured = rm.measured_samples(samples, runs)
    tput = {r.run_id: r for r in rm.run_throughput(measured).collect()}
    assert tput["a"].windows == 3 and tput["a"].records_in_per_sec == pytest.approx(100.0)
    cv = {r.run_id: r.cv for r in rm.throughput_cv(measured).collect()}
    assert cv["a"] == pytest.approx(0.1)
    assert cv["b"] == pytest.approx(0.0)


def test_scale_efficiency(tables):
    runs, samples, _ = tables
    summary = rm.config_summary(rm.run_facts(runs, samples))
    eff = {r.config_id.split("|")[2]: r for r in rm.scale_efficiency(summary).collect()}
    assert eff["parallelism=4"].efficiency == pytest.approx(0.8)
    assert eff["parallelism=4"].baseline_parallelism == 1
    assert eff["parallelism=1"].efficiency == 1.0


def test_checkpoint_penalty(tables):
    runs, samples, lat = tables
    summary = rm.config_summary(rm.run_facts(runs, samples, lat))
    rows = rm.checkpoint_penalty(summary).collect()
    assert len(rows) == 1
    p99_on = 1 + 99 * 0.99
    p99_off = 1 + 79 * 0.99
    assert rows[0].penalty == pytest.approx(p99_on / p99_off)
    assert rows[0].tput_delta == pytest.approx(0.0)


def test_acceptance_shape(tables):
    runs, samples, lat = tables
    facts = rm.run_facts(runs, samples, lat)
    out = {r.criterion: r for r in rm.run_acceptance(facts, rm.config_summary(facts)).collect()}
    assert sorted(out) == ["AC1", "AC2", "AC3", "AC4", "AC5"]
    assert out["AC4"].passed is True
    assert out["AC5"].passed is False
    assert out["AC2"].failing == 2  # runs a and b have no latency samples


def test_run_artifacts_round_trip(spark, sf_small, tmp_path):
    from ledgerline.plans import runs as run_plans

    out = str(tmp_path / "results")
    read_back = run_plans.run_artifacts(spark, sf_small, out_dir=out)
    built = rm.run_artifacts(*(spark.read.parquet(f"{sf_small}/{n}.parquet")
                               for n in ("bench_runs", "bench_samples", "bench_latencies")))
    assert read_back.schema.simpleString() == built.schema.simpleString()
    assert sorted(map(str, read_back.collect())) == sorted(map(str, built.collect()))
    tput = {r.run_id: r.records_in_per_sec for r in
            rm.run_throughput(rm.measured_samples(spark.read.parquet(f"{sf_small}/bench_samples.parquet"),
                                                  spark.read.parquet(f"{sf_small}/bench_runs.parquet"))).collect()}
    for r in read_back.collect():
        assert r.metrics.records_in_per_sec == tput.get(r.run_id)


def test_latency_histogram_bucket_edges(spark):
    from ledgerline.operators.run_metrics import run_latency_histogram

    values = [0.5, -0.2, 1.0, 1.999, 2.0, 3.0, 4.0, 1023.999, 1024.0, float("nan"), 2.0 ** 29, 2.0 ** 29 - 1]
    lat = spark.createDataFrame([("r", 10, v) for v in values] + [("s", 10, 7.0)],
                                "run_id string, elapsed_sec bigint, latency_ms double")
    got = {(r.run_id, r.bucket): (r.lower_ms, r.upper_ms, r.samples, r.cumulative_share)
           for r in run_latency_histogram(lat).collect()}
    n = len(values) - 1
    assert got == {
        ("r", 0): (None, 1.0, 2, 2 / n),
        ("r", 1): (1.0, 2.0, 2, 4 / n),
        ("r", 2): (2.0, 4.0, 2, 6 / n),
        ("r", 3): (4.0, 8.0, 1, 7 / n),
        ("r", 10): (512.0, 1024.0, 1, 8 / n),
        ("r", 11): (1024.0, 2048.0, 1, 9 / n),
        ("r", 29): (2.0 ** 28, 2.0 ** 29, 1, 10 / n),
        ("r", 30): (2.0 ** 29, 2.0 ** 30, 1, 11 / n),
        ("s", 3): (4.0, 8.0, 1, 1.0),
    }
