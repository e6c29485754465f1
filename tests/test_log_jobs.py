"""Log jobs without a SQL statement, checked against plain-Python versions on the small tables."""

from __future__ import annotations

import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.plans import logs
from tests import plain_payloads as plain
from tests.test_functions import py_murmur2


def _log(data_dir):
    return pq.read_table(f"{data_dir}/log_records.parquet").to_pylist()


def _partition_counts(data_dir):
    counts = {}
    for r in pq.read_table(f"{data_dir}/topic_partitions.parquet").to_pylist():
        counts.setdefault(r["topic"], set()).add(r["partition"])
    return {t: len(p) for t, p in counts.items()}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_json_upper_value_matches_plain_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = {(r["topic"], r["partition"], r["offset"]): plain.json_upper_value(r["value"]) for r in _log(data_dir)}
    got = {(r.topic, r.partition, r.offset): r.value_out
           for r in logs.json_upper_value(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:5]


def test_payload_decode_and_plain_upper(spark, odd_dir):
    rows = _log(odd_dir)
    dec = {(r.topic, r.partition, r.offset): (r.key_text, r.value_text)
           for r in logs.payload_decode(spark, odd_dir).collect()}
    up = {(r.topic, r.partition, r.offset): r.value_out for r in logs.plain_upper(spark, odd_dir).collect()}
    for r in rows:
        pos = (r["topic"], r["partition"], r["offset"])
        text = None if r["value"] is None else r["value"].decode("utf-8", errors="replace")
        key = None if r["key"] is None else r["key"].decode("utf-8", errors="replace")
        assert dec[pos] == (key, text)
        assert up[pos] == (None if text is None else "processed:" + text.upper())


def test_key_partition_and_misrouted(spark, sf_small):
    n = _partition_counts(sf_small)
    rows = {(r["topic"], r["partition"], r["offset"]): r for r in _log(sf_small)}.values()
    want, keyed, misrouted = {}, {}, {}
    for r in rows:
        if r["key"] is None:
            continue
        k = (r["topic"], r["key"])
        c = zlib.crc32(r["key"]) % n[r["topic"]]
        want[k] = (n[r["topic"]], c, (py_murmur2(r["key"]) & 0x7FFFFFFF) % n[r["topic"]],
                   want.get(k, (0, 0, 0, 0))[3] + 1)
        keyed[r["topic"]] = keyed.get(r["topic"], 0) + 1
        if c != r["partition"]:
            misrouted[r["topic"]] = misrouted.get(r["topic"], 0) + 1
    got = {(r.topic, bytes(r.key)): (r.n, r.crc32_partition, r.murmur2_partition, r.records)
           for r in logs.key_partition(spark, sf_small).collect()}
    assert got == want
    mis = {r.topic: (r.keyed, r.misrouted) for r in logs.misrouted_records(spark, sf_small).collect()}
    assert mis == {t: (keyed[t], misrouted.get(t, 0)) for t in keyed}


def test_log_from_offsets_matches_plain_python(spark, sf_small):
    specs = pq.read_table(f"{sf_small}/handoff_specs.parquet").to_pylist()
    listed = {(r["topic"], r["partition"]) for r in
              pq.read_table(f"{sf_small}/topic_partitions.parquet").to_pylist()}
    rows = {(r["topic"], r["partition"], r["offset"]) for r in _log(sf_small)}
    import re

    pat = re.compile(r"^\s*partition\s*:\s*([+-]?[0-9]+)\s*,\s*offset\s*:\s*([+-]?[0-9]+)\s*$", re.I)
    for spec in specs[:5]:
        starts = {}
        for entry in (spec["spec"] or "").split(";"):
            m = pat.match(entry)
            if not entry.strip() or not m:
                continue
            p, o = int(m.group(1)), int(m.group(2))
            if o < 0 or (spec["topic"], p) not in listed:
                continue
            starts[p] = o
        want = {r for r in rows if r[0] == spec["topic"] and r[2] >= starts.get(r[1], -1)}
        got = {(r.topic, r.partition, r.offset) for r in
               logs.log_from_offsets(spark, sf_small, spec_id=spec["spec_id"]).collect()}
        assert got == want


def test_log_append_routes_and_numbers(spark, sf_small, tmp_path):
    out = logs.log_append(spark, sf_small, topic="device-telemetry", rounds=3, start_seq=5,
                          log_dir=str(tmp_path / "log")).collect()
    n = _partition_counts(sf_small)["device-telemetry"]
    ends = {}
    for r in _log(sf_small):
        if r["topic"] == "device-telemetry":
            ends[r["partition"]] = max(ends.get(r["partition"], -1), r["offset"])
    expected_next = {p: e + 1 for p, e in ends.items()}
    for r in sorted(out, key=lambda r: r.seq):
        key = bytes(r.key)
        assert key == f"device-{(r.seq - 5) % 5 + 1}".encode()
        assert r.partition == zlib.crc32(key) % n
        assert r.offset == expected_next.get(r.partition, 0)
        expected_next[r.partition] = r.offset + 1
    assert len(out) == 15
    written = spark.read.parquet(str(tmp_path / "log"))
    assert written.count() == 15 and set(written.columns) >= {"topic", "partition", "offset"}


def test_hot_keys_ranks_are_dense(spark, odd_dir):
    rows = logs.hot_keys(spark, odd_dir, k=3).collect()
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r.topic, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_topic.values())


def test_key_cardinality_within_error(spark, sf_small):
    exact = {}
    for r in {(r["topic"], r["partition"], r["offset"]): r for r in _log(sf_small)}.values():
        if r["key"] is not None:
            exact.setdefault((r["topic"], r["timestamp"].date()), set()).add(r["key"])
    got = {(r.topic, r.day): r.distinct_keys for r in logs.key_cardinality_approx(spark, sf_small).collect()}
    for k, keys in exact.items():
        assert abs(got[k] - len(keys)) <= 0.08 * len(keys) + 1


def test_produce_summary_of_three_rounds(spark, sf_small, tmp_path):
    row = logs.produce_summary(spark, sf_small, rounds=3, start_seq=5,
                               log_dir=str(tmp_path / "log")).first()
    assert (row.messages, row.keys, row.rounds, row.first_seq, row.last_seq, row.next_seq) == \
        (15, 5, 3, 5, 19, 20)


def test_payload_kinds_quarantine(spark, odd_dir, tmp_path):
    from ledgerline.operators import log_checks

    q = str(tmp_path / "q")
    counts = {(r.topic, r.kind): r.records for r in logs.payload_kinds(spark, odd_dir, quarantine_dir=q).collect()}
    classified = log_checks.classify_payloads(spark.read.parquet(f"{odd_dir}/log_records.parquet"))
    want = {(r.topic, r.kind): r["count"] for r in classified.groupBy("topic", "kind").count().collect()}
    assert counts == want
    stored = spark.read.parquet(q)
    assert stored.count() == sum(v for (t, k), v in want.items() if k in ("bad_utf8", "bad_json"))
    assert stored.select("topic", "partition", "offset").distinct().count() == stored.count()
    # Quarantined rows carry the log's own key, value and timestamp.
    log = spark.read.parquet(f"{odd_dir}/log_records.parquet").dropDuplicates(["topic", "partition", "offset"])
    same = stored.alias("q").join(log.alias("l"), ["topic", "partition", "offset"]).where(
        F.col("q.key").eqNullSafe(F.col("l.key")) & F.col("q.value").eqNullSafe(F.col("l.value"))
        & F.col("q.timestamp").eqNullSafe(F.col("l.timestamp")) & F.col("q.value").isNotNull())
    assert same.count() == stored.count()
