"""Offsets against time, on small logs worked out by hand. Times are minutes after ten."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import timed_offsets
from ledgerline.operators.sequence import running_total
from ledgerline.plans import timed_offsets as jobs
from ledgerline.sources.tables import BROKER_COMMITS, CONSUMER_GROUPS, LOG_RECORDS, OFFSET_COMMITS, TOPIC_PARTITIONS


def at(minute: float) -> datetime:
    return datetime.fromtimestamp(1_748_772_000 + 60 * minute, timezone.utc)


def log(spark, *records):
    """Records as (offset, minute) of partition 0, or (offset, minute, partition)."""
    return spark.createDataFrame([("t", *(p or [0]), o, b"k", None, at(m)) for o, m, *p in records], LOG_RECORDS)


def commits(spark, *rows):
    """Commits as (offset, minute) in order, or (offset, minute, group, partition)."""
    return spark.createDataFrame([(*(rest[:1] or ["g"]), "t", *(rest[1:] or [0]), o, seq, at(m))
                                  for seq, (o, m, *rest) in enumerate(rows)], BROKER_COMMITS)


@pytest.mark.parametrize("bucket", [1, 60, 86_400])
def test_lag_at_each_commit(spark, bucket):
    records = log(spark, (0, 0), (1, 5), (3, 2), (4, 10), (4, 10))
    held = commits(spark, (1, 6), (1, 10), (9, 11), (-1001, 0), (0, -5), (2, 6, "h", 7))
    rows = timed_offsets.lag_trend(held.union(held), records, bucket).orderBy("append_seq").collect()
    assert [(r["committed_offset"], r["log_end_offset"], r["lag"]) for r in rows] == [
        (1, 4, 3), (1, 5, 4), (9, 5, -4), (None, 1, None), (0, 0, 0), (2, 0, -2)]


@pytest.mark.parametrize("width", [1, 4, 1000])
def test_first_covering_commit(spark, width):
    records = log(spark, *[(o, o) for o in range(10)], (3, 3), (5, 0, 1))
    # Starts at 2, covers 2..4, rewinds to 1, repeats 5, covers 5..6 and then all up to far beyond the log.
    held = commits(spark, (2, 0), (5, 10), (1, 11), (5, 12), (-1001, 13), (7, 14), (10**15, 20), (8, 30, "late", 0), (9, 7.5, "late", 0), (1, 1, "only", 0))
    got = {(r["group_id"], r["offset"]): r["latency_us"] / 60e6 for r in timed_offsets.covered_records(held.union(held), records, width).collect()}
    assert got == {("g", 2): 8, ("g", 3): 7, ("g", 4): 6, ("g", 5): 9, ("g", 6): 8, ("g", 7): 13, ("g", 8): 12, ("g", 9): 11, ("late", 8): -0.5}
    result = {r["group_id"]: r for r in timed_offsets.commit_latency(held, records).collect()}
    assert set(result) == {"g", "late"}
    assert (result["g"]["records"], result["g"]["p50_ms"], result["g"]["max_ms"]) == (8, 510_000, 780_000)


def test_records_before_positions(spark, monkeypatch):
    """Long stretches of the log are ordered as a few rows, and every position counts exactly."""
    ordered = []

    def counted(rows, *rest):
        ordered.append(rows.count())
        return running_total(rows, *rest)

    monkeypatch.setattr(timed_offsets, "running_total", counted)
    held = [*range(0, 640, 2), 63, 63, 127, 1_000_000]
    asked = [-5, 0, 1, 62, 63, 64, 65, 127, 128, 639, 640, 999_999, 1_000_000, 1_000_001, 1 << 60]
    positions = spark.createDataFrame([("t", 0, o) for o in asked] + [("t", 1, 7)], "topic string, partition int, offset bigint")
    found = timed_offsets.records_before(log(spark, *[(o, 0) for o in held]), positions).collect()
    assert {(r["partition"], r["offset"]): r["records_before"] for r in found} == {
        **{(0, a): len({o for o in held if o < a}) for a in asked}, (1, 7): 0}
    assert ordered[0] < 30


def test_rewind_counts_records_not_offsets(spark):
    """Late records move the start back; gaps and repeated rows don't count."""
    records = log(spark, (0, 0), (2, 1), (5, 20), (6, 3), (6, 3), (9, 21), (4, 0, 1))
    parts = spark.createDataFrame([("t", p, 1, 1) for p in range(3)], TOPIC_PARTITIONS)
    groups = spark.createDataFrame([(g, None, "", 1, at(0)) for g in ("ahead", "behind", "none")], CONSUMER_GROUPS)
    held = [("ahead", 0, 10), ("behind", 0, 1), ("ahead", 1, 2), ("behind", 2, 3), ("none", 0, -1001), ("unlisted", 0, 3), ("ahead", 9, 3)]
    history = spark.createDataFrame([(g, "t", p, o, None, i, "committed", at(0)) for i, (g, p, o) in enumerate(held)], OFFSET_COMMITS)
    rows = timed_offsets.rewind_to_time(groups, parts, history, records, F.lit(at(20))).collect()
    assert {(r["group_id"], r["partition"]): tuple(r)[3:] for r in rows} == {
        ("ahead", 0): (10, 5, 3, 0), ("behind", 0): (1, 5, 0, 1), ("ahead", 1): (2, 5, 0, 1), ("behind", 2): (3, 0, 0, 0)}


def test_rewind_commits_continue_the_history(spark, sf_small, tmp_path):
    folder = str(tmp_path / "commits")
    moved = {tuple(r)[:3]: r["new_offset"] for r in jobs.rewind_to_time(spark, sf_small, commits_dir=folder).collect()}
    written = spark.read.parquet(folder).collect()
    assert {(r["group_id"], r["topic"], r["partition"]): r["committed_offset"] for r in written} == moved
    highest = spark.read.parquet(f"{sf_small}/offset_commits.parquet").agg(F.max("commit_seq")).first()[0]
    assert sorted(r["commit_seq"] for r in written) == list(range(highest + 1, highest + 1 + len(written)))
    again = jobs.rewind_to_time(spark, sf_small, commits_dir=folder).collect()
    assert all(r["current_offset"] == r["new_offset"] == moved[tuple(r)[:3]] for r in again)
