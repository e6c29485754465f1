"""Repeated rows are removed once and exactly, without shuffling payloads."""

from __future__ import annotations

from datetime import datetime, timezone

from ledgerline.sources import logs
from ledgerline.sources.tables import LOG_RECORDS, read_folder_stream
from ledgerline.streaming import jobs

NOW = datetime(2025, 6, 1, tzinfo=timezone.utc)


def test_payloads_stay_out_of_shuffles(spark, odd_dir):
    log = spark.read.schema(LOG_RECORDS).parquet(f"{odd_dir}/log_records.parquet")
    once = logs.whole_records(log)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, log.distinct().collect()))
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_copies_across_files_and_topics(spark, tmp_path):
    rows = [("a", 0, 1, b"k", b"x", NOW), ("a", 0, 2, None, None, NOW), ("b", 0, 1, b"k", b"x", NOW)]
    for part in (rows, rows[:2], rows[:1] * 3):
        spark.createDataFrame(part, LOG_RECORDS).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
    log = spark.read.schema(LOG_RECORDS).parquet(str(tmp_path / "log"))
    assert logs.whole_records(log).count() == 3
    assert logs.whole_records(log.where("topic = 'a'")).count() == 2
    assert logs.whole_records(spark.createDataFrame(rows * 2, LOG_RECORDS)).count() == 3


def test_late_records_are_stored_once(spark, tmp_path):
    """New, late and repeated offsets over several runs, one of which lost its note of the highest offsets."""
    source, out, checkpoint = (str(tmp_path / name) for name in ("log", "out", "checkpoint"))
    for i, offsets in enumerate(([5, 6, 6], [9, 5, 2], [2, 3, 9, 12], [1, 12, 13])):
        spark.createDataFrame([("t", 0, o, None, None, NOW) for o in offsets], LOG_RECORDS).write.mode("append").parquet(source)
        if i == 2:
            (tmp_path / "out-heads" / "1").rename(tmp_path / "elsewhere")
        jobs.run(jobs.unique_to_folder(read_folder_stream(spark, source, LOG_RECORDS), out, checkpoint))
    assert sorted(r["offset"] for r in jobs.delivered(spark, out).collect()) == [1, 2, 3, 5, 6, 9, 12, 13]
