"""Streams that keep a result across stops: the table of current records and the continuous producer."""

from __future__ import annotations

import random
import zlib
from datetime import datetime, timezone

import pytest
from ledgerline.sources.tables import LOG_RECORDS, read_folder_stream
from ledgerline.streaming import current_table, jobs

NOW = datetime(2025, 6, 1, tzinfo=timezone.utc)


def _record(offset, key, value, partition=0):
    return "t", partition, offset, key, value, NOW


def test_current_records_in_any_order(spark, tmp_path):
    """Made-up records arrive shuffled in small files, over several runs; deletions hold against late records."""
    random.seed(1)
    records = [_record(o, random.choice([b"a", b"b", b"", b"\xff", None]), random.choice([b"x", b"", None]), o % 2) for o in range(80)]
    expected = {}
    for _, partition, offset, key, value, _ in records:
        if key is not None:
            expected[partition, key] = (offset, value)
    expected = {key: held for key, held in expected.items() if held[1] is not None}
    random.shuffle(records)
    source, table, checkpoint = (str(tmp_path / name) for name in ("log", "table", "checkpoint"))
    for start in range(0, 80, 20):
        for part in range(start, start + 20, 10):
            spark.createDataFrame(records[part:part + 10] + records[:2], LOG_RECORDS).coalesce(1).write.mode("append").parquet(source)
        stream = read_folder_stream(spark, source, LOG_RECORDS, max_files_per_trigger=1)
        jobs.run(current_table.keep_current(stream, table, checkpoint, merge_every=3))
    rows = current_table.current_records(spark, table).collect()
    assert {(r["partition"], bytes(r["key"])): (r["offset"], bytes(r["value"])) for r in rows} == expected
    assert len(rows) == len(expected)


def test_late_record_does_not_revive_a_key(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / name) for name in ("log", "table", "checkpoint"))
    seen = []
    for offset, value in ((5, b"new"), (9, None), (7, b"late"), (12, b"back")):
        spark.createDataFrame([_record(offset, b"k", value)], LOG_RECORDS).write.mode("append").parquet(source)
        jobs.run(current_table.keep_current(read_folder_stream(spark, source, LOG_RECORDS), table, checkpoint, merge_every=2))
        seen.append([bytes(r["value"]) for r in current_table.current_records(spark, table).collect()])
    assert seen == [[b"new"], [], [], [b"back"]]
