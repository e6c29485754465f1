"""Silences of devices over made-up records that arrive in any order, with stops in between."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from ledgerline.sources.tables import LOG_RECORDS, read_folder_stream
from ledgerline.streaming import jobs, silences

START = datetime(2025, 6, 1, tzinfo=timezone.utc)
PAUSE = 3600


def _follow(spark, tmp_path, batches, delay=15 * 24 * 3600):
    """Feed each batch of (key, microseconds) to a run of its own; returns the silences after every run."""
    source, out, checkpoint = (str(tmp_path / name) for name in ("log", "out", "checkpoint"))
    results = []
    for number, batch in enumerate(batches):
        rows = [("t", 0, number * 1000 + i, key, None, START + timedelta(microseconds=at)) for i, (key, at) in enumerate(batch)]
        spark.createDataFrame(rows, LOG_RECORDS).coalesce(1).write.mode("append").parquet(source)
        stream = read_folder_stream(spark, source, LOG_RECORDS)
        jobs.run(jobs.with_state_store(spark, "rocksdb", lambda: silences.follow_silences(stream, out, checkpoint, PAUSE, delay)))
        found = silences.silences(spark, out, PAUSE).selectExpr("key", "unix_micros(last_seen)", "unix_micros(resumed_at)").collect()
        base = int(START.timestamp()) * 1_000_000
        results.append({(bytes(k), seen - base, None if back is None else back - base) for k, seen, back in found})
        assert len(results[-1]) == len(found)
    return results


def _expected(records):
    greatest, pause = max(at for _, at in records), PAUSE * 1_000_000
    found = set()
    for key in {key for key, _ in records if key is not None}:
        times = sorted({at for k, at in records if k == key})
        for seen, back in zip(times, [*times[1:], None]):
            if (greatest if back is None else back) - seen > pause:
                found.add((key, seen, back))
    return found


def test_any_order_with_stops(spark, tmp_path):
    random.seed(4)
    keys = [b"a", b"b", b"", b"\xff", None]
    records = [(random.choice(keys), random.randrange(40 * PAUSE) * 1_000_000) for _ in range(120)]
    batches = [records[i:i + 40] + records[:3] for i in range(0, 120, 40)]
    for number, found in enumerate(_follow(spark, tmp_path, batches), 1):
        assert found == _expected(records[:40 * number])


def test_alert_is_kept_over_a_stop_and_corrected(spark, tmp_path):
    """An exact pause is none; a microsecond more is; a late record splits, a return closes."""
    hour = PAUSE * 1_000_000
    batches = [[(b"d", 0), (None, hour)], [(None, hour + 1)], [(None, 5 * hour)], [(b"d", 2 * hour)], [(b"d", 5 * hour)], [(b"d", hour)]]
    assert _follow(spark, tmp_path, batches) == [
        set(), {(b"d", 0, None)}, {(b"d", 0, None)},
        {(b"d", 0, 2 * hour), (b"d", 2 * hour, None)},
        {(b"d", 0, 2 * hour), (b"d", 2 * hour, 5 * hour)},
        {(b"d", 2 * hour, 5 * hour)},
    ]


def test_records_past_the_delay_change_nothing(spark, tmp_path):
    hour = PAUSE * 1_000_000
    batches = [[(b"d", 0), (b"d", 3 * hour), (b"d", 30 * hour)], [(b"d", hour)], [(b"d", 29 * hour)]]
    first = {(b"d", 0, 3 * hour), (b"d", 3 * hour, 30 * hour)}
    assert _follow(spark, tmp_path, batches, delay=4 * PAUSE) == [first, first, {(b"d", 0, 3 * hour), (b"d", 3 * hour, 29 * hour)}]


@pytest.mark.parametrize("spans, joined", [
    ([], []),
    ([(5, 6), (1, 2)], [(1, 2), (5, 6)]),
    ([(1, 9), (2, 3), (11, 12), (15, 15)], [(1, 12), (15, 15)]),
])
def test_join_spans(spans, joined):
    assert silences.join_spans(spans, 2) == joined
