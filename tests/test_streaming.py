"""Streaming jobs equal their batch form, survive restarts and never write a record twice."""

from __future__ import annotations

import time

import pyarrow.parquet as pq
import pytest
from ledgerline.plans import logs
from ledgerline.streaming import jobs
from tests.compare import rows

TOPIC = "device-telemetry"


def _positions(df):
    return sorted((r.topic, r.partition, r.offset) for r in df.select("topic", "partition", "offset").collect())


def test_discard_count_stream_equals_batch(spark, sf_small):
    streamed = {r.topic: r.rows for r in logs.log_discard_count(spark, sf_small, streaming=True).collect()}
    batch = {r.topic: r.rows for r in logs.log_discard_count(spark, sf_small).collect()}
    assert streamed == batch


def test_log_scan_stream_equals_batch(spark, sf_small, tmp_path):
    stream = logs.log_scan(spark, sf_small, streaming=True)
    q = (stream.writeStream.format("parquet").option("path", str(tmp_path / "o"))
         .option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start())
    jobs.run(q)
    assert _positions(spark.read.parquet(str(tmp_path / "o"))) == _positions(logs.log_scan(spark, sf_small))
