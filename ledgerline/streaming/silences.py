"""Silences of devices, kept up to date from the log as a stream.

The state of a device is its spans of activity: stretches of time without a
pause longer than the allowed one. The gaps between them are its silences. A
record extends a span, joins two, or starts a new one, so late records correct
what was reported before. A timer reports a device that has been quiet for too
long while the silence lasts; it is part of the checkpoint. Spans older than the
lateness delay are forgotten, but for the last one before it.

The clock is the greatest timestamp read so far. Every task reduces its records
to spans before they are shuffled, so a busy device costs a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

SPANS = "key binary, first bigint, last bigint"
STATE = "firsts array<bigint>, lasts array<bigint>, reported boolean, version bigint"
CHANGES = "key binary, last_seen bigint, resumed_at bigint, gone boolean, version bigint"


def join_spans(spans: list[tuple[int, int]], pause: int) -> list[tuple[int, int]]:
    """Spans in order, those no further apart than ``pause`` made one."""
    joined: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if joined and first - joined[-1][1] <= pause:
            joined[-1] = (joined[-1][0], max(joined[-1][1], last))
        else:
            joined.append((first, last))
    return joined


def _gaps(spans: list[tuple[int, int]]) -> dict[int, int | None]:
    """When each silence between spans began, and when it ended."""
    return {before[1]: after[0] for before, after in zip(spans, spans[1:])}


def _spans_of_batches(pause: int):
    """Reduce each batch of records to spans per key, and one row without a key that holds the greatest time."""

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            greatest = batch["time"].max()
            keyed = batch[batch["key"].notna()].sort_values(["key", "time"])
            starts = (keyed["key"] != keyed["key"].shift()) | (keyed["time"].diff() > pause)
            spans = keyed.groupby(starts.cumsum()).agg(key=("key", "first"), first=("time", "min"), last=("time", "max"))
            clock = pd.DataFrame({"key": [None], "first": [greatest], "last": [greatest]})
            yield pd.concat([spans, clock]) if len(spans) else clock

    return reduce


class SilenceTracker(StatefulProcessor):
    """Keeps each device's spans and emits the silences that are new, changed or gone.

    Rows without a key hold the clock; they are passed on as they are.
    """

    def __init__(self, pause: int, delay: int) -> None:
        self.pause, self.delay = pause, delay

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.spans = handle.getValueState("spans", STATE)

    def _timer(self, last: int) -> int:
        """The millisecond before a silence that began at ``last`` is too long."""
        return (last + self.pause) // 1000 - 1

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        arrived = [(row["first"], row["last"]) for row in rows]
        if key[0] is None:
            yield Row(key=None, last_seen=max(last for _, last in arrived), resumed_at=None, gone=False, version=0)
            return
        horizon = timerValues.getCurrentWatermarkInMs() * 1000 - self.delay
        firsts, lasts, reported, version = self.spans.get() if self.spans.exists() else ([], [], False, 0)
        known = list(zip(firsts, lasts))
        while len(known) > 1 and known[1][1] < horizon:
            known.pop(0)
        spans = join_spans(known + [span for span in arrived if span[1] >= horizon], self.pause)
        if not spans:
            return
        before, after = _gaps(known), _gaps(spans)
        if known and known[-1][1] != spans[-1][1]:
            self.handle.deleteTimer(self._timer(known[-1][1]))
            if reported:
                before[known[-1][1]] = None
            reported = False
        if not known or known[-1][1] != spans[-1][1]:
            self.handle.registerTimer(self._timer(spans[-1][1]))
        version += 1
        self.spans.update(([first for first, _ in spans], [last for _, last in spans], reported, version))
        for last_seen in before.keys() - after.keys():
            yield Row(key=key[0], last_seen=last_seen, resumed_at=None, gone=True, version=version)
        for last_seen, resumed_at in after.items():
            if before.get(last_seen) != resumed_at:
                yield Row(key=key[0], last_seen=last_seen, resumed_at=resumed_at, gone=False, version=version)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        firsts, lasts, _, version = self.spans.get()
        self.spans.update((list(firsts), list(lasts), True, version + 1))
        yield Row(key=key[0], last_seen=lasts[-1], resumed_at=None, gone=False, version=version + 1)

    def close(self) -> None:
        pass


def follow_silences(records: DataFrame, out_dir: str, checkpoint_dir: str, pause_seconds: int, delay_seconds: int,
                    trigger: str | None = None) -> StreamingQuery:
    """Track silences over a stream of ``key`` and ``timestamp``; read them with :func:`silences`.

    Needs the RocksDB state store. Each batch writes what has changed to a
    folder of its own, overwritten if the batch is repeated.
    """
    pause = pause_seconds * 1_000_000
    # The watermark serves as the clock; the spans carry no event time, so no late record is dropped before the state.
    spans = (records.withWatermark("timestamp", "0 seconds")
             .select("key", F.unix_micros("timestamp").alias("time"))
             .mapInPandas(_spans_of_batches(pause), SPANS))
    changes = spans.groupBy("key").transformWithState(
        SilenceTracker(pause, delay_seconds * 1_000_000), CHANGES, "Update", "EventTime")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()


def silences(spark: SparkSession, out_dir: str, pause_seconds: int) -> DataFrame:
    """One row per silence: the device's key, when it was last seen, and when it came back (null: still silent)."""
    changes = spark.read.schema(CHANGES).parquet(out_dir)
    greatest = changes.where("key is null").agg(F.max("last_seen")).first()[0]
    newest = F.max_by(F.struct("resumed_at", "gone"), "version").alias("newest")
    found = changes.where("key is not null").groupBy("key", "last_seen").agg(newest).select("key", "last_seen", "newest.*")
    too_long = F.coalesce("resumed_at", F.lit(greatest)) - F.col("last_seen") > pause_seconds * 1_000_000
    return found.where(~F.col("gone") & too_long).select(
        "key", F.timestamp_micros("last_seen").alias("last_seen"), F.timestamp_micros("resumed_at").alias("resumed_at"))
