"""Jobs called again go on where they stopped, lose nothing that comes late, and read tables stored as folders."""

from __future__ import annotations

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from ledgerline.functions.specs import spec_validation
from ledgerline.operators import log_checks
from ledgerline.plans import logs
from ledgerline.sources import logs as log_reads
from ledgerline.sources.tables import LOG_RECORDS, OFFSET_COMMITS, read_folder_stream, read_table_stream
from ledgerline.streaming import jobs

NOW = datetime(2025, 6, 10)


def _records(spark, rows):
    return spark.createDataFrame(
        [("t", 0, offset, b"k", b'{"value":"a"}', when) for offset, when in rows], LOG_RECORDS)


def test_a_very_late_record_arrives_once(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))

    def run_once():
        stream = read_folder_stream(spark, source, LOG_RECORDS)
        jobs.run(jobs.transform_to_files(stream, out, checkpoint))
        return sorted(r.offset for r in jobs.delivered(spark, out).collect())

    _records(spark, [(1, NOW), (2, NOW)]).write.parquet(source)
    assert run_once() == [1, 2]
    _records(spark, [(2, NOW), (3, NOW - timedelta(days=60))]).write.mode("append").parquet(source)
    assert run_once() == [1, 2, 3]
    assert run_once() == [1, 2, 3]


def test_streams_read_a_table_stored_as_a_folder(spark, sf_small, tmp_path):
    log = pq.read_table(f"{sf_small}/log_records.parquet")
    folder = tmp_path / "data" / "log_records.parquet"
    folder.mkdir(parents=True)
    pq.write_table(log.slice(0, 1000), folder / "part-0.parquet")
    pq.write_table(log.slice(1000), folder / "part-1.parquet")
    counts = lambda df: {r.topic: r.rows for r in df.collect()}
    assert counts(logs.log_discard_count(spark, str(tmp_path / "data"), streaming=True)) == \
        counts(logs.log_discard_count(spark, sf_small))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_table_stream(spark, str(tmp_path), "log_records")


def test_discard_count_reads_every_column(spark, sf_small):
    log = spark.read.schema(LOG_RECORDS).parquet(f"{sf_small}/log_records.parquet")
    plan = log_checks.discard_counts(log)._jdf.queryExecution().executedPlan().toString()
    scan = plan[plan.index("ReadSchema"):]
    assert all(f"{name}:" in scan for name in LOG_RECORDS.fieldNames())


def test_bounded_read_starts_at_the_commits_and_counts_copies_once(spark):
    # Made-up rows: partition 0 holds offsets 0 to 3, offset 2 twice; partition 1 holds offset 0.
    rows = [("t", 0, o, b"k", b"v%d" % o, None) for o in (0, 1, 2, 2, 3)] + [("t", 1, 0, b"k", b"w", None), ("u", 0, 2, b"k", b"x", None)]
    log = spark.createDataFrame(rows, LOG_RECORDS)
    commits = spark.createDataFrame([("g", "t", 0, 2, None, 1, "committed", None)], OFFSET_COMMITS)
    read = log_reads.consume_limit(log, commits, "g", "t", 2).orderBy("row_no").collect()
    assert [(r.row_no, r.partition, r.offset, bytes(r.value)) for r in read] == [(1, 1, 0, b"w"), (2, 0, 2, b"v2")]


def test_reads_and_appends_continue(spark, sf_small, tmp_path):
    commits, log = str(tmp_path / "commits"), str(tmp_path / "log")
    reads = [logs.consume_limit(spark, sf_small, commits_dir=commits).collect() for _ in range(2)]
    places = [{(r.partition, r.offset) for r in read} for read in reads]
    assert len(places[0]) == len(places[1]) == 5 and not places[0] & places[1]
    sequence = [r.commit_seq for r in spark.read.parquet(commits).collect()]
    assert len(set(sequence)) == len(sequence)
    for _ in range(2):
        logs.log_append(spark, sf_small, log_dir=log)
    written = spark.read.parquet(log)
    assert written.count() == written.select("partition", "offset").distinct().count() == 30


def test_a_partition_number_beyond_int_is_unknown_not_malformed(spark):
    specs = spark.createDataFrame([(1, "g", "t", "partition:3000000000,offset:1;partition:0,offset:5;nonsense", NOW)],
                                  "spec_id long, group_id string, topic string, spec string, written_at timestamp")
    found = spec_validation(specs, spark.createDataFrame([("t", 0)], "topic string, partition int")).first()
    assert (found.entries, found.kept, found.malformed, found.unknown_partition) == (3, 1, 1, 1)
