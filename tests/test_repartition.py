"""A topic moved to new partitions, and its groups, compared with a plain computation over all records."""

from __future__ import annotations

import zlib

import pytest

from ledgerline.plans import logs

TOPIC = "device-telemetry"


def _moved(spark, data_dir, partitions):
    """(partition, offset) -> (new partition, new offset, key, value, timestamp)"""
    log = spark.read.parquet(f"{data_dir}/log_records.parquet").where(f"topic = '{TOPIC}'").drop("topic").toPandas()
    records = {}
    for row in log.itertuples(index=False):
        key = None if row.key is None else bytes(row.key)
        to = row.partition % partitions if key is None else zlib.crc32(key) % partitions
        records[row.offset, row.partition] = (to, key, None if row.value is None else bytes(row.value), row.timestamp)
    counts, moved = [0] * partitions, {}
    for (offset, partition), (to, *rest) in sorted(records.items()):
        moved[partition, offset] = (to, counts[to], *rest)
        counts[to] += 1
    return moved


@pytest.mark.parametrize("which, partitions", [("sf_small", 24), ("odd_dir", 3)])
def test_records_and_groups_move_together(spark, request, tmp_path, which, partitions):
    data_dir = request.getfixturevalue(which)
    expected = _moved(spark, data_dir, partitions)
    rows = logs.topic_repartition(spark, data_dir, partitions=partitions).toPandas()
    assert len(rows) == len(expected)
    for row in rows.itertuples(index=False):
        held = tuple(None if v is None else bytes(v) for v in (row.key, row.value))
        assert expected[row.partition, row.offset] == (row.new_partition, row.new_offset, *held, row.timestamp)

    listed = {row[0] for row in spark.read.parquet(f"{data_dir}/consumer_groups.parquet").select("group_id").collect()}
    current = {}
    commits = spark.read.parquet(f"{data_dir}/offset_commits.parquet").where(f"topic = '{TOPIC}' and txn_state = 'committed'")
    for row in commits.orderBy("commit_seq").collect():
        if row["group_id"] in listed:
            current.setdefault(row["group_id"], {})[row["partition"]] = row["committed_offset"]
    wanted = {}
    for group, offsets in current.items():
        offsets = {partition: offset for partition, offset in offsets.items() if offset != -1001}
        for to in range(partitions) if offsets else ():
            there = [(new, offset < offsets.get(partition, 0)) for (partition, offset), (p, new, *_) in expected.items() if p == to]
            start = min((new for new, consumed in there if not consumed), default=len(there))
            wanted[group, to] = (start, sum(not consumed for _, consumed in there), sum(consumed and new >= start for new, consumed in there))
    commits_dir = str(tmp_path / "commits")
    found = logs.repartition_positions(spark, data_dir, partitions=partitions, commits_dir=commits_dir).collect()
    assert len(found) == len(wanted) > 0
    assert {(row["group_id"], row["new_partition"]): tuple(row)[2:] for row in found} == wanted
    stored = spark.read.parquet(commits_dir).collect()
    assert {(row["group_id"], row["partition"]): row["committed_offset"] for row in stored} == {key: value[0] for key, value in wanted.items()}
    assert {row["topic"] for row in stored} == {f"{TOPIC}-{partitions}"}
