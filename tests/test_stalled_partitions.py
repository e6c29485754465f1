"""Stalled partitions on a small hand-built commit history."""

from __future__ import annotations

from datetime import datetime, timedelta

from ledgerline.operators.lag import stalled_partitions

T0 = datetime(2025, 6, 1)
COMMITS = "group_id string, topic string, partition int, committed_offset bigint, metadata string, " \
          "commit_seq bigint, txn_state string, committed_at timestamp"


def _at(minutes: int) -> datetime:
    return T0 + timedelta(minutes=minutes)


def test_stalled_partitions(spark):
    groups = spark.createDataFrame(
        [("g1", "Stable"), ("g2", "Stable"), ("g3", None), ("g4", "Empty"), ("G1", "Stable")],
        "group_id string, state string")
    partitions = spark.createDataFrame(
        [("t", 0, 1, 3), ("t", 1, 1, 3), ("t", 2, None, 3)],
        "topic string, partition int, leader_id int, replicas int")
    # The log end of t/0 is 100, of t/1 is 50 and of t/2 is 0 (listed, empty).
    log = spark.createDataFrame(
        [("t", 0, 99, None, None, T0), ("t", 0, 10, None, None, T0), ("t", 1, 49, None, None, T0),
         ("t", 1, 49, None, None, T0), ("u", 0, 500, None, None, T0)],
        "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp")
    rows = [
        # g1 on t/0: 5, 7, back to 5, then 5 again (an exact repeat too): the run at 5
        # starts at seq 3; a later pending commit at 90 does not count.
        ("g1", "t", 0, 5, None, 1, "committed", _at(0)),
        ("g1", "t", 0, 7, None, 2, "committed", _at(10)),
        ("g1", "t", 0, 5, None, 3, "committed", _at(20)),
        ("g1", "t", 0, 5, None, 4, "committed", _at(30)),
        ("g1", "t", 0, 5, None, 4, "committed", _at(30)),
        ("g1", "t", 0, 90, None, 5, "pending", _at(200)),
        # g1 on t/1: caught up with the log end (50), so not stalled.
        ("g1", "t", 1, 50, None, 6, "committed", _at(40)),
        # g2 on t/0: one commit long ago, behind; on t/1 moved recently.
        ("g2", "t", 0, 40, None, 7, "committed", _at(5)),
        ("g2", "t", 1, 20, None, 8, "committed", _at(150)),
        # g3 holds no valid offset; g4 is on an unlisted partition and topic.
        ("g3", "t", 0, -1001, None, 9, "committed", _at(1)),
        ("g4", "t", 7, 1, None, 10, "committed", _at(2)),
        ("g4", "u", 0, 1, None, 11, "committed", _at(3)),
        # An unlisted group (differs only in case) and the latest commit of all: g2 on t/1.
        ("g1 ", "t", 0, 1, None, 12, "committed", _at(160)),
        ("g2", "t", 1, 30, None, 13, "committed", _at(180)),
    ]
    commits = spark.createDataFrame(rows, COMMITS)
    got = stalled_partitions(groups, partitions, commits, log, min_stall_seconds=3600).collect()
    by_key = {(r.group_id, r.topic, r.partition): r for r in got}
    assert set(by_key) == {("g1", "t", 0), ("g2", "t", 0)}
    g1 = by_key[("g1", "t", 0)]
    assert (g1.committed_offset, g1.log_end_offset, g1.lag) == (5, 100, 95)
    assert (g1.since_commit_seq, g1.since_at, g1.commits_at_offset) == (3, _at(20), 2)
    assert g1.stalled_seconds == 160 * 60
    g2 = by_key[("g2", "t", 0)]
    assert (g2.committed_offset, g2.lag, g2.since_commit_seq, g2.commits_at_offset) == (40, 60, 7, 1)
    assert g2.stalled_seconds == 175 * 60

    # A shorter threshold adds g2 on t/1 (moved to 30 at minute 180, so 0 s).
    short = stalled_partitions(groups, partitions, commits, log, min_stall_seconds=0).collect()
    assert {(r.group_id, r.partition) for r in short} == {("g1", 0), ("g2", 0), ("g2", 1)}
    # An explicit reference time.
    later = stalled_partitions(groups, partitions, commits, log, min_stall_seconds=0,
                               as_of=_at(300)).collect()
    assert {r.partition: r.stalled_seconds for r in later if r.group_id == "g2"} == {0: 295 * 60, 1: 120 * 60}
