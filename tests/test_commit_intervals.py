"""Commit intervals on a small hand-built commit history."""

from __future__ import annotations

from datetime import datetime, timedelta

from ledgerline.operators.lag import commit_intervals

T0 = datetime(2025, 6, 1)
COMMITS = "group_id string, topic string, partition int, committed_offset bigint, metadata string, " \
          "commit_seq bigint, txn_state string, committed_at timestamp"


def _at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def test_commit_intervals(spark):
    rows = [
        # Partition 0: commits at 0, 10 and 40 s (gaps 10 and 30); the repeat counts once.
        ("g", "t", 0, 1, None, 1, "committed", _at(0)),
        ("g", "t", 0, 2, None, 3, "committed", _at(10)),
        ("g", "t", 0, 2, None, 3, "committed", _at(10)),
        ("g", "t", 0, 3, None, 6, "committed", _at(40)),
        # Partition 1: commits at 5 and 5.5 s (gap 0.5); pending and unsequenced rows do not count.
        ("g", "t", 1, 1, None, 2, "committed", _at(5)),
        ("g", "t", 1, 9, None, 4, "pending", _at(6)),
        ("g", "t", 1, 9, None, None, "committed", _at(7)),
        ("g", "t", 1, 2, None, 5, "committed", _at(5.5)),
        # Another group with one commit: no gaps.
        ("h", "t", 0, 1, None, 7, "committed", _at(100)),
    ]
    got = {(r.group_id, r.topic): r for r in commit_intervals(spark.createDataFrame(rows, COMMITS)).collect()}
    g = got[("g", "t")]
    assert (g.commits, g.partitions, g.first_commit_at, g.last_commit_at) == (5, 2, _at(0), _at(40))
    assert (g.median_gap_s, g.max_gap_s) == (10.0, 30.0)
    h = got[("h", "t")]
    assert (h.commits, h.partitions, h.median_gap_s, h.max_gap_s) == (1, 1, None, None)
    assert set(got) == {("g", "t"), ("h", "t")}
