"""The offset report's eligibility modes on a small made-up cluster.

Topic t has two partitions. Group a committed offset 0 on p0; b is assigned
and has no commit; c is assigned and its lookup fails; d is unrelated; e has
a commit but its lookup fails.
"""

from __future__ import annotations

import pytest

from ledgerline.operators import offsets


@pytest.fixture(scope="module")
def cluster(spark):
    groups = spark.createDataFrame([(g, "Stable") for g in "abcde"], "group_id string, state string")
    parts = spark.createDataFrame([("t", 0), ("t", 1)], "topic string, partition int")
    commits = spark.createDataFrame(
        [("a", "t", 0, 0, None, 1, "committed", None), ("e", "t", 1, 4, None, 2, "committed", None),
         ("a", "t", 1, -1001, None, 3, "committed", None), ("d", "x", 0, 5, None, 4, "committed", None),
         ("b", "t", 0, 9, None, 5, "aborted", None)],
        "group_id string, topic string, partition int, committed_offset bigint, metadata string, "
        "commit_seq bigint, txn_state string, committed_at timestamp")
    errors = spark.createDataFrame([("c", "NOT_COORDINATOR"), ("e", "UNKNOWN\n\tcaused by: reset")],
                                   "group_id string, error string")
    members = spark.createDataFrame(
        [("b", "b-1", [("t", 0)]), ("c", "c-1", [("t", 1)]), ("d", "d-1", None)],
        "group_id string, member_id string, assignment array<struct<topic:string,partition:int>>")
    return groups, parts, commits, errors, members


@pytest.mark.parametrize("flags,groups_seen,rows,verbose_rows", [
    ({}, {"a"}, 2, 4),
    ({"assignment": True}, {"a", "b", "c"}, 6, 8),
    ({"show_all": True}, {"a", "b", "d"}, 6, 8),
    ({"assignment": True, "show_all": True}, {"a", "b", "c", "d"}, 8, 10),
])
def test_modes(spark, cluster, flags, groups_seen, rows, verbose_rows):
    groups, parts, commits, errors, members = cluster
    report = offsets.offset_report(groups, parts, commits, errors, members=members, **flags).collect()
    assert {r.group_id for r in report} == groups_seen
    assert len(report) == rows
    verbose = offsets.offset_report(groups, parts, commits, errors, members=members, verbose=True,
                                    **flags).collect()
    assert len(verbose) == verbose_rows


def test_default_rows(spark, cluster):
    groups, parts, commits, errors, members = cluster
    rows = {(r.group_id, r.partition): r for r in
            offsets.offset_report(groups, parts, commits, errors).collect()}
    assert rows[("a", 0)].committed_offset == 0 and rows[("a", 0)].offset_invalid is False
    assert rows[("a", 1)].committed_offset is None and rows[("a", 1)].offset_invalid is True


def test_placeholders_and_text(spark, cluster):
    groups, parts, commits, errors, members = cluster
    report = offsets.offset_report(groups, parts, commits, errors, members=members, assignment=True,
                                   verbose=True)
    notes = {(r.group_id, r.partition): r.note for r in report.collect()}
    assert notes[("c", 0)] == offsets.PLACEHOLDER_NOTE and notes[("c", None)] is None
    noted = offsets.report_lines(report, parts, groups, "t").orderBy("line_no").collect()
    assert [r.line for r in noted if r.line.startswith("c\t")] == [
        "c\tERROR\tNOT_COORDINATOR",
        f"c\tp0\tcommitted=None\tinvalid=True\tmeta=None\t{offsets.PLACEHOLDER_NOTE}",
        f"c\tp1\tcommitted=None\tinvalid=True\tmeta=None\t{offsets.PLACEHOLDER_NOTE}"]
    objects = {(r.group_id, r.partition): r.json for r in offsets.report_json(report).collect()}
    assert objects["c", 1] == (
        '{"group_id":"c","topic":"t","partition":1,"committed_offset":null,"offset_invalid":true,"metadata":null,'
        f'"note":"{offsets.PLACEHOLDER_NOTE}"}}')
    assert objects["a", 0] == (
        '{"group_id":"a","topic":"t","partition":0,"committed_offset":0,"offset_invalid":false,"metadata":null}')
    lines = offsets.report_lines(
        offsets.offset_report(groups, parts, commits, errors, verbose=True), parts, groups, "t"
    ).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(len(lines)))
    assert lines[0].line == "topic=t partitions=[0, 1] groups_scanned=5"
    assert lines[1].line == "a\tp0\tcommitted=0\tinvalid=False\tmeta=None"
    assert lines[2].line == "a\tp1\tcommitted=None\tinvalid=True\tmeta=None"
    assert lines[3].line == "c\tERROR\tNOT_COORDINATOR"
    assert lines[4].line == "e\tERROR\tUNKNOWN\n\tcaused by: reset"


def test_rewind_is_current(spark, cluster):
    _, _, commits, _, _ = cluster
    more = commits.unionByName(spark.createDataFrame(
        [("a", "t", 0, 10, None, 6, "committed", None), ("a", "t", 0, 3, "m", 7, "committed", None),
         ("a", "t", 0, 99, None, 8, "pending", None)], commits.schema))
    latest = {(r.group_id, r.partition): r for r in offsets.latest_commits(more).collect()}
    assert latest[("a", 0)].committed_offset == 3 and latest[("a", 0)].metadata == "m"
