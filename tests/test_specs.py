"""Start-position list parsing and validation."""

from __future__ import annotations

from ledgerline.functions.specs import kept_positions, spec_validation

PARTITIONS = [("t", p, 1, 3) for p in range(4)]


def _run(spark, specs):
    parts = spark.createDataFrame(PARTITIONS, "topic string, partition int, leader_id int, replicas int")
    df = spark.createDataFrame(
        [(i, "g", "t", s, None) for i, s in enumerate(specs)],
        "spec_id bigint, group_id string, topic string, spec string, written_at timestamp")
    kept = sorted((r.spec_id, r.partition, r.start_offset) for r in kept_positions(df, parts).collect())
    report = {r.spec_id: r.asDict() for r in spec_validation(df, parts).collect()}
    return kept, report


def test_parsing_and_reasons(spark):
    specs = [
        "partition:1,offset:5;partition:2,offset:7;",
        " Partition : 3 , OFFSET : 9 ",
        "partition:1,offset:5;partition:1,offset:6;",
        "partition:x,offset:1;partition:2,offset:-4;partition:9,offset:1;;",
        None,
        "   ",
    ]
    kept, report = _run(spark, specs)
    assert kept == [(0, 1, 5), (0, 2, 7), (1, 3, 9), (2, 1, 6)]
    assert report[0]["kept"] == 2 and report[0]["trailing_separator"] is True
    assert report[1]["kept"] == 1 and report[1]["trailing_separator"] is False
    assert report[2]["repeated"] == 1 and report[2]["kept"] == 1
    r3 = report[3]
    assert (r3["entries"], r3["malformed"], r3["negative_offset"], r3["unknown_partition"], r3["kept"]) == \
        (3, 1, 1, 1, 0)
    assert report[4]["empty"] is True and report[4]["entries"] == 0
    assert report[4]["trailing_separator"] is None
    assert report[5]["empty"] is True
