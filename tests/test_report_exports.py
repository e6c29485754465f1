"""The offset report exported as JSON Lines and as the command-line text lines."""

from __future__ import annotations

import json

import pytest

from ledgerline.plans import offsets as offset_plans
from tests.compare import duckdb_frame


def test_json_lines_have_the_row_shapes(spark, odd_dir, tmp_path):
    out = str(tmp_path / "json")
    rows = offset_plans.offset_report_json(spark, odd_dir, out_dir=out).collect()
    verbose = duckdb_frame(odd_dir, offset_plans.OFFSET_REPORT_VERBOSE_SQL)
    assert len(rows) == len(verbose)
    written = [json.loads(line) for line in spark.read.text(out).toPandas()["value"]]
    assert len(written) == len(rows)
    for obj in written:
        if "error" in obj:
            assert set(obj) == {"group_id", "error", "topic"}
        else:
            assert set(obj) == {"group_id", "topic", "partition", "committed_offset", "offset_invalid", "metadata"}
            assert (obj["committed_offset"] is None) == obj["offset_invalid"]
    errors = {(o["group_id"], o["topic"], o["error"]) for o in written if "error" in o}
    want = {(r.group_id, r.topic, r.error) for r in verbose.itertuples() if isinstance(r.error, str)}
    assert errors == want


def test_reports_of_one_topic(spark, sf_small):
    for job in (offset_plans.offset_report, offset_plans.offset_report_assignment, offset_plans.offset_report_show_all,
                offset_plans.offset_report_verbose, offset_plans.offset_report_stable):
        every = job(spark, sf_small).where("topic = 'device-telemetry'").collect()
        one = job(spark, sf_small, topic="device-telemetry").collect()
        assert one and sorted(map(str, one)) == sorted(map(str, every))
        with pytest.raises(ValueError):
            job(spark, sf_small, topic="no-such-topic")


def test_text_lines(spark, sf_small, tmp_path):
    out = str(tmp_path / "text")
    lines = offset_plans.offset_report_text(spark, sf_small, topic="device-telemetry", out_dir=out)
    got = [r.line for r in lines.orderBy("line_no").collect()]
    assert got[0].startswith("topic=device-telemetry partitions=[0, 1, 2")
    written = [r.value for r in spark.read.text(out).collect()]
    assert "\n".join(written) == "\n".join(got)
    for line in got[1:]:
        fields = line.split("\t")
        assert fields[1] == "ERROR" or (fields[1].startswith("p") and fields[3] in ("invalid=True", "invalid=False"))
    with pytest.raises(ValueError):
        offset_plans.offset_report_text(spark, sf_small, topic="no-such-topic", out_dir=str(tmp_path / "x"))
