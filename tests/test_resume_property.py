"""At any cut, the records before it and those resumed from it make up the log exactly once."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.sources import logs
from ledgerline.sources.tables import LOG_RECORDS

# Small made-up logs: partition -> list of offsets (gaps allowed), with some rows repeated.
partition_logs = st.dictionaries(
    st.integers(0, 3),
    st.lists(st.integers(0, 40), min_size=0, max_size=12, unique=True),
    min_size=1, max_size=4,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=partition_logs, cut=st.data(), repeat=st.booleans(), literal=st.booleans())
def test_cut_and_resume_cover_the_log_once(spark, parts, cut, repeat, literal):
    rows = [("t", p, o, b"k", b"v", None) for p, offs in parts.items() for o in offs]
    if repeat and rows:
        rows += rows[: len(rows) // 2]
    log = spark.createDataFrame(rows, LOG_RECORDS)
    starts = {p: cut.draw(st.integers(0, 45)) for p in parts if cut.draw(st.booleans())}
    positions = spark.createDataFrame(list(starts.items()), "partition int, start_offset bigint")
    resumed = logs.from_positions(log, "t", positions, max_literal=1024 if literal else 0)
    before = logs.records(log).join(positions, ["partition"]).where(F.col("offset") < F.col("start_offset"))
    got = sorted((r.partition, r.offset) for r in resumed.select("partition", "offset").collect())
    got += sorted((r.partition, r.offset) for r in before.select("partition", "offset").collect())
    want = sorted({(p, o) for p, offs in parts.items() for o in offs})
    assert sorted(got) == want
