"""Trips table: load once, audits, drop, upsert and quality checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ledgerline.plans import trips as trip_plans
from ledgerline.sources.tables import TRIP_LOADS
from tests.compare import rows

# The four demo trips, in one load (values as the table study inserts them).
DEMO = [(1, 1, 1000371, 1.8, 15.32, "N"), (1, 2, 1000372, 2.5, 22.15, "N"),
        (1, 2, 1000373, 0.9, 9.01, "N"), (1, 1, 1000374, 8.4, 42.13, "Y")]


@pytest.fixture()
def demo_loads(spark):
    rows = [(l, v, t, d, f, s, None) for l, v, t, d, f, s in DEMO]
    return spark.createDataFrame(rows, TRIP_LOADS).withColumn("loaded_at", F.current_timestamp())


def test_files_and_snapshots_on_loads(spark, sf_small):
    files = trip_plans.trip_table_files(spark, sf_small).collect()
    snaps = trip_plans.trip_table_snapshots(spark, sf_small).orderBy("snapshot_id").collect()
    distinct_rows = spark.read.parquet(f"{sf_small}/trip_loads.parquet").distinct().count()
    assert sum(f.record_count for f in files) == distinct_rows
    assert len({f.file_path for f in files}) == len(files)
    assert snaps[-1].total_records == distinct_rows
    assert all(s.added_files >= 1 for s in snaps)


def test_inline_table_reads_back_by_path(spark, sf_small, tmp_path):
    loc = str(tmp_path / "inline")
    via_table = trip_plans.trip_inline_table(spark, sf_small, location=loc)
    via_path = spark.read.parquet(loc)
    cols = ["load_id", "trip_id", "fare_amount"]
    assert sorted(via_table.select(*cols).collect()) == sorted(via_path.select(*cols).collect())


def test_drop_job(spark, sf_small):
    steps = {r.step: r for r in trip_plans.trip_table_drop(spark, sf_small).collect()}
    assert steps["drop_table"].exists_after is False and steps["drop_database"].exists_after is False
    assert steps["drop_table"].rows > 0
