"""Changes between two moments, merged files, and loads that arrive out of order."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from ledgerline.operators import trip_files
from tests.compare import rows

DAY = datetime(2025, 6, 1, tzinfo=timezone.utc)


def _load(load_id, trip_id, fare, flag="N"):
    return load_id, 1, trip_id, None, fare, flag, DAY + timedelta(days=load_id)


def test_interrupted_replacement(spark, odd_dir):
    name = trip_files.create_table(spark, "upkeep_db", "cut_off")
    trip_files.commit_loads(spark, name, spark.read.parquet(f"{odd_dir}/trip_loads.parquet"))
    held = spark.table(name).count()
    spark.sql("ALTER TABLE upkeep_db.cut_off RENAME TO upkeep_db.cut_off_next")
    trip_files.restore(spark, "upkeep_db", "cut_off")
    assert spark.table(name).count() == held
