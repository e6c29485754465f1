"""Named trips-table jobs: load, scan, audits, drop, upsert and quality checks.

Each job that writes takes a database and table name; without them it makes a
fresh table name, so repeated runs in one catalog never collide. Tables go to
the catalog's warehouse unless a location is given.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import trip_files, trips
from ledgerline.session import ensure_required_conf, new_work_dir
from ledgerline.sources.tables import Tables

DEFAULT_DATABASE = "ledgerline_trips"

_APPLIED_SQL = """
WITH applied AS (
  SELECT DISTINCT load_id, vendor_id, trip_id, trip_distance, fare_amount, store_and_fwd_flag, loaded_at
  FROM trip_loads
)
"""

TRIP_TABLE_LOAD_SQL = _APPLIED_SQL + "SELECT * FROM applied"

TRIP_INLINE_TABLE_SQL = TRIP_TABLE_LOAD_SQL

TRIP_STREAM_APPEND_SQL = TRIP_TABLE_LOAD_SQL

TRIP_TABLE_SCAN_SQL = _APPLIED_SQL + """
SELECT vendor_id, trip_id, trip_distance, fare_amount, store_and_fwd_flag FROM applied
"""

TRIP_TABLE_HISTORY_SQL = """
WITH l AS (SELECT load_id, max(loaded_at) AS made_current_at FROM trip_loads GROUP BY load_id)
SELECT made_current_at, load_id AS snapshot_id, lag(load_id) OVER (ORDER BY load_id) AS parent_id,
  TRUE AS is_current_ancestor
FROM l
"""

TRIP_UPSERT_LATEST_SQL = _APPLIED_SQL + """,
per_trip AS (
  SELECT trip_id, max(load_id) AS load_id, count(*) - 1 AS corrections FROM applied GROUP BY trip_id
)
SELECT a.load_id, a.vendor_id, a.trip_id, a.trip_distance, a.fare_amount, a.store_and_fwd_flag,
  a.loaded_at, p.corrections
FROM applied a JOIN per_trip p USING (trip_id, load_id)
"""

TRIP_CHANGES_BETWEEN_SQL = _APPLIED_SQL + """,
before_ AS (
  SELECT * FROM applied WHERE loaded_at <= TIMESTAMPTZ '2025-06-08 00:00:00+00'
  QUALIFY load_id = max(load_id) OVER (PARTITION BY trip_id)
),
after_ AS (
  SELECT * FROM applied WHERE loaded_at <= TIMESTAMPTZ '2025-06-15 00:00:00+00'
  QUALIFY load_id = max(load_id) OVER (PARTITION BY trip_id)
)
SELECT 'update_before' AS "change", * FROM (SELECT * FROM before_ EXCEPT SELECT * FROM after_)
UNION ALL
SELECT CASE WHEN trip_id IN (SELECT trip_id FROM before_) THEN 'update_after' ELSE 'insert' END, *
FROM (SELECT * FROM after_ EXCEPT SELECT * FROM before_)
"""

TRIP_QUALITY_CHECK_SQL = _APPLIED_SQL + """
SELECT load_id,
  CASE WHEN vendor_id IS NULL OR trip_distance IS NULL OR fare_amount IS NULL
            OR store_and_fwd_flag IS NULL THEN 'null_field'
       WHEN trip_distance < 0 THEN 'negative_distance'
       WHEN fare_amount < 0 THEN 'negative_fare'
       WHEN store_and_fwd_flag NOT IN ('N', 'Y') THEN 'bad_flag'
       ELSE 'ok' END AS "check",
  count(*) AS "rows"
FROM applied GROUP BY ALL
"""


def _fresh_table() -> str:
    return f"trips_{uuid.uuid4().hex[:12]}"


def _loads(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_required_conf(spark)
    return Tables(spark, data_dir).trip_loads


def load_table(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE,
               table: str | None = None, location: str | None = None) -> str:
    """Create the trips table and append every recorded load; returns its qualified name."""
    name = trips.create_table(spark, database, table or _fresh_table(), location)
    trips.append_loads(spark, name, _loads(spark, data_dir))
    return name


def trip_table_load(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE,
                    table: str | None = None) -> DataFrame:
    """The table's contents after creating it and applying every load once."""
    return trips.scan(spark, load_table(spark, data_dir, database, table))


def trip_table_scan(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE,
                    table: str | None = None) -> DataFrame:
    """All rows of the loaded trips table, declared trip columns only."""
    name = load_table(spark, data_dir, database, table)
    return trips.scan(spark, name, trips.TRIP_COLUMNS)


def trip_inline_table(spark: SparkSession, data_dir: str, location: str | None = None,
                      database: str = DEFAULT_DATABASE, table: str | None = None) -> DataFrame:
    """Declare the table on a storage folder with explicit options, load it and read it back."""
    location = location or new_work_dir(spark, "trips-inline")
    name = trips.create_table(spark, database, table or _fresh_table(), location,
                              options={"compression": "zstd"})
    trips.append_loads(spark, name, _loads(spark, data_dir))
    return trips.scan(spark, name)


def trip_table_files(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE,
                     table: str | None = None) -> DataFrame:
    return trips.table_files(spark, load_table(spark, data_dir, database, table))


def trip_table_snapshots(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE,
                         table: str | None = None) -> DataFrame:
    return trips.table_snapshots(spark, load_table(spark, data_dir, database, table))


def trip_table_history(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE,
                       table: str | None = None) -> DataFrame:
    name = load_table(spark, data_dir, database, table)
    return trips.table_history(spark.table(name))


def trip_table_drop(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Create and load the table in its own database, then drop the table and the database.

    Returns one row per step with the object, the rows it held and whether it
    exists afterwards.
    """
    database = database or f"{DEFAULT_DATABASE}_{uuid.uuid4().hex[:8]}"
    table = _fresh_table()
    name = load_table(spark, data_dir, database, table)
    held = spark.table(name).count()
    trips.drop_table(spark, database, table)
    table_left = spark.catalog.tableExists(table, database) if spark.catalog.databaseExists(database) else False
    db_left = spark.catalog.databaseExists(database)
    rows = [("drop_table", name, held, table_left), ("drop_database", f"`{database}`", 0, db_left)]
    return spark.createDataFrame(rows, "step string, object string, rows bigint, exists_after boolean")


def trip_upsert_latest(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE,
                       table: str | None = None) -> DataFrame:
    """Merge the loads into a current-trips table (one trip, latest load's rows) and return it.

    The table is kept: called again with the same ``table``, the job merges the
    loads that it hasn't merged yet, whatever their ids. Each run writes the
    trips and the list of merged loads to a new folder, which the table is then
    pointed at, so a run that stops early changes nothing.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    table = table or _fresh_table()
    name = f"`{database}`.`{table}`"
    loads = _loads(spark, data_dir)
    exists = spark.catalog.tableExists(name)
    if exists:
        at = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
        merged = spark.read.schema("load_id bigint").parquet(f"{at.rsplit('/', 1)[0]}/loads")
        target, loads = spark.table(name), loads.join(merged, "load_id", "left_anti")
    else:
        target, merged = trips.upsert_latest(loads.limit(0)), loads.select("load_id").limit(0)
    version = f"{trip_files.database_path(spark, database)}/{table}-{uuid.uuid4().hex[:12]}"
    trips.merge_into(target, loads).write.parquet(f"{version}/trips")
    merged.union(loads.select("load_id")).distinct().write.parquet(f"{version}/loads")
    if exists:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}/trips'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{version}/trips'")
    return spark.table(name).select(*trips.TABLE_COLUMNS, "corrections")


def trip_changes_between(spark: SparkSession, data_dir: str, start: datetime = datetime(2025, 6, 8, tzinfo=timezone.utc),
                         end: datetime = datetime(2025, 6, 15, tzinfo=timezone.utc)) -> DataFrame:
    """Rows added to or corrected in the current trips between two moments, for a downstream copy."""
    return trips.changes_between(_loads(spark, data_dir), F.lit(start), F.lit(end))


def trip_table_compact(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE, table: str | None = None,
                       target_bytes: int = trip_files.TARGET_BYTES) -> DataFrame:
    """Commit each load to a trips table, merge the small files that leaves, and report rows and files before and after.

    With an existing ``table`` made by this job, only loads that it doesn't hold yet are committed first.
    """
    loads, table = _loads(spark, data_dir), table or _fresh_table()
    name = f"`{database}`.`{table}`"
    if spark.catalog.databaseExists(database):
        trip_files.restore(spark, database, table)
    if not spark.catalog.tableExists(name):
        trip_files.create_table(spark, database, table)
    trip_files.commit_loads(spark, name, loads)

    def state() -> tuple[int, int]:
        return spark.table(name).count(), sum(folder.files for folder in trip_files.table_folders(spark, name))

    records_before, files_before = state()
    trip_files.compact(spark, database, table, target_bytes)
    records_after, files_after = state()
    return spark.createDataFrame([(records_before, records_after, files_before, files_after)],
                                 "records_before bigint, records_after bigint, files_before bigint, files_after bigint")


def trip_quality_check(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE,
                       table: str | None = None) -> DataFrame:
    """Per load, rows failing each check (and passing rows as 'ok').

    Passing rows go to the trips table ``table``, failing ones with their check
    to ``<table>_quarantine``, both in the catalog. The rows are checked once.
    """
    flagged_dir = new_work_dir(spark, "trips-checked")
    trips.quality_flags(_loads(spark, data_dir)).write.partitionBy("check").parquet(flagged_dir)
    checked = spark.read.parquet(flagged_dir)
    table = table or _fresh_table()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    checked.where("check = 'ok'").select(*trips.TABLE_COLUMNS).write.saveAsTable(f"`{database}`.`{table}`")
    checked.where("check != 'ok'").select(*trips.TABLE_COLUMNS, "check") \
        .write.saveAsTable(f"`{database}`.`{table}_quarantine`")
    return trips.quality_counts(checked)
