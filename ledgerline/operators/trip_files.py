"""Upkeep of a trips table that is committed often: few large files in place of many small ones.

Every commit is a folder of its own, registered as a partition of an external
table, so commits can be merged without touching the others. Merged files are
written beside the old ones and a new list of folders takes the table's name in
one step at the end: a reader sees the old files or the new ones, never both or
neither. Replaced files stay on disk for readers that still use them, until the
storage's retention removes them.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.trips import TABLE_COLUMNS, TABLE_DDL, applied_rows

TARGET_BYTES = 128 << 20
#: Folders registered by one statement.
STATEMENT = 500


class Folder(NamedTuple):
    """A commit's folder in the table."""

    name: str
    path: str
    files: int
    size: int


def database_path(spark: SparkSession, database: str) -> str:
    """Where a database keeps its tables."""
    about = {row["info_name"]: row["info_value"] for row in spark.sql(f"DESCRIBE DATABASE `{database}`").collect()}
    return about["Location"].rstrip("/")


def _declare(spark: SparkSession, name: str, root: str, folders: dict[str, str]) -> None:
    """Create a table over the given folders."""
    spark.sql(f"CREATE TABLE {name} ({TABLE_DDL}, folder STRING) USING parquet PARTITIONED BY (folder) LOCATION '{root}'")
    listed = [f"PARTITION (folder = '{folder}') LOCATION '{path}'" for folder, path in folders.items()]
    for i in range(0, len(listed), STATEMENT):
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(listed[i:i + STATEMENT])}")


def create_table(spark: SparkSession, database: str, table: str) -> str:
    """Create the database if absent, then an empty trips table; returns its qualified name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    _declare(spark, name, f"{database_path(spark, database)}/{table}-{uuid.uuid4().hex[:12]}", {})
    return name


def _root(spark: SparkSession, name: str) -> str:
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return about["data_type"].rstrip("/")


def commit_loads(spark: SparkSession, name: str, loads: DataFrame) -> None:
    """Commit every load that the table doesn't hold yet, one after the other.

    The files of all new loads are written together, each load to a folder of
    its own, so the rows are read as often for thousands of loads as for one. A load
    becomes part of the table with its own commit, which only registers its folder.
    """
    held = spark.table(name).select("load_id").distinct()
    new = [row["load_id"] for row in loads.select("load_id").distinct().join(held, "load_id", "left_anti").orderBy("load_id").collect()]
    if not new:
        return
    written = f"{_root(spark, name)}/loads-{uuid.uuid4().hex[:12]}"
    rows = applied_rows(loads.join(held, "load_id", "left_anti")).withColumn("load", F.col("load_id"))
    rows.repartitionByRange("load_id", "trip_id").write.partitionBy("load").parquet(written)
    for load in new:
        folder = f"load-{load}-{uuid.uuid4().hex[:8]}"
        spark.sql(f"ALTER TABLE {name} ADD PARTITION (folder = '{folder}') LOCATION '{written}/load={load}'")


def table_folders(spark: SparkSession, name: str) -> list[Folder]:
    """The table's folders that hold rows, with their files and bytes."""
    file = spark.table(name).select("folder", "_metadata.file_path", "_metadata.file_size").distinct()
    rows = file.groupBy("folder").agg(F.min("file_path").alias("path"), F.count("*").alias("files"), F.sum("file_size").alias("size")).collect()
    return [Folder(r["folder"], unquote(r["path"]).rsplit("/", 1)[0], r["files"], r["size"]) for r in rows]


def merge_plan(folders: list[Folder], target_bytes: int) -> list[list[Folder]]:
    """Groups of folders whose files together fit the target size, largest first into the first group with room."""
    groups: list[list[Folder]] = []
    room: list[int] = []
    for folder in sorted(folders, key=lambda f: (-f.size, f.name)):
        if folder.size > target_bytes:
            continue
        at = next((i for i, free in enumerate(room) if free >= folder.size), len(groups))
        if at == len(groups):
            groups.append([])
            room.append(target_bytes)
        groups[at].append(folder)
        room[at] -= folder.size
    return [group for group in groups if sum(folder.files for folder in group) > 1]


def restore(spark: SparkSession, database: str, table: str) -> None:
    """Finish or undo a replacement that was cut off: the table keeps its old or its new list of folders."""
    names = {suffix: f"`{database}`.`{table}{suffix}`" for suffix in ("", "_next", "_old")}
    if not spark.catalog.tableExists(names[""]) and spark.catalog.tableExists(names["_next"]):
        spark.sql(f"ALTER TABLE {names['_next']} RENAME TO {names['']}")
    for suffix in ("_next", "_old"):
        spark.sql(f"DROP TABLE IF EXISTS {names[suffix]}")


def compact(spark: SparkSession, database: str, table: str, target_bytes: int = TARGET_BYTES) -> None:
    """Merge small files into files of about ``target_bytes``; the table's rows stay the same.

    Only folders that fit the target together with others, or have several
    files themselves, are rewritten; a load larger than the target stays as it is.
    """
    restore(spark, database, table)
    name, following, old = (f"`{database}`.`{table}{suffix}`" for suffix in ("", "_next", "_old"))
    folders = table_folders(spark, name)
    plan = merge_plan(folders, target_bytes)
    if not plan:
        return
    root, run = _root(spark, name), f"merged-{uuid.uuid4().hex[:12]}"
    goes_to = spark.createDataFrame([(folder.name, i) for i, group in enumerate(plan) for folder in group], "folder string, part int")
    rows = spark.table(name).join(F.broadcast(goes_to), "folder").select(*TABLE_COLUMNS, "part")
    rows.repartition("part").sortWithinPartitions("part", "load_id", "trip_id").write.partitionBy("part").parquet(f"{root}/{run}")
    replaced = {folder.name for group in plan for folder in group}
    listed = {folder.name: folder.path for folder in folders if folder.name not in replaced}
    listed |= {f"{run}-{i}": f"{root}/{run}/part={i}" for i in range(len(plan))}
    _declare(spark, following, root, listed)
    spark.sql(f"ALTER TABLE {name} RENAME TO {old}")
    spark.sql(f"ALTER TABLE {following} RENAME TO {name}")
    spark.sql(f"DROP TABLE {old}")
