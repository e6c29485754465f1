"""A kept table of every key's current record, merged from the log as a stream.

Each batch stores its newest record per key, deletions included, in a folder of
its own. The table is the newest record per key over all folders, so order,
stops and replays make no difference, and a late record can't revive a key that
was deleted after it. Every so many batches the folders are merged into one:
work per batch follows the batch, and a read opens a bounded number of folders.
Folders that have been merged stay until the storage's retention removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sources.tables import LOG_RECORDS

KEY = ["topic", "partition", "key"]
COLUMNS = [*KEY, "offset", "value", "timestamp"]
SCHEMA = T.StructType([LOG_RECORDS[name] for name in COLUMNS])
MERGE_EVERY = 32


def newest(records: DataFrame) -> DataFrame:
    """The record with the highest offset of each topic, partition and key. Records without a key are left out."""
    last = F.max_by(F.struct("offset", "value", "timestamp"), "offset").alias("last")
    return records.where("key is not null").groupBy(*KEY).agg(last).select(*KEY, "last.*")


def _batches(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the batches that have a folder here."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
    return sorted(int(name) for name in names if name.isdigit())


def _stored(spark: SparkSession, table_dir: str) -> DataFrame:
    """What the newest merged folder and the batches after it hold.

    A merged folder counts once a later batch has begun: only then is it surely whole.
    """
    updates = _batches(spark, f"{table_dir}/updates")
    merged = [n for n in _batches(spark, f"{table_dir}/merged") if updates and n < updates[-1]][-1:]
    paths = [f"{table_dir}/merged/{n}" for n in merged]
    paths += [f"{table_dir}/updates/{n}" for n in updates if not merged or n > merged[0]]
    return spark.read.schema(SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SCHEMA)


def current_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """The kept table: one row per key that isn't deleted."""
    return newest(_stored(spark, table_dir)).where("value is not null")


def keep_current(stream: DataFrame, table_dir: str, checkpoint_dir: str, trigger: str | None = None,
                 merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Merge a stream of log records into the table at ``table_dir``; read it with :func:`current_records`.

    Started again with the same folders, the query goes on where it stopped.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        newest(batch).write.mode("overwrite").parquet(f"{table_dir}/updates/{batch_id}")
        if (batch_id + 1) % merge_every == 0:
            newest(_stored(spark, table_dir)).write.mode("overwrite").parquet(f"{table_dir}/merged/{batch_id}")

    writer = stream.select(*COLUMNS).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()
