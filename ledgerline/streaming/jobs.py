"""Structured Streaming jobs: exactly-once transforms, handoffs, keyed workloads, table appends.

Every job keeps its progress in its own checkpoint folder and writes to its own
output folder, so a stopped job restarts where it left off and two jobs never
share a sink. Sinks are exactly-once:

* append-only results use the file sink, whose commit log records each batch;
* results that are updated over time (windowed and keyed state in update mode)
  are written by ``foreachBatch`` into one folder per batch id, overwritten if
  a batch is replayed; the final value of a key is its row in the highest
  batch.

Repeated records in an exported log are written once: each batch leaves out the
positions that earlier batches have stored, however old they are. Only the
windowed aggregate drops records, those later than its watermark delay, which
bounds its state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import json_payloads as jp
from ledgerline.functions.text import byte_length
from ledgerline.operators import log_checks
from ledgerline.sources.logs import POSITION
from ledgerline.sources.tables import read_table_stream, read_written

STATE_STORES = {
    "heap": "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    "rocksdb": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_DEDUPE_DELAY = "15 days"


def log_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_table_stream(spark, data_dir, "log_records", max_files_per_trigger)


def unique_records(stream: DataFrame, delay: str = DEFAULT_DEDUPE_DELAY) -> DataFrame:
    """Each position once, with dedupe state bounded by a watermark on the timestamp."""
    return stream.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(POSITION)


def _trigger(writer, trigger: str | None):
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer.trigger(availableNow=True)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query that ends by itself once it has processed what is available."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def catch_up(query: StreamingQuery) -> StreamingQuery:
    """Let a continuously running query process what is available now, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def with_state_store(spark: SparkSession, backend: str | None, start: Callable[[], StreamingQuery]):
    """Start a query with the heap or RocksDB state store (the choice is fixed by its checkpoint)."""
    if backend is None:
        return start()
    previous = spark.conf.get(STATE_STORE_CONF, None)
    spark.conf.set(STATE_STORE_CONF, STATE_STORES[backend])
    try:
        return start()
    finally:
        if previous is None:
            spark.conf.unset(STATE_STORE_CONF)
        else:
            spark.conf.set(STATE_STORE_CONF, previous)


def unique_to_folder(rows: DataFrame, out_dir: str, checkpoint_dir: str, trigger: str | None = None,
                     query_name: str | None = None) -> StreamingQuery:
    """Append each position of a stream to a folder exactly once; read it with :func:`delivered`.

    Every batch has its own folder, overwritten if the batch is replayed. Beside
    them, each batch notes the highest offset stored so far of every partition.
    Records past it are new; only those at or below it, which come late or
    again, are looked up among the stored positions in their range of offsets.
    """
    schema, spark = rows.schema, rows.sparkSession
    numbered = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    partition, heads_dir = POSITION[:2], f"{out_dir.rstrip('/')}-heads"
    heads_schema = T.StructType([*[schema[name] for name in partition], T.StructField("head", T.LongType())])
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{out_dir}/batch_id=-1")

    def heads_before(batch_id: int) -> DataFrame:
        """Highest stored offsets before a batch, counted anew where the batch before left no note."""
        noted = read_written(spark, f"{heads_dir}/{batch_id - 1}", heads_schema)
        if batch_id == 0 or not noted.isEmpty():
            return noted
        stored = spark.read.schema(numbered).parquet(out_dir).where(F.col("batch_id") < batch_id)
        return stored.groupBy(*partition).agg(F.max("offset").alias("head"))

    def write(batch: DataFrame, batch_id: int) -> None:
        heads = heads_before(batch_id)
        unique = batch.dropDuplicates(POSITION)
        known = batch.select(*POSITION).join(heads, partition).where("offset <= head")
        span = known.agg(F.min("offset").alias("low"), F.max("offset").alias("high")).first()
        if span["low"] is not None:
            stored = spark.read.schema(numbered).parquet(out_dir).where(
                (F.col("batch_id") != batch_id) & F.col("offset").between(span["low"], span["high"]))
            unique = unique.join(stored.select(*POSITION), POSITION, "left_anti")
        unique.select(*schema.names).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        reached = batch.groupBy(*partition).agg(F.max("offset").alias("head")).union(heads.select(*partition, "head"))
        reached.groupBy(*partition).agg(F.max("head").alias("head")).write.mode("overwrite").parquet(f"{heads_dir}/{batch_id}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start()


def delivered(spark: SparkSession, out_dir: str) -> DataFrame:
    """All records that :func:`unique_to_folder` has written."""
    return spark.read.parquet(out_dir).drop("batch_id")


def transform_to_files(
    stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    value_fn: Callable[[Column], Column] = jp.json_upper_value,
    trigger: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Rewrite each record's value and append the results, exactly once, to a folder."""
    out = stream.select(*POSITION, "key", value_fn(F.col("value")).alias("value_out"))
    return unique_to_folder(out, out_dir, checkpoint_dir, trigger, query_name)


def from_start_positions(stream: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep records at or past each partition's start offset (a stream-static join).

    Partitions missing from ``positions`` start at the earliest record.
    """
    starts = positions.select("partition", "start_offset")
    return (
        stream.join(starts, ["partition"], "left")
        .where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
        .drop("start_offset")
    )


def before_start_positions(stream: DataFrame, positions: DataFrame) -> DataFrame:
    """The records a stopped job had consumed: those before each partition's start offset."""
    starts = positions.select("partition", "start_offset")
    return (
        stream.join(starts, ["partition"], "inner")
        .where(F.col("offset") < F.col("start_offset"))
        .drop("start_offset")
    )


def _versioned_sink(out_dir: str, key_cols: list[str]):
    """foreachBatch writer: each batch's updated rows go to their own batch folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def latest_versions(spark: SparkSession, out_dir: str, key_cols: list[str], schema_cols: list[str]) -> DataFrame:
    """Final value per key: the row from the highest batch that updated it."""
    rows = spark.read.parquet(out_dir)
    value_cols = [c for c in schema_cols if c not in key_cols]
    latest = rows.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v"))
    return latest.select(*key_cols, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def keyed_sizes(stream: DataFrame) -> DataFrame:
    """Keyed records with the payload reduced to its byte length (null for a null payload).

    The size is taken before the dedupe so the dedupe's shuffle and the state
    rows carry a number instead of the payload.
    """
    return stream.where(F.col("key").isNotNull()).select(
        *POSITION, "key", "timestamp", byte_length(F.col("value")).alias("value_size"))


WINDOW_COLUMNS = ["topic", "key", "window_start", "window_end", "records",
                  "value_bytes_sum", "value_bytes_min", "value_bytes_max"]


def keyed_window_counts(stream: DataFrame, size: str = "1 minute",
                        delay: str = DEFAULT_DEDUPE_DELAY) -> DataFrame:
    """W3: per topic, key and tumbling event-time window, record count and value-size stats."""
    recs = unique_records(keyed_sizes(stream), delay)
    size_bytes = F.col("value_size")
    return (
        recs.groupBy("topic", "key", F.window("timestamp", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("records"),
             F.sum(size_bytes).cast("bigint").alias("value_bytes_sum"),
             F.min(size_bytes).alias("value_bytes_min"),
             F.max(size_bytes).alias("value_bytes_max"))
        .select("topic", "key", F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"), "records", "value_bytes_sum",
                "value_bytes_min", "value_bytes_max")
    )


STATE_COLUMNS = ["topic", "key", "records", "first_ts", "last_ts", "value_bytes", "last_offset"]


def keyed_running_state(sizes: DataFrame) -> DataFrame:
    """W3 variant: running count, time range, bytes and last offset per (topic, key).

    ``sizes`` streams the columns of :func:`keyed_sizes`, each position once.
    """
    return sizes.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.sum(F.coalesce(F.col("value_size"), F.lit(0))).cast("bigint").alias("value_bytes"),
        F.max("offset").alias("last_offset"),
    )


def updates_to_folder(result: DataFrame, out_dir: str, checkpoint_dir: str,
                      trigger: str | None = None) -> StreamingQuery:
    """Emit changed rows every trigger (update mode) into per-batch folders."""
    writer = (
        result.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_versioned_sink(out_dir, []))
    )
    return _trigger(writer, trigger).start()


def discard_counts_to_folder(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                             trigger: str | None = None) -> StreamingQuery:
    """Per-topic row counts of a stream, every column read, nothing else kept."""
    return updates_to_folder(log_checks.discard_counts(stream), out_dir, checkpoint_dir, trigger)


def discard_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the discard count as a stream over the log and return the final counts."""
    from ledgerline.session import new_work_dir

    work = new_work_dir(spark, "discard-count")
    run(discard_counts_to_folder(log_stream(spark, data_dir), f"{work}/out", f"{work}/checkpoint"))
    return latest_versions(spark, f"{work}/out", ["topic"], ["topic", "rows"])


def trip_loads_to_table(spark: SparkSession, stream: DataFrame, table: str, checkpoint_dir: str,
                        trigger: str | None = "10 seconds") -> StreamingQuery:
    """Stream trip loads into a partitioned table, committing at each trigger.

    Each micro-batch rewrites the partitions of the loads it touches with the
    union of their stored rows and the new rows, exact repeats removed. A load
    that arrives again (a replay, or a batch re-run after a failure) therefore
    replaces itself instead of being appended twice, and a load split across
    batches is assembled. The union is checkpointed before the overwrite so the
    write never reads the partitions it replaces.
    """
    from ledgerline.operators import trips

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = trips.applied_rows(batch)
        touched = rows.select("load_id").distinct()
        spark.catalog.refreshTable(table)
        stored = spark.table(table).join(touched, ["load_id"], "left_semi").select(*trips.TABLE_COLUMNS)
        merged = rows.unionByName(stored).dropDuplicates().checkpoint()
        (merged.select(*trips.STORED_COLUMNS).repartitionByRange("load_id", "trip_id")
         .write.option("partitionOverwriteMode", "dynamic").insertInto(table, overwrite=True))
        spark.catalog.refreshTable(table)

    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    )
    return _trigger(writer, trigger).start()
